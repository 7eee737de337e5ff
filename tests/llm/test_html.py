import time

from tripmart.llm.html import extracted_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies, as all do.</div>
<article><h1>A  title &amp; more</h1><p><b>First,&nbsp;one.<br><p>Second <a href="#">linked</a>, two&hellip;<!-- no --></p><form>Mail? <input></form>
<ul><li>Point one<li>Point two</ul></article><aside>More, more, more.</aside>
<div id="comments"><p>Nice, very nice, I liked it, truly.</p></div><footer>&copy; me</footer>"""


def test_article_without_furniture():
    assert main_text(PAGE) == "A title & more\nFirst, one.\nSecond linked, two…\nPoint one\nPoint two"


def test_sections_beside_each_other_both_stay():
    long = "Some words, and more words, and so on, to the end. " * 5
    links = "".join(f'<a href="/{i}">Other story number {i}</a> ' for i in range(30))
    page = f"<body><div><div><p>{long}</p><p>{long}</p></div><div><p>{long}</p></div><div>{links}</div></div>"
    assert main_text(page) == "\n".join([long.strip()] * 3)


def test_odd_pages(spark):
    rows = [(None,), ("",), ("plain text",), ("<p>open &am",), ("</div></p><",), ("<div>" * 400 + "deep",)]
    got = [r.t for r in spark.createDataFrame(rows, "html string").select(extracted_text().alias("t")).collect()]
    assert got == ["", "", "plain text", "open &am", "<", "deep"]


LONG = "Some words, and more words, and so on, to the end. " * 8


def test_short_parts_of_an_article_stay():
    page = f"<body><article><h1>Title</h1><section><p>{LONG}</p><p>{LONG}</p></section><section><p>Short end.</p></section></article></body>"
    assert main_text(page) == "\n".join(["Title", LONG.strip(), LONG.strip(), "Short end."])
    page = f"<body><div><h3>Part</h3><div><p>{LONG}</p><p>{LONG}</p></div><ul><li>One</ul><blockquote>Two</blockquote><table><tr><td>Three</table></div></body>"
    assert main_text(page) == "\n".join(["Part", LONG.strip(), LONG.strip(), "One", "Two", "Three"])


def test_names_of_wrappers_do_not_remove_the_article():
    article = f'<article><div class="entry-header"><h1>Title</h1></div><p>{LONG}</p></article>'
    want = f"Title\n{LONG.strip()}"
    for name in ("content has-sidebar", "no-sidebar", "page widget"):
        comments = f'<div id="comments"><article class="comment-body"><p>{LONG * 3}</p></article></div>'
        assert main_text(f'<body><div class="{name}">{article}{comments}</div><div class="sidebar"><p>More.</p></div></body>') == want
    assert main_text(f'<body><div class="social"><p>{LONG}</p></div><div class="ad"><p>Buy.</p></div></body>') == LONG.strip()
    assert main_text(f'<body><div><p>{LONG}</p></div><div id="comments"><p>{LONG * 3}</p></div></body>') == LONG.strip()
    assert main_text(f'<body><p>{LONG}<span class="share">Share</span></p></body>') == LONG.strip()


def test_ids_made_from_titles_remove_nothing():
    parts = '<h2 id="comments">Comments on the method</h2><h2 id="related">Related work</h2><section id="navigation"><p>Ships steer by stars.</p></section>'
    want = [LONG.strip(), "Comments on the method", "Related work", "Ships steer by stars."]
    assert main_text(f"<body><article><p>{LONG}</p>{parts}</article></body>") == "\n".join(want)


def test_unnamed_and_named_furniture_beside_an_article_goes():
    beside = '<div class="cta">Sign up now</div><div class="copyright">2025 Us</div><section class="responses"><p>Nice, very nice, I liked it.</p></section><div>Read on</div>'
    assert main_text(f"<body><h1>Title</h1><article><p>{LONG}</p></article>{beside}</body>") == f"Title\n{LONG.strip()}"
    assert main_text(f"<body><div><p>{LONG}</p></div>{beside.replace('<div>Read on</div>', '')}</body>") == LONG.strip()


def test_an_article_of_one_linked_sentence_wins():
    page = '<body><article><p><a href="/x">The whole story is told in this sentence.</a></p></article><div><p>Note</p></div></body>'
    assert main_text(page) == "The whole story is told in this sentence."


def test_time_does_not_grow_with_nesting():
    start = time.process_time()
    for page in ("<ul><li>" * 20_000, "<div>x" * 40_000 + "</b></i></x>" * 40_000, "<b>" * 40_000 + "<p>y" * 40_000, "<a>" * 40_000 + "z</a>" * 40_000):
        main_text(page)
    assert time.process_time() - start < 8
