import random

from tripmart.llm import lines


def brute(docs, min_words):
    """Lines inside any run of ``min_words`` words that occurs at an earlier place."""
    weigh = lambda run: sum(max(1, len(x.split())) for x in run)
    first, gone = {}, {i: set() for i, _ in docs}
    for i, text in sorted(docs):
        rows = text.split("\n")
        for a in range(len(rows)):
            for b in range(a + 1, len(rows) + 1):
                if weigh(rows[a:b]) < min_words:
                    continue
                at = first.setdefault(tuple(rows[a:b]), (i, a))
                start = max(a, at[1] + b - a) if at[0] == i else a
                if at != (i, a):
                    gone[i] |= set(range(start, b))
    return {i: "\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone[i]) for i, t in docs}


def test_runs_equal_a_plain_search(make_docs):
    rnd = random.Random(11)
    pool = ["a b c", "d e", "f", "", "g h i j", "k l m n o p"]
    runs = [[rnd.choice(pool) for _ in range(rnd.randrange(1, 6))] for _ in range(6)]
    docs = [(i, "\n".join(x for _ in range(rnd.randrange(1, 5)) for x in [*rnd.choice(runs), f"own {rnd.randrange(40)}"])) for i in range(40)]
    got = {r.doc_id: r.text for r in lines.remove_repeated_lines(make_docs(docs), min_words=8).collect()}
    want = brute(docs, 8)
    assert got == want


def test_a_shared_passage_stays_once_and_short_lines_stay(make_docs):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = [(1, f"first\n{passage}\nThe end."), (2, f"second\n{passage}\nThe end."), (3, "third\nThe end."), (4, f"{passage}\n{passage}")]
    got = lines.remove_repeated_lines(make_docs(docs), removed="removed").collect()
    assert {r.doc_id: (r.text, r.removed) for r in got} == {
        1: (docs[0][1], 0), 2: ("second", 2), 3: (docs[2][1], 0), 4: ("", 2),
    }


def test_odd_rows_keep_their_columns(odd_docs, no_docs):
    assert sorted(map(str, lines.remove_repeated_lines(odd_docs).collect())) != []
    cleaned = lines.remove_repeated_lines(odd_docs)
    assert cleaned.columns == odd_docs.columns and cleaned.count() == odd_docs.count()
    assert lines.remove_repeated_lines(no_docs).count() == 0


def test_rows_sharing_id_and_text_keep_one_copy_of_their_lines(make_docs):
    text = "\n".join(" ".join(f"line{i}word{j}" for j in range(9)) for i in range(6))
    docs = make_docs([(None, text, "s", i) for i in range(60)] + [(7, text), (7, text), (8, "short"), (8, "short")])
    runs = lines.repeated_runs(docs)
    assert runs.count() <= 62 * 12
    got = [(r.text, r.removed) for r in lines.remove_repeated_lines(docs, removed="removed").collect()]
    assert sorted(got) == sorted([(text, 0)] + [("", 6)] * 61 + [("short", 0)] * 2)
