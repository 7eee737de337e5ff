"""The main text of web pages, by scoring their trees.

Each paragraph earns points for its length and commas and passes them to its
container, and half of them to the container above. Containers full of links
lose points. The best container is the article; those beside it that score well
belong to it. Parts that are never article text, such as menus, forms, adverts
and readers' comments, are known by tag, role or class and left out before.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
NEVER_TEXT = {
    "aside", "button", "dialog", "footer", "form", "iframe", "menu", "nav", "noscript", "object", "script", "select", "style", "svg",
    "template", "textarea", "title",
}
ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "menu", "navigation", "search"}
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav"
    r"|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|responses|share|sharing|sidebar|signup|social|sponsor(?:ed)?"
    r"|subscribe|copyright|cta|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
# A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"html", "body", "article", "main"}
# Names that tell of a layout, not of what an element is: has-sidebar, no-header.
LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-][a-z]+", re.IGNORECASE)
HEADER = re.compile(r"(?:^|(?<=[\s_-]))header(?=$|[\s_-])", re.IGNORECASE)
# Readers' words and other stories can be longer than the article, so their length does not make them one.
OTHERS = re.compile(r"comment|disqus|related|replies|responses", re.IGNORECASE)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class PageTree(HTMLParser):
    """Elements by number, and the text blocks between block-level tags.

    An element comes after its parent, so what holds for all that is inside it is
    passed down when it opens, and sums are passed up once, in reverse order:
    time grows with the page, however deeply its elements are nested.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents = ["root"], [0]
        # Left out; inside a link; inside an article; the nearest block-level element.
        self.out, self.link, self.article, self.holder = [False], [False], [False], [0]
        self.named: dict[int, str] = {}
        self.blocks: list[tuple[int, list[str], list[int]]] = []
        self.at, self.fresh, self.open = 0, True, Counter()
        self.feed(html)
        self.close()
        self.leave_out_named()

    def path(self, node: int) -> Iterator[int]:
        while node:
            yield node
            node = self.parents[node]

    def leave(self, node: int) -> None:
        """End an open element and all inside it."""
        while self.at != self.parents[node]:
            self.open[self.tags[self.at]] -= 1
            self.at = self.parents[self.at]

    def up(self, amounts: dict[int, float]) -> list[float]:
        """What each element holds, all inside it included."""
        total = [0] * len(self.tags)
        for node in range(len(self.tags) - 1, -1, -1):
            total[node] += amounts.get(node, 0)
            if node:
                total[self.parents[node]] += total[node]
        return total

    def within(self, chosen: set[int]) -> list[bool]:
        """Whether each element is a chosen one or inside one."""
        inside = [0 in chosen]
        for node in range(1, len(self.tags)):
            inside.append(node in chosen or inside[self.parents[node]])
        return inside

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.fresh = True
            ended = ENDS.get(tag, set()) | {"p"}
            if any(self.open[t] for t in ended):
                for node in self.path(self.at):
                    if self.tags[node] in ended:
                        self.leave(node)
                        break
                    if self.tags[node] not in INLINE | {"p", "td", "th"}:
                        break
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        given, above = {k: v or "" for k, v in attrs}, self.article[self.at]
        # Inside an article, the ids of headings and sections are made from their titles.
        titled = tag in HEADINGS or (above and tag == "section")
        named = LAYOUT.sub("", f"{given.get('class', '')} {'' if titled else given.get('id', '')}")
        if above:
            named = HEADER.sub("", named)
        left_out = tag not in CONTAINERS and (
            tag in NEVER_TEXT or (tag == "header" and not above) or "hidden" in given or given.get("aria-hidden") == "true"
            or given.get("role") in ROLES or (tag in INLINE and bool(FURNITURE.search(named)))
        )
        node, parent = len(self.tags), self.at
        self.tags.append(tag)
        self.parents.append(parent)
        self.out.append(left_out or self.out[parent])
        self.link.append(tag == "a" or self.link[parent])
        self.article.append(tag in ("article", "main") or above)
        self.holder.append(self.holder[parent] if tag in INLINE else node)
        self.open[tag] += 1
        self.at = node
        if FURNITURE.search(named):
            self.named[node] = named

    def leave_out_named(self) -> None:
        """Drop the blocks in elements named as furniture, unless such an element holds the page's article.

        It does if all articles are in it or, on pages without any, most of the text in paragraphs.
        """
        if not self.named:
            return
        articles = {n: 1 for n, tag in enumerate(self.tags) if tag in ("article", "main") and n not in self.named and not self.out[n]}
        in_paragraph, sizes = self.within({n for n, tag in enumerate(self.tags) if tag == "p"}), Counter()
        for holder, parts, _ in self.blocks:
            sizes[holder] += sum(map(len, parts)) * in_paragraph[holder]
        inside, paragraphs, gone = self.up(articles), self.up(sizes), set()
        for n, name in self.named.items():
            most, all_articles = 2 * paragraphs[n] > paragraphs[0], 0 < len(articles) == inside[n]
            holds = most and all_articles if OTHERS.search(name) else all_articles or (most and not articles)
            if self.tags[n] not in CONTAINERS and not holds:
                gone.add(n)
        left_out = self.within(gone)
        self.blocks = [b for b in self.blocks if not left_out[b[0]]]

    def handle_endtag(self, tag: str) -> None:
        self.fresh |= tag not in INLINE
        if not self.open[tag]:
            return
        for node in self.path(self.at):
            if self.tags[node] == tag:
                self.leave(node)
                return
            if tag in INLINE and self.tags[node] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.out[self.at]:
            return
        if self.fresh:
            self.blocks.append((self.holder[self.at], [], [0]))
            self.fresh = False
        self.blocks[-1][1].append(data)
        if self.link[self.at]:
            self.blocks[-1][2][0] += len(data.strip())


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one to a line; empty for null and pages without text."""
    tree = PageTree(html or "")
    blocks = [(holder, " ".join("".join(parts).split()), links[0]) for holder, parts, links in tree.blocks]
    blocks = [b for b in blocks if b[1]]
    if not blocks:
        return ""
    points, sizes, links = defaultdict(float), Counter(), Counter()
    for holder, words, in_links in blocks:
        earned = 1 + words.count(",") + min(len(words) / 100, 3)
        above = tree.parents[holder] if tree.tags[holder] not in CONTAINERS | {"div", "section"} else holder
        points[above] += earned
        if above:
            points[tree.parents[above]] += earned / 2
        sizes[holder] += len(words)
        links[holder] += in_links
    text, linked = tree.up(sizes), tree.up(links)
    score = {n: p * (1 - min(1, linked[n] / max(1, text[n]))) for n, p in points.items()}
    best = max(score, key=lambda n: (score[n], -n))
    top = score[best]
    if not tree.article[best]:
        # An article can be short or all links; it only has to outweigh what scores better.
        article = max((n for n, tag in enumerate(tree.tags) if tag in ("article", "main")), key=lambda n: (text[n], -n), default=None)
        if article is not None and text[article] >= text[best]:
            best = article
    # The whole article is wanted, not only its best section.
    around = list(tree.path(best))
    best = next((n for tag in ("article", "main") for n in reversed(around) if tree.tags[n] == tag), best)
    beside = (n for n in range(1, len(tree.tags)) if best and text[n] and tree.parents[n] == tree.parents[best])
    if tree.tags[best] in ("article", "main"):
        # Such an element is complete, but for a title above it or a second article.
        beside = (n for n in beside if tree.tags[n] == "h1" or (tree.tags[n] in ("article", "main") and score.get(n, 0) >= 0.2 * top))
    else:
        beside = (n for n in beside if score.get(n, 0) >= 0.2 * top or linked[n] < 0.25 * text[n])
    kept = tree.within({best, *beside})
    return "\n".join(words for holder, words, _ in blocks if kept[holder])


@F.pandas_udf(T.StringType())
def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield pd.Series([main_text(h) for h in batch], dtype=object)


def extracted_text(html: str | Column = "html") -> Column:
    """The main text of a page as a column; never null."""
    return extract(F.col(html) if isinstance(html, str) else html)
