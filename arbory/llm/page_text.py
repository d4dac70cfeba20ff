"""Extract the main text of web pages by a minimum cut through their blocks.

A page is a row of text blocks. What surrounds a block says how likely it is content, and
the two costs of labelling it wrongly are its capacities to the two terminals. Neighbouring
blocks are tied together, the more tightly the closer they are in the page's tree. The
minimum cut is the labelling with the least total cost.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title|textarea|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"""|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*)>""", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")

# Elements that do not end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements and words of class, id or role that mark an article, or what surrounds one.
ARTICLE = frozenset("article main".split())
# Their class often names what else the page has, as in "right-sidebar" or "comments-open".
WHOLE = ARTICLE | {"html", "body"}
SURROUNDING = frozenset("nav footer aside form menu dialog button select fieldset".split())
SURROUNDING_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu nav navbar navigation newsletter notice notices popup promo promoted promotion related share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split())
ARTICLE_WORDS = frozenset("article content story post entry main body text".split())


class Block:
    """One block of text: what it says, its share of linked text and the elements around it.

    ``wrappers`` counts the elements around its innermost article whose class speaks against
    content; it is None outside of articles.
    """

    __slots__ = ("text", "linked", "around", "wrappers", "score")

    def __init__(self, text: str, linked: float, around: tuple[tuple[int, float], ...], wrappers: int | None):
        self.text, self.linked, self.around, self.wrappers = text, linked, around, wrappers
        self.score = content_score(self)


def element_score(tag: str, attributes: str, in_article: bool) -> float:
    """Log-odds that an element holds content, from its name and its class, id and role."""
    if tag in SURROUNDING or tag == "header" and not in_article:
        return -8.0
    score = 4.0 if tag in ARTICLE else 0.0
    if attributes:
        words = {w for value in NAMES.findall(attributes) for w in WORD.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())}
        if tag not in WHOLE and words & SURROUNDING_WORDS:
            return -8.0
        if words & ARTICLE_WORDS:
            score += 2.0
    return score


def content_score(block: Block, outweighed: int = 0) -> float:
    """Log-odds that a block is content: what is around it, its length and its links.

    ``outweighed`` of the wrappers do not count.
    """
    score = sum(s for _, s in block.around if s < 0) + 8.0 * outweighed or max([s for _, s in block.around], default=0.0)
    return score + min(2.0, math.log10(len(block.text)) - 1.5) - 3.0 * block.linked


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order. Elements that are never closed end with the one around them."""
    found: list[Block] = []
    open_elements: list[tuple[str, int, float]] = []
    parts: list[str] = []
    linked = link_depth = serial = at = 0

    def end_block() -> None:
        nonlocal linked
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            inner = max((k for k, (t, _, _) in enumerate(open_elements) if t in ARTICLE), default=None)
            wrappers = None if inner is None else sum(s < 0 and t not in SURROUNDING and t != "header" for t, _, s in open_elements[:inner])
            found.append(Block(text, min(1.0, linked / len(text)), tuple((i, s) for _, i, s in open_elements), wrappers))
        parts.clear()
        linked = 0

    for m in MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
            linked += link_depth and m.start() - at
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag in INLINE:
            if tag == "a":
                link_depth = 0 if m[2] else 1
        else:
            end_block()
            if m[2]:
                if any(t == tag for t, _, _ in open_elements):
                    while open_elements.pop()[0] != tag:
                        pass
            elif tag not in VOID and not m[4].endswith("/"):
                if tag in ("p", "li", "td", "tr") and open_elements and open_elements[-1][0] == tag:
                    open_elements.pop()
                serial += 1
                in_article = any(t in ARTICLE for t, _, _ in open_elements)
                open_elements.append((tag, serial, element_score(tag, m[4], in_article)))
    parts.append(page[at:])
    end_block()
    # Wrappers that every article of the page has are its layout; more of them mark comments or related articles.
    layout = min((b.wrappers for b in found if b.wrappers is not None), default=0)
    if layout:
        for b in found:
            if b.wrappers is not None:
                b.score = content_score(b, layout)
    return found


def ties(row: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Smoothness edges: each block with the next one, and with the next one under the same parent."""
    last_under: dict[int, int] = {}
    for j, block in enumerate(row):
        parent = block.around[-2][0] if len(block.around) > 1 else 0
        if j:
            before = row[j - 1].around
            common = sum(a == b for a, b in zip(before, block.around))
            yield j - 1, j, 1.0 / (1 + len(before) + len(block.around) - 2 * common)
        if last_under.get(parent, j - 1) != j - 1:
            yield last_under[parent], j, 0.25
        last_under[parent] = j


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for each node on the source's side, which is content.

    A node's score is what is left of its two terminal capacities once their common part
    has flowed straight through: from the source if positive, to the sink if negative.
    Augmenting paths are taken level by level, shortest first.
    """
    left = list(scores)
    links: list[dict[int, float]] = [{} for _ in scores]
    for i, j, c in edges:
        links[i][j] = links[i].get(j, 0.0) + c
        links[j][i] = links[j].get(i, 0.0) + c
    while True:
        level = {i: 0 for i, c in enumerate(left) if c > 1e-9}
        queue, reached = deque(level), False
        while queue:
            i = queue.popleft()
            for j, c in links[i].items():
                if c > 1e-9 and j not in level:
                    level[j] = level[i] + 1
                    reached |= left[j] < -1e-9
                    queue.append(j)
        if not reached:
            return [i in level for i in range(len(scores))]
        todo = {i: list(links[i]) for i in level}
        for start in [i for i, k in level.items() if k == 0]:
            path = [start]
            while path and left[start] > 1e-9:
                i = path[-1]
                if left[i] < -1e-9:
                    flow = min([left[start], -left[i], *(links[a][b] for a, b in zip(path, path[1:]))])
                    for a, b in zip(path, path[1:]):
                        links[a][b] -= flow
                        links[b][a] += flow
                    left[start] -= flow
                    left[i] += flow
                    path = [start]
                    continue
                while todo[i]:
                    j = todo[i][-1]
                    if links[i][j] > 1e-9 and level.get(j) == level[i] + 1:
                        path.append(j)
                        break
                    todo[i].pop()
                else:
                    path.pop()
                    if path:
                        todo[path[-1]].pop()


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by an empty line; empty if there are none."""
    row = blocks(page or "")
    labels = minimum_cut([b.score for b in row], list(ties(row)))
    return "\n\n".join(b.text for b, is_content in zip(row, labels) if is_content)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages(page_id, url, html)``.

    White space inside a block becomes one space. A null or empty page has an empty text.
    Repeated rows give repeated rows; other columns are ignored.
    """
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.select("page_id", F.col("url").cast("string"), texts("html").alias("text"))
