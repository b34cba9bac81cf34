"""Main text of web pages by minimum-cut labelling.

A page becomes a row of text blocks.  A linear classifier gives each block a
cost for being called content and one for being called boilerplate; blocks
that follow each other or share a parent element are joined by edges that cost
something when they are cut.  The minimum cut between both labels keeps an
article together, its short paragraphs included, and leaves menus, adverts and comments out.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

# Elements that never hold text of the page, elements that only mark up words, and what encloses articles or other matter.
SILENT = "script|style|template|noscript|svg|math|iframe|object|canvas|audio|video|title|textarea|select"
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset("article main".split())
ASIDE = frozenset("nav menu footer aside form button dialog fieldset header".split())
# Words of class, id and role attributes that mark matter beside the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner popup modal overlay nav navbar navigation menu breadcrumb "
    "breadcrumbs header masthead footer sidebar aside widget related recommended share sharing social newsletter subscribe signup login search cookie cookies "
    "consent notice notices alert gdpr comment comments reply replies respond discussion disqus pagination pager complementary contentinfo form".split()
)
# What holds comments or related items: articles in it are not the page's own.
OTHERS = frozenset("nav menu footer aside button".split())
OTHERS_WORDS = frozenset("related recommended comment comments reply replies respond discussion disqus".split())
# In an article, or on a heading, these words name a headline and not the top of the page.
HEADLINE_WORDS = frozenset("header masthead".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# With one of these, a name such as has-sidebar tells how the page is laid out, not what the element is.
LAYOUT_WORDS = frozenset("has have with without no".split())
ARTICLE_WORDS = frozenset("article content post entry story body main text".split())
# Opening one of these ends an open one of its kind inside the nearest of the listed containers.
ENDS_ITSELF = {"p": (), "li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ()}

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<silent>{SILENT})\b[^>]*>.*?(?:</(?P=silent)\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    # A quote opens a value only after an equals sign; elsewhere it is a character like any other.
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Weights of the classifier (above 0: content), and the price of cutting between blocks.
BIAS, PER_WORD, MOST_WORDS, LINKS, IN_ARTICLE, IN_ASIDE, IN_OTHERS = -0.1, 0.05, 40, -3.0, 4.0, -9.0, -10.0
NEXT_SAME_PARENT, NEXT, SIBLING = 1.0, 0.2, 0.5


def _region(tag: str, rest: str, stack: list[tuple[str, float, int]], page_form: bool = False) -> float:
    """What an element inside the open ones of `stack` says about its text; the innermost one that says something counts.

    An article starts anew inside any other element, except among comments and related items.
    With `page_form`, forms enclose the page and say nothing.
    """
    outer = stack[-1][1]
    words: set[str] = set()
    if "=" in rest:
        names = ["".join(found) for found in NAMES.findall(rest)]
        for name in names:
            words.update(w.lower() for w in NAME_WORDS.findall(name))
        if words & LAYOUT_WORDS:
            of_names = [{w.lower() for w in NAME_WORDS.findall(name)} for name in " ".join(names).split()]
            words = set().union(*(w - ASIDE_WORDS if w & LAYOUT_WORDS else w for w in of_names))
    if words & HEADLINE_WORDS and (tag in HEADINGS or any(e[0] == "article" for e in stack)):
        words -= HEADLINE_WORDS
    if page_form and tag == "form":
        words.discard("form")
    elif tag in ASIDE and not (tag == "header" and outer > 0):
        return IN_OTHERS if tag in OTHERS or outer == IN_OTHERS else IN_ASIDE
    if words & ASIDE_WORDS and tag not in ("html", "body", "article", "main"):
        return IN_OTHERS if words & OTHERS_WORDS or outer == IN_OTHERS else IN_ASIDE
    if tag in ARTICLE and outer != IN_OTHERS or outer >= 0 and words & ARTICLE_WORDS and tag not in ("html", "body"):
        return IN_ARTICLE
    return outer


def page_blocks(page: str, page_form: bool = False) -> tuple[list[str], list[float], list[int]]:
    """Text, score and parent element number of each block of a page, in page order.  Broken markup is read as far as it goes.

    If one form holds most of the text, it encloses the page, which is then read with `page_form`.
    """
    texts, scores, parents = [], [], []
    stack: list[tuple[str, float, int]] = [("", 0.0, 0)]
    parts: list[str] = []
    count = links = 0
    in_link = False
    in_forms: dict[int, int] = {}  # characters of text in each form

    def end_block() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            texts.append(text)
            scores.append(BIAS + PER_WORD * min(words, MOST_WORDS) + LINKS * min(1.0, links / len(text)) + stack[-1][1])
            # Paragraphs and items are themselves blocks: their container is the parent.
            parents.append(next((e[2] for e in reversed(stack) if e[0] not in ENDS_ITSELF), 0))
            if form := next((e[2] for e in stack if e[0] == "form"), 0):
                in_forms[form] = in_forms.get(form, 0) + len(text)
        parts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        if text:
            parts.append(text)
            links += len(text) if in_link else 0

    at = 0
    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["close"]:
            if tag == "a":
                in_link = False
            if any(e[0] == tag for e in stack):
                end_block()
                while stack.pop()[0] != tag:
                    pass
            elif tag not in INLINE:
                end_block()
            continue
        region = _region(tag, token["rest"], stack, page_form)
        if tag in INLINE and region == stack[-1][1]:
            in_link = in_link or tag == "a"
            if tag == "br":
                parts.append(" ")
            continue
        end_block()
        if tag in VOID:
            continue
        if stack[-1][0] == "p" and tag not in INLINE:
            stack.pop()
        if tag in ENDS_ITSELF:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if stack[i][0] in ENDS_ITSELF[tag] or not ENDS_ITSELF[tag]:
                    break
        count += 1
        stack.append((tag, _region(tag, token["rest"], stack, page_form), count))
    add(page[at:])
    end_block()
    if not page_form and 2 * max(in_forms.values(), default=0) > sum(map(len, texts)):
        return page_blocks(page, page_form=True)
    return texts, scores, parents


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels (true: content) with the least sum of costs.

    A block called boilerplate costs its score if that is above 0, one called content
    costs the negative score if that is above 0, an edge between both labels its weight.
    Maximum flow by shortest augmenting layers; what the source still reaches is content.
    """
    source, sink = len(scores), len(scores) + 1
    to: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(len(scores) + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for i, score in enumerate(scores):
        if score > 0:
            join(source, i, score, 0.0)
        elif score < 0:
            join(i, sink, -score, 0.0)
    for a, b, weight in edges:
        join(a, b, weight, weight)
    while True:
        layer = [-1] * len(out)
        layer[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and layer[to[e]] < 0:
                    layer[to[e]] = layer[a] + 1
                    queue.append(to[e])
        if layer[sink] < 0:
            return [layer[i] >= 0 for i in range(len(scores))]
        following = [0] * len(out)
        path: list[int] = []
        at = source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path, at = [], source
            while following[at] < len(out[at]):
                e = out[at][following[at]]
                if room[e] > 1e-9 and layer[to[e]] == layer[at] + 1:
                    break
                following[at] += 1
            if following[at] < len(out[at]):
                path.append(out[at][following[at]])
                at = to[path[-1]]
            elif path:
                at = to[path.pop() ^ 1]
                following[at] += 1
            else:
                break


def main_text(page: str | None) -> str:
    """The article of a page: one line per block; empty if the page is null or has none."""
    texts, scores, parents = page_blocks(page or "")
    edges, last = [], {}
    for i, parent in enumerate(parents):
        if i:
            edges.append((i - 1, i, NEXT_SAME_PARENT if parent == parents[i - 1] else NEXT))
        if last.get(parent, i - 1) < i - 1:
            edges.append((last[parent], i, SIBLING))
        last[parent] = i
    return "\n".join(t for t, content in zip(texts, minimum_cut(scores, edges), strict=True) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page, from its whole html.

    Pages are worked on where they are read, with no shuffle.  A null or empty page gives
    an empty text; repeated rows give repeated results.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch.pop("html")]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")
