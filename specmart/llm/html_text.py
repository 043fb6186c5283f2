"""Main text of web pages by the maximum-scoring run of words and tags.

A page becomes a sequence of scores: every visible word counts +1, every tag
costs what labelled pages teach about it, and one linear scan finds the
contiguous run with the largest sum. Tags seen mostly outside the content cost
most; tags that open or close labelled content cost ``BORDER_COST``, so a run
crosses them only for a longer piece of text. The run tells where the content is;
the text is that of the whole element around it, so short first and last blocks stay.

Parts whose element says they are not content (menus, adverts, forms, comments and
the like) add nothing to the run and their text is left out, also inside the article.
A name can mislead, so an element that holds most of the page's words stays unless
the page marks its content elsewhere.

Pages that mark their content with ``article`` or ``main`` serve as the labels.
Null or empty pages, and pages without visible words, give an empty text. Cut
off and unclosed markup is read as far as it goes; of equally good runs the
first is taken.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of an element's words in the best run from which the element counts as content.
CONTENT_SHARE = 0.8
#: Labelled pages that the tag costs are fitted on.
FIT_PAGES = 2000
TAG_COST = 3.0
BORDER_COST = 40.0
CONTENT_TAGS = frozenset({"article", "main"})
# Elements that never hold article text.
SKIPPED_TAGS = frozenset({"head", "nav", "header", "footer", "aside", "form", "button", "select",
                          "menu", "dialog"})
# Of these, a form can be wrapped around a whole page.
WRAPPING_TAGS = frozenset({"form"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Names in class, id or role that mark a part as something other than the article. A
# name counts as a whole: "site-footer" is a footer, "has-sidebar" is no sidebar.
OTHER_PARTS = (
    r"(?:ads?|advert(?:s|isements?|ising)?|alert|banner|breadcrumbs?|comments?|complementary|"
    r"consent|contentinfo|cookies?|disqus|footer|header|masthead|menu|nav(?:bar|igation)?|newsletter|"
    r"notices?|popup|promo(?:tion)?s?|related|replies|respond|shar(?:e|ing)|sidebar|signup|"
    r"social|sponsor(?:ed|s)?|subscribe|widgets?)")
PLACES = r"(?:site|global|main|top|bottom|left|right|secondary|area|bar|box|buttons?|icons?|links?|list|slot|unit)"
SKIPPED_NAMES = re.compile(
    rf"(?<!\S)(?:{PLACES}[-_]+)*{OTHER_PARTS}(?:[-_]+(?:{OTHER_PARTS}|{PLACES}|\d+))*(?!\S)", re.IGNORECASE)
# What readers wrote can be longer than the article.
REPLIES = re.compile(r"(?<!\S)(?:comments?|disqus|replies|respond)(?![a-z])", re.IGNORECASE)
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# An attribute of its own, not a word in the value of another.
VALUE = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""")
HIDDEN = re.compile(r"(?<!\S)hidden(?![^\s=/])", re.IGNORECASE)
NOT_SHOWN = re.compile(r"""(?<!\S)style\s*=\s*(?:"[^"]*|'[^']*|)display\s*:\s*none""", re.IGNORECASE)
INLINE_TAGS = frozenset({"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn",
                         "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span",
                         "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"})
VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                       "source", "track", "wbr"})
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-zA-Z][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)


def is_other_part(name: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is marked as not content, and whether that holds at any size."""
    if name in SKIPPED_TAGS:
        return True, name not in WRAPPING_TAGS
    if not attributes or name in CONTENT_TAGS or name in ("html", "body"):
        return False, False
    named = [(kind.lower(), " ".join(filter(None, values))) for kind, *values in NAMED.findall(attributes)]
    names = [value for kind, value in named if name not in HEADINGS or kind != "id"]  # a heading's id repeats its words
    return (any(map(SKIPPED_NAMES.search, names)) or ("role", "search") in named
            or bool(HIDDEN.search(VALUE.sub("= ", attributes)) or NOT_SHOWN.search(attributes)),
            any(map(REPLIES.search, names)))


def find_ends(tags: list[str]) -> dict[int, int]:
    """Place of the closing tag of every element that has one, by the place of its opening tag."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for i, tag in enumerate(tags):
        if tag.startswith("/"):
            if opened.get(tag[1:]):
                ends[opened[tag[1:]].pop()] = i
        elif tag and tag not in VOID_TAGS:
            opened.setdefault(tag, []).append(i)
    return ends


def count_words(parts: list[tuple[str, str]]) -> list[int]:
    """Number of visible words before every part, and of all."""
    return list(accumulate((len(text.split()) for _, text in parts), initial=0))


def read_page(html: str) -> list[tuple[str, str]]:
    """Tags and visible text of a page in order: (tag name, '') or ('', text).

    A closing tag's name starts with a slash. Parts that are not content are
    left out, from their opening tag to its partner; where that is missing, to
    the next ``article`` or ``main``.
    """
    parts: list[tuple[str, str]] = []
    others: dict[int, bool] = {}
    at = 0
    for m in MARKUP.finditer(html):
        if m.start() > at:
            parts.append(("", html[at:m.start()]))
        at = m.end()
        if m[3]:
            name = m[3].lower()
            if not m[2] and name not in VOID_TAGS:
                other, always = is_other_part(name, m[4])
                if other:
                    others[len(parts)] = always
            parts.append((f"/{name}" if m[2] else name, ""))
    if at < len(html):
        parts.append(("", html[at:]))

    tags = [tag for tag, _ in parts]
    ends, words, labelled = find_ends(tags), count_words(parts), not CONTENT_TAGS.isdisjoint(tags)
    found: list[tuple[str, str]] = []
    skipped, depth, content = "", 0, 0
    for i, (tag, text) in enumerate(parts):
        name, closing = tag.lstrip("/"), tag.startswith("/")
        if skipped and tag in CONTENT_TAGS and skipped != name:
            skipped = ""
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
                skipped = skipped if depth else ""
            elif name == "body" and skipped == "head":
                skipped = ""
            continue
        if i in others and not (name == "header" and content):
            most = 2 * (words[ends.get(i, len(parts))] - words[i]) > words[-1]
            if others[i] or not most or labelled and not content:
                skipped, depth = name, 1
                continue
        if name in CONTENT_TAGS:
            content = max(0, content + (-1 if closing else 1))
        found.append((tag, text))
    return found


def widen(parts: list[tuple[str, str]], start: int, end: int) -> list[tuple[int, int]]:
    """The content elements around a run of parts.

    These are the nearest ``article`` and its neighbours in the same ``main``, or the
    nearest ``main``, else the largest element whose words
    are nearly all in the run, else the smallest one around it. A run that only the
    page itself surrounds is widened to whole elements.
    """
    tags, words = [tag for tag, _ in parts], count_words(parts)
    ends = find_ends(tags)
    elements = [(i, ends.get(i, len(parts))) for i, tag in enumerate(tags) if i in ends or tag in CONTENT_TAGS]
    around = [(low, high) for low, high in elements if low <= start and high >= end - 1]
    marked = [span for span in around if tags[span[0]] in CONTENT_TAGS]
    if marked:
        mains = [span for span in marked if tags[span[0]] == "main"]
        if tags[marked[-1][0]] == "main" or not mains:
            return marked[-1:]
        found: list[tuple[int, int]] = []
        for low, high in elements:
            if tags[low] == "article" and mains[-1][0] < low < mains[-1][1] and (not found or low > found[-1][1]):
                found.append((low, high))
        return found
    inside = words[end] - words[start]
    for low, high in [(0, len(parts)), *around]:
        if inside >= CONTENT_SHARE * (words[high] - words[low]):
            return [(low, high)]
    if around and tags[around[-1][0]] not in ("html", "body"):
        return around[-1:]
    cut = [(low, high) for low, high in elements if low < start <= high or low < end <= high]
    cut = [span for span in cut if span not in around]
    return [(min([start, *(low for low, _ in cut)]), max([end, *(high for _, high in cut)]))]


def extract_text(html: str | None, costs: dict[str, float]) -> str:
    """Text of the content of a page, blocks joined by one space."""
    best, total, start, span = 0.0, 0.0, 0, (0, 0)
    parts = read_page(html or "")
    for i, (tag, text) in enumerate(parts):
        total += -costs.get(tag, TAG_COST / 2) if tag else len(text.split())
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, span = total, (start, i + 1)
    words = "".join(unescape(text) if not tag else "" if tag.lstrip("/") in INLINE_TAGS else " "
                    for low, high in (widen(parts, *span) if best else []) for tag, text in [("p", ""), *parts[low:high]])
    return " ".join(words.split())


def fit_costs(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
              fit_pages: int = FIT_PAGES) -> dict[str, float]:
    """Cost of each tag name, from at most ``fit_pages`` pages that mark their content.

    The pages with the smallest hash of their id are taken. Only counts per tag
    name come to the driver.
    """
    marked = pages.where(F.col(html_col).rlike(r"(?i)<(article|main)[\s>]")).select(
        F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    # Ids are chosen first, so that no page is moved.
    chosen = marked.select("id").orderBy(F.xxhash64("id"), "id").limit(fit_pages)
    labelled = marked.join(F.broadcast(chosen), "id", "left_semi").select("html")

    def count(batches):
        for batch in batches:
            inside, outside = Counter(), Counter()
            for html in batch["html"]:
                depth = 0
                for m in MARKUP.finditer(html):
                    if m[3]:
                        name = (m[2] or "") + m[3].lower()
                        depth = max(0, depth - (name.lstrip("/") in CONTENT_TAGS and bool(m[2])))
                        (inside if depth else outside)[name] += 1
                        depth += name in CONTENT_TAGS
            yield pd.DataFrame([(t, inside[t], outside[t]) for t in inside | outside],
                               columns=["tag", "inside", "outside"])

    counts = (labelled.mapInPandas(count, "tag string, inside long, outside long")
              .groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
              .where("inside + outside >= 5").collect())
    costs = {r["tag"]: TAG_COST * r["outside"] / (r["inside"] + r["outside"]) for r in counts}
    return costs | {slash + tag: BORDER_COST for tag in CONTENT_TAGS for slash in ("", "/")}


def main_text(html: Column, costs: dict[str, float]) -> Column:
    """Main text of an html column."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([extract_text(page, costs) for page in pages], dtype=object)

    return extract(html)
