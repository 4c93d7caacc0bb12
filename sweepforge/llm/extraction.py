"""Main text of web pages as the best-scoring stretch of their blocks.

A page is read as a sequence of tags and text runs. A word scores by where it
stands: the elements around it have weights, learned from pages that mark their
article, and the lowest of them counts. Tags cost a little. One linear scan
finds the contiguous stretch with the largest sum; what stands there in elements
of negative weight (an advert inside the article, say) is left out.

Defined cases: null, empty and tag-free html give the text that is there, if any;
unclosed elements end with their parent; a page without positive text gives an
empty string. Scripts, styles, comments and the head never count as text.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepforge.llm.sampling import sample_by_label
from sweepforge.session import ship_package

#: Pages with a marked article from which weights are learned.
SAMPLE = 2000
#: What a tag costs, and the part of its weight at which a negative word counts:
#: small, so that short paragraphs behind a long advert still belong to the article.
TAG, NEGATIVE = -0.01, 0.02
#: Words of evidence that a name is given before pages are seen.
BELIEF = 20.0
#: Elements whose content is never text.
SILENT = {"script", "style", "noscript", "template", "head", "title", "textarea", "select", "svg", "iframe", "object"}
#: Element, class and id names that mark what surrounds an article.
AROUND = {"nav", "header", "footer", "aside", "form", "button", "menu", "sidebar", "comment", "comments", "reply", "replies",
          "notice", "cookie", "cookies", "consent", "banner", "ad", "ads", "advert", "adverts", "advertisement", "sponsored",
          "promo", "related", "share", "social", "subscribe", "newsletter", "breadcrumb", "breadcrumbs", "popup", "modal",
          "navigation", "complementary", "contentinfo", "search"}
#: Containers for anything; only their classes, ids and roles say something.
PLAIN = {"html", "body", "main", "div", "section", "center", "table", "tbody", "tr", "td"}
VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "area", "base", "col", "embed", "source", "track", "param"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Opening one of these ends an open element of the same set within the same parent.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
#: Attributes whose quotes do not pair up end at the next ``>``.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+(?=>)|[^>]*)>", re.S | re.I)
PARTS = re.compile(r"[a-z0-9]+")
#: With one of these, "header" names the heading of an article; a name that starts with one of the others tells about a layout.
HEADED, LAYOUT = {"article", "post", "entry", "story", "content"}, {"has", "no", "with", "without"}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
SPACE = re.compile(r"\s+")


@lru_cache(100_000)
def surrounds(name: str) -> bool:
    """Whether a name, or a part of it (``ad-box``, ``user_comments``), marks what surrounds an article."""
    parts = PARTS.findall(name)
    if len(parts) < 2:
        return name in AROUND
    return parts[0] not in LAYOUT and any(p in AROUND and not (p == "header" and HEADED.intersection(parts)) for p in parts)


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    """The names of an element: its tag, and its classes, id and role. Those of the whole page say nothing."""
    if tag in ("html", "body"):
        return ()
    own = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower() if "=" in attributes else ""
    return (*(() if tag in PLAIN else (tag,)), *own.split())


def _text(runs: list[str]) -> str:
    return SPACE.sub(" ", entities.unescape("".join(runs))).strip()


def blocks(html: str | None) -> Iterator[tuple[str | None, tuple[tuple[str, ...], ...]]]:
    """Text of each block with the names of the elements around it; ``None`` for each tag.

    What an inline element with a surrounding name holds (``<span class="advert">``) is a block of its own.
    """
    html = html or ""
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    apart: list[str] = []
    inline: list[str] = []
    apart_names: tuple[str, ...] = ()
    at = silent = 0
    where: tuple = ()
    # Behind the last ">" no tag can end.
    for m in TOKEN.finditer(html, 0, html.rfind(">") + 1):
        if m.start() > at and not silent:
            run = html[at:m.start()]
            if inline:
                apart.append(run)
                run = " "
            elif not where and not run.isspace():
                where = tuple(names for _, names in stack)
            text.append(run)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                (apart if inline else text).append(" ")
            elif m[2]:
                if tag in inline:
                    del inline[len(inline) - 1 - inline[::-1].index(tag):]
            elif inline and tag not in VOID:
                inline.append(tag)
            elif "=" in m[4] and tag not in VOID and any(map(surrounds, names := _names(tag, m[4])[1:])):
                inline, apart_names = [tag], names
            if "=" not in m[4] or tag in VOID:
                continue
        if tag not in INLINE and (text or apart):
            block = _text(text)
            if block:
                yield block, where
            if apart and (block := _text(apart)):
                yield block, (*(names for _, names in stack), apart_names)
            text, apart, inline, where = [], [], [], ()
        yield None, ()
        if tag in VOID or tag in INLINE:
            continue
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                silent -= sum(t in SILENT for t, _ in stack[depth:])
                del stack[depth:]
        else:
            if tag == "body":
                silent, stack = 0, [x for x in stack if x[0] == "html"]
            if stack and stack[-1][0] in SIBLINGS.get(tag, ()) or stack and stack[-1][0] == "p" and tag not in SILENT:
                stack.pop()
            if not m[4].endswith("/"):
                stack.append((tag, _names(tag, m[4])))
                silent += tag in SILENT
    if not silent:
        (apart if inline else text).append(html[at:].partition("<!--")[0])
    if block := _text(text):
        yield block, where
    if block := _text(apart):
        yield block, (*(names for _, names in stack), apart_names)


def word_weight(names: tuple[tuple[str, ...], ...], weights: dict[str, float]) -> float:
    """The lowest weight among the elements around a word."""
    return min((weights.get(n, -4.0 if surrounds(n) else 1.0) for element in names for n in element), default=1.0)


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best-scoring stretch, one per line."""
    kept: list[tuple[int, str]] = []
    best = total = 0.0
    begin = best_begin = best_end = 0
    for i, (text, names) in enumerate(blocks(html)):
        if text is None:
            gain = TAG
        else:
            w = word_weight(names, weights)
            gain = (text.count(" ") + 1) * (w if w > 0 else w * NEGATIVE)
            if w > 0:
                kept.append((i, text))
        if total <= 0:
            total, begin = 0.0, i
        total += gain
        if total > best:
            best, best_begin, best_end = total, begin, i
    return "\n".join(t for i, t in kept if best and best_begin <= i <= best_end)


def learn_weights(pages: DataFrame, html: str = "html", key: str = "page_id", sample: int = SAMPLE) -> dict[str, float]:
    """Weights of element names from pages that hold exactly one ``article``.

    A name weighs the log odds that words inside such elements belong to the
    article. Names that stand around both kinds of words say nothing and are left out.
    """
    ship_package(pages.sparkSession)
    marked = pages.where(F.regexp_count(html, F.lit(r"(?i)<article\b")) == 1).withColumn("_label", F.lit(1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            # What surrounds articles is no article text when it stands inside one.
            rows = [(n, float(t.count(" ") + 1), any("article" in e for e in names) and not any(surrounds(x) for e in names for x in e))
                    for page in b.column("html") for t, names in blocks(page.as_py()) if t for e in names for n in e]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else ((), (), ()), (pa.string(), pa.float64(), pa.bool_()))], ["name", "words", "inside"])

    counts = (sample_by_label(marked, "_label", F.col(key), sample).select(F.col(html).alias("html"))
              .mapInArrow(count, "name string, words double, inside boolean").groupBy("name")
              .agg(F.sum(F.when(F.col("inside"), F.col("words")).otherwise(0)).alias("a"), F.sum("words").alias("n")).where("n >= 50"))
    weights = {}
    for r in counts.collect():
        a, b = r.a, r.n - r.a
        if not (a > 0.02 * r.n and b > 0.02 * r.n):
            before = BELIEF * (0.02 if surrounds(r.name) else 0.7)
            weights[r.name] = math.log((a + before) / (b + BELIEF - before))
    return weights


def extract(pages: DataFrame, weights: dict[str, float], html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` with the main ``text`` of every page."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = pa.array([main_text(h.as_py(), weights) for h in b.column("_html")], pa.string())
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in keep), texts], [*keep, "text"])

    rows = pages.select(*keep, F.col(html).alias("_html"))
    fields = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in keep)
    return rows.mapInArrow(run, fields + "text string")


def main_text_report(pages: DataFrame) -> DataFrame:
    """Main text of every page and its length."""
    return extract(pages, learn_weights(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
