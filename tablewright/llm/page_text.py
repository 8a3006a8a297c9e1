"""Main text of web pages.

Every page is compared with the nearest page of the same host by URL path: all lines of both,
menus and footers included, are aligned by their longest common subsequence, and lines that
both share belong to the site's template.

Markup corrects this where it is surer. Menus, footers, forms, adverts and comments are left out
though they differ from page to page, and where a page marks its article, only that is main text
and its paragraphs, headings and lists stay even if the nearest page repeats them. So the
comparison decides on every line of pages that mark no article, and in marked ones on text in no
paragraph, heading or list, where templates put their boxes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import landed
from tablewright.llm.words import hash_spans, text_bytes, text_slices
from tablewright.operators.ranking import with_global_positions
from tablewright.sources.tables import read_table

# Comments, elements whose content is no markup, declarations, and tags with their attributes.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|title|iframe|svg|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^>]*\Z",  # a tag that the end of the page cuts off
    re.IGNORECASE | re.DOTALL,
)
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_OUTSIDE = set("nav footer aside form menu dialog button head".split())
_ARTICLE = {"article", "main"}
_PROSE = set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption address".split())
# An id of these is usually a slug of their own text.
_NAMED_BY_TEXT = set("p h1 h2 h3 h4 h5 h6".split())
# Elements that end where one of these begins, unless a table or list around them was opened since.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDS = {"table", "ul", "ol", "dl", "select"}
_KEEPS_PARAGRAPH = {"option", "caption", "tbody", "td", "tfoot", "th", "thead", "tr", "legend", "summary"}
_LABEL = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_OUTSIDE_LABEL = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe"
    r"|comments?|respond|replies|sidebar|menu|nav\w*|breadcrumbs?|footer|related|share|social|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)


# What markup says of a line.
LEFT_OUT, OPEN, CONTENT = range(3)
# Bits that one alignment may hold; longer pages are aligned in halves.
ALIGNED_BITS = 1 << 28


def all_lines(html: str) -> tuple[bool, list[str], list[int]]:
    """Whether the page marks an article, all its blocks as lines, and what markup says of each."""
    found: list[tuple[str, bool, int]] = []  # line, in an article, what markup says
    parts: list[str] = []
    hidden: list[str] = []  # text of the same block that markup leaves out
    stack: list[tuple[str, bool, bool, bool]] = []  # open elements: name, left out, in an article, in prose
    n_open: Counter[str] = Counter()
    out = article = marked = prose = False

    def close_block() -> None:
        for texts, says in ((parts, CONTENT if prose else OPEN), (hidden, LEFT_OUT)):
            if texts:
                if line := " ".join(unescape("".join(texts)).split()):
                    found.append((line, article, says))
                texts.clear()

    def close(names: set[str]) -> None:
        while True:
            name = stack.pop()[0]
            n_open[name] -= 1
            if name in names:
                return

    def close_implied(name: str) -> None:
        if n_open["p"] and name not in _KEEPS_PARAGRAPH:
            close({"p"})
        ended = _ENDS.get(name, ())
        if any(n_open[x] for x in ended):
            around = next((x[0] for x in reversed(stack) if x[0] in ended or x[0] in _HOLDS), "")
            if around in ended:
                close(ended)

    end = 0
    for m in _MARKUP.finditer(html):
        if m.start() > end:
            (hidden if out else parts).append(html[end : m.start()])
        end = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name == "br":
            (hidden if out else parts).append(" ")
        if name in _BLOCKS:
            close_block()
        if name in _VOID:
            continue
        if m[2]:
            if n_open[name]:
                close({name})
        else:
            if name in _BLOCKS:
                close_implied(name)
                out, article, prose = stack[-1][1:] if stack else (False, False, False)
            labels = ""
            if "=" in m[4] and name not in _ARTICLE:
                labels = " ".join("".join(x[1:]) for x in _LABEL.findall(m[4]) if x[0].lower() != "id" or name not in _NAMED_BY_TEXT)
            left_out = name in _OUTSIDE or (name == "header" and not article) or bool(labels and name != "body" and _OUTSIDE_LABEL.search(labels))
            begins = name in _ARTICLE and not left_out
            # an article that begins inside a menu or advert shows that its end tag is missing
            nested = out and not (begins and not article)
            marked |= begins and not nested
            stack.append((name, nested or left_out, article or begins, name in _PROSE or (prose and name not in _BLOCKS)))
            n_open[name] += 1
        out, article, prose = stack[-1][1:] if stack else (False, False, False)
    (hidden if out else parts).append(html[end:])
    close_block()
    said = [says if marked and inside else LEFT_OUT if marked or inside else min(says, OPEN) for _, inside, says in found]
    return marked, [line for line, _, _ in found], said


def page_lines(html: str) -> tuple[bool, list[str], list[bool]]:
    """Whether the page marks an article, its content blocks as lines, and which lines the page's markup leaves open."""
    marked, lines, said = all_lines(html)
    return marked, [x for x, says in zip(lines, said) if says], [says == OPEN for says in said if says]


def _common_lengths(a: list, b: list) -> np.ndarray:
    """Length of the longest common subsequence of ``b`` with each beginning of ``a``."""
    places: dict = {}
    for i, x in enumerate(a):
        places.setdefault(x, []).append(i)
    full = (1 << len(a)) - 1
    s, last, mask = full, None, 0
    for x in b:
        if x in places:
            if x != last:
                flags = np.zeros(len(a), bool)
                flags[places[x]] = True
                last, mask = x, int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
            u = s & mask
            s = ((s + u) | (s - u)) & full
    bits = np.unpackbits(np.frombuffer(s.to_bytes(len(a) // 8 + 1, "little"), np.uint8), count=len(a), bitorder="little")
    return np.concatenate([[0], np.cumsum(bits == 0)])


def shared_places(a: list, b: list) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``, found with one bit per line of ``a``."""
    if len(b) > 1 and len(a) * max(len(a), len(b)) > ALIGNED_BITS:
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        if same:
            return {*range(same), *(same + i for i in shared_places(a[same:], b[same:]))}
        half = len(b) // 2
        cut = int(np.argmax(_common_lengths(a, b[:half]) + _common_lengths(a[::-1], b[:half - 1 : -1])[::-1]))
        return shared_places(a[:cut], b[:half]) | {cut + i for i in shared_places(a[cut:], b[half:])}
    at = dict.fromkeys(b, 0)
    for i, x in enumerate(a):
        if x in at:
            at[x] |= 1 << i
    full = (1 << len(a)) - 1
    rows, s = [], full
    for x in b:
        u = s & at[x]
        s = ((s + u) | (s - u)) & full
        rows.append(s)
    found, i, j = set(), len(a), len(b)
    while i and j:
        if rows[j - 1] >> (i - 1) & 1:
            i -= 1
        else:
            j -= 1
            if not j or rows[j - 1] >> (i - 1) & 1:
                i -= 1
                found.add(i)
    return found


_PAGES = "row long, page_id long, url string, marked boolean, lines array<string>, hashes array<long>, said array<tinyint>"


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40  # rows are numbered, as ids may repeat
    for batch in batches:
        for part in text_slices(batch, "html"):
            pages = [all_lines(html or "") for html in part.column("html").to_pylist()]
            _, offsets = text_bytes(flat := pa.array([x for _, lines, _ in pages for x in lines], pa.string()))
            hashes = pa.array(hash_spans(text_bytes(flat)[0], offsets[:-1], offsets[1:]).view(np.int64))
            ends = pa.array(np.cumsum([0, *(len(lines) for _, lines, _ in pages)]), pa.int32())
            said = pa.array([x for _, _, said in pages for x in said], pa.int8())
            content = pa.array([[x for x, says in zip(lines, said) if says] for _, lines, said in pages], pa.list_(pa.string()))
            columns = [pa.array(np.arange(row, row + len(pages))), part.column("page_id"), part.column("url"), pa.array([m for m, _, _ in pages], pa.bool_())]
            columns += [content, pa.ListArray.from_arrays(ends, hashes), pa.ListArray.from_arrays(ends, said)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "page_id", "url", "marked", "lines", "hashes", "said"])
            row += len(pages)


def own_lines(marked: bool, lines: list[int], said: list[int], near: list[int]) -> list[bool]:
    """Which of the page's content lines are its own, compared with all lines of the nearest page.

    Two pages with a marked article that agree in most of its surest lines hold the same article,
    so what they share is no template.
    """
    shared = shared_places(lines, near)
    sure = [i for i, says in enumerate(said) if says == CONTENT]
    same_article = marked and (not sure or 2 * len(shared.intersection(sure)) > len(sure))
    return [same_article or says == CONTENT or i not in shared for i, says in enumerate(said) if says]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("marked", "hashes", "said", "near_hashes")))
        own = [own_lines(*row) for row in rows]
        some = [i for i, x in enumerate(own) if not all(x)]
        yield pa.RecordBatch.from_pydict({"row": batch.column("row").take(pa.array(some, pa.int64())), "own": pa.array([own[i] for i in some], pa.list_(pa.bool_()))})


def _nearest(pages: DataFrame) -> DataFrame:
    """``row, near``: for each page the neighbour, in order of host and path, that has more of the path in common."""
    parts = [F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)([^?#]*)", i) for i in (1, 2)]
    named = pages.select("row", "url", "page_id").withColumns({"host": F.lower(parts[0]), "path": F.coalesce(parts[1], F.lit(""))})
    placed = with_global_positions(named, ["host", "path", "page_id", "row"]).withColumnRenamed("_end", "at").drop("_start", "url", "page_id")
    keys = placed.where("host <> ''").select("at", "host", "path")
    near = keys
    for name, step in (("before", 1), ("after", -1)):
        beside = keys.select((F.col("at") + step).alias("at"), F.col("host").alias(f"{name}_host"), F.col("path").alias(f"{name}_path"))
        near = near.join(beside, "at", "left")
        upto = F.expr(f"aggregate(sequence(0, length(path)), 0, (n, i) -> IF(left(path, i) = left({name}_path, i), i, n))")
        near = near.withColumn(name, F.when(F.col("host") == F.col(f"{name}_host"), upto).otherwise(-1))
    chosen = F.when(F.greatest("before", "after") >= 0, F.when(F.col("before") >= F.col("after"), F.col("at") - 1).otherwise(F.col("at") + 1))
    near = near.select("at", chosen.alias("beside")).where("beside IS NOT NULL")
    rows = placed.select("at", "row")
    return near.join(rows, "at").join(rows.select(F.col("at").alias("beside"), F.col("row").alias("near")), "beside").select("row", "near")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    Character references are decoded, white space within a block becomes one space, and blocks
    are joined by line feeds. Reads ``page_id``, ``url`` and ``html``; null html is empty and
    gives an empty text. Pages without a host, and those alone on theirs, are compared with none.
    Pages are read whole, in time proportional to their length.
    """
    html = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    read = landed(html.mapInArrow(_read_pages, _PAGES), "page-lines")
    lines = read.select("row", "marked", "hashes", "said")
    beside = _nearest(read).join(lines.select(F.col("row").alias("near"), F.col("hashes").alias("near_hashes")), "near").drop("near")
    own = landed(lines.join(beside, "row").mapInArrow(_compare, "row long, own array<boolean>"), "own-page-lines")
    # only pages that lose a line to the comparison have a row here
    kept = F.when(F.col("own").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda _, i: F.get("own", i)))
    texts = read.select("row", "page_id", "url", "lines").join(own, "row", "left").select("page_id", "url", F.array_join(kept, "\n").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_text(read_table(spark, data_dir, "pages"))
