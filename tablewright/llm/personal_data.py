"""Finding and removing personal data, and the words that give it away.

Addresses and numbers follow patterns. Around them stand words that can reveal the same
entity when it is gone: a name beside a phone number. How strongly a word reveals an entity is
read off the whole corpus, as the share of the word's occurrences that stand near it (in bits,
the word's pointwise mutual information with the entity comes that close to the entity's own
information). Words above the threshold are marked throughout the documents that mention the
entity. Two occurrences elsewhere are assumed for every word, so a word's own count proves nothing
when it is seen once.

Words seen only once, as most private names are, are judged together: by their first character
and distance from the entity, it is counted how many stand there and how many would by chance,
going by the rest of the corpus. Where at most half are there by chance, they are marked.

Sanitising a text removes the entities and generalises the words to what they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import landed
from tablewright.llm.words import LETTERS, hash_spans, runs, text_bytes, text_slices
from tablewright.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone", "term"]
NEAR_WORDS = 10
SHORTEST_TERM = 2
REVEALING_SHARE = 0.5
UNSEEN = 2

# An address is found by its domain; its name is the longest fitting run before the "@".
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

# Kind of a word by its first byte: small letter, capital, digit, or beyond ASCII.
_FORM = np.zeros(256, np.int32)
_FORM[65:91], _FORM[48:58], _FORM[128:] = 1, 2, 3

SPAN = "struct<start: int, kind: int, stop: int>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for m in _DOMAIN.finditer(text):
        start = at = m.start()
        while start > free and text[start - 1] in _NAME:
            start -= 1
        if start < at:
            yield start, m.end()
            free = m.end()
        else:
            free = max(free, at)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_personal_data(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of each entity; kinds are places in ``KINDS``. A failing match is dropped."""
    found = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if 12 <= m.end() - m.start() and 12 <= len(digits := _NO_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def _entity(text: str, kind: int) -> int:
    """The same number for the same entity, however it is written."""
    value = text.lower() if kind == 0 else text if kind == 1 else _NO_DIGIT.sub("", text)
    return int.from_bytes(blake2b(f"{KINDS[kind]}:{value}".encode(), digest_size=8).digest(), "little", signed=True)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (in code points) and form of the words of one text that are long enough."""
    data, offsets = text_bytes(texts)
    starts, ends = runs(data, offsets, LETTERS)
    long = ends - starts >= SHORTEST_TERM
    starts, ends = starts[long], ends[long]
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return hash_spans(data, starts, ends, fold_case=True).view(np.int64), points[starts], points[ends], _FORM[data[starts]]


def _surroundings(text: str, found: list[tuple[int, int, int]]) -> tuple[list[dict], list[dict]]:
    """Words near each entity, and all places of those words in the text outside the entities."""
    terms, starts, stops, forms = _terms(pa.array([text]))
    covered = np.zeros(len(terms), bool)
    for a, _, b in found:
        covered[np.searchsorted(stops, a, side="right") : np.searchsorted(starts, b)] = True
    terms, starts, stops, forms = terms[~covered], starts[~covered], stops[~covered], forms[~covered]
    near: dict[tuple[int, int], dict[int, int]] = {}
    for a, kind, b in found:
        first, last = np.searchsorted(starts, a), np.searchsorted(starts, b)
        for i in range(max(0, first - NEAR_WORDS), min(len(terms), last + NEAR_WORDS)):
            away = int(first - i if i < first else i - last + 1)
            places = near.setdefault((int(terms[i]), _entity(text[a:b], kind)), {})
            places[i] = min(away, places.get(i, away))
    at = np.flatnonzero(np.isin(terms, list({t for t, _ in near})))
    places = [{"term": t, "start": a, "stop": b} for t, a, b in zip(terms[at].tolist(), starts[at].tolist(), stops[at].tolist())]
    return [{"term": t, "entity": e, "n": len(n), "away": min(n.values()), "form": int(forms[min(n)])} for (t, e), n in near.items()], places


_FOUND = f"doc_id long, key long, base array<{SPAN}>, near array<struct<term: long, entity: long, n: int, away: int, form: int>>, places array<struct<term: long, start: int, stop: int>>"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32())])
    near = pa.struct([("term", pa.int64()), ("entity", pa.int64()), ("n", pa.int32()), ("away", pa.int32()), ("form", pa.int32())])
    place = pa.struct([("term", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])
    for batch in batches:
        for part in text_slices(batch, "text"):
            texts = [t or "" for t in part.column("text").to_pylist()]
            found = [find_personal_data(t) for t in texts]
            around = [_surroundings(t, f) if f else ([], []) for t, f in zip(texts, found)]
            base = [[{"start": a, "kind": k, "stop": b} for a, k, b in f] for f in found]
            columns = [pa.array(base, pa.list_(span)), pa.array([n for n, _ in around], pa.list_(near)), pa.array([p for _, p in around], pa.list_(place))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("key"), *columns], names=["doc_id", "key", "base", "near", "places"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text", 32 << 20):
            data, offsets = text_bytes(part.column("text"))
            starts, ends = runs(data, offsets, LETTERS)
            long = ends - starts >= SHORTEST_TERM
            terms, at, n = np.unique(hash_spans(data, starts[long], ends[long], fold_case=True), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"term": terms.view(np.int64), "n": n, "form": _FORM[data[starts[long][at]]]})


def _revealing_once(near: DataFrame, totals: DataFrame) -> DataFrame:
    """``term, entity`` of the words seen once in the corpus that stand near an entity more often than by chance."""
    once = near.join(totals.where("total = 1").select("term"), "term", "left_semi")
    places = near.groupBy("away").agg(F.count("*").alias("places"))
    seen = once.groupBy("away", "form").agg(F.count("*").alias("seen"))
    beside = near.groupBy("key", "term").agg(F.max("n").alias("n"), F.min("form").alias("form")).join(totals.select("term", "total"), "term")
    beside = beside.groupBy("form").agg(F.sum("n").alias("near_words"), F.sum((F.col("total") == 1).cast("int")).alias("near_once"))
    forms = totals.groupBy("form").agg(F.sum("total").alias("words"), F.sum((F.col("total") == 1).cast("int")).alias("once"))
    elsewhere = forms.agg(F.sum("words").alias("words")).crossJoin(beside.agg(F.sum("near_words").alias("near_words")))
    rates = forms.select("form", "once").join(beside.select("form", "near_once"), "form").crossJoin(elsewhere)
    chance = (F.col("once") - F.col("near_once") + 1) / (F.greatest(F.col("words") - F.col("near_words"), F.lit(0)) + 1)
    pooled = seen.join(places, "away").join(rates.select("form", chance.alias("chance")), "form")
    pooled = pooled.where(F.col("places") * F.col("chance") <= (1 - REVEALING_SHARE) * F.col("seen")).select("away", "form")
    return once.join(F.broadcast(pooled), ["away", "form"], "left_semi").select("term", "entity")


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def personal_data_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` (a hash of id and text), ``base`` and ``terms``: spans per document.

    Reads ``doc_id`` and ``text``; other columns are ignored. A null or empty text has no
    spans. Rows equal in id and text get equal spans.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _key().alias("key"), F.col("text").cast("string").alias("text"))
    found = landed(texts.mapInArrow(_find, _FOUND), "personal-data")
    near = found.select("key", F.explode("near").alias("x")).select("key", "x.*")
    beside = near.groupBy("term", "entity").agg(F.sum("n").alias("beside"))
    known = landed(beside.where(F.col("beside") >= REVEALING_SHARE * (F.col("beside") + UNSEEN)), "terms-near-entities")
    counts = texts.select("text").mapInArrow(_count_terms, "term long, n long, form int")
    totals = landed(counts.groupBy("term").agg(F.sum("n").alias("total"), F.max("form").alias("form")), "term-totals")
    revealing = known.join(totals, "term").where(F.col("beside") >= REVEALING_SHARE * (F.col("total") + UNSEEN)).select("term", "entity")
    revealing = revealing.union(landed(_revealing_once(near, totals), "terms-seen-once"))
    marked = near.join(revealing, ["term", "entity"], "left_semi").select("key", "term").distinct()
    places = found.select("key", F.explode("places").alias("x")).select("key", "x.*").distinct().join(marked, ["key", "term"], "left_semi")
    span = F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "stop")
    terms = places.groupBy("key").agg(F.collect_list(span).alias("terms"))
    none = F.array().cast(f"array<{SPAN}>")
    return found.select("doc_id", "key", "base").join(terms, "key", "left").withColumn("terms", F.coalesce("terms", none))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    text = F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["stop"]))
    return F.array_join(text, ",")


def sanitise(documents: DataFrame) -> DataFrame:
    """``documents`` with entities replaced by their kind and revealing words by ``[word]`` or ``[number]``."""

    @F.arrow_udf("string")
    def replaced(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            parts, end = [], 0
            for s in found or []:
                if s["start"] >= end:
                    term = text[s["start"] : s["stop"]]
                    name = KINDS[s["kind"]] if s["kind"] < 4 else "number" if term.isdecimal() else "word"
                    parts += [text[end : s["start"]], f"[{name}]"]
                end = max(end, s["stop"])
            out.append(text if text is None else "".join([*parts, text[end:]]))
        return pa.array(out, pa.string())

    found = personal_data_spans(documents).select("key", F.sort_array(F.concat("base", "terms")).alias("spans")).where(F.size("spans") > 0).dropDuplicates(["key"])
    rows = documents.select(F.struct("*").alias("row"), _key().alias("key")).join(found, "key", "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(replaced(F.col("row.text"), F.col("spans")))
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and revealing words in all ``documents``."""
    found = personal_data_spans(read_table(spark, data_dir, "documents"))
    counts = [F.expr(f"size(filter(base, s -> s.kind = {i}))").cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.concat("base", "terms")).alias("spans"))
