"""Licence notices against a search word by word, and reworded notices."""

import random
import re

from tablewright.llm import licenses
from tablewright.llm.license_notices import NOTICES, PHRASES
from tablewright.llm.licenses import find_licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _plain(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({label for _, label in places})


def test_phrases_equal_a_search_word_by_word(spark, odd_documents, monkeypatch):
    monkeypatch.setattr(licenses, "CHUNK_RUNS", 7)
    rng = random.Random(0)
    pool = "under the mit license apache version 2 cc by nc CC MIT é x".split()
    texts = [rng.choice(" -.\n").join(rng.choices(pool, k=rng.randint(0, 60))) for _ in range(300)]
    texts += ["under the MIT License", "cc by nc cc by nc", "Apache License, Version 2.0", "underthe mit license", "k" * 70_000 + " cc by-nc"]
    texts = [(i, t) for i, t in enumerate(texts)] + [(r.doc_id, r.text) for r in odd_documents.collect()]
    found = find_licenses(spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, phrases int")).collect()
    order = lambda r: tuple((x is None, x) for x in r[:5])
    mine = sorted(((r.doc_id, r.n_words, r.phrases, r.first_word, r.last_word, r.phrase_labels) for r in found), key=order)
    assert mine == sorted(((i, *_plain(t)) for i, t in texts), key=order)


def test_reworded_notices_are_found_and_prose_is_not(spark):
    filler = "some words about quite another matter that nobody would call a licence at all. " * 20
    rows = []
    for i, (_, notice) in enumerate(NOTICES):
        words = notice.split()
        changed = [w for k, w in enumerate(words) if k % 19 != 18]
        changed[len(changed) // 2 : len(changed) // 2] = ["really"]
        rows.append((i, f"{filler} {' '.join(changed)} {filler}"))
    rows += [(100, filler), (101, "The software is free of charge for any person and subject to the terms of the shop.")]
    found = {r.doc_id: r.notices for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (label, _) in enumerate(NOTICES):
        assert label in [n.label for n in found[i]], NOTICES[i]
    assert found[100] == found[101] == []
    assert found[0][0].first == 280 and 0.75 <= found[0][0].share < 1


def test_no_documents(no_documents):
    assert find_licenses(no_documents).count() == 0
