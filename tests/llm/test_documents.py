"""Document jobs against plain versions of the same rules, on small tables made for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.llm import near_duplicates, outliers
from tablewright.llm.boilerplate_lines import remove_shared_lines
from tablewright.llm.mixing import mix_sources, take_mix
from tablewright.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from tablewright.llm.outliers import judge_documents, text_counts
from tablewright.llm.personal_data import find_personal_data, personal_data_in_documents, personal_data_spans, sanitise
from tablewright.llm.quality_classifier import good_documents, score_documents
from tablewright.llm.words import text_slices

SCHEMA = "doc_id long, text string, lang string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def _documents(spark, texts, sources=("s",)):
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)]) for i, t in enumerate(texts)], SCHEMA)


def _linked(texts, percent):
    """Components by comparing every pair."""
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    smallest = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b) and smallest[i] != smallest[j]:
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
                    changed = True
    return smallest


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(spark, percent):
    rng = random.Random(percent)
    texts = [None, "", "one two", "ONE two", "one two three"]
    for _ in range(6):
        base = _prose(rng, 120).split()
        for edits in (0, 0, 1, 1, 2, 3, 4, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    rows = near_duplicate_groups(_documents(spark, texts), percent).collect()
    expected = _linked(texts, percent)
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(expected))
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_groups_larger_than_a_block_lose_no_link(spark, monkeypatch):
    """Copies that drift from one text: many lie far from most others and hang on by single links."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 700)
    rng, texts = random.Random(5), []
    for _ in range(3):
        copy = _prose(rng, 120).split()
        for _ in range(30):
            copy = list(copy)
            if rng.random() < 0.7:
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
            texts.append(" ".join([*copy[:-2], "other", "end"]))
    rng.shuffle(texts)
    rows = near_duplicate_groups(_documents(spark, texts), 85).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(_linked(texts, 85)))


@pytest.mark.parametrize("places", [1 << 15, 1 << 29])
def test_filter_lets_all_wanted_texts_through_and_few_others(spark, monkeypatch, places):
    monkeypatch.setattr(near_duplicates, "MOST_PLACES", places)
    texts = spark.range(-50_000, 50_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    wanted = texts.where("doc_id % 25 = 0").select(F.col("doc_id").alias("vertex"))
    found = near_duplicates.likely_among(texts, wanted).agg(F.count_if(F.col("doc_id") % 25 == 0), F.count("*")).first()
    assert found[0] == 4000 and found[1] < (20_000 if places == 1 << 15 else 12_000)
    assert near_duplicates.likely_among(texts, wanted.limit(0)).count() == 0


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    rows = without_near_duplicates(odd_documents)
    assert rows.columns == odd_documents.columns
    assert Counter(r.doc_id for r in rows.collect()) == Counter([0, 1, 2, 3, None, 5, 6])  # 7 and a second row 0 repeat the text of 0
    assert without_near_duplicates(no_documents).count() == 0


def test_one_row_is_left_of_each_group_whatever_the_ids(spark):
    rng = random.Random(10)
    a, b, c, d = (_prose(rng, 40) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (None, c), (None, c), (None, a), (3, d), (3, d), (4, None), (4, None)]
    left = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, left)) == Counter([(1, a), (2, b), (None, c), (3, d), (4, None), (4, None)])


def test_mix_reaches_targets_and_repeats_itself(spark):
    rng = random.Random(2)
    texts = [_prose(rng, rng.randint(1, 40)) for _ in range(1500)]
    documents = _documents(spark, texts, ("a", "b", "c", None))
    taken, rule = mix_sources(documents)
    rows = {r.doc_id: r for r in taken.collect()}
    sizes = defaultdict(int)
    for i, t in enumerate(texts):
        assert rows[i].size == len(t.split()) and rows[i].taken in (0, rows[i].size, 2 * rows[i].size)
        sizes[i % 4] += rows[i].size
    targets = [next(r.target for i, r in rows.items() if i % 4 == k) for k in range(4)]
    assert sum(targets) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(t <= 2 * sizes[k] + 1e-6 for k, t in enumerate(targets))
    for k, target in enumerate(targets):
        assert abs(sum(r.taken for i, r in rows.items() if i % 4 == k) - target) <= 40
    assert {r.doc_id: r.taken for r in mix_sources(documents)[0].collect()} == {i: r.taken for i, r in rows.items()}
    repeats = Counter(r.doc_id for r in take_mix(documents, rule).collect())
    assert all(repeats[i] * r.size == r.taken for i, r in rows.items())


def test_targets_equal_sharing_out_by_hand(spark):
    # words per source; weights 3, 1, 2, 3, 1 by code point, the null source last
    words = {"B": 100, "a": 4000, "b": 900, "é": 2000, None: 500}
    rows = [(i, "w " * n, "en", s) for s, total in words.items() for i, n in enumerate([total // 2, total - total // 2])]
    left, targets, weights = 1.5 * sum(words.values()), {}, dict(zip(words, (3, 1, 2, 3, 1)))
    while True:
        share = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s in share if share[s] > 2 * words[s]]
        if not full:
            break
        for s in full:
            targets[s] = 2.0 * words[s]
            left -= targets[s]
            del weights[s]
    targets |= share
    found = {r.source_size: r.target for r in mix_sources(spark.createDataFrame(rows, SCHEMA))[0].collect()}
    assert found == pytest.approx({words[s]: t for s, t in targets.items()})


def test_mix_of_odd_rows(odd_documents, no_documents):
    taken, rule = mix_sources(odd_documents)
    assert taken.count() == odd_documents.count()
    assert take_mix(odd_documents, rule).columns == odd_documents.columns
    assert mix_sources(no_documents)[0].count() == 0


def test_only_lines_of_many_sites_go(spark):
    notice, common = "All rights reserved by nobody at all", "A line that only four sites share"
    texts = [f"{notice}\nown text number {i} of this page, which is longer than the notices around it\n{common if i < 4 else 'other'}\nmore words for page {i} here\n{notice}" for i in range(6)]
    copies = ["the same short article\nstands on every one of these sites"] * 6
    documents = _documents(spark, texts + copies, tuple("abcdef"))
    found = {r.doc_id: r.text for r in remove_shared_lines(documents).collect()}
    for i in range(6):
        assert found[i] == f"own text number {i} of this page, which is longer than the notices around it\n{common if i < 4 else 'other'}\nmore words for page {i} here"
        assert found[6 + i] == copies[0]  # a copied document is not boilerplate


def test_long_notices_go_from_short_pages_and_copied_articles_stay(spark):
    rng = random.Random(8)
    notice, article = _prose(rng, 30), [_prose(rng, 40) for _ in range(3)]
    pages = [f"{notice}\n{_prose(rng, 8)}" for _ in range(8)]
    copies = ["\n".join([*article[:2], article[2].replace(" ", f" edit{i} ", 1)]) for i in range(8)]
    quote = [f"{_prose(rng, 60)}\n{article[0]}"]
    found = {r.doc_id: r.text for r in remove_shared_lines(_documents(spark, pages + copies + quote, tuple("abcdefgh"))).collect()}
    assert [found[i] for i in range(8)] == [p.split("\n")[1] for p in pages]
    assert [found[i] for i in range(8, 17)] == copies + quote


def test_short_lines_and_lines_without_blanks_go_too(spark):
    rng = random.Random(9)
    own = [_prose(rng, 20) for _ in range(6)]
    texts = [f"Home\n{t}\n\n版权所有，未经许可不得转载。\n***\nAll rights reserved." for t in own]
    found = {r.doc_id: r.text for r in remove_shared_lines(_documents(spark, texts, tuple("abcdef"))).collect()}
    assert found == {i: f"{t}\n" for i, t in enumerate(own)}


def test_lines_of_odd_rows_stay(odd_documents, no_documents):
    cleaned = remove_shared_lines(odd_documents)
    assert sorted(map(str, cleaned.collect())) == sorted(map(str, odd_documents.collect()))
    assert remove_shared_lines(no_documents).count() == 0


def test_classifier_on_held_out_documents(spark, sf_dir, odd_documents, no_documents):
    documents, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = {r.doc_id: r for r in score_documents(documents, labels).collect()}
    tested = [(scored[r.doc_id].predicted, r.quality) for r in labels.collect() if scored[r.doc_id].held_out]
    assert np.mean([p == q for p, q in tested]) > 0.95
    odd = score_documents(odd_documents, labels.limit(0)).collect()
    assert len(odd) == odd_documents.count() and all(r.score == 1 for r in odd)
    assert good_documents(no_documents, labels).count() == 0


def test_counts_equal_plain_counting():
    rng = random.Random(4)
    texts = [None, "", " \n\t", "é ü x \U0001f600"]
    for _ in range(60):
        part = _prose(rng, rng.randint(1, 30))
        texts.append(rng.choice(["{0} {0}", "{0}\n{0}\n\n \n{0}", "{0} # $5 | x"]).format(part))
    found = text_counts(pa.array(texts))
    for i, text in enumerate(t or "" for t in texts):
        words = WORD.findall(text)
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        times = Counter(runs)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        covered = {k + j for k, r in enumerate(runs) if times[r] > 1 for j in range(8)}
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]
        assert [int(found[c][i]) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == expected


def test_outliers_go_and_usual_documents_stay(spark, odd_documents, no_documents):
    rng = random.Random(5)
    texts = [_prose(rng, rng.randint(30, 200)) for _ in range(300)]
    shouted = [" ".join(f"{w}***" for w in _prose(rng, 80).upper().split()) for _ in range(40)]
    rows = {r.doc_id: r.kept for r in judge_documents(_documents(spark, texts + shouted)).collect()}
    assert all(rows[i] for i in range(300)) and not any(rows[i] for i in range(300, 340))
    odd = judge_documents(odd_documents.selectExpr("*", "source AS lang")).collect()
    assert len(odd) == odd_documents.count() and all(r.base_failed and not r.kept for r in odd)
    assert judge_documents(no_documents).count() == 0


def test_distances_equal_a_plain_estimate(spark):
    rng = np.random.default_rng(2)
    groups = [(0, 0, 200), (1, 0, 40), (2, 0, 1), (3, 1, 90), (4, 2, 3)]
    own, wide = (np.concatenate([[g[i]] * g[2] for g in groups]) for i in (0, 1))
    x = rng.normal(size=(len(own), 5)) * [0.2, 0.1, 0.1, 0.3, 0.2] + own[:, None] * 0.1
    x[::17] += 3
    table = spark.createDataFrame([(int(o), int(w), *map(float, v)) for o, w, v in zip(own, wide, x)], "own long, wide long, a double, b double, c double, d double, e double")
    found = sorted((r.own, r.a, r.distance) for r in outliers.distances(table, list("abcde")).collect())

    smallest = np.diag(np.square(outliers.SMALLEST_SPREAD))
    quartiles = {g: np.quantile(np.round(x[own == g], 3), [0.25, 0.5, 0.75], axis=0) for g in set(own.tolist())}
    state = {g: (q[1], np.linalg.inv(np.diag(((q[2] - q[0]) / 1.35) ** 2) + smallest)) for g, q in quartiles.items()}
    measure = lambda g: np.einsum("ni,ij,nj->n", x[own == g] - state[g][0], state[g][1], x[own == g] - state[g][0])
    while True:
        core = np.zeros(len(x), bool)
        for g in state:
            rank = np.round(np.log(measure(g) + 1e-3), 2)
            core[np.flatnonzero(own == g)[rank <= np.quantile(rank, 0.75)]] = True
        values = np.concatenate([x, np.einsum("ni,nj->nij", x, x).reshape(len(x), -1)], axis=1)
        lean = lambda rows, prior: (values[rows].sum(axis=0) + 30 * prior) / (rows.sum() + 30)
        before, state = state, {}
        for g, w, _ in groups:
            m = lean(core & (own == g), lean(core & (wide == w), values[core].mean(axis=0)))
            state[g] = (m[:5], np.linalg.inv(m[5:].reshape(5, 5) - np.outer(m[:5], m[:5]) + smallest))
        if all(np.abs(state[g][0] - before[g][0]).max() <= 1e-3 for g in state):
            break
    expected = sorted((g, a, d) for g in state for a, d in zip(x[own == g][:, 0], measure(g)))
    assert np.allclose(found, expected, rtol=1e-6)


def test_cut_up_texts_go_and_a_repeated_line_does_no_harm(spark):
    rng = random.Random(7)
    usual = [_prose(rng, rng.randint(60, 200)) for _ in range(300)]
    repeated = [f"{line}\n{_prose(rng, 80)}\n{line}" for line in (_prose(rng, 6) for _ in range(10))]
    # texts with stray bars, made up for the test
    cut_up = [" ".join(w + " |" * (i % 2) for i, w in enumerate(_prose(rng, 100).split())) for _ in range(20)]
    rows = {r.doc_id: r.kept for r in judge_documents(_documents(spark, usual + repeated + cut_up)).collect()}
    assert all(rows[i] for i in range(310)) and not any(rows[i] for i in range(310, 330))


def test_personal_data_patterns():
    # made-up addresses and numbers
    text = "mail a.b@c-d.example, ip 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, call +1 (555) 010-9999 é"
    kinds = [(k, text[a:b]) for a, k, b in find_personal_data(text)]
    assert kinds == [(0, "a.b@c-d.example"), (1, "10.0.0.255"), (2, "4111 1111 1111 1111"), (3, "+1 (555) 010-9999")]


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_patterns_equal_a_plain_search():
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9](?:[\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(["4", "1", "0", "255", " ", "-", ".", "@", "+", "(", ")", "a", "é", "4111 1111 1111 1111"], k=rng.randint(0, 40)))
        expected = sorted((m.start(), k, m.end()) for k, (pattern, ok) in enumerate(kinds) for m in re.finditer(pattern, text) if ok(m[0]))
        assert sorted((a, k, b) for a, k, b in find_personal_data(text)) == expected, text


def test_each_kind_is_counted_wherever_it_stands(spark, tmp_path):
    # made-up addresses and numbers
    email, ip, card, phone = "a@mail.example", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999"
    texts = [ip, f"{phone} or {phone}, {email}", f"{card}; {ip}; {card}; {ip}; {card}", "none", None]
    _documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data_in_documents(spark, str(tmp_path)).collect()}
    assert found == {0: (0, 1, 0, 0), 1: (1, 0, 0, 2), 2: (0, 2, 3, 0), 3: (0, 0, 0, 0), 4: (0, 0, 0, 0)}


def test_names_seen_once_are_generalised(spark):
    rng = random.Random(11)
    common = [_prose(rng, 1) for _ in range(40)]
    plain = lambda n: " ".join(rng.choices(common, k=n))
    # made-up people, each named once beside an address of their own
    names = ["Li", "Ng", "Zyxwv", "Quorvin", "Temsk", "Wolpur"]
    texts = [f"{plain(20)} {n} {i}x@mail.example {plain(20)}" for i, n in enumerate(names)]
    texts += [f"{plain(30)} Seldom{'abcdefghij'[i]} {plain(30)}" for i in range(10)]
    clean = {r.doc_id: r.text for r in sanitise(_documents(spark, texts)).collect()}
    assert clean == {i: t.replace(f"{names[i]} {i}x@mail.example", "[word] [email]") if i < 6 else t for i, t in enumerate(texts)}


def test_words_that_reveal_an_entity_are_generalised(spark, odd_documents, no_documents):
    rng = random.Random(6)
    # a made-up person whose name stands by the same address three times
    texts = [f"{_prose(rng, 15)} the Zyxwv zyx@mail.example {_prose(rng, 15)}" for _ in range(3)]
    texts += [f"the {_prose(rng, 20)} the" for _ in range(20)]
    clean = {r.doc_id: r.text for r in sanitise(_documents(spark, texts)).collect()}
    assert all("the [word] [email]" in clean[i] for i in range(3))
    assert all(clean[i] == texts[i] for i in range(3, 23))
    assert personal_data_spans(odd_documents).count() == odd_documents.count()
    assert sanitise(no_documents).count() == 0


def test_memory_is_given_back_after_each_slice():
    resident = lambda: int(open("/proc/self/statm").read().split()[1]) >> 8  # MB of 4 KB pages
    for _ in text_slices(pa.RecordBatch.from_pydict({"text": ["a"]}), "text"):
        held = [np.ones(12_000) for _ in range(2000)]
        last = np.ones(12_000)  # stands behind them, so they can't just be cut off the end
        most = resident()
        del held
    assert most - resident() > 150 and last.all()
