"""Page text and vector search on small inputs made for the test."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm.page_text import extract_text, page_lines, shared_places
from tablewright.llm.vector_search import top_matches

PAGES = "page_id long, url string, html string, text string"


def _texts(spark, rows):
    return {r.page_id: r.text for r in extract_text(spark.createDataFrame([(*r, "old") for r in rows], PAGES)).collect()}


def test_marked_article_is_the_main_text(spark):
    html = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a>Menu</a></nav><header>Site</header>"
        "<div class='cookie-notice'>Accept</div><article><h1>A &amp; B</h1><p>one  <b>two</b><br>three&nbsp;<!-- x -->"
        "<script>var t='</p>';</script><aside>side</aside><form>mail <input></form><p>four<div id='comments'>me too</div>"
        "</article><footer>&copy;</footer></body></html>"
    )
    found = _texts(spark, [(1, "http://h.example/a", html), (2, None, None), (3, "x", ""), (4, "http://h.example/b", "plain  text")])
    assert found == {1: "A & B\none two three\nfour", 2: "", 3: "", 4: "plain text"}


def test_template_lines_go_where_no_article_is_marked(spark):
    page = "<div>Our shop</div><p>own text {0}</p><p>and more {0}</p><div>Call us</div>"
    rows = [(i, f"http://h.example/p/{i}", page.format(i)) for i in range(3)] + [(9, "http://other.example/", page.format(9))]
    found = _texts(spark, rows)
    assert [found[i] for i in range(3)] == [f"own text {i}\nand more {i}" for i in range(3)]
    assert found[9] == "Our shop\nown text 9\nand more 9\nCall us"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<article class="post has-comments"><p>body</p></article>', "body"),
        ('<h2 id="social-policy">A</h2><p id="share-prices">b</p>', "A\nb"),
        ('<p class="share">Share this<p>Real paragraph', "Real paragraph"),
        ("<ul><li class='ad'>Buy<li>one<ul><li>two</ul><li>three</ul>", "one\ntwo\nthree"),
        ("<table><tr><td class='ad'>Buy<td>cell<tr><td>next</table>", "cell\nnext"),
        ('abc<p class="x', "abc"),
        ("a < b and c > d", "a < b and c > d"),
    ],
)
def test_usual_markup_loses_no_text(html, text):
    assert "\n".join(page_lines(html)[1]) == text


def test_time_grows_with_the_length_of_a_page():
    for tags in ("<p>x", "<b>x", "<div>x</i>", "<li>x"):
        began = time.process_time()
        assert len("".join(page_lines(tags * (1_000_000 // len(tags)))[1]).replace(" ", "")) == 1_000_000 // len(tags)
        assert time.process_time() - began < 5


def test_template_boxes_go_from_marked_articles(spark):
    page = "<article><div>Our shop</div><p>own text {0}</p><p>more {0}</p><div>own box {0}</div></article>"
    rows = [(i, f"http://h.example/p/{i}", page.format(i)) for i in range(40)]
    rows += [(100 + i, f"http://copy.example/{i}", page.format("same")) for i in range(2)]
    rows += [(200 + i, f"http://h.example/q/{i}", f"<div>Menu</div><p>text {i}</p>") for i in range(20)]
    expected = {i: f"own text {i}\nmore {i}\nown box {i}" for i in range(40)} | {200 + i: f"text {i}" for i in range(20)}
    expected |= {100 + i: "Our shop\nown text same\nmore same\nown box same" for i in range(2)}
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            assert _texts(spark, rows) == expected
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_template_is_known_from_pages_that_mark_it(spark):
    # the nearest page names its menu and article, this one nothing
    marked = "<nav>Our shop</nav><article><p>first text</p></article><footer>Call us</footer>"
    rows = [(1, "http://h.example/p/1", marked), (2, "http://h.example/p/2", "<div>Our shop</div><p>second text</p><div>Call us</div>")]
    assert _texts(spark, rows) == {1: "first text", 2: "second text"}


def test_long_pages_are_aligned_in_halves(monkeypatch):
    rng = np.random.default_rng(4)
    for _ in range(200):
        a, b = (rng.integers(0, 6, rng.integers(0, 40)).tolist() for _ in range(2))
        whole = len(shared_places(a, b))
        with monkeypatch.context() as patch:
            patch.setattr("tablewright.llm.page_text.ALIGNED_BITS", 50)
            common, rest = [a[i] for i in sorted(shared_places(a, b))], iter(b)
        assert len(common) == whole and all(c in rest for c in common)


@pytest.mark.parametrize(("a", "b", "n"), [("abcbdab", "bdcaba", 4), ("", "ab", 0), ("aaaa", "aa", 2), ("abc", "xyz", 0)])
def test_shared_places_form_a_longest_common_subsequence(a, b, n):
    common = [a[i] for i in sorted(shared_places(list(a), list(b)))]
    rest = iter(b)
    assert len(common) == n and all(c in rest for c in common)


def test_matches_equal_a_full_sort(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 8)).round(1))]
    vectors += [(1000 + i, vectors[7][1]) for i in range(30)]  # many ties
    odd = [(2000, None), (2050, [1.0, None]), (2100, [float("nan")] * 8), (2150, [1e30] * 8), (2200, [1.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], "vec_id long, embedding array<float>, score string")
    found = {}
    for r in top_matches(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v in [*vectors, odd[3]]}
    for q in (i for i in whole if i % 50 == 0):
        scores = [(max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(whole[q], v)))), i) for i, v in whole.items() if i != q]
        assert found[q] == [(i, s) for s, i in sorted(scores, key=lambda x: (-x[0], x[1]))[:5]]
    assert set(found) == {i for i in whole if i % 50 == 0}


def test_no_vectors_match_nothing(spark):
    assert top_matches(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
