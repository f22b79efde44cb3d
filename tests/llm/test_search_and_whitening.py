"""Exact searches and whitening against plain versions on small rows made up here, odd ones included."""

import collections
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.llm import impact_search, lexical_search, whitening

VECTORS = "vec_id long, embedding array<double>, x string, asks string, component int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def vectors(spark, rows):
    """Vectors with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, None if v is None else [None if x is None else float(x) for x in v], "clash", None, 1) for k, v in rows], VECTORS)


def odd_vectors(seed, n, width):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n, width)) * rng.choice([0.1, 1, 5], size=width)
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(n + k, points[k % 3].tolist()) for k in range(30)]
    nan, inf = float("nan"), float("inf")
    return rows + [(-1, None), (-2, [nan] * width), (-3, [inf] + [0.0] * (width - 1)), (-4, [None] * width), (-5, [0.0] * width), (-6, [1.0, 2.0]), (-7, [])]


def usable(rows):
    return {k: np.array(v, float) for k, v in rows if v is not None and None not in v and np.isfinite(v).all()}


@pytest.mark.parametrize("seed, block, chunk", [(1, 10_000, 20_000), (2, 60, 7)])
def test_largest_products_match_all_pairs(spark, monkeypatch, seed, block, chunk):
    monkeypatch.setattr(impact_search, "BLOCK_ROWS", block)
    monkeypatch.setattr(impact_search, "CHUNK_QUERIES", chunk)
    rows = odd_vectors(seed, 300, 12)
    got = impact_search.largest_products(vectors(spark, rows + rows[:5]), F.col("vec_id") % 10 == 0, k=4).collect()
    whole = {k: np.floor(256 * v).astype(np.int64) for k, v in usable(rows).items()}
    want = {}
    for query in (k for k in whole if k % 10 == 0):
        scores = sorted((-int(whole[query] @ v), k) for k, v in whole.items() if k != query and len(v) == len(whole[query]))
        want |= {(query, rank): (k, -s) for rank, (s, k) in enumerate(scores[:4], 1)}
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got} == want


def test_few_or_no_vectors_to_search(spark):
    assert impact_search.largest_products(vectors(spark, []), F.lit(True)).count() == 0
    got = impact_search.largest_products(vectors(spark, [(1, [1.0]), (2, [1.0]), (3, [-1.0]), (4, [])]), F.lit(True)).collect()
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in got} == {(1, 1, 2, 65536), (1, 2, 3, -65536), (2, 1, 1, 65536), (2, 2, 3, -65536), (3, 1, 1, -65536), (3, 2, 2, -65536)}


def test_search_stops_before_the_end(monkeypatch):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(4000, 8))
    points[:, 2:] *= 0.01
    points = np.floor(256 * points).astype(np.int64)
    index = impact_search.ImpactIndex(np.arange(len(points)), points)
    read = []
    counted = np.bincount
    monkeypatch.setattr(np, "bincount", lambda x, *rest, **options: read.append(len(x)) or counted(x, *rest, **options))
    ids, scores = index.best(points[7], 7, 5)
    all_scores = points @ points[7]
    all_scores[7] = -(2**62)
    assert ids.tolist() == np.argsort(-all_scores, kind="stable")[:5].tolist() and scores.tolist() == sorted(all_scores.tolist())[:-6:-1]
    assert sum(read) / 2 < 0.75 * points.size


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(texts, items, k):
    counts = {d: collections.Counter(terms(t)) for d, t in texts}
    n_docs, length = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    df = collections.Counter(t for c in counts.values() for t in c)
    want = {}
    for item in {i for i, _ in items}:
        scores = collections.Counter()
        for term in {t for i, text in items if i == item for t in terms(text)} & set(df):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
            for doc, c in counts.items():
                if c[term]:
                    m = 50 + 50 * c.total() * n_docs // length
                    scores[doc] += weight * (10**9 * c[term] // (1000 * c[term] + 20 * m))
        ranked = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        want |= {(item, rank): (d, -s) for rank, (s, d) in enumerate(ranked, 1)}
    return want


@pytest.mark.parametrize("block, chunk", [(20_000, 10_000), (40, 3)])
def test_ranking_matches_a_plain_one(spark, monkeypatch, block, chunk):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(lexical_search, "CHUNK_QUERIES", chunk)
    monkeypatch.setattr(lexical_search, "FIRST_READ", 2)
    rng = np.random.default_rng(5)
    words = np.array([f"{a}{b}" for a in "abcdeÄé" for b in ("", "X", "1", "ß")])
    chances = 1 / np.arange(1, len(words) + 1)
    texts = [" -".join(rng.choice(words, rng.integers(1, 60), p=chances / chances.sum())) for _ in range(200)]
    texts += texts[:20] + [texts[0]] * 30 + [None, "", " .!", "a " * 30_000]
    items = [(k, " ".join(rng.choice(words, 6))) for k in range(8)] + [(3, "b1, b1"), (20, None), (21, ""), (22, "unheard"), (None, "a AX")]
    docs = spark.createDataFrame([(k, t, 1, "clash") for k, t in enumerate(texts)], "doc_id long, text string, n int, terms string")
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, score int")
    got = lexical_search.best_documents(docs, asked, k=12).collect()
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in got} == plain_ranking(list(enumerate(texts)), items, 12)


def test_ranking_of_nothing(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.best_documents(docs, items).count() == 0
    assert lexical_search.best_documents(spark.createDataFrame([(1, "a")], docs.schema), items.limit(0)).count() == 0


@pytest.mark.parametrize("width, components", [(5, 16), (9, 3)])
def test_whitened_vectors_match_a_dense_decomposition(spark, width, components):
    rows = odd_vectors(width, 150, width)
    got = whitening.whiten(vectors(spark, rows), components).collect()
    grid = {k: np.floor(64 * v).astype(int) for k, v in usable(rows).items() if len(v) == width}
    fit = np.array(sorted({tuple(v) for v in grid.values()}))
    n, mean, kept = len(fit), fit.mean(0), min(width, components)
    variances, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    assert len(got) == kept * len(grid) and max(r.identity_error for r in got) < 1e-10
    signs = {}
    for r in got:
        want = (grid[r.vec_id] - mean) @ axes[:, r.component - 1] / np.sqrt(variances[r.component - 1])
        if abs(want) > 1e-6:
            signs.setdefault(r.component, np.sign(want) == np.sign(r.whitened))
        assert abs(abs(r.whitened) - abs(want)) < 1e-8 and (abs(want) <= 1e-6 or (np.sign(want) == np.sign(r.whitened)) == signs[r.component])
        assert r.n == n and abs(r.explained - variances[r.component - 1] / variances.sum()) < 1e-12
        assert r.deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(grid[r.vec_id], fit.sum(0), strict=True))


def test_equal_variances_are_all_found(spark):
    corners = [(2 * k + s, [sign if j == k else 0.0 for j in range(6)]) for k in range(6) for s, sign in enumerate((-1.0, 1.0))]
    got = whitening.whiten(vectors(spark, corners), components=4).collect()
    assert len(got) == 4 * 12 and all(abs(r.explained - 1 / 6) < 1e-12 and r.identity_error < 1e-10 for r in got)


def test_vectors_without_variance_have_no_components(spark):
    assert whitening.whiten(vectors(spark, [])).count() == 0
    assert whitening.whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    line = whitening.whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0])])).collect()
    assert sorted(abs(r.whitened) for r in line) == pytest.approx([1.0, 1.0]) and {r.component for r in line} == {1}
