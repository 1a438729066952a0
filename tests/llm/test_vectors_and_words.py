"""Whitening, duplicate vectors and spelling variants against plain versions, on small invented tables."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tablewise.llm import queries, spelling, vector_dedup, whitening

ODD = [(900, None), (901, []), (902, [1, None, 2]), (903, [5, 6])]


@pytest.mark.parametrize("block", [whitening.BLOCK_NUMBERS, 12])
def test_whitened_components(spark, monkeypatch, block):
    """With blocks of one size and of four vectors; copies count once in the fit."""
    monkeypatch.setattr(whitening, "BLOCK_NUMBERS", block)
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(60, 3)) @ rng.normal(size=(3, 3)) * 40 + 1000).round().astype(int)
    x[30:50] = x[7]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(5, x[5].tolist()), (None, x[0].tolist())]
    table = spark.createDataFrame(rows + ODD, "id bigint, vector array<bigint>")
    found = whitening.whiten(table.selectExpr("*", "'clash' as component", "1 as row_index")).collect()
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 3 * len(rows) and {r.n for r in found} == {len(fit)} and found[0].sums == fit.sum(axis=0).tolist()
    assert all(r.identity_error < 1e-9 for r in found)
    for k in range(3):
        mine = [r for r in found if r.component == k + 1]
        assert np.allclose([r.explained for r in mine], values[2 - k] / values.sum())
        wanted = (np.array([r.vector for r in mine]) - fit.mean(axis=0)) @ axes[:, 2 - k] / np.sqrt(values[2 - k])
        got = np.array([r.whitened for r in mine])
        assert np.allclose(got, wanted * np.sign(wanted @ got), atol=1e-9)


def test_embeddings_that_are_not_finite_take_no_part(spark, tmp_path):
    """Made-up embeddings; n and deviation are exact over the finite ones, each distinct one counted once."""
    rng = np.random.default_rng(3)
    good = {k: rng.normal(size=4).round(2).tolist() for k in range(20)} | {20: [-0.0, 0.0, -0.001, 0.5]}
    good |= {21: good[3], 22: [0.0, -0.0, -0.001, 0.5]}
    nan, inf = float("nan"), float("inf")
    bad = {30: None, 31: [nan, 1.0, 1.0, 1.0], 32: [1.0, inf, 1.0, 1.0], 33: [1.0, 1.0, -inf, 1.0], 34: [1.0, None, 1.0, 1.0]}
    spark.createDataFrame(list((good | bad).items()), "vec_id bigint, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    x = {k: [math.floor(256 * c) for c in v] for k, v in good.items()}
    fit = set(map(tuple, x.values()))
    sums = [sum(column) for column in zip(*fit)]
    want = {(k, c, len(fit), sum((len(fit) * a - s) ** 2 for a, s in zip(v, sums))) for k, v in x.items() for c in range(1, 5)}
    assert {(r.vec_id, r.component, r.n, r.deviation) for r in found} == want and len(found) == len(want)


def test_vectors_that_do_not_vary(spark):
    """Empty tables, equal vectors and constant dimensions: only what varies is a component."""
    same = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "id bigint, vector array<double>")
    assert whitening.whiten(same).count() == 0 and whitening.whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(k, [2.0, float(k)]) for k in range(4)], "id bigint, vector array<double>")
    found = whitening.whiten(line, components=2).collect()
    assert {r.component for r in found} == {1} and len(found) == 4 and found[0].explained == pytest.approx(1)


def plain_groups(vectors: dict, least: float) -> dict:
    """Number of links and least reachable id of each vector, by comparing all."""
    ids = sorted(vectors)
    x = np.array([vectors[k] for k in ids], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= least
    label = np.array(ids)
    for _ in ids:
        label = np.array([label[row].min() for row in close])
    return {k: (int(row.sum()) - 1, int(group)) for k, row, group in zip(ids, close, label)}


@pytest.mark.parametrize("bucket,tile", [(1024, 4096), (16, 4096), (64, 5)])
def test_duplicate_vectors(spark, monkeypatch, bucket, tile):
    """In one bucket, in many, and in buckets that are cut; a large group of copies, one of near copies, and chains."""
    monkeypatch.setattr(vector_dedup, "BUCKET", bucket)
    monkeypatch.setattr(vector_dedup, "TILE", tile)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(500, 8))
    x[100:220] = x[99]
    x[220:300] = x[220] + 0.1 * rng.normal(size=(80, 8))
    x[300:330] = x[300] + np.linspace(0, 6, 30)[:, None] * x[301]
    x[330] = 5 * x[1]
    vectors = {k + 3: v for k, v in enumerate(x)}
    odd = [(900, None), (901, [0.0] * 8), (902, [1.0, None] * 4), (903, [float("inf")] * 8), (904, [1.0]), (None, x[0].tolist())]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in vectors.items()] + odd, "vec_id bigint, embedding array<double>")
    found = vector_dedup.near_duplicates(table.selectExpr("*", "1 as n_links", "2 as id"), 0.95, missed=1e-6).collect()
    got = {r.vec_id: (r.n_links, r.component_id) for r in found}
    assert len(found) == len(vectors) + len(odd)
    assert got == plain_groups(vectors, 0.95) | {k: (0, k) for k, _ in odd}
    assert vector_dedup.near_duplicates(table.limit(0)).count() == 0


def test_pairs_are_missed_as_rarely_as_asked():
    for n in (10, 10**5, 10**9):
        planes, tables = vector_dedup.tables_for(n, 0.95, 0.001)
        apart = np.arccos(0.95) / np.pi
        assert (1 - (1 - apart) ** planes) ** tables <= 0.001 and n / 2**planes <= 2 * vector_dedup.BUCKET


def near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced code point."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(counts: dict, times: int) -> dict:
    forms = {}
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        good = others and -others[0][0] >= times * n
        forms[word] = (n, len(others), others[0][1] if good else None, -others[0][0] if good else None)

    def root(word: str) -> str:
        return root(forms[word][2]) if forms[word][2] else word

    return {word: (form, root(word), n, n_near, form_n) for word, (n, n_near, form, form_n) in forms.items()}


def test_variants_of_random_words(spark):
    """Made-up words over few letters, so that many are near, with runs of equal letters, accents and a sign beyond 16 bits."""
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abé😀"), rng.integers(1, 7))) for _ in range(400)]
    counts = Counter({w: int(c) for w, c in zip(words, 2 + rng.pareto(0.4, 400).clip(0, 3000))}) + Counter({"once": 1, "aaaaaa": 40, "aaaaa": 400, "aaaa": 4000})
    table = spark.createDataFrame([(w, n) for w, n in counts.items()] + [(None, 9), ("", 5)], "word string, n bigint")
    found = spelling.variants(table.selectExpr("word", "explode(sequence(1, n)) as form"), least_length=1, times=3).collect()
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found}
    assert len(got) == len(found)
    assert got == plain_variants({w: n for w, n in counts.items() if n > 1}, 3)
    assert any(root not in (word, form) for word, (form, root, *_) in got.items())
    assert spelling.variants(table.limit(0)).count() == 0
