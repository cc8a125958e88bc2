"""Operators on embeddings against numpy, with odd rows among small tables."""

from __future__ import annotations

import numpy as np
import pytest

from oddslab.llm import neighbours, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def _vectors(count: int = 400, size: int = 6, seed: int = 5) -> list[tuple]:
    """Made-up vectors in clumps, with many copies, repeated rows and unusable ones."""
    draw = np.random.default_rng(seed)
    middles = draw.normal(size=(8, size))
    made = (middles[draw.integers(0, 8, count)] + 0.3 * draw.normal(size=(count, size))).astype(np.float32)
    made[50:150] = made[3]
    rows = [(k * 5, v.tolist(), "x", 1) for k, v in enumerate(made)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * size, [nan] * size, [1.0, inf, *[0.0] * (size - 2)], [None, *[1.0] * (size - 1)], [1.0, 2.0]]
    return rows + rows[:3] + [(10_000 + 50 * k, v, None, None) for k, v in enumerate(odd)]


def _usable(rows, zero: bool) -> list[tuple[int, np.ndarray]]:
    whole = [(i, np.array(v, float)) for i, v, *_ in rows if v and len(v) == 6 and None not in v and np.isfinite(v).all()]
    return [(i, v) for i, v in whole if zero or v.any()]


def test_whitened_rows_match_numpy(spark):
    rows = _vectors()
    got = whitening.whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    usable = _usable(rows, zero=True)
    x = np.floor(256 * np.array([v for _, v in usable])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(usable)
    by_key = {(r.vec_id, r.component): r for r in got}
    signs = {}
    for (vec_id, _), row in zip(usable, x):
        for c in range(1, 5):
            r = by_key[vec_id, c]
            expected = (row - sums / n) @ directions[:, -c] / np.sqrt(values[-c])
            sign = signs.setdefault(c, np.sign(expected * r.whitened))
            assert np.isclose(r.whitened, sign * expected, atol=1e-9)
            assert (r.n, r.deviation) == (n, int(((n * row - sums) ** 2).sum()))
            assert np.isclose(r.explained, values[-c] / values.sum())
            assert r.identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], "x", 1)] * 3, [(1, None, "x", 1)]])
def test_tables_without_variance_have_no_components(spark, rows):
    assert whitening.whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_scatter_is_summed_over_many_blocks(spark):
    rows = [(k, [k % 7, k % 11, k % 13]) for k in range(200)]
    frame = spark.createDataFrame(rows, "id long, x array<long>")
    found = whitening.whiten(frame, "x", 3, "id", rows_per_block=4)
    assert found.count == 200 and found.identity_error < 1e-9 and found.rows.count() == 200


def _brute_force(rows, nearest: int) -> dict[int, list[tuple[int, float]]]:
    usable = {i: v for i, v in _usable(rows, zero=False)}
    ids = np.array(sorted(usable))
    units = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    out = {}
    for i in ids[ids % 50 == 0]:
        scores = (units * units[ids == i][0]).sum(1)
        order = [k for k in np.lexsort((ids, -scores.round(12))) if ids[k] != i][:nearest]
        out[int(i)] = [(int(ids[k]), scores[k]) for k in order]
    return out


@pytest.mark.parametrize("cell_size", [30, 8192])
def test_neighbours_match_brute_force(spark, cell_size):
    rows = _vectors()
    frame = spark.createDataFrame(rows, SCHEMA)
    asks = frame["vec_id"] % 50 == 0
    got = neighbours.nearest_neighbours(frame, asks, confidence=0.999999, cell_size=cell_size, sample_size=256).collect()
    found: dict[int, list] = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    expected = _brute_force(rows, 5)
    assert found.keys() == expected.keys()
    for query, near in expected.items():
        assert [i for i, _ in found[query]] == [i for i, _ in near]
        assert np.allclose([s for _, s in found[query]], [s for _, s in near], atol=1e-12)


def test_recall_at_the_default_confidence(spark, sf_mid):
    table = spark.read.parquet(f"{sf_mid}/embeddings.parquet")
    got = neighbours.nearest_neighbours(table, table["vec_id"] % 50 == 0, cell_size=64).collect()
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in table.collect()]
    units = np.array([v / np.linalg.norm(v) for _, v in rows])
    ids = np.array([i for i, _ in rows])
    hits = 0
    for i in ids[ids % 50 == 0]:
        near = ids[np.argsort(-(units @ units[ids == i][0]))[1:6]]
        hits += len(set(near.tolist()) & {r.vec_id for r in got if r.query_id == i})
    assert hits >= 0.9 * len(got) and len(got) == 5 * (ids % 50 == 0).sum()


def test_few_or_no_candidates(spark):
    few = spark.createDataFrame([(50, [1.0, 0.0], "x", 1), (7, [0.0, 2.0], "x", 1), (None, [1.0, 1.0], "x", 1)], SCHEMA)
    assert [tuple(r) for r in neighbours.nearest_neighbours(few, few["vec_id"] % 50 == 0).collect()] == [(50, 1, 7, 0.0)]
    none = few.where("vec_id < 0")
    assert neighbours.nearest_neighbours(none, none["vec_id"] % 50 == 0).collect() == []
