"""Running totals over ranges and the exact AUC: results, and that rows aren't moved in vain."""

from __future__ import annotations

import random

import pytest

from oddslab.operators.metrics import exact_auc
from oddslab.operators.ordered import running_before


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def no_small_tables(spark):
    """Joins are planned as for large tables, and batches are small."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_running_maximum_meets_its_ranges_without_a_shuffle(spark, capsys, no_small_tables):
    draw = random.Random(3)
    values = [draw.randrange(1000) for _ in range(200)]
    found = running_before(spark.createDataFrame(list(enumerate(values)), "id long, v long"), "v", ["id"], how="max")
    assert "SortMergeJoin" not in _plan(found, capsys)
    assert {r.id: r.before for r in found.collect()} == {k: max(values[:k], default=None) for k in range(200)}


@pytest.mark.parametrize("by", [[], ["group"], ["group", "name"]])
def test_auc_counts_all_pairs_without_a_join(spark, capsys, no_small_tables, by):
    draw = random.Random(1)
    scores = [None, float("nan"), 0.0, -0.0, *map(float, range(20))]
    rows = [(draw.choice([None, 1, 2]), draw.choice("ab"), draw.choice(scores), draw.randrange(2)) for _ in range(600)]
    found = exact_auc(spark.createDataFrame(rows, "group int, name string, score double, label int"), by=by)
    assert "Join" not in _plan(found, capsys)
    groups: dict[tuple, tuple[list, list]] = {}
    for group, name, score, label in rows:
        if score is not None:
            key = tuple({"group": group, "name": name}[c] for c in by)
            groups.setdefault(key, ([], []))[label].append(score if score == score else float("inf"))
    want = {k: sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg) for k, (neg, pos) in groups.items()}
    assert {tuple(r[c] for c in by): r.auc for r in found.collect()} == pytest.approx(want)
