"""Repeated and missing ids, found by block, against plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shelfstat.operators import audits
from shelfstat.plans.keys import missing_ids, repeated_ids

EDGES = [0, 7, 8, 63, 64, -1, -64, -65, (1 << 63) - 1, -(1 << 63), 10**15, 10**15 + 1]


@pytest.fixture(scope="module")
def ids(spark):
    return lambda values: spark.createDataFrame([(value,) for value in values], "id long")


def test_repeated_and_missing_ids(ids):
    dice = random.Random(3)
    some = [dice.choice(EDGES + [dice.randint(-300, 300)]) for _ in range(400)] + [None, None]
    others = [dice.choice(EDGES[:6] + [dice.randint(-300, 300)]) for _ in range(300)] + [None]
    repeated = {r.value: r.rows for r in repeated_ids(ids(some), "id").collect()}
    assert repeated == {value: n for value, n in Counter(some).items() if n > 1 and value is not None}
    missing = [r.missing for r in missing_ids(ids(some), "id", ids(others), "id").collect()]
    assert sorted(missing) == sorted(set(some) - set(others) - {None})
    assert repeated_ids(ids([]), "id").count() == missing_ids(ids([]), "id", ids([]), "id").count() == 0


def test_neighbouring_ids_are_shuffled_as_one_row(spark):
    rows = spark.range(0, 64_000, 1, 4)
    assert repeated_ids(rows, "id").count() == 0
    blocks = repeated_ids(rows, "id")._jdf.queryExecution()
    assert blocks.optimizedPlan().toString().count("Aggregate") == 1


def test_child_tables_are_not_shuffled(spark, odd):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = audits.check_foreign_keys(odd)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1  # the last distinct only
    assert found.count() > 0
