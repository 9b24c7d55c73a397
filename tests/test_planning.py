"""Send planning: dispositions and exact ordered batches on any partitioning."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from audience_engine.operators import planning
from audience_engine.plans.runs import scored_order

RECIPIENT_DDL = "renter_id STRING, email STRING, phone STRING, last_login TIMESTAMP, predicted_conversion_probability DOUBLE"


def recipients(spark, n, *, partitions=4, extra=()):
    rows = [(f"r_{i:04d}", f"r_{i:04d}@example.com", "+15555550100", None, 1.0 - i / 10_000) for i in range(n)]
    return spark.createDataFrame(rows + list(extra), RECIPIENT_DDL).repartition(partitions)


def ledger_ids(spark, ids=()):
    return spark.createDataFrame([(i,) for i in ids], "renter_id STRING")


def plan(spark, df, sent=(), batch_size=100, num_ranges=None):
    return planning.plan_sends(df, ledger_ids(spark, sent), scored_order(), batch_size=batch_size,
                               num_ranges=num_ranges)


@pytest.mark.parametrize("partitions,ranges", [(1, 1), (4, 3), (8, 8), (3, 16)])
def test_250_rows_give_100_100_50_in_order(spark, partitions, ranges):
    out = plan(spark, recipients(spark, 250, partitions=partitions), num_ranges=ranges)
    rows = out.orderBy("send_rank").collect()
    sizes = out.groupBy("batch_id").count().orderBy("batch_id").collect()
    assert [r["count"] for r in sizes] == [100, 100, 50]
    assert [r["renter_id"] for r in rows] == [f"r_{i:04d}" for i in range(250)]
    assert [r["send_rank"] for r in rows] == list(range(250))


@given(n=st.integers(min_value=0, max_value=120), size=st.integers(min_value=1, max_value=40),
       parts=st.integers(min_value=1, max_value=6))
@settings(max_examples=8, deadline=None)
def test_batches_exact_for_any_size_and_partitioning(spark, n, size, parts):
    out = plan(spark, recipients(spark, n, partitions=parts), batch_size=size, num_ranges=parts).collect()
    counts = {}
    for r in out:
        counts[r["batch_id"]] = counts.get(r["batch_id"], 0) + 1
    expected = {b: min(size, n - b * size) for b in range(-(-n // size))}
    assert counts == expected


@pytest.mark.parametrize("bad", [0, -1, -100])
def test_invalid_batch_size(spark, bad):
    with pytest.raises(ValueError):
        plan(spark, recipients(spark, 5), batch_size=bad)


def test_dispositions(spark):
    dup = ("r_0001", "r_0001@example.com", "+15555550100", None, 1.0 - 1 / 10_000)
    missing = (None, "x@example.com", "+15555550100", None, 0.99)
    out = plan(spark, recipients(spark, 5, extra=[dup, missing]), sent=["r_0003", "r_other"]).collect()
    by = {}
    for r in out:
        by.setdefault(r["disposition"], []).append(r["renter_id"])
    assert sorted(by["pending"]) == ["r_0000", "r_0001", "r_0002", "r_0004"]
    assert by["already_sent"] == ["r_0003"]
    assert by["duplicate"] == ["r_0001"]
    assert by["missing_renter_id"] == [None]
    assert all(r["batch_id"] is None for r in out if r["disposition"] != "pending")


def test_payloads_concatenate_to_the_pending_order(spark):
    out = plan(spark, recipients(spark, 230, partitions=5), batch_size=100, num_ranges=4)
    payloads = planning.batch_payloads(out, "camp_1").orderBy("batch_id").collect()
    assert [p["batch_size"] for p in payloads] == [100, 100, 30]
    flat = [r["renter_id"] for p in payloads for r in p["recipients"]]
    assert flat == [f"r_{i:04d}" for i in range(230)]
    assert payloads[0]["recipients"][0]["email"] == "r_0000@example.com"


def test_plan_is_total_order_with_equal_scores(spark):
    rows = [(f"r_{i:03d}", None, "+1", None, 0.5) for i in range(30)]
    df = spark.createDataFrame(rows, RECIPIENT_DDL).repartition(3)
    out = plan(spark, df, batch_size=7, num_ranges=3).orderBy("send_rank").collect()
    assert [r["renter_id"] for r in out] == sorted(r[0] for r in rows)
    assert [r["batch_id"] for r in out] == [i // 7 for i in range(30)]


def test_plan_uses_no_python(spark):
    out = plan(spark, recipients(spark, 10))
    text = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "ArrowEval" not in text
