"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from audience_engine.operators import audience as aud
from audience_engine.operators import planning, scoring
from audience_engine.plans.runs import scored_order
from audience_engine.sources.tables import read_table
from frames import spark_rows


@given(parts=st.integers(min_value=1, max_value=9), shuffle=st.sampled_from([1, 3, 8, 17]))
@settings(max_examples=5, deadline=None)
def test_scored_audience_and_plan_ignore_partitioning(spark, sf_dir, parts, shuffle):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    tables = {n: read_table(spark, sf_dir, n) for n in
              ["renter_profiles", "renter_activity", "suppression_list", "renter_send_scores"]}
    base = scoring.scored_rows(
        aud.audience_rows(tables["renter_profiles"], tables["renter_activity"], tables["suppression_list"],
                          "2025-06-30"),
        scoring.latest_scores(tables["renter_send_scores"], "2025-06-30"))
    expected = spark_rows(base)
    expected_plan = spark_rows(planning.plan_sends(base, base.limit(0).select("renter_id"), scored_order(),
                                                   batch_size=7).select("renter_id", "disposition", "batch_id"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle))
        split = {n: df.repartition(parts) for n, df in tables.items()}
        rows = scoring.scored_rows(
            aud.audience_rows(split["renter_profiles"], split["renter_activity"], split["suppression_list"],
                              "2025-06-30"),
            scoring.latest_scores(split["renter_send_scores"], "2025-06-30"))
        assert spark_rows(rows) == expected
        plan = planning.plan_sends(rows, rows.limit(0).select("renter_id"), scored_order(), batch_size=7,
                                   num_ranges=parts)
        assert spark_rows(plan.select("renter_id", "disposition", "batch_id")) == expected_plan
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
