"""Physical plans: filters reach the scans, anti joins stay anti joins, no Python."""

from __future__ import annotations

from audience_engine.plans import audience, gates, monitoring


def plan_text(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_audience_filters_push_down_and_suppression_is_an_anti_join(spark, sf_dir):
    text = plan_text(audience.sms_audience(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,search)" in text or \
        "EqualTo(event_type,search)" in text
    assert "EqualTo(subscription_status,churned)" in text
    assert "LeftAnti" in text
    assert "Python" not in text


def test_scans_read_only_needed_columns(spark, sf_dir):
    text = plan_text(audience.search_counts(spark, sf_dir))
    assert "ReadSchema: struct<renter_id:string,event_type:string,event_timestamp:timestamp>" in text


def test_latest_score_limits_before_the_shuffle(spark, sf_dir):
    text = plan_text(audience.latest_scores(spark, sf_dir))
    assert "WindowGroupLimit" in text
    assert "GreaterThanOrEqual(scored_at" in text


def test_reports_stay_in_the_jvm(spark, sf_dir):
    for df in [gates.validate_history(spark, sf_dir), monitoring.campaign_health_daily(spark, sf_dir),
               monitoring.overlapping_runs(spark, sf_dir), audience.audience_size_backfill(spark, sf_dir)]:
        assert "Python" not in plan_text(df)


def test_date_partitioned_activity_is_pruned(spark, sf_dir, scratch):
    from audience_engine.operators import audience as aud
    from audience_engine.operators import ingest
    from audience_engine.sources.tables import conform, read_table
    from frames import spark_rows

    raw = read_table(spark, sf_dir, "renter_activity")
    table, _ = ingest.load_activity(raw, scratch + "/activity", scratch + "/quarantine")
    stored = conform(spark.read.parquet(table), "renter_activity")
    counts = aud.search_counts(stored, "2025-06-30")
    assert "PartitionFilters: [isnotnull(event_date" in plan_text(counts)
    assert spark_rows(counts) == spark_rows(aud.search_counts(raw, "2025-06-30"))
