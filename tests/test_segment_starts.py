"""Segments started by arriving scores. All rows are made up for the test."""

from __future__ import annotations

from frames import spark_rows
from rows import RUN_DATE, frame, profile, score, searches, suppression, ts

from audience_engine.plans.streams import stream_segment_runs
from audience_engine.streaming.segment_starts import decisions


def segment(name, template="sql/audience_scored.sql", pin=None, missing="wait"):
    return dict(id=name, campaign_id=f"c_{name}", sql_template=template, model_table="ml.renter_send_scores",
                model_version_pin=pin, threshold=0.3, freshness_sla=2.0, on_model_missing=missing)


def test_segments_start_once_as_scores_land(spark, scratch):
    tables, work = f"{scratch}/tables", f"{scratch}/work"

    def add(table, *rows):
        frame(spark, table, rows).coalesce(1).write.mode("append").parquet(f"{tables}/{table}.parquet")

    def decided(hour, minute=0):
        rows = stream_segment_runs(spark, tables, RUN_DATE, RUN_DATE, ts(2025, 4, 29, hour, minute), work).collect()
        assert len(rows) == len({r.segment_id for r in rows})
        return {r.segment_id: (r.action, f"{r.decided_at:%H:%M}", r.audience_size) for r in rows}

    add("segments", segment("scored"), segment("plain", "sql/audience_unscored.sql"),
        segment("pinned", pin="v9", missing="fallback_unscored"), segment("late", pin="v8"))
    add("renter_profiles", profile("r_1"), profile("r_2"), profile("r_3"))
    add("renter_activity", *searches("r_1"), *searches("r_2"), *searches("r_3"))
    add("suppression_list", suppression("r_3"))
    add("renter_send_scores", score("r_1", at=ts(2025, 4, 28, 6)))
    assert decided(4, 59) == {}
    first = {"plain": ("send", "05:00", 2)}
    assert decided(5, 30) == first
    add("renter_send_scores", score("r_1", at=ts(2025, 4, 29, 6)), score("r_2", p=0.1, at=ts(2025, 4, 29, 6)))
    second = first | {"scored": ("send", "06:00", 1)}
    assert decided(6, 10) == second
    # Later scores start nothing again, and a version that lands after the waiting time is too late.
    add("renter_send_scores", score("r_2", p=0.9, at=ts(2025, 4, 29, 6, 30)),
        score("r_1", version="v8", at=ts(2025, 4, 29, 7, 30)), score("r_1", version="v9", at=ts(2025, 4, 29, 7, 30)))
    third = second | {"pinned": ("fallback_unscored", "07:00", 2), "late": ("fail", "07:00", 0)}
    assert decided(8) == third
    assert decided(9) == third
    stored = decisions(spark, work).where("segment_id = 'scored'").first()
    rows = spark.read.parquet(stored.snapshot).where("segment_id = 'scored'")
    assert spark_rows(rows.select("renter_id", "search_count", "predicted_conversion_probability")) == [("r_1", 3, 0.5)]


def test_a_step_that_was_cut_off_is_repeated(spark, scratch, monkeypatch):
    from audience_engine.sources import versions

    tables, work = f"{scratch}/tables", f"{scratch}/work"
    rows = {"segments": [segment("plain", "sql/audience_unscored.sql")], "renter_profiles": [profile()],
            "renter_activity": searches(), "suppression_list": [], "renter_send_scores": []}
    for table, given in rows.items():
        frame(spark, table, given).coalesce(1).write.parquet(f"{tables}/{table}.parquet")
    publish, calls = versions.publish, []

    def failing(*args, **options):
        calls.append(args)
        raise OSError("storage is away")

    monkeypatch.setattr(versions, "publish", failing)
    try:
        stream_segment_runs(spark, tables, RUN_DATE, RUN_DATE, work_dir=work)
    except OSError:
        pass
    assert calls and decisions(spark, work).isEmpty()
    monkeypatch.setattr(versions, "publish", publish)
    for _ in range(2):
        done = stream_segment_runs(spark, tables, RUN_DATE, RUN_DATE, work_dir=work).collect()
        assert [(r.segment_id, r.action, r.audience_size) for r in done] == [("plain", "send", 1)]
