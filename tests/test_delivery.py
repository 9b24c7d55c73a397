"""Delivery under the retry policy, keyed on batch contents, with crash and resume."""

from __future__ import annotations

import json
import os
import sys

import pytest
from pyspark.sql import functions as F

from audience_engine.functions.executor import ship_by_value
from audience_engine.operators import delivery
from audience_engine.plans import runs

ship_by_value(__name__)

RECIPIENT_DDL = "renter_id STRING, email STRING, phone STRING, last_login TIMESTAMP, predicted_conversion_probability DOUBLE"


class Crash(BaseException):
    """Stands for the sending process dying mid-run."""


class ScriptedProvider:
    """A made-up provider for tests: answers by the batch's first id and
    appends every call to a file, since executors share no counter."""

    def __init__(self, calls_path, script=None, default=200):
        self.calls_path = calls_path
        self.script = script or {}
        self.default = default

    def __call__(self, campaign_id, recipients, idempotency_key):
        first = recipients[0]["renter_id"]
        with open(self.calls_path, "a") as fh:
            fh.write(json.dumps({"first": first, "size": len(recipients)}) + "\n")
        answer = self.script.get(first, self.default)
        if isinstance(answer, list):
            n = sum(1 for line in open(self.calls_path) if json.loads(line)["first"] == first)
            answer = answer[min(n, len(answer)) - 1]
        if answer == "raise":
            raise ConnectionError("provider unreachable")
        if answer == "crash":
            raise Crash()
        return answer, {"status": answer}


def calls(path):
    if not os.path.exists(path):
        return []
    return [json.loads(line) for line in open(path)]


def audience(spark, n, missing=0):
    rows = [(f"r_{i:04d}", None, "+15555550100", None, 0.9) for i in range(n)]
    rows += [(None, None, "+15555550100", None, 0.9)] * missing
    return spark.createDataFrame(rows, RECIPIENT_DDL).repartition(3)


def run(spark, scratch, n, provider, campaign="camp_1", missing=0, run_id=None, **options):
    paths = runs.CampaignPaths(scratch)
    summary = runs.send_campaign(spark, audience(spark, n, missing), campaign, "2025-04-29", provider, paths,
                                 order=runs.unscored_order(), run_id=run_id,
                                 sleep=lambda s: None, **options).first()
    return (summary["total_sent"], summary["total_failed"], summary["total_skipped"]), paths


@pytest.fixture()
def calls_path(scratch):
    return os.path.join(scratch, "calls.jsonl")


def test_250_all_ok(spark, scratch, calls_path):
    counts, _ = run(spark, scratch + "/c", 250, ScriptedProvider(calls_path))
    assert counts == (250, 0, 0)
    assert sorted(c["size"] for c in calls(calls_path)) == [50, 100, 100]


def test_seven_and_zero(spark, scratch, calls_path):
    assert run(spark, scratch + "/a", 7, ScriptedProvider(calls_path))[0] == (7, 0, 0)
    assert run(spark, scratch + "/b", 0, ScriptedProvider(calls_path))[0] == (0, 0, 0)
    assert len(calls(calls_path)) == 1


def test_ledger_hits_and_other_campaigns(spark, scratch, calls_path):
    from audience_engine.operators import ledger
    pairs = spark.createDataFrame([("camp_1", "r_0000"), ("camp_1", "r_0001"), ("camp_2", "r_0002")],
                                  "campaign_id STRING, renter_id STRING")
    ledger.record_sent(spark, scratch + "/c/sent_ledger", pairs)
    assert run(spark, scratch + "/c", 5, ScriptedProvider(calls_path))[0] == (3, 0, 2)


def test_second_run_sends_nothing(spark, scratch, calls_path):
    provider = ScriptedProvider(calls_path)
    assert run(spark, scratch + "/c", 5, provider)[0] == (5, 0, 0)
    assert run(spark, scratch + "/c", 5, provider)[0] == (0, 0, 5)
    assert len(calls(calls_path)) == 1


def test_rate_limit_then_success(spark, scratch, calls_path):
    counts, _ = run(spark, scratch + "/c", 3, ScriptedProvider(calls_path, {"r_0000": [429, 429, 200]}))
    assert counts == (3, 0, 0)
    assert len(calls(calls_path)) == 3


def test_persistent_rate_limit_fails_after_six_calls(spark, scratch, calls_path):
    counts, paths = run(spark, scratch + "/c", 3, ScriptedProvider(calls_path, default=429))
    assert counts == (0, 3, 0)
    assert len(calls(calls_path)) == 6
    log = delivery.read_log(spark, paths.log).where("outcome = 'failed'").collect()
    assert {r["attempts"] for r in log} == {6} and {r["status_code"] for r in log} == {429}


def test_failed_batch_does_not_stop_the_run(spark, scratch, calls_path):
    counts, _ = run(spark, scratch + "/c", 250, ScriptedProvider(calls_path, {"r_0100": 500}))
    assert counts == (150, 100, 0)
    assert len(calls(calls_path)) == 3


def test_raising_batch_is_a_failure(spark, scratch, calls_path):
    counts, paths = run(spark, scratch + "/c", 150, ScriptedProvider(calls_path, {"r_0000": "raise"}))
    assert counts == (50, 100, 0)
    failed = delivery.read_log(spark, paths.log).where("outcome = 'failed'").collect()
    assert {(r["status_code"], r["error_type"]) for r in failed} == {(None, "ConnectionError")}


def test_all_batches_failing_still_returns(spark, scratch, calls_path):
    assert run(spark, scratch + "/c", 250, ScriptedProvider(calls_path, default=503))[0] == (0, 250, 0)


def test_failed_recipients_stay_out_of_the_ledger(spark, scratch, calls_path):
    from audience_engine.operators import ledger
    _, paths = run(spark, scratch + "/c", 250, ScriptedProvider(calls_path, {"r_0100": 500}))
    stored = {r["renter_id"] for r in ledger.read_ledger(spark, paths.ledger, "camp_1").collect()}
    assert len(stored) == 150 and "r_0100" not in stored


def test_crash_then_resume(spark, scratch, calls_path):
    crashing = ScriptedProvider(calls_path, {"r_0300": "crash"})
    with pytest.raises(Exception):
        run(spark, scratch + "/c", 450, crashing, concurrency=1)
    counts, paths = run(spark, scratch + "/c", 450, ScriptedProvider(calls_path), concurrency=1)
    assert counts == (150, 0, 300)
    assert [c["first"] for c in calls(calls_path)] == ["r_0000", "r_0100", "r_0200", "r_0300", "r_0300", "r_0400"]
    log = delivery.read_log(spark, paths.log).where("outcome = 'sent'")
    assert log.count() == log.select("renter_id").distinct().count() == 450


def test_a_retried_task_skips_recorded_batches(spark, scratch, calls_path):
    import datetime as dt
    people = [("r_1", None, None)]
    payloads = spark.createDataFrame(
        [(i, people) for i in range(3)],
        "batch_id BIGINT, recipients ARRAY<STRUCT<renter_id: STRING, email: STRING, phone: STRING>>")
    for _ in range(2):
        delivery.send_batches(payloads, ScriptedProvider(calls_path), scratch + "/records", campaign_id="c",
                              run_id="run", run_date=dt.date(2025, 4, 29))
    assert len(calls(calls_path)) == 3


def test_batch_log_has_its_own_id_for_every_batch(spark, scratch, calls_path):
    provider = ScriptedProvider(calls_path, {"r_0100": 500})
    for campaign in ("camp_1", "camp_2"):
        _, paths = run(spark, scratch + "/c", 150, provider, campaign=campaign)
    batches = spark.read.schema(delivery.BATCH_LOG_DDL).parquet(paths.batches)
    rows = sorted((r.campaign_id, r.batch_index, r.batch_size, r.status_code, len(r.failed_ids or []))
                  for r in batches.collect())
    assert rows == [("camp_1", 0, 100, 200, 0), ("camp_1", 1, 50, 500, 50),
                    ("camp_2", 0, 100, 200, 0), ("camp_2", 1, 50, 500, 50)]
    logged = delivery.read_log(spark, paths.log).select("batch_id").distinct()
    assert logged.join(batches, "batch_id").count() == batches.select("batch_id").distinct().count() == 4


def test_tasks_share_one_call_rate(spark, scratch, calls_path):
    import time
    paths = runs.CampaignPaths(scratch + "/c")
    started = time.perf_counter()
    runs.send_campaign(spark, audience(spark, 40), "camp", "2025-04-29", ScriptedProvider(calls_path), paths,
                       order=runs.unscored_order(), batch_size=2, concurrency=2, calls_per_second=5)
    assert len(calls(calls_path)) == 20 and time.perf_counter() - started >= 3.6


def test_missing_id_is_skipped(spark, scratch, calls_path):
    assert run(spark, scratch + "/c", 2, ScriptedProvider(calls_path), missing=1)[0] == (2, 0, 1)


def test_retry_policy_delays():
    import random
    policy = delivery.RetryPolicy()
    rng = random.Random(1)
    delays = [policy.delay(k, rng) for k in range(8)]
    assert all(0 <= d <= min(30.0, 2 ** k) for k, d in enumerate(delays))


def test_a_sending_task_holds_the_recipients_of_one_batch(spark, scratch):
    """The stand-in provider answers with how many objects the sending process holds."""
    import datetime as dt

    def held(batches: int) -> int:
        people = F.expr("sequence(1, 100)")
        payloads = spark.range(batches).select(
            F.col("id").alias("batch_id"),
            F.transform(people, lambda x: F.struct(*[
                F.concat(F.lit(name), F.col("id"), F.lit("-"), x).alias(name) for name in ("renter_id", "email", "phone")
            ])).alias("recipients"),
        )
        records = f"{scratch}/records-{batches}"
        assert delivery.send_batches(
            payloads, lambda *_: (200, str(sys.getallocatedblocks())), records, campaign_id="camp_1", run_id="run",
            run_date=dt.date(2025, 6, 30), concurrency=1, calls_per_second=1e6,
        )
        return max(int(r["response_body"]) for r in delivery.read_records(spark, records).collect())

    held(1)
    assert held(400) - held(2) < 40_000  # 400 batches hold 160,000 objects
