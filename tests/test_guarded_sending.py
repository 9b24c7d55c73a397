"""One run at a time, and a stop while the provider is down. The providers are made up for the tests."""

from __future__ import annotations

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from audience_engine.functions.executor import ship_by_value
from audience_engine.operators import claims
from audience_engine.plans import campaign, runs, streams
from audience_engine.sources.shared_files import open_storage, write_whole

ship_by_value(__name__)

DDL = "renter_id STRING, email STRING, phone STRING, last_login TIMESTAMP, predicted_conversion_probability DOUBLE"


def recipients(spark, n):
    return spark.createDataFrame([(f"r_{i:04d}", None, "+15555550100", None, 0.9) for i in range(n)], DDL)


def sender(calls, answer=lambda first: 200, wait=0.0):
    """Notes every call in a file, since tasks share no counter."""

    def send(campaign_id, people, key):
        time.sleep(wait)
        with open(calls, "a") as out:
            out.write(json.dumps([p["renter_id"] for p in people]) + "\n")
        return answer(people[0]["renter_id"]), {}

    return send


def called(calls):
    return [json.loads(line) for line in open(calls)] if os.path.exists(calls) else []


def send(spark, scratch, client, n=60, **options):
    return runs.send_campaign(spark, recipients(spark, n), "camp", "2025-04-29", client, runs.CampaignPaths(scratch),
                              order=runs.unscored_order(), batch_size=2, calls_per_second=1000.0, **options).first()


def test_a_second_run_sends_nothing_while_the_first_is_alive(spark, scratch):
    calls = scratch + "/calls"
    with claims.claimed(spark, runs.CampaignPaths(scratch).claims("camp")):
        with pytest.raises(claims.CampaignBusy):
            send(spark, scratch, sender(calls))
    assert not called(calls)
    assert send(spark, scratch, sender(calls))["total_sent"] == 60


def test_a_claim_is_renewed_and_a_dead_one_expires(spark, scratch):
    with claims.claimed(spark, scratch, expires_after=1.5) as held:
        time.sleep(2.5)
        with pytest.raises(claims.CampaignBusy):
            claims.take(spark, scratch, expires_after=1.5)
        assert held.held()
    dead = claims.take(spark, scratch, expires_after=1.5)
    time.sleep(2)
    assert claims.take(spark, scratch, expires_after=1.5).number == dead.number + 1
    assert not dead.held()


def test_a_run_that_lost_its_claim_sends_nothing_more(spark, scratch):
    lost = claims.take(spark, scratch + "/c")
    os.utime(f"{scratch}/c/{lost.name()}", (0, 0))
    claims.take(spark, scratch + "/c")
    row = send(spark, scratch, sender(scratch + "/calls"), claim=lost)
    assert (row["state"], row["total_sent"], row["still_pending"]) == ("halted", 0, 60)
    assert not called(scratch + "/calls")


def test_tasks_may_write_the_same_file_at_once(scratch):
    storage, folder = open_storage(f"file:{scratch}")
    with ThreadPoolExecutor(8) as tasks:
        list(tasks.map(lambda _: write_whole(storage, f"{folder}/_halted", b"x"), range(2000)))
    assert os.listdir(scratch) == ["_halted"]


@pytest.mark.parametrize("concurrency", [1, 4])
def test_failures_in_a_row_stop_all_senders(spark, scratch, concurrency):
    calls = scratch + "/calls"
    down = sender(calls, lambda first: 200 if first < "r_0008" else 503, 0.05)
    row = send(spark, scratch, down, concurrency=concurrency)
    assert row["state"] == "halted" and row["total_sent"] == 8 and row["still_pending"] == 52
    assert 10 <= row["total_failed"] <= 10 + 2 * (concurrency - 1)
    again = send(spark, scratch, sender(calls))
    assert (again["state"], again["total_sent"], again["still_pending"]) == ("finished", 52, 0)
    assert sorted(i for ids in called(calls)[-26:] for i in ids) == [f"r_{i:04d}" for i in range(8, 60)]


def test_scattered_failures_do_not_stop_the_run(spark, scratch):
    row = send(spark, scratch, sender(scratch + "/calls", lambda first: 503 if int(first[2:]) % 8 else 200), concurrency=1)
    assert (row["state"], row["total_sent"], row["total_failed"]) == ("finished", 16, 44)


def test_a_halted_try_is_followed_by_a_probe(spark, scratch):
    calls = scratch + "/calls"
    answers = {1: lambda first: 200 if first < "r_0004" else 503, 2: lambda first: 503}
    table = runs.guarded_run(
        spark, recipients(spark, 30), "camp", "2025-04-29", lambda n: sender(calls, answers.get(n, lambda first: 200)),
        runs.CampaignPaths(scratch), wait_seconds=0.0, order=runs.unscored_order(), batch_size=2, concurrency=1,
    )
    assert [tuple(r) for r in table.collect()] == [
        (1, "halted", 4, 10, 26), (2, "halted", 0, 1, 26), (3, "finished", 26, 0, 0),
    ]
    assert [len(ids) for ids in called(calls)][7:10] == [1, 1, 2]


def test_the_sending_stream_goes_on_where_it_stopped(spark, sf_dir, scratch):
    calls, before = scratch + "/calls", []
    for threshold in (0.6, 0.6, 0.3):
        streams.stream_sends(spark, sf_dir, threshold=threshold, send_batch=sender(calls), work_dir=scratch + "/work")
        before.append(sorted(i for ids in called(calls) for i in ids))
    assert before[0] == before[1] and len(before[0]) < len(before[2]) == len(set(before[2]))
    assert set(before[2]) == {
        r.renter_id for r in campaign.plan_sends(spark, sf_dir).where("disposition = 'pending'").collect()
    }
