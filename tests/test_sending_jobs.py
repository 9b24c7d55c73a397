"""The sending jobs remember whom they contacted. The provider is made up for the test."""

from __future__ import annotations

import os
import random

import pytest

from audience_engine.operators import delivery
from audience_engine.plans import campaign


def accepting():
    return lambda campaign_id, recipients, key: (200, {1: "mixed", "keys": 2})


@pytest.mark.parametrize("job", [campaign.send_campaign, campaign.daily_reactivation_run])
def test_a_second_call_contacts_nobody_again(spark, sf_dir, scratch, job):
    first = job(spark, sf_dir, send_batch=accepting(), state_dir=scratch).first()
    second = job(spark, sf_dir, send_batch=accepting(), state_dir=scratch).first()
    assert first.total_sent > 0 and not second.total_sent


def test_a_real_client_needs_lasting_state_and_a_dry_run_refuses_it(spark, sf_dir, scratch):
    with pytest.raises(ValueError, match="state_dir"):
        campaign.send_campaign(spark, sf_dir, send_batch=accepting())
    with pytest.raises(ValueError, match="dry run"):
        campaign.send_campaign(spark, sf_dir, state_dir=scratch)


def test_a_reply_that_json_cannot_sort_is_logged_as_text():
    reply = delivery.call_with_policy(
        accepting(), "c", [{"renter_id": "r"}], "k", delivery.RetryPolicy(), lambda s: None, random.Random(0)
    )
    assert reply["ok"] and "mixed" in reply["response_body"]


def test_a_first_run_needs_no_history(spark, sf_dir, scratch):
    for name in ("renter_activity", "renter_profiles", "suppression_list", "renter_send_scores"):
        os.symlink(f"{sf_dir}/{name}.parquet", f"{scratch}/{name}.parquet")
    row = campaign.daily_reactivation_run(spark, scratch).first()
    assert row.status == "sent" and row.total_sent > 0
