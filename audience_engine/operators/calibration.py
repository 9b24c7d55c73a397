"""Predicted against observed conversion of the people a campaign contacted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.columns import count_where, ratio, usable_score
from audience_engine.functions.time import utc_date
from audience_engine.operators.scoring import P, SCORE_COLUMNS, latest_per_key

#: Lower limits of the score bands above the first.
BAND_LIMITS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def score_calibration(delivery_log: DataFrame, scores: DataFrame, activity: DataFrame, *,
                      event_type: str = "application_start", days: int = 30) -> DataFrame:
    """Contacts, mean prediction and conversions per campaign, model version and score band.

    A renter counts once per campaign, at the first send. The score is the latest of that
    run's date known by then; contacts without a usable one are left out. A conversion is
    an event later than the send and at most ``days`` (one or more) days after it.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    contacts = (
        delivery_log.where((F.col("outcome") == "sent") & F.col("renter_id").isNotNull()
                           & F.col("sent_at").isNotNull())
        .groupBy("campaign_id", "renter_id")
        .agg(F.min(F.struct("sent_at", F.coalesce("run_date", F.lit("9999-12-31").cast("date")).alias("run_date")))
             .alias("_first"))
        .select("campaign_id", "renter_id", "_first.*")
    )
    known = scores.select(*SCORE_COLUMNS).withColumn("run_date", utc_date("scored_at"))
    scored = latest_per_key(
        contacts.join(known, ["renter_id", "run_date"]).where(F.col("scored_at") <= F.col("sent_at")),
        ["campaign_id", "renter_id"],
    ).where(usable_score(P))
    # One row per renter and day, however many events a busy account has. A day's events
    # span less than the time allowed, so its first and last decide exactly.
    events = (
        activity.where((F.col("event_type") == event_type) & F.col("renter_id").isNotNull())
        .groupBy("renter_id", utc_date("event_timestamp").alias("_day"))
        .agg(F.min("event_timestamp").alias("_from"), F.max("event_timestamp").alias("_to"))
    )
    later = scored.select("campaign_id", "renter_id", "sent_at").join(events, "renter_id").where(
        (F.col("_to") > F.col("sent_at"))
        & (F.col("_from") <= F.col("sent_at") + F.make_dt_interval(F.lit(days)))
    )
    converted = later.groupBy("campaign_id", "renter_id").agg(F.lit(True).alias("_converted"))
    same = (F.col("s.renter_id") == F.col("c.renter_id")) & F.col("s.campaign_id").eqNullSafe(F.col("c.campaign_id"))
    band = sum((F.col(P) >= F.lit(limit)).cast("int") for limit in BAND_LIMITS)
    return (
        scored.alias("s").join(converted.alias("c"), same, "left")
        .groupBy("s.campaign_id", "model_version", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("contacts"), F.avg(P).alias("mean_predicted"),
             count_where(F.col("_converted")).alias("conversions"))
        .withColumn("conversion_rate", ratio(F.col("conversions"), F.col("contacts")))
    )
