"""Delivery health from the batch log, the recipient log and the provider export.

The batch log can repeat a line (same ``batch_id``, identical content), so
every batch metric first keeps one line per ``batch_id``. The recipient log
can repeat whole rows, which count once. Everything is a grouped aggregation
with map-side partial aggregation; the only per-key ordered window is the
outage streak search, which orders one run's batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.columns import count_where, is_server_error, is_success, ratio
from audience_engine.functions.time import utc_date
from audience_engine.operators.planning import running_count

#: Lower bounds, in milliseconds, of the default latency buckets; the last is open.
LATENCY_BOUNDS_MS = [0.0, 100.0, 250.0, 500.0, 1000.0, 2500.0, 5000.0]


def distinct_batches(send_batches: DataFrame) -> DataFrame:
    """One line per ``batch_id`` (repeated log lines are identical copies)."""
    return send_batches.dropDuplicates(["batch_id"])


def request_metrics(send_batches: DataFrame, *by: str) -> DataFrame:
    """Requests, recipients and provider calls per campaign, final status and ``by``."""
    return (
        distinct_batches(send_batches)
        .groupBy("campaign_id", "status_code", *by)
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(F.col("batch_size").cast("bigint")).alias("recipients"),
            F.sum(F.col("attempts").cast("bigint")).alias("calls"),
        )
    )


def latency_bucket(elapsed: str, bounds: list[float]) -> tuple:
    """Lower and upper bound columns of the bucket holding ``elapsed``."""
    e = F.col(elapsed)
    lower = F.lit(None).cast("double")
    upper = F.lit(None).cast("double")
    for i, lo in enumerate(bounds):
        hi = bounds[i + 1] if i + 1 < len(bounds) else None
        cond = (e >= F.lit(lo)) & ((e < F.lit(hi)) if hi is not None else F.lit(True))
        lower = F.when(cond, F.lit(lo)).otherwise(lower)
        upper = F.when(cond, F.lit(hi).cast("double")).otherwise(upper)
    return lower, upper


def latency_histogram(send_batches: DataFrame, bounds: list[float] | None = None) -> DataFrame:
    """Batches per campaign and latency bucket ``[lower_ms, upper_ms)``."""
    b = sorted(float(x) for x in (bounds or LATENCY_BOUNDS_MS))
    lower, upper = latency_bucket("elapsed_ms", b)
    return (
        distinct_batches(send_batches)
        .select("campaign_id", lower.alias("lower_ms"), upper.alias("upper_ms"))
        .where(F.col("lower_ms").isNotNull())
        .groupBy("campaign_id", "lower_ms", "upper_ms")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def latency_percentiles(send_batches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 batch latency per campaign.

    ``percentile_approx`` keeps a bounded sketch per group, so a campaign with
    most of the batches costs no more memory than a small one; its rank error
    is at most ``n / accuracy``.
    """
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        distinct_batches(send_batches)
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "campaign_id",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
        )
    )


def error_rate_windows(
    send_batches: DataFrame, window: str = "10 minutes", limit: float = 0.05
) -> DataFrame:
    """5xx share per campaign in tumbling windows (aligned to the epoch, so to
    midnight UTC for any window that divides a day)."""
    return error_rate_from_batches(distinct_batches(send_batches), window, limit)


def error_rate_from_batches(batches: DataFrame, window: str = "10 minutes",
                            limit: float = 0.05) -> DataFrame:
    """``error_rate_windows`` over batches that are already distinct."""
    return with_error_rate(error_counts(batches, window), limit)


def error_counts(batches: DataFrame, window: str, *by: str) -> DataFrame:
    """Requests and 5xx errors of distinct batches per campaign, window and ``by``."""
    counts = batches.groupBy("campaign_id", F.window("sent_at", window).alias("w"), *by).agg(
        F.count(F.lit(1)).alias("requests"),
        count_where(is_server_error("status_code")).alias("errors"),
    )
    return counts.select("campaign_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "requests", "errors", *by)


def with_error_rate(counts: DataFrame, limit: float) -> DataFrame:
    rate = ratio(F.col("errors"), F.col("requests"))
    return counts.withColumn("error_rate", rate).withColumn("alert", F.col("error_rate") > F.lit(limit))


def delivery_daily_totals(send_batches: DataFrame) -> DataFrame:
    """Recipients sent and failed per campaign and UTC send date."""
    ok = is_success("status_code")
    size = F.col("batch_size").cast("bigint")
    agg = (
        distinct_batches(send_batches)
        .groupBy("campaign_id", utc_date("sent_at").alias("send_date"))
        .agg(
            F.coalesce(F.sum(F.when(ok, size)), F.lit(0)).cast("bigint").alias("sent"),
            F.coalesce(F.sum(F.when(~ok, size)), F.lit(0)).cast("bigint").alias("failed"),
        )
    )
    return agg.withColumn("ratio", ratio(F.col("sent"), F.col("sent") + F.col("failed")))


def rate_limit_summary(send_batches: DataFrame) -> DataFrame:
    """Retried and exhausted batches and extra calls per campaign and send date."""
    return (
        distinct_batches(send_batches)
        .groupBy("campaign_id", utc_date("sent_at").alias("send_date"))
        .agg(
            F.count(F.lit(1)).alias("batches"),
            count_where(F.col("attempts") > 1).alias("retried"),
            count_where(F.col("status_code") == 429).alias("exhausted"),
            F.coalesce(F.sum((F.col("attempts") - 1).cast("bigint")), F.lit(0)).cast("bigint")
            .alias("extra_calls"),
        )
    )


def outage_streaks(send_batches: DataFrame, n: int = 5) -> DataFrame:
    """Maximal runs of at least ``n`` consecutive failed batches within a run.

    Batches are ordered by ``run_id``, ``sent_at`` then ``batch_id``. A failed
    batch's streak key is the number of successes before it in that order
    (an exact running count over the whole log, split into ranges so one long
    run is not ordered in a single task); failures of one run with the same
    key are consecutive. Columns: ``run_id, campaign_id, streak_start,
    streak_end, n_batches, first_batch_id``.
    """
    ok = is_success("status_code")
    batches = distinct_batches(send_batches).select(
        "run_id", "campaign_id", "batch_id", "sent_at", ok.alias("_ok"))
    order = [F.col("run_id").asc(), F.col("sent_at").asc(), F.col("batch_id").asc()]
    marked = running_count(batches, order, F.col("_ok"), "_streak").where(~F.col("_ok"))
    first = F.struct("sent_at", "batch_id")
    return (
        marked.groupBy("run_id", "_streak")
        .agg(
            F.min_by("campaign_id", first).alias("campaign_id"),
            F.min("sent_at").alias("streak_start"),
            F.max("sent_at").alias("streak_end"),
            F.count(F.lit(1)).alias("n_batches"),
            F.min_by("batch_id", first).alias("first_batch_id"),
        )
        .where(F.col("n_batches") >= F.lit(n))
        .select("run_id", "campaign_id", "streak_start", "streak_end", "n_batches", "first_batch_id")
    )


def batch_rollup(delivery_log: DataFrame, send_batches: DataFrame) -> DataFrame:
    """The recipient log rolled up per batch and checked against the batch log.

    ``status_code`` is the batch's when all its rows carry the same non-NULL
    status, else NULL. ``size_matches`` is NULL for batches missing from the
    batch log.
    """
    rows = delivery_log.where(F.col("batch_id").isNotNull()).distinct()
    rolled = rows.groupBy("batch_id").agg(
        F.min("campaign_id").alias("campaign_id"),
        F.min("run_id").alias("run_id"),
        F.min("sent_at").alias("sent_at"),
        F.count(F.lit(1)).alias("recipients"),
        count_where(F.col("outcome") == "sent").alias("sent"),
        count_where(F.col("outcome") == "failed").alias("failed"),
        F.min("status_code").alias("_smin"),
        F.max("status_code").alias("_smax"),
        F.count("status_code").alias("_scount"),
    )
    status = F.when(
        (F.col("_smin") == F.col("_smax")) & (F.col("_scount") == F.col("recipients")), F.col("_smin")
    )
    logged = distinct_batches(send_batches).select(
        "batch_id", F.col("batch_size").alias("_logged_size"), F.lit(True).alias("_logged")
    )
    return rolled.join(logged, "batch_id", "left").select(
        "batch_id",
        "campaign_id",
        "run_id",
        "sent_at",
        "recipients",
        "sent",
        "failed",
        status.cast("int").alias("status_code"),
        F.coalesce(F.col("_logged"), F.lit(False)).alias("in_batch_log"),
        F.when(F.col("_logged"), F.col("_logged_size").cast("bigint") == F.col("recipients"))
        .alias("size_matches"),
    )


def sent_rows(delivery_log: DataFrame) -> DataFrame:
    """Distinct recipient-log rows of successful sends with an id."""
    return delivery_log.where((F.col("outcome") == "sent") & F.col("renter_id").isNotNull()).distinct()


def duplicate_sends(delivery_log: DataFrame) -> DataFrame:
    """Renters sent one campaign more than once on one run date."""
    return (
        sent_rows(delivery_log)
        .groupBy("campaign_id", "run_date", "renter_id")
        .agg(F.count(F.lit(1)).alias("n_sends"), F.count_distinct("batch_id").alias("n_batches"))
        .where(F.col("n_sends") > 1)
    )


def reconcile_deliveries(delivery_log: DataFrame, provider_export: DataFrame) -> DataFrame:
    """Our sends against the provider's export per campaign and renter.

    ``status`` is ``duplicated`` when either side has more than one,
    ``matched`` when both have one, ``missing`` when only we have it and
    ``unexpected`` when only the provider has it.
    """
    keys = ["campaign_id", "renter_id"]
    ours = sent_rows(delivery_log).groupBy(*keys).agg(F.count(F.lit(1)).alias("ours"))
    theirs = (
        provider_export.dropDuplicates(["message_id"])
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("theirs"))
    )
    both = ours.join(theirs, keys, "full_outer").select(
        *keys,
        F.coalesce("ours", F.lit(0)).cast("bigint").alias("ours"),
        F.coalesce("theirs", F.lit(0)).cast("bigint").alias("theirs"),
    )
    status = (
        F.when((F.col("ours") > 1) | (F.col("theirs") > 1), "duplicated")
        .when((F.col("ours") == 1) & (F.col("theirs") == 1), "matched")
        .when(F.col("ours") == 1, "missing")
        .otherwise("unexpected")
    )
    return both.withColumn("status", status)


def campaign_outcomes(delivery_log: DataFrame, suppression: DataFrame, days: int = 7) -> DataFrame:
    """Renters reached per campaign and run date, and how many unsubscribed
    within ``days`` after their first send of that run.

    The time-bounded match joins on the renter *and* a day bucket: each
    unsubscribe is copied to the ``days + 1`` dates whose sends it can follow,
    so one renter with many rows on both sides compares only rows close in
    time rather than all pairs.
    """
    keys = ["campaign_id", "run_date", "renter_id"]
    sends = (
        delivery_log.where((F.col("outcome") == "sent") & F.col("renter_id").isNotNull())
        .groupBy(*keys)
        .agg(F.min("sent_at").alias("first_sent"))
        .withColumn("_day", utc_date("first_sent"))
    )
    unsubs = (
        suppression.where(
            (F.lower(F.trim(F.col("suppression_reason"))) == "unsubscribed")
            & F.col("renter_id").isNotNull()
            & F.col("suppressed_at").isNotNull()
        )
        .select("renter_id", "suppressed_at")
        .distinct()
    )
    span = F.sequence(
        utc_date(F.col("suppressed_at") - F.make_dt_interval(F.lit(days))), utc_date("suppressed_at")
    )
    buckets = unsubs.select(
        F.col("renter_id").alias("_rid"), F.col("suppressed_at").alias("_sup"), F.explode(span).alias("_bday")
    )
    cond = (
        (F.col("renter_id") == F.col("_rid"))
        & (F.col("_day") == F.col("_bday"))
        & (F.col("_sup") > F.col("first_sent"))
        & (F.col("_sup") <= F.col("first_sent") + F.make_dt_interval(F.lit(days)))
    )
    marked = sends.join(buckets, cond, "left").groupBy(*keys).agg(F.bool_or(F.col("_rid").isNotNull()).alias("_unsub"))
    agg = marked.groupBy("campaign_id", "run_date").agg(
        F.count(F.lit(1)).alias("reached"), count_where(F.col("_unsub")).alias("unsubscribed")
    )
    return agg.withColumn("unsubscribe_rate", ratio(F.col("unsubscribed"), F.col("reached")))


def failure_breakdown(delivery_log: DataFrame) -> DataFrame:
    """Failed recipients per campaign, status, error type and the provider's
    error code and message read from the JSON reply."""
    body = F.col("response_body")
    failed = delivery_log.where(F.col("outcome") == "failed").distinct()
    parsed = failed.select(
        "campaign_id",
        "status_code",
        "error_type",
        F.get_json_object(body, "$.error.code").try_cast("int").alias("error_code"),
        F.get_json_object(body, "$.error.message").alias("error_message"),
    )
    return parsed.groupBy("campaign_id", "status_code", "error_type", "error_code", "error_message").agg(
        F.count(F.lit(1)).alias("recipients")
    )


def retry_backlog(delivery_log: DataFrame) -> DataFrame:
    """Renters with a failed delivery and no successful one in the campaign."""
    failed = F.col("outcome") == "failed"
    agg = (
        delivery_log.where(F.col("renter_id").isNotNull())
        .groupBy("campaign_id", "renter_id")
        .agg(
            count_where(F.col("outcome") == "sent").alias("_sent"),
            F.count_distinct(F.when(failed, F.struct("run_date", "batch_id"))).alias("failures"),
            F.max(F.when(failed, F.col("sent_at"))).alias("last_failed_at"),
        )
    )
    return agg.where((F.col("_sent") == 0) & (F.col("failures") > 0)).select(
        "campaign_id", "renter_id", "failures", "last_failed_at"
    )


def provider_delivery_rates(provider_export: DataFrame) -> DataFrame:
    """Delivered share of provider-reported messages per campaign and report date."""
    status = F.lower(F.trim(F.col("status")))
    agg = (
        provider_export.dropDuplicates(["message_id"])
        .groupBy("campaign_id", utc_date("reported_at").alias("report_date"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            count_where(status == "delivered").alias("delivered"),
            count_where(status == "undelivered").alias("undelivered"),
            count_where(status == "expired").alias("expired"),
        )
    )
    other = F.col("messages") - F.col("delivered") - F.col("undelivered") - F.col("expired")
    return agg.select(
        "campaign_id", "report_date", "messages", "delivered", "undelivered", "expired",
        other.alias("other"), ratio(F.col("delivered"), F.col("messages")).alias("delivered_rate"),
    )
