"""Delivery of planned batches from the executors.

``send_batch(campaign_id, recipients, idempotency_key)`` is the caller's
provider client; it returns ``(status_code, body)`` or an object with
``status_code`` and ``body``, and may raise. It runs inside ``mapInArrow``
on the executors under this policy:

* a batch succeeds or fails as a whole; any 2xx is a success;
* only 429 is retried, at most ``max_retries`` times (6 calls by default),
  waiting a full-jitter exponential delay from ``base_seconds`` capped at
  ``max_seconds``;
* other statuses and exceptions are not retried; they fail that batch and
  delivery goes on with the next one.

Each batch's outcome is recorded in a file on shared storage before the next batch is
sent. A retried task skips the recorded batches, and a later run counts them too, so a
crash repeats at most the call that each sending task had open. The idempotency key (a
hash of the campaign and the batch's ids) lets a provider drop such a repeat. The delivery
log and the batch log are written from these records. Speculative execution must be off.

Once ``halt_after`` batches in a row fail, whichever tasks sent them, all tasks stop and the other
batches stay pending. The tasks also stop when another run has taken over the campaign.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
import json
import random
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.executor import ship_by_value
from audience_engine.operators.claims import Claim
from audience_engine.schemas import TABLE_DDL
from audience_engine.sources.shared_files import open_storage, qualified, write_whole

ship_by_value(__name__)

LOG_DDL = TABLE_DDL["delivery_log"]
LOG_COLUMNS = [
    "campaign_id", "run_date", "run_id", "batch_id", "renter_id", "outcome", "status_code",
    "attempts", "elapsed_ms", "error_type", "error", "response_body", "sent_at",
]
BATCH_LOG_DDL = TABLE_DDL["send_batches"]

#: One recorded batch. ``sent_at`` is in microseconds since 1970.
RECORD_DDL = (
    "campaign_id STRING, run_date DATE, run_id STRING, batch_id BIGINT, batch_index INT, recipients ARRAY<STRING>, "
    "ok BOOLEAN, status_code INT, attempts INT, elapsed_ms DOUBLE, error_type STRING, error STRING, "
    "response_body STRING, sent_at BIGINT"
)
FINISHED = "_finished"
HALTED = "_halted"
OUTCOMES = "_outcomes"
#: Failed batches in a row after which sending stops.
HALT_AFTER = 5


@dataclasses.dataclass(frozen=True)
class RetryPolicy:
    max_retries: int = 5
    base_seconds: float = 1.0
    max_seconds: float = 30.0

    def delay(self, retry: int, rng: random.Random) -> float:
        """Full-jitter wait before retry number ``retry`` (0-based)."""
        return rng.uniform(0.0, min(self.max_seconds, self.base_seconds * (2 ** retry)))


def idempotency_key(campaign_id: str, renter_ids: list[str]) -> str:
    digest = hashlib.sha256(campaign_id.encode())
    for rid in renter_ids:
        digest.update(b"\x00" + str(rid).encode())
    return digest.hexdigest()


def dry_run_sender(campaign_id: str, recipients: list[dict], idempotency_key: str):
    """A provider client that accepts every batch without contacting anyone."""
    return 200, {"accepted": len(recipients), "dry_run": True, "batch_ref": idempotency_key[:12]}


def _split_response(resp) -> tuple[int | None, object]:
    if isinstance(resp, tuple):
        status, body = resp
    else:
        status, body = getattr(resp, "status_code", None), getattr(resp, "body", None)
    return (None if status is None else int(status)), body


def call_with_policy(send: Callable, campaign_id: str, recipients: list[dict], key: str,
                     policy: RetryPolicy, sleep: Callable[[float], None], rng: random.Random) -> dict:
    """Send one batch under the retry policy; return its outcome fields."""
    started = time.perf_counter()
    attempts = 0
    status: int | None = None
    body: object = None
    error_type = error = None
    while True:
        attempts += 1
        try:
            status, body = _split_response(send(campaign_id, recipients, key))
        except Exception as exc:
            status, body = None, None
            error_type, error = type(exc).__name__, str(exc)
            break
        if status == 429 and attempts <= policy.max_retries:
            sleep(policy.delay(attempts - 1, rng))
            continue
        break
    ok = status is not None and 200 <= status <= 299
    if not ok and error_type is None:
        error_type, error = "HTTPError", f"provider returned {status}"
    if body is not None and not isinstance(body, str):
        try:
            body = json.dumps(body, sort_keys=True, default=str)
        except (TypeError, ValueError):  # the batch was sent, so its log row must be written
            body = str(body)
    return {
        "ok": ok,
        "status_code": status,
        "attempts": attempts,
        "elapsed_ms": round((time.perf_counter() - started) * 1000.0, 2),
        "error_type": None if ok else error_type,
        "error": None if ok else error,
        "response_body": body,
        "sent_at": time.time_ns() // 1000,
    }


def batch_number(run_id: str, attempt: str, batch_index: int) -> int:
    """A batch id that no other batch of any run has."""
    digest = hashlib.sha256("\x00".join([run_id, attempt, str(batch_index)]).encode()).digest()
    return int.from_bytes(digest[:8], "big") >> 1


def make_batch_sender(send_batch: Callable, records: str, campaign_id: str, run_id: str, run_date: dt.date,
                      policy: RetryPolicy, seconds_between_calls: float = 0.0,
                      sleep: Callable[[float], None] | None = None, seed: int | None = None,
                      halt_after: int = HALT_AFTER, claim: Claim | None = None):
    """The function given to ``mapInArrow``: sends batches, records each in the folder
    ``records``, and returns their numbers. Only the recipients of the batch being sent are
    Python objects, so the memory does not grow with the campaign."""

    def exists(storage: fs.FileSystem, path: str) -> bool:
        return storage.get_file_info(path).type != fs.FileType.NotFound

    def provider_is_down(storage: fs.FileSystem, folder: str, own: list[list]) -> bool:
        """Whether the last batches of all tasks failed. Each task keeps its latest outcomes in a file."""
        write_whole(storage, f"{folder}/{OUTCOMES}/{TaskContext.get().partitionId()}", json.dumps(own).encode())
        if own[-1][1]:
            return False
        latest = []
        for file in storage.get_file_info(fs.FileSelector(f"{folder}/{OUTCOMES}")):
            if not file.base_name.startswith("."):
                with storage.open_input_stream(file.path) as outcomes:
                    latest += json.loads(outcomes.read())
        latest = sorted(latest)[-halt_after:]
        return len(latest) == halt_after and not any(ok for _, ok in latest)

    def send_partition(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = random.Random(seed)
        wait = sleep or time.sleep
        storage, folder = open_storage(records)
        next_call = time.monotonic()
        outcomes: list[list] = []
        for frame in frames:
            for number, recipients in zip(frame["batch_id"], frame["recipients"], strict=True):
                batch_index = number.as_py()
                path = f"{folder}/batch-{batch_index:010d}.json"
                if exists(storage, path):
                    continue
                if exists(storage, f"{folder}/{HALTED}") or (claim and not claim.held()):
                    return
                people = recipients.as_py()
                ids = [p.get("renter_id") for p in people]
                if (early := next_call - time.monotonic()) > 0:
                    wait(early)
                next_call = time.monotonic() + seconds_between_calls
                key = idempotency_key(campaign_id, ids)
                result = call_with_policy(send_batch, campaign_id, people, key, policy, wait, rng)
                record = {
                    "campaign_id": campaign_id, "run_date": run_date.isoformat(), "run_id": run_id,
                    "batch_id": batch_number(run_id, folder, batch_index), "batch_index": batch_index,
                    "recipients": ids, **result,
                }
                write_whole(storage, path, json.dumps(record).encode())
                outcomes = [*outcomes, [result["sent_at"], result["ok"]]][-halt_after:]
                if provider_is_down(storage, folder, outcomes):
                    write_whole(storage, f"{folder}/{HALTED}", b"")
            yield frame.select(["batch_id"])

    return send_partition


def check_no_speculation(spark: SparkSession) -> None:
    if spark.sparkContext.getConf().get("spark.speculation", "false").lower() == "true":
        raise RuntimeError("delivery needs spark.speculation=false: a speculative task would resend")


def send_batches(payloads: DataFrame, send_batch: Callable, records: str, *, campaign_id: str,
                 run_id: str, run_date: dt.date, policy: RetryPolicy = RetryPolicy(),
                 concurrency: int = 4, calls_per_second: float = 50.0,
                 sleep: Callable[[float], None] | None = None, seed: int | None = None,
                 halt_after: int = HALT_AFTER, claim: Claim | None = None) -> bool:
    """Send ``payloads`` and record every batch in the folder ``records``. Returns whether all
    were sent: false if the provider is down or another run took over.

    Batches are dealt in turn to ``concurrency`` tasks, each sending its own in order.
    Together they start at most ``calls_per_second`` batches; retries wait longer.
    """
    spark = payloads.sparkSession
    check_no_speculation(spark)
    if concurrency < 1 or calls_per_second <= 0 or halt_after < 1:
        raise ValueError("concurrency, calls_per_second and halt_after must be positive")
    records = qualified(spark, records)
    storage, folder = open_storage(records)
    storage.create_dir(f"{folder}/{OUTCOMES}", recursive=True)
    fn = make_batch_sender(send_batch, records, campaign_id, run_id, run_date, policy,
                           concurrency / calls_per_second, sleep, seed, halt_after, claim)
    dealt = payloads.select("batch_id", "recipients").repartitionById(
        concurrency, (F.col("batch_id") % concurrency).cast("int"))
    dealt.sortWithinPartitions("batch_id").mapInArrow(fn, "batch_id BIGINT").write.format("noop").mode(
        "overwrite").save()
    halted = storage.get_file_info(f"{folder}/{HALTED}").type != fs.FileType.NotFound
    return not halted and (claim is None or claim.held())


def unfinished(spark: SparkSession, root: str) -> list[str]:
    """The record folders under ``root`` whose batches are not all in the logs and the ledger."""
    root = qualified(spark, root)
    storage, folder = open_storage(root)
    found = storage.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    names = sorted(f.base_name for f in found if f.type == fs.FileType.Directory)
    marks = storage.get_file_info([f"{folder}/{name}/{FINISHED}" for name in names])
    return [name for name, mark in zip(names, marks, strict=True) if mark.type == fs.FileType.NotFound]


def mark_finished(spark: SparkSession, records: str) -> None:
    storage, folder = open_storage(qualified(spark, records))
    write_whole(storage, f"{folder}/{FINISHED}", b"")


def read_records(spark: SparkSession, records: str) -> DataFrame:
    return spark.read.schema(RECORD_DDL).json(records).withColumn("sent_at", F.timestamp_micros("sent_at"))


def recipient_rows(records: DataFrame) -> DataFrame:
    """A delivery log row for each recipient of the recorded batches."""
    outcome = F.when(F.col("ok"), "sent").otherwise("failed")
    return records.withColumn("outcome", outcome).withColumn("renter_id", F.explode("recipients")).select(*LOG_COLUMNS)


def batch_rows(records: DataFrame) -> DataFrame:
    """A batch log row for each recorded batch."""
    return records.select(
        "batch_id", "campaign_id", "run_id", "batch_index", F.size("recipients").alias("batch_size"),
        "status_code", "attempts", "elapsed_ms", "error_type", "error",
        F.when(~F.col("ok"), F.col("recipients")).alias("failed_ids"), "sent_at",
    )


def skipped_rows(plan: DataFrame, campaign_id: str, run_id: str, run_date: dt.date) -> DataFrame:
    """Log rows for planned recipients that are not sent (ledger hits, repeats, no id)."""
    log = plan.where(F.col("disposition") != "pending").select(
        F.lit(campaign_id).alias("campaign_id"),
        F.lit(run_date).cast("date").alias("run_date"),
        F.lit(run_id).alias("run_id"),
        F.lit(None).cast("bigint").alias("batch_id"),
        "renter_id",
        F.lit("skipped").alias("outcome"),
        F.lit(None).cast("int").alias("status_code"),
        F.lit(None).cast("int").alias("attempts"),
        F.lit(None).cast("double").alias("elapsed_ms"),
        F.lit(None).cast("string").alias("error_type"),
        F.lit(None).cast("string").alias("error"),
        F.lit(None).cast("string").alias("response_body"),
        F.current_timestamp().alias("sent_at"),
    )
    return log


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Every log row under ``log_path``, whatever the folder nesting (runs
    and attempts each write a folder of their own)."""
    try:
        return spark.read.option("recursiveFileLookup", "true").schema(LOG_DDL).parquet(log_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], LOG_DDL)
