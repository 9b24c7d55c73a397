"""Legacy sent-ledger documents: JSON objects from campaign id to renter ids.

A document is valid when its whole text parses as JSON and is an object whose
values are all arrays of strings. The check (``json`` from the standard library) reads
one document at a time and hands it on before the next; the documents are then read
with Spark's own ``from_json`` and exploded to ``(campaign_id, renter_id)``
pairs. Invalid documents go to a quarantine frame with their path and reason.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine.functions.executor import ship_by_value

ship_by_value(__name__)

CHECK_TYPE = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("normalized", T.StringType()),
])
CHECK_ARROW = pa.struct([("valid", pa.bool_()), ("reason", pa.string()), ("normalized", pa.string())])


def check_ledger_text(text: str | None) -> tuple[bool, str | None, str | None]:
    """``(valid, reason, normalized)`` for one document.

    ``normalized`` is the document re-serialised with any repeated campaign
    key merged into one array, so it parses into a map without key clashes.
    """
    if text is None:
        return False, "empty body", None
    pairs_seen: list[list[tuple[str, object]]] = []

    def keep_pairs(pairs):
        pairs_seen.append(pairs)
        return dict(pairs)

    try:
        obj = json.loads(text, object_pairs_hook=keep_pairs)
    except (ValueError, RecursionError) as exc:
        return False, f"not JSON: {exc.__class__.__name__}", None
    if not isinstance(obj, dict):
        return False, f"top level is {type(obj).__name__}, not an object", None
    merged: dict[str, list[str]] = {}
    for key, value in pairs_seen[-1]:
        if not isinstance(value, list):
            return False, f"value of {key!r} is not an array", None
        if not all(isinstance(v, str) for v in value):
            return False, f"array of {key!r} holds a non-string", None
        merged.setdefault(key, []).extend(value)
    return True, None, json.dumps(merged)


def check_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents with their check, each in a batch of its own."""
    for batch in batches:
        for i in range(batch.num_rows):
            valid, reason, normalized = check_ledger_text(batch["body"][i].as_py())
            check = pa.array([{"valid": valid, "reason": reason, "normalized": normalized}], CHECK_ARROW)
            document = batch.slice(i, 1)
            yield pa.RecordBatch.from_arrays(
                [document["doc_path"], document["written_at"], check], ["doc_path", "written_at", "_check"]
            )


def checked_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_check`` struct column ``(valid, reason, normalized)``."""
    docs = docs.select("doc_path", "written_at", "body")
    kinds = T.StructType([docs.schema["doc_path"], docs.schema["written_at"], T.StructField("_check", CHECK_TYPE)])
    return docs.mapInArrow(check_documents, kinds)


def import_ledger(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read legacy ledger documents into distinct pairs plus a quarantine.

    Returns ``(pairs, quarantine)``: ``pairs`` has ``campaign_id, renter_id``;
    ``quarantine`` lists ``doc_path, written_at, reason`` of invalid documents.
    Stale copies such as ``.bak`` files add nothing new, since pairs are distinct.
    """
    checked = checked_documents(docs)
    valid = checked.where(F.col("_check.valid"))
    as_map = F.from_json(F.col("_check.normalized"), "map<string,array<string>>")
    entries = valid.select(F.explode(as_map).alias("campaign_id", "_ids"))
    pairs = entries.select("campaign_id", F.explode("_ids").alias("renter_id")).distinct()
    quarantine = checked.where(~F.col("_check.valid")).select(
        "doc_path", "written_at", F.col("_check.reason").alias("reason")
    )
    return pairs, quarantine
