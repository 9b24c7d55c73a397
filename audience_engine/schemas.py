"""Declared schemas of the input and output tables, as Spark DDL."""

from __future__ import annotations

from pyspark.sql import types as T

TABLE_DDL: dict[str, str] = {
    "renter_activity": (
        "renter_id STRING, event_type STRING, event_timestamp TIMESTAMP, "
        "property_id STRING, channel STRING, utm_source STRING"
    ),
    "renter_profiles": (
        "renter_id STRING, email STRING, phone STRING, last_login TIMESTAMP, "
        "subscription_status STRING, sms_consent BOOLEAN, email_consent BOOLEAN, "
        "dnd_until TIMESTAMP, created_at TIMESTAMP"
    ),
    "suppression_list": "renter_id STRING, suppression_reason STRING, suppressed_at TIMESTAMP",
    "renter_send_scores": (
        "renter_id STRING, predicted_conversion_probability DOUBLE, model_version STRING, "
        "scored_at TIMESTAMP"
    ),
    "segments": (
        "id STRING, campaign_id STRING, sql_template STRING, model_table STRING, "
        "model_version_pin STRING, threshold DOUBLE, freshness_sla DOUBLE, on_model_missing STRING"
    ),
    "campaign_runs": (
        "campaign_id STRING, run_date DATE, audience_size BIGINT, total_sent BIGINT, "
        "total_failed BIGINT, total_skipped BIGINT, elapsed_seconds DOUBLE"
    ),
    "dag_runs": (
        "run_id STRING, campaign_id STRING, run_date DATE, try_number INT, "
        "started_at TIMESTAMP, ended_at TIMESTAMP, state STRING"
    ),
    "send_batches": (
        "batch_id BIGINT, campaign_id STRING, run_id STRING, batch_index INT, batch_size INT, "
        "status_code INT, attempts INT, elapsed_ms DOUBLE, error_type STRING, error STRING, "
        "failed_ids ARRAY<STRING>, sent_at TIMESTAMP"
    ),
    "delivery_log": (
        "campaign_id STRING, run_date DATE, run_id STRING, batch_id BIGINT, renter_id STRING, "
        "outcome STRING, status_code INT, attempts INT, elapsed_ms DOUBLE, error_type STRING, "
        "error STRING, response_body STRING, sent_at TIMESTAMP"
    ),
    "provider_export": (
        "message_id STRING, campaign_id STRING, renter_id STRING, status STRING, "
        "reported_at TIMESTAMP"
    ),
    "message_log": (
        "message_id STRING, campaign_id STRING, run_id STRING, batch_id BIGINT, renter_id STRING, "
        "accepted_at TIMESTAMP"
    ),
    "sent_ledger_docs": "doc_path STRING, written_at TIMESTAMP, body STRING",
}

#: The sent ledger: one row per campaign and renter already reached.
LEDGER_DDL = "campaign_id STRING, renter_id STRING"

#: The activity table as stored by the ingest jobs.
STORED_ACTIVITY_DDL = TABLE_DDL["renter_activity"] + ", event_date DATE"


def schema(name: str) -> T.StructType:
    """StructType of a known table (needs an active session)."""
    return T.StructType.fromDDL(TABLE_DDL[name])
