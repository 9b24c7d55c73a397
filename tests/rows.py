"""Small hand-built tables for rule tests.

The defaults describe one renter who passes every rule on the default run
date 2025-04-29; each test overrides one field. All values are made up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from audience_engine.schemas import TABLE_DDL

UTC = dt.timezone.utc
RUN_DATE = dt.date(2025, 4, 29)


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def profile(renter_id="r_1", **over):
    row = dict(renter_id=renter_id, email=f"{renter_id}@example.com", phone="+15555550100",
               last_login=ts(2025, 1, 15, 10), subscription_status="churned", sms_consent=True,
               email_consent=True, dnd_until=None, created_at=ts(2024, 1, 1))
    row.update(over)
    return row


def searches(renter_id="r_1", n=3, start=ts(2025, 3, 15, 12), event_type="search"):
    return [dict(renter_id=renter_id, event_type=event_type, event_timestamp=start + dt.timedelta(days=i),
                 property_id="p_1", channel="web", utm_source="x") for i in range(n)]


def score(renter_id="r_1", p=0.5, version="v1", at=ts(2025, 4, 29, 4)):
    return dict(renter_id=renter_id, predicted_conversion_probability=p, model_version=version, scored_at=at)


def suppression(renter_id="r_1", reason="unsubscribed", at=ts(2025, 1, 1)):
    return dict(renter_id=renter_id, suppression_reason=reason, suppressed_at=at)


def frame(spark, table, rows):
    schema = T.StructType.fromDDL(TABLE_DDL[table])
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)
