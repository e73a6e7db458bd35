"""Parse object-created event notifications from an object store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    from_json,
    lit,
    posexplode,
)

from lakeweir.functions import keys
from lakeweir.functions.columns import ColumnOrName
from lakeweir.operators.fields import with_columns_evaluated_once

_S3_TYPE_TEMPLATE = "struct<bucket: struct<name: string>, object: struct<key: string, size: bigint, {etag}: string>>"
_RECORDS_TYPE = f"array<struct<eventname: string, eventtime: timestamp, s3: {_S3_TYPE_TEMPLATE.format(etag='etag')}>>"
_BODY_SCHEMA = f"Records array<struct<eventName: string, eventTime: timestamp, s3: {_S3_TYPE_TEMPLATE.format(etag='eTag')}>>"

NOTIFICATION_SCHEMA = (
    f"message_id bigint, received_at timestamp, records {_RECORDS_TYPE}"
)


def parse_body(body: ColumnOrName) -> Column:
    """Parse the ``records`` array from a queue message's JSON body. Return null if it cannot be parsed."""
    return from_json(body, _BODY_SCHEMA)["Records"].cast(_RECORDS_TYPE)


def decode(notifications: DataFrame) -> DataFrame:
    """Explode notifications into one row per object event, with the object key URL-decoded.

    Supports batch and streaming DataFrames. A missing event time defaults to the message's ``received_at``.
    Malformed keys never raise an error.
    """
    records = notifications.select(
        "message_id", "received_at", posexplode("records").alias("record_no", "record")
    )
    events = with_columns_evaluated_once(
        records, object_key=keys.form_decode("record.s3.object.key")
    ).select(
        "message_id",
        "received_at",
        "record_no",
        col("record.s3.bucket.name").alias("bucket"),
        "object_key",
        coalesce("record.eventtime", "received_at").alias("event_time"),
        "record.s3.object.size",
        "record.s3.object.etag",
    )
    uri = concat(lit("s3://"), "bucket", lit("/"), "object_key")
    return events.withColumns(
        {"uri": uri, "in_landing_zone": keys.is_in_landing_zone()}
    )


def extract_deliveries(notifications: DataFrame) -> DataFrame:
    """Return one row per write to the landing zone, deduplicated on ``(object_key, event_time)``.

    Each row includes the maximum reported ``size``, the earliest receipt time (``first_received``) and the
    distinct message count (``messages``).
    """
    return (
        decode(notifications)
        .filter("in_landing_zone")
        .groupBy("object_key", "event_time")
        .agg(
            F.max("size").alias("size"),
            F.min("received_at").alias("first_received"),
            count_distinct("message_id").alias("messages"),
        )
    )
