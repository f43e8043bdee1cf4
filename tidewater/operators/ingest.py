"""Turn topic records into typed rows, setting bad records aside.

Each ``parse_*`` function keeps the record's envelope and adds the parsed
fields plus ``reject_reason``: null for a good record, else the first reason
that applies.  ``accepted`` and ``quarantined`` split the result; both stay
lazy, so a job that needs only one side scans only what that side uses.
Parsing is JVM-side (``from_json``, ``split``, ``try_to_timestamp``) with a
fixed schema and never infers one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.provinces import valid_province_id
from tidewater.functions.times import duration_micros, parse_click_time, parse_event_time
from tidewater.schemas import CLICK_JSON, PAYMENT_JSON

_CLOSED = "_closed"
_ENVELOPE = ["key", "value", "topic", "partition", "offset", "timestamp"]

NOT_JSON = "not_json"
BAD_PROVINCE = "bad_province"
FIELD_COUNT = "field_count"
EMPTY_FIELD = "empty_field"
BAD_VALUE = "bad_value"
AHEAD = "ahead"
BEHIND = "behind"


def _json(text: Column, schema: T.StructType) -> Column:
    """``text`` as the field ``value`` of an object that goes on after it.

    The field behind it is read only if ``text`` is exactly one JSON value, so
    trailing text, a second object or a stray bracket leave it null.
    """
    whole = T.StructType([T.StructField("value", schema), T.StructField(_CLOSED, T.BooleanType())])
    return F.from_json(F.concat(F.lit('{"value":'), text, F.lit(f',"{_CLOSED}":true}}')), whole,
                       {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})


def _with_json(topic: DataFrame, schema: T.StructType) -> DataFrame:
    """The records with their value parsed into ``_j``, once for each record:
    Spark copies a plain column into every filter on it, but not one that comes
    out of ``explode``."""
    return topic.select(*_ENVELOPE, F.explode(F.array(_json(F.col("value").cast("string"), schema))).alias("_j"))


def _not_object(parsed: Column) -> Column:
    """True unless the text given to ``_json`` is one JSON object."""
    return parsed["value"].isNull() | parsed[_CLOSED].isNull()


def accepted(parsed: DataFrame, columns: list[str], allow: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose reject reason is null or in ``allow``, with ``columns``."""
    keep = F.col("reject_reason").isNull()
    if allow:
        keep = keep | F.col("reject_reason").isin(*allow)
    return parsed.where(keep).select(*columns)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Rejected records with their whole envelope and the reason."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(*_ENVELOPE, "reject_reason")


# --- clicks ---------------------------------------------------------------

def parse_clicks(topic: DataFrame, twelve_hour: bool = False) -> DataFrame:
    """Click JSON ``{"timestamp": ..., "page": ...}`` into ``event_time, page``.

    The time is ``dd-MM-yyyy HH:mm:ss:SSS`` in UTC (``twelve_hour`` reads the
    producer's hour field without AM/PM); missing or unreadable gives null.
    The page is kept exactly as sent: no trimming, no case folding.
    """
    return _with_json(topic, CLICK_JSON).select(
        *_ENVELOPE,
        F.when(_not_object(F.col("_j")), F.lit(NOT_JSON)).alias("reject_reason"),
        parse_click_time(F.col("_j.value.timestamp"), twelve_hour).alias("event_time"),
        F.col("_j.value.page").alias("page"),
    )


def guard_clock(parsed: DataFrame, ahead: str = "1 minute", behind: str = "1 hour") -> DataFrame:
    """Reject clicks whose own time cannot be right.

    A click is sent soon after it happens, so the append time bounds its event
    time: more than ``ahead`` after it or more than ``behind`` before it, the
    click is rejected with that reason.  Exactly at a limit it is good.
    """
    late = F.unix_micros("timestamp") - F.unix_micros("event_time")
    return parsed.withColumn("reject_reason", F.coalesce(
        "reject_reason", F.when(late < -duration_micros(ahead), F.lit(AHEAD)).when(late > duration_micros(behind), F.lit(BEHIND))))


def clicks(parsed: DataFrame) -> DataFrame:
    """Typed clicks ``partition, offset, timestamp, page`` from ``parse_clicks``."""
    return accepted(parsed.withColumnRenamed("timestamp", "arrival_time")
                    .withColumnRenamed("event_time", "timestamp"),
                    ["partition", "offset", "timestamp", "page"])


def valid_clicks(parsed: DataFrame) -> DataFrame:
    """Clicks with both a time and a page: the rows windows can count."""
    return clicks(parsed).where(F.col("timestamp").isNotNull() & F.col("page").isNotNull())


def strict(parsed: DataFrame, what: str) -> DataFrame:
    """Fail the query on the first rejected record instead of setting it aside."""
    bad = F.col("reject_reason").isNotNull()
    return parsed.where(F.when(bad, F.raise_error(F.concat(
        F.lit(f"malformed {what} record at partition "), F.col("partition").cast("string"),
        F.lit(", offset "), F.col("offset").cast("string"), F.lit(": "),
        F.col("reject_reason")))).otherwise(F.lit(True)))


# --- transactions ---------------------------------------------------------

_INTEGER = r"^[+-]?[0-9]+\z"
_EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?\z"


def parse_transactions(topic: DataFrame) -> DataFrame:
    """Headerless CSV ``account_id,amount,yyyy-MM-dd HH:mm:ss[.SSS]``.

    Exactly three comma-separated fields; integers are decimal digits with an
    optional sign; an empty field means null.  Reasons, first that applies:
    ``field_count``, ``empty_field``, ``bad_value``.
    """
    text = F.col("value").cast("string")
    fields = F.split(text, ",", -1)
    df = topic.select(*_ENVELOPE, fields.alias("_f"))
    a, m, t = (F.get(F.col("_f"), i) for i in range(3))

    def integer(s: Column) -> Column:
        return F.when(s.rlike(_INTEGER), s.try_cast("bigint"))

    time = F.when(t.rlike(_EVENT_TIME), parse_event_time(t))
    n = F.size(F.col("_f"))
    empty = (a == "") | (m == "") | (t == "")
    bad = (((a != "") & integer(a).isNull())
           | ((m != "") & integer(m).isNull())
           | ((t != "") & time.isNull()))
    return df.select(
        *_ENVELOPE,
        F.when(n != 3, F.lit(FIELD_COUNT))
         .when(empty, F.lit(EMPTY_FIELD))
         .when(bad, F.lit(BAD_VALUE)).alias("reject_reason"),
        integer(a).alias("account_id"),
        integer(m).alias("amount"),
        time.alias("transaction_time"),
        ((n == 3) & bad).alias("has_bad_value"),
    )


TRANSACTION_COLUMNS = ["partition", "offset", "account_id", "amount", "transaction_time"]


def transactions(parsed: DataFrame) -> DataFrame:
    """The typed table: good records, and records whose only flaw is an empty
    field (that field is null).  A record with any non-empty field that does
    not parse stays out, even when an empty field is its first reason."""
    return accepted(parsed.where(~F.col("has_bad_value")), TRANSACTION_COLUMNS, allow=(EMPTY_FIELD,))


def complete_transactions(parsed: DataFrame) -> DataFrame:
    """Records with all three fields present and valid: the rows reports sum."""
    return accepted(parsed, TRANSACTION_COLUMNS)


# --- payments -------------------------------------------------------------

def parse_payments(topic: DataFrame) -> DataFrame:
    """Payment JSON into ``createTime`` (text), ``orderId``, ``payAmount``,
    ``payPlatform``, ``provinceId``.  Reasons: ``not_json``, then
    ``bad_province`` for an id that is null or outside 0 to 6."""
    not_json = _not_object(F.col("_j"))
    return _with_json(topic, PAYMENT_JSON).select(
        *_ENVELOPE,
        F.when(not_json, F.lit(NOT_JSON))
         .when(~valid_province_id(F.col("_j.value.provinceId")), F.lit(BAD_PROVINCE)).alias("reject_reason"),
        *[F.col(f"_j.value.{f.name}").alias(f.name) for f in PAYMENT_JSON.fields],
    )


PAYMENT_COLUMNS = ["partition", "offset"] + [f.name for f in PAYMENT_JSON.fields]


def payments(parsed: DataFrame) -> DataFrame:
    """Every JSON-object payment; province ids are not checked here."""
    return accepted(parsed, PAYMENT_COLUMNS, allow=(BAD_PROVINCE,))


def located_payments(parsed: DataFrame) -> DataFrame:
    """Payments whose province id is 0 to 6."""
    return accepted(parsed, PAYMENT_COLUMNS)
