"""Fixed schemas of every record and table.  Nothing is ever inferred."""

from pyspark.sql import types as T

# A message-log record, in the shape Spark's Kafka source yields.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# JSON payload of a click.  The time is read as text and parsed afterwards so
# a bad time only nulls that field.
CLICK_JSON = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("page", T.StringType()),
])

CLICKS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("page", T.StringType()),
])

CLICK_STATS = T.StructType([
    T.StructField("windowStart", T.TimestampType()),
    T.StructField("windowEnd", T.TimestampType()),
    T.StructField("page", T.StringType()),
    T.StructField("count", T.LongType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("amount", T.LongType()),
    T.StructField("transaction_time", T.TimestampType()),
])

SPEND_REPORT = T.StructType([
    T.StructField("account_id", T.LongType(), False),
    T.StructField("log_ts", T.TimestampType(), False),
    T.StructField("amount", T.LongType(), False),
])

PAYMENT_JSON = T.StructType([
    T.StructField("createTime", T.StringType()),
    T.StructField("orderId", T.LongType()),
    T.StructField("payAmount", T.DoubleType()),
    T.StructField("payPlatform", T.IntegerType()),
    T.StructField("provinceId", T.IntegerType()),
])

PROVINCE_TOTALS = T.StructType([
    T.StructField("province", T.StringType()),
    T.StructField("pay_amount", T.DoubleType()),
])

# Exported documents of the province-total indices.
DOCUMENTS = T.StructType([
    T.StructField("_index", T.StringType()),
    T.StructField("_id", T.StringType()),
    T.StructField("_version", T.LongType()),
    T.StructField("_source", T.StringType()),
])

ACCOUNT_SERIES = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.LongType()),
])

SPEND_KEY = ["account_id", "log_ts"]
DOCUMENT_KEY = ["_index", "_id"]
RECORD_ID = ["partition", "offset"]
