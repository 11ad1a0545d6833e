"""Declared schemas of the inputs and of the tables the jobs produce."""

from pyspark.sql import types as T

PARAM_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("float_value", T.DoubleType()),
    T.StructField("double_value", T.DoubleType()),
])

EVENT_PARAM = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", PARAM_VALUE),
])

ECOMMERCE = T.StructType([
    T.StructField("purchase_revenue", T.DoubleType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("total_item_quantity", T.LongType()),
])

DEVICE = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("operating_system", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("language", T.StringType()),
])

GEO = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
])

# One row per collected event, as exported by the web tag.
EVENTS = T.StructType([
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
    T.StructField("event_server_timestamp_offset", T.LongType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ecommerce", ECOMMERCE),
    T.StructField("user_first_touch_timestamp", T.LongType()),
    T.StructField("event_bundle_sequence_id", T.LongType()),
    T.StructField("device", DEVICE),
    T.StructField("geo", GEO),
    T.StructField("platform", T.StringType()),
])

# One row per exported journey.
PATH_EXPORTS = T.StructType([
    T.StructField("journey_id", T.StringType()),
    T.StructField("conversion_date", T.DateType()),
    T.StructField("conversion_timestamp", T.TimestampType()),
    T.StructField("path_channels", T.StringType()),
    T.StructField("path_timestamps", T.StringType()),
    T.StructField("conversion", T.BooleanType()),
    T.StructField("conversions_in_session", T.LongType()),
    T.StructField("conversion_value", T.DoubleType()),
])

# One row per test of an ordered channel rule.
CHANNEL_RULES = T.StructType([
    T.StructField("test_id", T.LongType()),
    T.StructField("rule_set", T.StringType()),
    T.StructField("rule_order", T.IntegerType()),
    T.StructField("channel", T.StringType()),
    T.StructField("clause", T.IntegerType()),
    T.StructField("field", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("value", T.StringType()),
])

# A traffic touch inside a session. The timestamp comes first so that the
# natural struct order sorts touches by time.
TOUCH = T.StructType([
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("medium", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("is_entrance", T.LongType()),
    T.StructField("ignore_referrer", T.LongType()),
])

SESSIONS = T.StructType([
    T.StructField("ga_client_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("touches", T.ArrayType(TOUCH)),
    T.StructField("conversions", T.LongType()),
    T.StructField("conversion_value", T.DoubleType()),
])
