"""Fixed schemas of the raw inputs; nothing is inferred from data."""

from pyspark.sql import types as T

# Raw line stream: one record per received line.
TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("recv_ts", T.TimestampType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("feeder", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Metric updates: counter increments, meter marks, histogram samples, gauge readings.
METRIC_POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("point_ts", T.TimestampType()),
    T.StructField("value", T.LongType()),
    T.StructField("reading", T.StringType()),
])

# Metric registrations and removals.
SERIES_REGISTRY = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("scope", T.ArrayType(T.StringType())),
    T.StructField("metric_name", T.StringType()),
    T.StructField("variables", T.MapType(T.StringType(), T.StringType())),
])

# Report destinations.
REPORTER_SETTINGS = T.StructType([
    T.StructField("setting_id", T.LongType()),
    T.StructField("reporter", T.StringType()),
    T.StructField("cluster", T.StringType()),
    T.StructField("bootstrap_servers", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key_by", T.StringType()),
    T.StructField("interval_s", T.LongType()),
    T.StructField("props", T.MapType(T.StringType(), T.StringType())),
])

SCHEMAS = {
    "text_lines": TEXT_LINES,
    "metric_points": METRIC_POINTS,
    "series_registry": SERIES_REGISTRY,
    "reporter_settings": REPORTER_SETTINGS,
}
