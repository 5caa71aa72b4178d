"""Jobs that maintain stored tables: ingests and day-by-day merges.

Stored tables go to a fresh folder under the session's shared folder
(``spark.checkpoint.dir``); each job returns the stored table read back.
The building blocks take explicit paths so a scheduled pipeline can point
them at its own long-lived locations and resume from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticktally.functions.names import labels_json
from ticktally.functions.time import utc_date
from ticktally.operators import lines as L
from ticktally.operators import registry as R
from ticktally.operators.metrics import quarantine
from ticktally.session import run_dir
from ticktally.sources import read_input
from ticktally.sources.tables import read_stored
from ticktally.streaming.jobs import (
    POINT_COLUMNS,
    REGISTRY_COLUMNS,
    ingest_points,
    ingest_registry,
)

# ---------------------------------------------------------------- ingest


def points_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Metric updates stored once each, partitioned by UTC date of point_ts."""
    base = run_dir(spark, "points_ingest")
    stored = ingest_points(spark, folder, f"{base}/points", f"{base}/_checkpoint")
    return stored.select(*POINT_COLUMNS)


def registry_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Registry events stored once each, variables as sorted JSON."""
    base = run_dir(spark, "registry_ingest")
    return ingest_registry(spark, folder, f"{base}/registry", f"{base}/_checkpoint") \
        .select(*REGISTRY_COLUMNS)


def write_point_quarantine(spark: SparkSession, folder: str, out: str) -> None:
    """Split distinct updates into ``out/clean`` and ``out/quarantined`` tables."""
    points = read_input(spark, folder, "metric_points")
    events = R.distinct_events(read_input(spark, folder, "series_registry"))
    q = quarantine(points, events)
    full = points.select(*POINT_COLUMNS).distinct().join(q.select("point_id", "copies", "reason"),
                                                         "point_id")
    full.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite") \
        .parquet(f"{out}/clean")
    full.filter(F.col("reason").isNotNull()).write.mode("overwrite") \
        .parquet(f"{out}/quarantined")


def write_registry_quarantine(spark: SparkSession, folder: str, out: str) -> None:
    """Write registry events that changed nothing to ``out`` (a quarantine table)."""
    outcomes = R.event_outcomes(read_input(spark, folder, "series_registry"))
    outcomes.filter(F.col("outcome").isin("no_op_remove", "unsupported_kind", "unknown_action")) \
        .write.mode("overwrite").parquet(out)


# ---------------------------------------------------------------- day merges


def merge_days(rows: DataFrame, path: str) -> None:
    """Put whole days into a table partitioned by ``day``, in place of what it holds for them.

    Spark swaps only the partitions of the days in ``rows``, so merging a day again
    changes nothing, and a day with late rows is replaced by its new state.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


WORD_DAYS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("day", T.DateType()),
])


def merge_word_totals(lines: DataFrame, path: str) -> None:
    """Merge the UTC days of ``lines`` into a table with a row per day and word.

    ``lines`` holds all lines of its days. Copies of a line share its receive time,
    so they are dropped within their day.
    """
    unique = L.distinct_lines(lines, ("line_id", "recv_ts", "line"))
    words = L.tokenize(unique.withColumn("day", utc_date(F.col("recv_ts"))), keep=("day",))
    merge_days(words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n")), path)


def stored_word_totals(spark: SparkSession, path: str) -> DataFrame:
    """Total and last day of every word over all merged days."""
    return read_stored(spark, path, WORD_DAYS).groupBy("word").agg(
        F.sum("n").alias("total"), F.max("day").alias("last_date"))


def word_totals_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals kept in a stored table, merged one UTC day of lines at a time."""
    table = run_dir(spark, "word_totals_upsert")
    merge_word_totals(read_input(spark, folder, "text_lines"), table)
    return stored_word_totals(spark, table)


SERIES_DAYS = (
    "series_id string, last_action string, removed boolean, start struct<at: timestamp, id: bigint, kind: string>, "
    "added struct<at: timestamp, id: bigint, qualified_name: string, labels: string>, day date")


def merge_live_series(registry: DataFrame, path: str) -> None:
    """Merge the UTC days of registry events into a table with a row per day and series.

    A row tells what the day did to the series: its last action, whether it was
    removed, its first add after that (``start``) and its latest add (``added``).
    ``registry`` holds all events of its days.
    """
    events = R.distinct_events(registry).filter(
        F.col("kind").isin(*R.SUPPORTED_KINDS) & F.col("action").isin("add", "remove"))
    named = R.with_names(events).select(
        "series_id", utc_date(F.col("event_ts")).alias("day"), "action", "kind", "qualified_name",
        F.struct(F.col("event_ts").alias("at"), F.col("event_id").alias("id")).alias("o"), labels_json(F.col("labels")).alias("labels"))
    is_add = F.col("action") == "add"
    day = Window.partitionBy("series_id", "day")
    removed = F.max(F.when(~is_add, F.col("o"))).over(day)
    rows = named.withColumn("removed", removed).groupBy("series_id", "day").agg(
        F.max_by("action", "o").alias("last_action"), F.first("removed").isNotNull().alias("removed"),
        F.min(F.when(is_add & (F.col("removed").isNull() | (F.col("o") > F.col("removed"))), F.struct("o.at", "o.id", "kind"))).alias("start"),
        F.max(F.when(is_add, F.struct("o.at", "o.id", "qualified_name", "labels"))).alias("added"))
    merge_days(rows, path)


def stored_live_series(spark: SparkSession, path: str) -> DataFrame:
    """The series that are registered after all merged days.

    A lifetime starts with the first add since the last day that removed the series.
    """
    days = read_stored(spark, path, SERIES_DAYS)
    removed = days.filter("removed").groupBy("series_id").agg(F.max("day").alias("_removed"))
    since = F.col("_removed").isNull() | (F.col("day") >= F.col("_removed"))
    return days.join(removed, "series_id", "left").groupBy("series_id").agg(
        F.max_by("last_action", "day").alias("last_action"), F.min(F.when(since, F.col("start"))).alias("start"),
        F.max("added").alias("added")).filter("last_action = 'add'").select(
            "series_id", "start.kind", F.col("start.at").alias("added_at"), "added.qualified_name", "added.labels")


def live_series_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Currently registered series kept in a stored table, merged day by day."""
    table = run_dir(spark, "live_series_upsert")
    merge_live_series(read_input(spark, folder, "series_registry"), table)
    return stored_live_series(spark, table)
