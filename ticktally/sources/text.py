"""Raw text line sources: one record per line, as a line stream delivers it.

Files of text are read with ``spark.read.text`` / ``spark.readStream.text``;
a socket feeder maps to ``readStream.format("socket")``. Lines get the
columns the jobs expect: recv_ts (receive time: processing time, as a live
feed stamps it), shard, feeder and line. The batch reader also numbers lines
(line_id, increasing in file order); a raw stream carries no delivery id, so
its lines are counted as they come and are not de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_lines(raw: DataFrame, shard: int) -> DataFrame:
    ids = [] if raw.isStreaming else [F.monotonically_increasing_id().alias("line_id")]
    return raw.select(*ids,
                      F.current_timestamp().alias("recv_ts"),
                      F.lit(shard).cast("int").alias("shard"),
                      F.lit(None).cast("string").alias("feeder"),
                      F.regexp_replace("value", "\\r\\z", "").alias("line"))


def read_text_lines(spark: SparkSession, path: str, shard: int = 0) -> DataFrame:
    """Lines of text files, ids increasing in file order within each file split."""
    return _as_lines(spark.read.text(path, lineSep="\n"), shard)


def stream_text_lines(spark: SparkSession, folder: str, shard: int = 0,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder``, as a stream.

    A line ends at a line feed only; one carriage return right before it is dropped.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _as_lines(reader.text(folder), shard)


def stream_socket_lines(spark: SparkSession, host: str, port: int, shard: int = 0) -> DataFrame:
    """Lines from a TCP feeder (Spark's socket source: not replayable, for trials)."""
    raw = spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
    return _as_lines(raw, shard)
