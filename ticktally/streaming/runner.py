"""Run streaming queries to completion over what is available, restartably.

Every query keeps its progress in a checkpoint folder, so a stopped job picks
up where it left off: the file sink's commit log and the state store make the
output exactly-once across stops, restarts and lost executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ticktally.sources.tables import read_stored


_STORE = "spark.sql.streaming.stateStore"
#: State on the executors' disks. It holds an entry for every id seen, which outgrows their memory.
_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk, unless the session names a state store."""
    own = {} if spark.conf.get(f"{_STORE}.providerClass", None) else \
        {name: value for name, value in _ON_DISK.items() if spark.conf.get(name, None) is None}
    for name, value in own.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in own:
            spark.conf.unset(name)


def run_available(writer, checkpoint: str, timeout_s: float | None = None,
                  trigger: dict | None = None):
    """Start ``writer`` and wait for it; by default it ends after what is available."""
    with state_on_disk(SparkSession.active()):
        q = writer.option("checkpointLocation", checkpoint) \
            .trigger(**(trigger or {"availableNow": True})).start()
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q


def write_files(stream: DataFrame, path: str, checkpoint: str, partition_by=(),
                mode: str = "append") -> None:
    """Append a stream to a parquet table (exactly once via the sink's log)."""
    w = stream.writeStream.format("parquet").option("path", path).outputMode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    run_available(w, checkpoint)


def write_changelog(stream: DataFrame, path: str, checkpoint: str,
                    output_mode: str = "update", trigger: dict | None = None,
                    send: Callable[[DataFrame], None] | None = None) -> None:
    """Write every micro-batch's emitted rows under ``batch_id=N``.

    A replayed batch overwrites its own folder, so the changelog stays
    exactly-once; ``latest_rows`` reads back the newest row per key. ``send``
    gets the stored rows of each batch; a replayed batch is sent again.
    """
    def write_batch(df: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batch_id={batch_id:010d}"
        df.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(folder)
        if send is not None:
            send(df.sparkSession.read.schema(df.schema).parquet(folder))

    run_available(stream.writeStream.outputMode(output_mode).foreachBatch(write_batch),
                  checkpoint, trigger=trigger)


def read_changelog(spark: SparkSession, path: str, schema) -> DataFrame:
    from pyspark.sql import types as T

    return read_stored(spark, path, T.StructType([*schema.fields, T.StructField("_batch", T.LongType())]))


def latest_rows(spark: SparkSession, path: str, schema, keys) -> DataFrame:
    """Newest emitted row per key of a changelog written by ``write_changelog``."""
    log = read_changelog(spark, path, schema)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in schema.fieldNames()
                                                       if c not in keys]),
                                             F.col("_batch")).alias("_r"))
    return latest.select(*keys, "_r.*").select(*schema.fieldNames())


def write_counted(stream: DataFrame, path: str, checkpoint: str, counters: dict[str, Column]) -> None:
    """Append a stream to a parquet table and keep counters of its rows beside it.

    ``counters`` are aggregates by name. They are observed while each micro-batch is
    written and stored under the batch's number, so a replayed batch counts once;
    ``counted_totals`` adds them up.
    """
    def write_batch(df: DataFrame, batch_id: int) -> None:
        seen = Observation()
        rows = df.observe(seen, *(value.alias(name) for name, value in counters.items())) if counters else df
        rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        if counters:
            counts = [(name, int(value or 0)) for name, value in seen.get.items()]
            df.sparkSession.createDataFrame(counts, "name string, total long").coalesce(1) \
                .write.mode("overwrite").parquet(f"{path}_counters/batch={batch_id}")

    run_available(stream.writeStream.foreachBatch(write_batch), checkpoint)


def counted_totals(spark: SparkSession, path: str) -> dict[str, int]:
    """The counters of ``write_counted`` over all batches so far."""
    counts = read_stored(spark, f"{path}_counters", "name string, total long")
    return {row.name: row.total for row in counts.groupBy("name").agg(F.sum("total").alias("total")).collect()}
