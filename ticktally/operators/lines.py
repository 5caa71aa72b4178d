"""Line stream operators: de-duplication, tokenizing, validation, lateness.

Redelivered rows repeat every column of the original, so "one row per
line_id" is a ``distinct`` over the projected columns. Where only per-line counts are needed, the counts are
computed before de-duplication so any shuffle carries a few fixed-width
columns instead of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticktally.functions.text import count_emails, is_email, split_tokens
from ticktally.operators.dedupe import distinct_by_id

LINE_COLUMNS = ("line_id", "recv_ts", "shard", "line")


def distinct_lines(lines: DataFrame, columns=LINE_COLUMNS) -> DataFrame:
    """One row per line_id, keeping ``columns`` (which must include line_id)."""
    return distinct_by_id(lines, "line_id", columns)


def with_at_sign(lines: DataFrame) -> DataFrame:
    """Lines that can hold an address; filtering before de-duplication keeps
    the text shuffle to the small share of lines with an '@'."""
    return lines.filter(F.instr(F.col("line"), "@") > 0)


def tokenize(lines: DataFrame, keep=("recv_ts", "shard"),
             split: Callable[[Column], Column] = split_tokens,
             line: str = "line") -> DataFrame:
    """One row per token: line_id, pos (0-based), the ``keep`` columns, word.

    Lines of a plain feed have no line_id; their tokens then have none either.

    ``split`` maps the line column to an array of tokens; any column function
    fits, a built-in expression or a (pandas) UDF returning array<string>.
    """
    ids = ["line_id"] if "line_id" in lines.columns else []
    return lines.select(
        *ids, *keep,
        F.posexplode(split(F.col(line))).alias("pos", "word"))


TOKENS_AT_ONCE = 100_000


def tokenize_with(lines: DataFrame, tokenizer: Callable[[str], Iterable[tuple[str, int]]],
                  keep=()) -> DataFrame:
    """The ``keep`` columns, word and weight of every record that ``tokenizer`` makes of a line.

    ``tokenizer`` is any Python code that turns one line into (word, weight) pairs; it runs
    on the executors, on batch and streaming lines alike. Null lines are left out. Where a
    column expression can do the work, ``tokenize`` is faster.
    """
    keep = list(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words, weights = [], [], []
            for row, line in enumerate(batch["line"]):
                for word, weight in tokenizer(line.as_py()):
                    rows.append(row)
                    words.append(word)
                    weights.append(weight)
                if rows and (len(rows) >= TOKENS_AT_ONCE or row == batch.num_rows - 1):
                    kept = batch.select(keep).take(pa.array(rows, pa.int64())).columns if keep else []
                    yield pa.RecordBatch.from_arrays([*kept, pa.array(words, pa.string()), pa.array(weights, pa.int64())],
                                                     [*keep, "word", "weight"])
                    rows, words, weights = [], [], []

    schema = T.StructType([*(lines.schema[x] for x in keep), T.StructField("word", T.StringType()),
                           T.StructField("weight", T.LongType())])
    return lines.filter(F.col("line").isNotNull()).select(*keep, "line").mapInArrow(run, schema)


def email_tokens(lines: DataFrame, keep=("shard",)) -> DataFrame:
    """Tokens that are wholly an e-mail address: line_id, pos, ``keep``, address.

    Pass lines already narrowed by ``with_at_sign`` to skip lines without '@'.
    """
    toks = tokenize(lines, keep=keep)
    return (toks.filter(F.instr("word", "@") > 0)
            .filter(is_email(F.col("word")))
            .withColumnRenamed("word", "address"))


def rejected_tokens(line: Column) -> Column:
    """Number of tokens of a line that are no e-mail address; null for a null line."""
    tokens = split_tokens(line)
    return F.when(line.isNotNull(), F.size(tokens) - count_emails(tokens, line)).cast("long")


def line_validation(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Per distinct line: line_id, recv_ts, shard, tokens, accepted, rejected.

    Counts are taken on the raw rows (copies of a line have equal counts), so
    any de-duplicating shuffle moves only fixed-width columns. Pass
    ``deduplicate=False`` for lines already unique (such as a de-duplicated
    stream).
    """
    line = F.col("line")
    toks = split_tokens(line)
    n_tokens = F.when(line.isNull(), F.lit(0)).otherwise(F.size(toks))
    per_row = lines.select(
        "line_id", "recv_ts", "shard",
        n_tokens.cast("long").alias("tokens"),
        count_emails(toks, line).cast("long").alias("accepted"))
    if deduplicate:
        per_row = distinct_by_id(per_row, "line_id", per_row.columns)
    return per_row.withColumn("rejected", F.col("tokens") - F.col("accepted"))


def validation_summary(lines: DataFrame) -> DataFrame:
    """Per shard: tokens, accepted and rejected e-mail validations."""
    return (line_validation(lines).groupBy("shard")
            .agg(F.sum("tokens").alias("tokens"),
                 F.sum("accepted").alias("accepted"),
                 F.sum("rejected").alias("rejected")))


def reject_marks(lines: DataFrame) -> DataFrame:
    """One weighted meter mark per line: ts and the number of rejected tokens."""
    return (line_validation(lines).filter(F.col("rejected") > 0)
            .select(F.col("recv_ts").alias("ts"), F.col("shard"),
                    F.col("rejected").alias("weight")))


def late_lines(lines: DataFrame, delay_s: float = 10.0,
               chunk_lines: int = 1 << 16) -> DataFrame:
    """Lines whose recv_ts is more than ``delay_s`` behind the newest earlier line.

    The running maximum over arrival order is split into line_id ranges of
    ``chunk_lines``, and these into blocks of as many ranges. The maximum of all
    earlier blocks, of the earlier ranges in the block and of the earlier lines
    in the range give the newest line before, so no task sees the whole stream.
    """
    from ticktally.operators.counting import line_range

    ids = distinct_by_id(lines, "line_id", ("line_id", "recv_ts")) \
        .withColumn("_chunk", line_range("line_id", chunk_lines))
    chunk_max = ids.groupBy("_chunk").agg(F.max("recv_ts").alias("_cmax")) \
        .withColumn("_block", line_range("_chunk", chunk_lines))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = chunk_max.groupBy("_block").agg(F.max("_cmax").alias("_bmax")) \
        .select("_block", F.max("_bmax").over(earlier).alias("_before_block"))
    in_block = Window.partitionBy("_block").orderBy("_chunk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.withColumn("_in_block", F.max("_cmax").over(in_block)) \
        .join(blocks, "_block") \
        .select("_chunk", F.greatest("_in_block", "_before_block").alias("_before_chunk"))
    inner = Window.partitionBy("_chunk").orderBy("line_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.col("_before_chunk"), F.max("recv_ts").over(inner))
    delay_us = int(round(delay_s * 1_000_000))
    out = (ids.join(prefix, "_chunk", "left")
           .withColumn("newest_before", newest)
           .filter(F.unix_micros("recv_ts") < F.unix_micros("newest_before") - delay_us))
    return out.select(
        "line_id", "recv_ts", "newest_before",
        F.floor((F.unix_micros("newest_before") - F.unix_micros("recv_ts")) / 1000)
        .cast("long").alias("lag_ms"))


def partition_by_word(tokens: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Route tokens so that all rows of one word share a partition (keyBy)."""
    if num_partitions:
        return tokens.repartition(num_partitions, "word")
    return tokens.repartition("word")

