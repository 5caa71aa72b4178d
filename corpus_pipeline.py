"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and works on all documents that the one before kept. All but
the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktally.llm.near_duplicates import near_duplicates
from ticktally.llm.packing import cut_pieces, pack
from ticktally.llm.storage import cut_lineage, new_folder
from ticktally.llm.substrings import remove_repeats
from ticktally.llm.toxicity import fit_toxicity, score_toxicity

_TOXIC = 0.7
#: Columns that stages read or bring up to date; all others only pass through.
_USED = ("doc_id", "text", "n_chars", "_row")


def _renamed(docs: DataFrame) -> DataFrame:
    """Documents with names for their other columns that no operator gives to its own."""
    return docs.toDF(*(x if x in _USED else f"other{place}" for place, x in enumerate(docs.columns)))


def _unnamed(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names again, from what an operator made of them."""
    return rows.select(*_renamed(docs).columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a model of the folder's labels holds for toxic.

    Null and empty texts stay. Without documents or labels of both kinds nothing is left out, nor if
    the model can't tell the two kinds apart.
    """
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    if not model.tells_apart:
        return docs
    return _unnamed(score_toxicity(_renamed(docs), model).where(F.col("toxicity") < _TOXIC), docs)


def _told_apart(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents, and the column that tells their rows apart.

    That is doc_id, unless it repeats or is null somewhere. Then it is a new column that numbers the
    rows in the order of doc_id, nulls last.
    """
    unclear = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    if unclear.isEmpty():
        return docs, "doc_id"
    ordered = docs.withColumn("_row", F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), "_row")
    return cut_lineage(ordered.withColumn("_row", F.monotonically_increasing_id())), "_row"


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group that shares most of its text, one with the smallest doc_id.

    Rows count one by one, also where they have the same doc_id.
    """
    rows, key = _told_apart(docs)
    copies = near_duplicates(rows, key=key).where(F.col(key) != F.col("component_id")).select(key).distinct()
    return rows.join(copies, key, "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out that occur more than once; no document is left out, though some may be empty.

    A column n_chars is brought up to date.
    """
    rows, key = _told_apart(docs)
    cut = _unnamed(remove_repeats(_renamed(rows), key=key), rows).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(cut_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written before the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = new_folder(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
