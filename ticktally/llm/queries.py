"""Ready-made runs of the operators over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktally.llm.language_model import fit_language_model, score_documents
from ticktally.llm.near_duplicates import near_duplicates
from ticktally.llm.neighbours import nearest_neighbours
from ticktally.llm.packing import cut_pieces, pack
from ticktally.llm.sharding import assign_shards, rendezvous_shard
from ticktally.llm.storage import new_folder
from ticktally.llm.substrings import remove_repeats
from ticktally.llm.token_counts import count_tokens
from ticktally.llm.tokens import decode, encode
from ticktally.llm.topk import top_products
from ticktally.llm.toxicity import fit_toxicity, score_toxicity
from ticktally.llm.warc import mark_revisits, read_archives, write_archives

_SHARDS = 24
_MOST_TOKENS = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written into ZIP-packed web archives and read back: what each record holds."""
    paths = write_archives(mark_revisits(_table(spark, folder, "pages")), new_folder(spark, "archives"))
    return read_archives(spark, paths).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: where each piece lies."""
    return pack(cut_pieces(_table(spark, folder, "documents")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows found for every 20th embedding."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    ids = encode(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    digest = F.sha2("ids", 256).alias("ids_sha256")
    digests = ids.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), digest)
    return decode(digests).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 24 equal shards, and where they would be with one shard more."""
    documents = _table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    records = documents.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard("doc_id", [1.0] * (_SHARDS + 1)).alias("grown_shard"),
    )
    return assign_shards(records, [1.0] * _SHARDS)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of all of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return score_documents(documents, fit_language_model(documents)).drop("text")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document loses with repeated runs of 35 words, and a digest of those it keeps."""
    cut = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    removed = F.col("n_removed").cast("long").alias("n_removed")
    return cut.select("doc_id", F.col("n_words").cast("long").alias("n_words"), removed, F.sha2(words, 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out third."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_toxicity(documents, labels.where(~held_out))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    predicted = (F.col("toxicity") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), predicted)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 85 % of their three-word shingles; the first of each is kept."""
    found = near_duplicates(_table(spark, folder, "documents"), words=3, similarity=0.85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def top_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 rows with the largest integer inner product for every 50th embedding."""
    return top_products(_table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 4096 tokens."""
    documents = _table(spark, folder, "documents")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counts = count_tokens(documents.select("doc_id", n_bytes, "text")).drop("text")
    return counts.withColumn("over_limit", F.col("n_tokens") > _MOST_TOKENS)
