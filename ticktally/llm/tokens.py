"""Token ids of whole texts as a column, and back."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from ticktally.llm.arrow import batch_slices
from ticktally.llm.bpe import codec, read_vocabulary


def default_vocabulary() -> str:
    """The tokenizer file used unless another is given; ``TOKENIZER_DIR`` names its folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, vocabulary: str | None = None, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each text, packed as little-endian unsigned 32-bit integers.

    The whole text is encoded; no tokens are added around it, and the string of a special token in a
    text becomes that token. A null or empty text has no ids (an empty value, not null). A column
    already called ``ids`` is replaced; all other columns and repeated rows stay as they are.
    """
    words = read_vocabulary(vocabulary or default_vocabulary())

    def run(batches):
        for batch in (part for whole in batches for part in batch_slices(whole, text)):
            found, offsets = codec(words).encode(batch[text])
            packed = pa.Array.from_buffers(
                pa.binary(), batch.num_rows, [None, pa.py_buffer((offsets * 4).astype("int32")), pa.py_buffer(found.astype("<u4"))]
            )
            yield _with_column(batch, ids, packed)

    return docs.mapInArrow(run, _schema_with(docs, StructField(ids, BinaryType())))


def decode(tokens: DataFrame, vocabulary: str | None = None, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text of packed token ids; bytes that form no character become U+FFFD.

    Null ids give a null text. A column already called ``text`` is replaced.
    """
    words = read_vocabulary(vocabulary or default_vocabulary())

    def run(batches):
        for batch in (part for whole in batches for part in batch_slices(whole, ids)):
            texts = codec(words).decode_packed(batch[ids])
            yield _with_column(batch, text, texts)

    return tokens.mapInArrow(run, _schema_with(tokens, StructField(text, StringType())))


def _schema_with(rows: DataFrame, field: StructField) -> StructType:
    return StructType([*(x for x in rows.schema if x.name != field.name), field])


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [x for x in batch.schema.names if x != name]
    return pa.RecordBatch.from_arrays([*(batch[x] for x in kept), values], [*kept, name])


