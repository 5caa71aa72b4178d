"""Encoding and decoding agree with the tokenizers library."""

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ticktally.llm.bpe import codec, read_vocabulary
from ticktally.llm.tokens import decode, default_vocabulary, encode

ODD = [None, "", " ", "  ", "a  b", "it's he'll we're I'd '' ''s  's \n's 'sam don't", "<|endoftext|>",
       "a <|endoftext|> b<|endoftext|>", "x\n\n", "\n \n a", "a" * 500, "é😀  x 12３½ ab12_-", "'re", "a'r", "\x00\x1c\x1d a"]


def test_ids_and_text_equal_the_library():
    own, library = codec(read_vocabulary(default_vocabulary())), Tokenizer.from_file(default_vocabulary())
    pick = random.Random(3)
    texts = ODD + ["".join(pick.choice("abcdestrelvmdin'' '\n\t 019.,!?é中 ") for _ in range(pick.randint(0, 60))) for _ in range(2000)]
    ids, starts = own.encode(pa.array(texts, pa.string()))
    for k, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        found = ids[starts[k] : starts[k + 1]]
        assert found.tolist() == expected, text
        assert own.decode(found) == library.decode(expected, skip_special_tokens=False).encode()


def test_round_trip_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(k, x, b"old") for k, x in enumerate(ODD + ["same", "same"])], "doc_id long, text string, ids binary")
    found = decode(encode(docs).withColumnRenamed("text", "before"))
    assert found.columns == ["doc_id", "before", "ids", "text"]
    rows = found.collect()
    assert len(rows) == len(ODD) + 2
    assert all(x["text"] == (x["before"] or "") for x in rows)
    assert encode(docs.limit(0)).count() == 0
    ids = next(x["ids"] for x in rows if x["before"] == "same")
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(default_vocabulary()).encode("same").ids
