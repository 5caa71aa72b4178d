import random

import sentencepiece

from ticktally.llm.queries import document_token_counts
from ticktally.llm.token_counts import ChunkedCounter, count_tokens, default_model

PARTS = ["a", " ", "  ", "the", "ing", "\n", "é", "😀", "▁", "=", "==", "<s>", "<0x0A>", "中文", "0", "ababab", "\r\n", " "]


def test_chunks_count_like_whole_texts():
    with open(default_model(), "rb") as file:
        counter, draw = ChunkedCounter(file.read()), random.Random(5)
    for _ in range(300):
        some = draw.sample(PARTS, draw.randint(1, len(PARTS)))
        text = "".join(draw.choice(some) * draw.choice([1, 1, 1, 2, 9, 40]) for _ in range(draw.randint(0, 120)))
        for counter.chunk, counter.overlap in ((64, 8), (7, 1), (30, 3)):
            assert counter.count(text) == len(counter.pieces.encode(text)), text


def test_odd_rows(spark):
    rows = [(1, None, 5), (1, "", 5), (2, "=" * 50_000, 5), (2, "=" * 50_000, 5), (None, " x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    found = count_tokens(docs).collect()
    assert [(row.doc_id, row.n_tokens) for row in found] == [(row[0], len(model.encode(row[1] or ""))) for row in rows]
    assert count_tokens(docs.limit(0)).collect() == []


def test_query_equals_the_tokenizer(spark, odd):
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for row in document_token_counts(spark, odd).collect():
        text = texts.pop(row.doc_id)
        n_tokens = len(model.encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n_tokens, n_tokens > 4096)
    assert not texts
