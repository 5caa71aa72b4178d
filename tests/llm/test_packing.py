"""Every id is packed once, sequences have no gaps, and few are needed."""

import math
import random
import zlib

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from ticktally.llm import packing
from ticktally.llm.tokens import default_vocabulary


def check_layout(found: pd.DataFrame, capacity: int) -> int:
    ordered = found.sort_values(["sequence_id", "offset"])
    groups = ordered.groupby("sequence_id")["length"]
    assert (ordered["offset"] == groups.cumsum() - ordered["length"]).all()
    assert groups.sum().max() <= capacity
    return len(groups)


def test_pieces_hold_all_ids(spark):
    texts = [None, "", "one", "word " * 100, "a b c " * 40, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = packing.pack(packing.cut_pieces(docs, capacity=32), capacity=32).toPandas()
    check_layout(found, 32)
    library = Tokenizer.from_file(default_vocabulary())
    for doc_id, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = found[found["doc_id"] == doc_id].sort_values("piece")
        assert own["piece"].tolist() == list(range(math.ceil(len(ids) / 32)))
        assert own["length"].sum() == len(ids)
        for piece in own.itertuples():
            assert zlib.crc32(ids[piece.start : piece.start + piece.length]) == piece.ids_crc32


def test_merged_groups_waste_little(spark, monkeypatch):
    monkeypatch.setattr(packing, "_GROUP_PIECES", 300)
    pick = random.Random(5)
    rows = [(k, 0, 0, pick.randint(1, 99), k) for k in range(3000)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    found = packing.pack(pieces, capacity=100).toPandas()
    assert sorted(found["doc_id"]) == list(range(3000))
    assert check_layout(found, 100) <= 1.05 * found["length"].sum() / 100
    assert packing.pack(pieces.limit(0), capacity=100).count() == 0


def test_other_columns_stay(spark, monkeypatch):
    monkeypatch.setattr(packing, "_GROUP_PIECES", 20)
    names = ["size", "node", "bin", "open", "host", "shift", "key", "column0", "offset", "sequence_id", "a b"]
    pieces = spark.range(100).selectExpr("id AS doc_id", "0 AS piece", "id % 9 + 1 AS length", *(f"'kept' AS `{x}`" for x in names))
    found = packing.pack(pieces, capacity=30).toPandas()
    assert sorted(found["doc_id"]) == list(range(100)) and check_layout(found, 30) <= 20
    assert (found[[x for x in names if x not in ("offset", "sequence_id")]] == "kept").all(axis=None)


def test_best_fit_takes_the_tightest_bin():
    bins, offsets, filled = packing.best_fit(np.array([6, 5, 4, 5]), 10)
    assert filled.tolist() == [10, 10]
    assert bins[0] == bins[2] and bins[1] == bins[3]
    assert offsets.tolist() == [0, 0, 6, 5]
