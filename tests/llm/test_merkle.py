import hashlib

import pytest

from pyspark.sql import functions as F

from ticktally.llm import merkle
from ticktally.llm.merkle import fold_proof, merkle_manifest, record_hash


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_hash("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("block_levels, round_levels", [(10, 4), (1, 1), (0, 2), (2, 4)])
def test_roots_and_proofs(spark, monkeypatch, block_levels, round_levels):
    monkeypatch.setattr(merkle, "_BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle, "_ROUND_LEVELS", round_levels)
    sizes = {None: 1, "": 2, "a": 5, "é": 37, "zz": 16}
    rows = [(i, lang, _hash(f"{lang}{i}")) for lang, size in sizes.items() for i in range(size)]
    records = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").repartition(5)
    manifest = merkle_manifest(records).withColumn("folded", fold_proof("leaf", "proof")) \
        .withColumn("forged", fold_proof(F.sha2("leaf", 256), "proof"))
    found = manifest.collect()
    subroots = {lang: _root([leaf for _, of, leaf in rows if of == lang]) for lang in sizes}
    assert len(found) == len(rows) and {(row.lang, row.subroot) for row in found} == set(subroots.items())
    in_order = sorted(subroots, key=lambda lang: (lang is not None, (lang or "").encode()))
    assert {row.root for row in found} == {_root([subroots[lang] for lang in in_order])}
    assert all(row.folded == row.root != row.forged for row in found)


def test_record_hash_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("é", None, 7), ("é1:", "", 7), ("é", "1:", 7)], "a string, b string, n int")
    got = [row.h for row in rows.select(record_hash("a", "b", F.col("n")).alias("h")).collect()]
    assert got == [_hash("2:é-1:7"), _hash("4:é1:0:1:7"), _hash("2:é2:1:1:7")]


def test_odd_rows(spark):
    rows = [(None, "x", "h1", 3), (None, "x", "h1", 3), (2, None, None, None), (1, "x", "h3", 2**60 + 1)]
    records = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, _place long")
    found = merkle_manifest(records).collect()
    assert sorted(map(str, (tuple(row)[:4] for row in found))) == sorted(map(str, rows))
    assert len({row.root for row in found}) == 1
    assert merkle_manifest(records.limit(0)).collect() == []
    assert merkle_manifest(merkle_manifest(records)).columns == [*records.columns, "subroot", "root", "proof"]
