"""Values of the ready-made runs over small tables, against plain Python."""

import hashlib
import random
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from ticktally.llm import queries
from ticktally.llm.tokens import default_vocabulary


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(11)
    words = [f"word{k}" for k in range(300)]
    made = [None, "", "  \n", "two words", "Two  WORDS", "naïve café 中文 😀", "<|endoftext|>"]
    for size in (3, 40, 90, 700, 1500):
        base = [pick.choice(words) for _ in range(size)]
        made += [" ".join(base), " ".join([*base, "more"]), " ".join(base).upper()]
    return dict(enumerate(made, 5))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    pages = [(key, "x" * 990 + (text or "") if key % 2 else text) for key, text in texts.items()] + [(100, "é" * 600), (101, "é" * 600), (102, "é" * 600)]
    spark.createDataFrame([(key, f"http://a.example/{key}", html) for key, html in pages], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture(scope="module")
def ids(texts):
    library = Tokenizer.from_file(default_vocabulary())
    return {key: library.encode(text or "", add_special_tokens=False).ids for key, text in texts.items()}


def packed(values):
    return struct.pack(f"<{len(values)}I", *values)


def test_archived_pages(spark, folder):
    pages = {x.page_id: (x.html or "").encode() for x in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = {x.page_id: x for x in queries.archived_pages(spark, folder).collect()}
    assert found.keys() == pages.keys()
    for key, payload in pages.items():
        first = max(other for other, same in pages.items() if same == payload)
        again = len(payload) >= 1000 and first != key
        expected = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", first if again else None)
        assert tuple(found[key])[1:5] == expected
    assert found[100].refers_to == found[101].refers_to == 102


def test_token_round_trip(spark, folder, texts, ids):
    found = {x.doc_id: x for x in queries.token_round_trip(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        assert (found[key].n_tokens, found[key].ids_sha256) == (len(ids[key]), hashlib.sha256(packed(ids[key])).hexdigest())
        assert found[key].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_packed_documents(spark, folder, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in queries.packed_documents(spark, folder).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    assert pieces.keys() == ids.keys()
    for key, parts in pieces.items():
        document, place = [*ids[key], 2], 0
        for number, part in enumerate(sorted(parts, key=lambda x: x.piece)):
            assert (part.piece, part.start) == (number, place)
            assert part.length == 1024 or number == 0
            assert part.ids_crc32 == zlib.crc32(packed(document[place : place + part.length]))
            place += part.length
        assert place == len(document)
        assert len(parts) == -(-len(document) // 1024)
    for parts in sequences.values():
        place = 0
        for part in sorted(parts, key=lambda x: x.offset):
            assert part.offset == place
            place += part.length
        assert place <= 1024
    least = -(-sum(len(x) + 1 for x in ids.values()) // 1024)
    assert len(sequences) <= least + 2


def test_sharded_documents(spark, folder, texts):
    rows = queries.sharded_documents(spark, folder).collect()
    assert {x.doc_id for x in rows} == texts.keys() and len(rows) == len(texts)
    slots = defaultdict(list)
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        assert (row["size"], row.text_crc32, row.law) == (len(data) + 8, zlib.crc32(data), "key")
        assert 0 <= row.shard < 24 and row.grown_shard in (row.shard, 24)
        slots[row.shard].append(row.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_near_duplicate_documents(spark, folder, texts):
    sets = {}
    for key, text in texts.items():
        words = (text or "").lower().split()
        sets[key] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))}
    component = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    found = {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in queries.near_duplicate_documents(spark, folder).collect()}
    assert found == {key: (len(sets[key]), component[key], component[key] == key) for key in sets}


def test_toxic_documents_learn_nothing_from_the_held_out_third(spark, tmp_path):
    """Texts and labels are made up for the test; the words stand for toxic and harmless ones."""
    pick = random.Random(5)
    docs, labels = [(0, None), (1, "")], []
    for key in range(2, 1200):
        toxic = key % 3 == 0
        words = [f"plain{pick.randrange(200)}" for _ in range(30)] + [f"nasty{pick.randrange(20)}" for _ in range(12 * toxic)]
        docs.append((key, " ".join(words)))
        labels.append((key, int(toxic)))
    held = {key: zlib.crc32(str(key).encode()) % 3 == 1 for key, _ in docs}
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    results = []
    for name, turned in (("right", False), ("turned", True)):
        path = f"{tmp_path}/{name}"
        rows = [(key, 1 - label if turned and held[key] else label) for key, label in labels]
        spark.read.parquet(f"{tmp_path}/documents.parquet").write.parquet(f"{path}/documents.parquet")
        spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
        results.append({x.doc_id: x for x in queries.toxic_documents(spark, path).collect()})
    right, turned = results
    assert right.keys() == held.keys()
    assert all(x.held_out == held[key] and x.predicted == (x.score >= 0.7) and 0 <= x.score <= 1 for key, x in right.items())
    assert all(abs(right[key].score - turned[key].score) < 1e-9 for key in right)
    tested = [(right[key].predicted, label) for key, label in labels if held[key]]
    assert sum(a == b for a, b in tested) > 0.95 * len(tested)
