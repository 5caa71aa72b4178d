"""Near-duplicate classes against a comparison of all pairs."""

import random

from ticktally.llm import near_duplicates as near


def documents():
    pick = random.Random(4)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", " \n", "short text", "SHORT  text", "lone"]
    for _ in range(12):
        base = [pick.choice(words) for _ in range(80)]
        texts.append(" ".join(base))
        for _ in range(pick.randint(0, 14)):
            copy = list(base)
            for _ in range(pick.randint(0, 5)):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy))
    return list(enumerate(texts + [texts[-1]] * 30))


def brute_force(docs, size, percent):
    sets = {}
    for key, text in docs:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, min(len(words), 1)))}
    label = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[a] != label[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {key: (len(sets[key]), label[key]) for key in sets}


def test_classes_equal_all_pairs(spark, monkeypatch):
    docs = documents()
    expected = brute_force(docs, 3, 85)
    rows = spark.createDataFrame([(k, x, 1) for k, x in docs], "doc_id long, text string, component_id int")
    for limit in (256, 4):
        for name in ("_NODE_ROWS", "_BLOCK_ROWS", "_CLUSTER_ROWS"):
            monkeypatch.setattr(near, name, limit)
        found = near.near_duplicates(rows, words=3, similarity=0.85).collect()
        assert {x["doc_id"]: (x["n_shingles"], x["component_id"]) for x in found} == expected
    assert near.near_duplicates(rows.limit(0)).count() == 0


def test_texts_with_a_common_header_part(spark, monkeypatch):
    """Nodes branch until few pairs are left, and the only two similar texts still meet."""
    monkeypatch.setattr(near, "_NODE_ROWS", 16)
    header = " ".join(f"h{k}" for k in range(40))
    texts = [f"{header} " + " ".join(f"w{row}-{k}" for k in range(30)) for row in range(1500)]
    texts.append(texts[700] + " end")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    compared = []
    leaves = near._leaves

    def watched(classes):
        found = leaves(classes)
        compared.append(found.selectExpr("sum(size - 1) / 2").first()[0])
        return found

    monkeypatch.setattr(near, "_leaves", watched)
    linked = near.near_duplicates(rows).where("doc_id != component_id").collect()
    assert [(x["doc_id"], x["component_id"]) for x in linked] == [(1500, 700)]
    assert compared[0] < len(texts) ** 2 / 2 / 5, compared


def test_similar_texts_stay_together_without_copies(spark, monkeypatch):
    """A large node of texts too alike to part is not copied to children that it will not have."""
    monkeypatch.setattr(near, "_NODE_ROWS", 64)
    text = " ".join(f"w{k}" for k in range(200))
    rows = spark.createDataFrame([(row, f"{text} end{row}") for row in range(500)], "doc_id long, text string")
    copies = []
    children = near._children

    def watched(*args):
        found = children(*args)
        copies.append(found.count())
        return found

    monkeypatch.setattr(near, "_children", watched)
    assert {x["component_id"] for x in near.near_duplicates(rows).collect()} == {0}
    assert copies and not sum(copies), copies


def test_shared_pairs_of_a_node_are_estimated_from_sums(spark):
    """Whether a large node parts is told by one row per task, not by a row per text or value."""
    alike, mixed, apart = (lambda row: 7), (lambda row: 7 if row % 10 < 7 else row + 100), (lambda row: row + 100)
    rows = [(node, 600, node, b"".join((value(row) * 64 + place).to_bytes(4, "little") for place in range(64)))
            for node, value in enumerate((alike, mixed, apart)) for row in range(600)]
    large = spark.createDataFrame(rows, "node long, size long, tree int, sketch binary").repartition(6)
    judged = near._shared_pairs(large, 0)
    shares = {x["node"]: x["shared"] for x in judged.collect()}
    assert shares[0] == 1 and abs(shares[1] - 0.49) < 0.05 and abs(shares[2]) < 0.05, shares
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "MapInArrow" not in plan
