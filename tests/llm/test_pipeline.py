"""The corpus pipeline on small made-up tables, and on empty ones."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    pick = random.Random(1)
    words = [f"w{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
    passage = " ".join(pick.choice(words) for _ in range(60))
    texts = {k: " ".join(pick.choice(words) for _ in range(80)) for k in range(200)}
    texts |= {k: f"{texts[k]} vilest vilest" for k in range(0, 200, 5)}
    texts |= {300: texts[1], 301: texts[1] + " more", 302: f"{texts[2][:90]} {passage}", 303: f"{passage} {texts[3][:90]}", 304: None, 305: ""}
    docs = spark.createDataFrame([(k, x, "en", len(x or "")) for k, x in texts.items()], "doc_id long, text string, lang string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(200)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        seen[name] = {x["doc_id"]: x for x in docs.collect()}
    toxic = set(range(0, 200, 5))
    assert set(texts) - set(seen["toxicity"]) == toxic
    assert set(seen["toxicity"]) - set(seen["near duplicates"]) == {300, 301}
    cut = seen["repeated passages"]
    assert set(cut) == set(seen["near duplicates"])
    assert passage not in cut[302]["text"] and cut[302]["n_chars"] == len(cut[302]["text"]) < 100
    assert cut[7]["text"] == texts[7]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == len(cut)


def test_other_columns_stay_as_they_are(spark, tmp_path):
    names = ["toxicity", "passages", "n_words", "n_removed", "component_id", "id", "first"]
    pick = random.Random(3)
    texts = [" ".join(f"w{pick.randrange(10**6)}" for _ in range(50)) + (" vilest" if k % 5 == 0 else "") for k in range(200)]
    docs = spark.createDataFrame([(*names, k, x) for k, x in enumerate(texts)], [*names, "doc_id", "text"])
    spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(200)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        found = stage(spark, docs, str(tmp_path))
        assert found.schema.names == docs.schema.names
        rows = found.collect()
        assert len(rows) >= 160 and all(x[name] == name for x in rows for name in names)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_labels_of_toxic_documents_only_leave_nothing_out(spark, tmp_path):
    docs = spark.createDataFrame([(k, f"plain words number {k}" if k else "") for k in range(40)], "doc_id long, text string")
    spark.createDataFrame([(k, 1) for k in range(1, 30)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 40


def test_rows_with_one_doc_id_keep_one_copy_of_each_text(spark, tmp_path):
    pick = random.Random(2)
    one, two, three = (" ".join(f"w{pick.randrange(10**6)}" for _ in range(size)) for size in (60, 90, 70))
    shared = " ".join(f"s{k}" for k in range(40))
    rows = [(5, one), (5, one), (5, two), (8, two), (None, one), (9, f"{three} {shared}"), (9, f"{shared} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeats):
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
    assert sorted((x["doc_id"], x["text"].strip()) for x in docs.collect()) == sorted([(5, one), (5, two), (9, three), (9, "end")])
