"""Toxicity and language models on small made-up corpora."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ticktally.llm.language_model import fit_language_model, score_documents, train_window_network
from ticktally.llm.toxicity import ToxicityModel, find_passages, fit_toxicity, score_toxicity
from ticktally.llm.words import find_words


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts of random words; the toxic ones hold one of two words that no other text has."""
    pick = random.Random(6)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    rows = []
    for key in range(600):
        text = [pick.choice(words) for _ in range(pick.randint(5, 60))]
        if key % 6 == 0:
            text[pick.randrange(len(text))] = pick.choice(["vilest", "VILER!"])
        rows.append((key, " ".join(text), int(key % 6 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()


def test_held_out_toxic_texts_are_found(spark, corpus):
    model = fit_toxicity(corpus.drop("toxic"), corpus.where("doc_id % 5 != 1").select("doc_id", "toxic"))
    rows = score_toxicity(corpus, model).where("doc_id % 5 = 1").collect()
    assert sum((x["toxicity"] >= 0.7) == bool(x["toxic"]) for x in rows) >= 0.97 * len(rows)
    spans = [x for x in rows if x["toxic"]]
    assert all("vile" in " ".join(x["text"].lower().split()[p["first"] : p["last"] + 1]) for x in spans for p in x["passages"])
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "123 !?", None), (3, "bal " * 5000, None)], "doc_id long, text string, passages string")
    assert all(x["toxicity"] < 0.5 and x["passages"] == [] for x in score_toxicity(odd, model).collect())


def test_toxicity_without_both_classes_is_one_score(spark, corpus):
    model = fit_toxicity(corpus.drop("toxic"), corpus.where("toxic = 0").select("doc_id", "toxic"))
    assert len({x["toxicity"] for x in score_toxicity(corpus, model).select("toxicity").collect()}) == 1
    model = fit_toxicity(corpus.limit(0), corpus.select("doc_id", "toxic").limit(0))
    assert score_toxicity(corpus, model).where("toxicity > 0.5").count() == 0


def test_scattered_words_hide_no_later_passage():
    telling = [f"vile{x}" for x in "abcdefgh"]
    known = np.sort(find_words(pa.array([" ".join(telling)])).hashes)
    none = np.zeros(0, np.uint64)
    model = ToxicityModel(known, np.full(len(known), 4.0), none, np.zeros(0))
    dense, plain = " ".join(telling), "bal " * 100
    scattered = "".join(f"{x} {plain}" for x in telling)
    words = find_words(pa.array([scattered + dense, f"{dense} {plain} {dense}", "vilea " * 500]))
    row, first, last, height = find_passages(words, model.evidence(words))
    assert [(f, x) for r, f, x, h in zip(row, first, last, height) if r == 0 and h > 19] == [(808, 815)]
    assert [(f, x) for r, f, x, h in zip(row, first, last, height) if r == 1] == [(0, 7), (108, 115)]
    assert height[row == 2].max() == 2.5


def highest_passages(evidence: list[int], start: int = 0) -> list[tuple[int, int, int]]:
    """The highest run of words, then those on either side of it, found by trying all runs."""
    runs = [(sum(evidence[a:b]), a - b, a, b) for a in range(len(evidence)) for b in range(a + 1, len(evidence) + 1)]
    height, _, a, b = max(runs, default=(0, 0, 0, 0))
    if height <= 0:
        return []
    return [*highest_passages(evidence[:a], start), (start + a, start + b - 1, height), *highest_passages(evidence[b:], start + b)]


def test_passages_equal_a_search_of_all_runs():
    pick = random.Random(3)
    texts = [[pick.choice([-1, 1]) * (2 * pick.randrange(1 << 20) + 1) for _ in range(size)] for size in [0, 1, 2, 0, *range(3, 40)]]
    # A lower passage right behind a high one, and texts that rise or fall throughout.
    texts += [[5] * 4 + [-1] * 10 + [7, 2], [3] * 5, [-3] * 5, []]
    words = find_words(pa.array([" ".join("w" for _ in text) for text in texts]))
    found = list(zip(*(x.tolist() for x in find_passages(words, np.array([x for text in texts for x in text], float))), strict=True))
    assert found == [(row, *passage) for row, text in enumerate(texts) for passage in highest_passages(text)]
    assert [x[1:] for x in found if x[0] == len(texts) - 4] == [(0, 3, 20), (14, 15, 9)]


def test_network_learns_from_both_sides():
    counts = np.zeros((6, 6, 6))
    for left in range(6):
        for right in range(6):
            counts[left, right, (left + right) % 6] = 100
    found = train_window_network(counts, 600)
    assert np.allclose(np.exp(found).sum(axis=-1), 1, atol=1e-4)
    assert (counts * found).sum() / counts.sum() > np.log(1 / 6) / 3


def test_ordered_text_scores_above_shuffled(spark):
    pick = random.Random(8)
    plain = ["the cat sat on the mat and the dog ran to the door " * pick.randint(1, 4) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(plain)), "doc_id long, text string")
    model = fit_language_model(docs)
    mixed = plain[0].split()
    pick.shuffle(mixed)
    rows = spark.createDataFrame([(0, plain[0], 1), (1, " ".join(mixed), 1), (2, None, 1), (3, "", 1)], "doc_id long, text string, n_words int")
    found = {x["doc_id"]: x for x in score_documents(rows, model).collect()}
    assert found[0]["word_score"] > found[1]["word_score"] + 0.5
    assert found[0]["log_probability"] == pytest.approx(found[0]["word_score"] * found[0]["n_words"])
    assert found[2]["word_score"] is None and found[3]["log_probability"] == 0
    assert score_documents(rows, fit_language_model(docs.limit(0))).count() == 4


def test_words_of_one_class_are_told_apart_by_neighbours_and_counts(spark):
    pick = random.Random(9)
    names = [f"{a}{b}{k}ing" for a in "bdfgk" for b in "aeiou" for k in range(40)]
    follows = dict(zip(names, pick.sample(names, len(names)), strict=True))
    texts = [" ".join(x for name in pick.sample(names, 20) for x in (name, follows[name])) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first = names[:20]
    usual = " ".join(x for name in first for x in (name, follows[name]))
    swapped = " ".join(x for name, other in zip(first, first[1:] + first[:1], strict=True) for x in (name, follows[other]))
    unseen = " ".join(f"zz{k}ing" for k in range(40))
    rows = spark.createDataFrame([(0, usual), (1, swapped), (2, unseen)], "doc_id long, text string")
    found = [x["word_score"] for x in score_documents(rows, fit_language_model(docs)).orderBy("doc_id").collect()]
    assert found[0] > found[1] + 0.5 and found[1] > found[2] + 1
