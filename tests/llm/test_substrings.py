"""Repeated passages against counting all windows."""

import random
from collections import Counter

import pytest

from ticktally.llm.substrings import remove_repeats

SIZE = 6


def documents():
    pick = random.Random(9)
    words = [f"w{k}" for k in range(300)] + ["Ä", "no break"]
    passages = [[pick.choice(words) for _ in range(n)] for n in (6, 9, 25)]
    texts = [None, "", " \t ", "one two", "la " * 30, " ".join(passages[2])]
    for _ in range(60):
        text = [pick.choice(words) for _ in range(pick.randint(0, 40))]
        for _ in range(pick.randint(0, 2)):
            at = pick.randint(0, len(text))
            text[at:at] = pick.choice(passages)
        texts.append("  " + "\n".join(text))
    return list(enumerate(texts + texts[-3:]))


@pytest.mark.parametrize("most_per_anchor", [20_000, 2])
def test_words_of_repeated_windows_go(spark, most_per_anchor):
    docs = documents()
    split = {k: [x for x in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if x] for k, text in docs}
    count = Counter(tuple(w[k : k + SIZE]) for w in split.values() for k in range(len(w) - SIZE + 1))
    rows = spark.createDataFrame([(k, x, -1) for k, x in docs], "doc_id long, text string, n_words int")
    found = {x["doc_id"]: x for x in remove_repeats(rows, SIZE, most_per_anchor).collect()}
    assert len(found) == len(docs)
    for key, words in split.items():
        gone = {p for k in range(len(words) - SIZE + 1) if count[tuple(words[k : k + SIZE])] > 1 for p in range(k, k + SIZE)}
        kept = [x for p, x in enumerate(words) if p not in gone]
        own = found[key]
        assert (own["n_words"], own["n_removed"]) == (len(words), len(gone))
        assert [x for x in (own["text"] or "").replace("\n", " ").replace("\t", " ").split(" ") if x] == kept
        if not gone:
            assert own["text"] == dict(docs)[key]
    assert remove_repeats(rows.limit(0), SIZE).count() == 0
