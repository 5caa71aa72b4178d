import random

import pytest

from ticktally.llm.spelling import group_spellings, letter_runs, spelling_variants


def _one_edit_apart(a: str, b: str) -> bool:
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[same + 1:] == b[same + 1:] or a[same:] == b[same + 1:] or a[same + 1:] == b[same:])


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    forms, rows = {}, {}
    for word, n in counts.items():
        near = [x for x in counts if _one_edit_apart(word, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        rows[word] = (n, len(near))
    out = {}
    for word, (n, n_near) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        out[word] = (word, form, root, n, n_near, counts[form] if form else None)
    return out


@pytest.mark.parametrize("letters, shortest, longest, most_rows", [("ab", 1, 8, 10_000), ("ab", 1, 8, 5), ("abcé😀", 1, 7, 7), ("abc", 5, 12, 3)])
def test_groups_equal_a_comparison_of_all_pairs(spark, letters, shortest, longest, most_rows):
    draw = random.Random(letters + str(most_rows))
    words = {"".join(draw.choice(letters) for _ in range(draw.randint(shortest, longest))) for _ in range(300)}
    counts = {word: draw.choice([1, 2, 20, 25, 300, 300, 4000]) for word in sorted(words)}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {row.word: tuple(row) for row in group_spellings(rows, most_rows=most_rows).collect()} == _expected(counts)


def test_odd_rows(spark):
    long_word = "ab" * 20_000
    rows = spark.createDataFrame(
        [(None, 5, 1), ("", 5, 1), ("counting", None, 1), ("counting", 30, 1), ("counting", 10, 2), ("countng", 3, 1), (long_word, 1, 1), (long_word[1:], 50, 1)],
        "word string, n long, near int")
    found = {row.word: (row.form, row.n, row.n_near) for row in group_spellings(rows).collect()}
    assert found == {"counting": (None, 40, 1), "countng": ("counting", 3, 1), long_word: (long_word[1:], 1, 1), long_word[1:]: (None, 50, 1)}
    assert group_spellings(rows.limit(0)).collect() == []


def test_words_of_a_text(spark):
    texts = spark.createDataFrame([("Kapitän ÄRGERLICH tiny can't und3rstand",), ("",), (None,)], "text string")
    words = texts.select(letter_runs("text").alias("words"))
    assert [row.words for row in words.collect()] == [["kapitän", "Ärgerlich"], [], None]
    occurrences = words.selectExpr("explode(words) AS word")
    assert spelling_variants(occurrences).collect() == []
    assert {row.word for row in spelling_variants(occurrences.union(occurrences)).collect()} == {"kapitän", "Ärgerlich"}
