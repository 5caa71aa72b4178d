from collections import Counter

import pytest

from ticktally.functions.text import plain_words
from ticktally.operators.lines import tokenize_with
from ticktally.plans import text_jobs

JOBS = ["line_scan", "tokenize", "email_tokens", "email_counts", "validation_summary",
        "shard_reject_counters", "word_totals", "rolling_word_counts",
        "email_rolling_counts", "late_lines", "tumbling_word_counts",
        "windowed_counts_with_histogram", "max_window_gauge", "keyed_tokens",
        "reject_meter_series", "email_job_reports", "reject_meter_reports",
        "window_gauge_reports", "line_histogram"]


def test_plain_words():
    assert Counter(word for word, _ in plain_words("Straße, STRASSE a_b@c.co")) == \
        {"strasse": 2, "a": 1, "b": 1, "c": 1, "co": 1}
    assert [word for word, _ in plain_words("ﬁne\u0301 ٣x²Ⅷ \t")] == ["finé", "٣x2viii"]


def test_a_tokenizer_that_splits_at_spaces_gives_the_word_totals(spark, odd):
    def split(line):
        return ((word, 1) for word in (line.rstrip(" ").split(" ") if line.strip(" ") or not line else []))

    found = text_jobs.custom_tokenizer_counts(spark, odd, split)
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, text_jobs.word_totals(spark, odd).collect()))


def test_a_tokenizer_with_memory_within_the_line(spark):
    """Each word weighs its distance from the last equal one, which no column expression states simply."""
    def distances(line):
        last = {}
        for place, word in enumerate(line.split()):
            if word in last:
                yield word, place - last[word]
            last[word] = place

    # made-up lines for the test
    lines = spark.createDataFrame([(1, "a b a a"), (2, None), (3, ""), (4, "b c b")], "line_id long, line string")
    rows = tokenize_with(lines, distances, keep=["line_id"]).collect()
    assert sorted(map(tuple, rows)) == [(1, "a", 1), (1, "a", 2), (4, "b", 2)]
