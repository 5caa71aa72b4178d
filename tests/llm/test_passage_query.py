"""The query that cuts repeated passages, against counting every window."""

import hashlib
import re
from collections import Counter

from ticktally.llm.queries import documents_without_repeats

WINDOW = 35


def test_query_equals_counting_all_windows(spark, odd):
    texts = {row.doc_id: re.findall(r"[^\x20\x09-\x0D]+", row.text or "") for row in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    count = Counter(hash(tuple(words[k : k + WINDOW])) for words in texts.values() for k in range(len(words) - WINDOW + 1))
    found = {row.doc_id: row for row in documents_without_repeats(spark, odd).collect()}
    assert len(found) == len(texts)
    for key, words in texts.items():
        gone = set()
        for k in range(len(words) - WINDOW + 1):
            if count[hash(tuple(words[k : k + WINDOW]))] > 1:
                gone.update(range(k, k + WINDOW))
        kept = " ".join(word for place, word in enumerate(words) if place not in gone)
        assert (found[key].n_words, found[key].n_removed) == (len(words), len(gone))
        assert found[key].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
