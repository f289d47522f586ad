"""The corpus stages on documents whose ids repeat or are missing."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from test_text_operators import words


def test_one_row_of_each_group_stays(spark):
    # Rows delivered twice, and rows without an id.
    texts = [words(400 + i, 120) for i in range(6)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[3]),
            (None, texts[3]), (3, texts[4]), (3, texts[5])]
    docs = spark.createDataFrame([(i, t, "a", len(t)) for i, t in rows], "doc_id long, text string, source string, n_chars long")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    expected = [(1, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[3]), (3, texts[4]), (3, texts[5])]
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(expected)
    whole = corpus_pipeline.drop_repeated_passages(spark, left, "")
    assert Counter((r.doc_id, r.text) for r in whole.collect()) == Counter(expected)


def test_mix_takes_rows_without_an_id(spark):
    rows = [(i if i % 2 else None, f"text {i} of", "a", 9) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    found = Counter(r.text for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect())
    assert len(found) == 400 and abs(found.total() - 600) <= 1
    again = sum(found[f"text {i} of"] == 2 for i in range(0, 400, 2))
    assert 70 < again < 130
