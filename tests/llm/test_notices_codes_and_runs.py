"""Licence notices, vector codes and periodic runs against searches that try everything."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadflow.llm.license_notices import SHORTEST_STEP, find_notices
from leadflow.llm.periodic_runs import find_runs, periodic_runs
from leadflow.llm.vector_codes import compress_vectors

WORDINGS = {"red fox license": "fox", "One two three four five six seven eight nine ten eleven": "count",
            "a b a b c": "letters", "zebra " + " ".join(f"w{i}" for i in range(40)): "long", "...": "nothing"}


def notices_by_brute_force(text: str | None, containment: float) -> list[tuple]:
    words, found = (text or "").lower().replace(".", " ").split(), []
    for wording, label in WORDINGS.items():
        phrase = wording.lower().replace(".", " ").split()
        if not phrase:
            continue
        step, own = SHORTEST_STEP, set(phrase)
        while step < len(phrase):
            step *= 2
        for start in range(0, len(words), step):
            shared = len(own & set(words[start:start + 2 * step]))
            if shared >= max(1, math.ceil(containment * len(own) - 1e-9)):
                places = [i for i in range(start, start + step) if words[i:i + len(phrase)] == phrase]
                found.append((start, wording, label, shared / len(own), places))
    return sorted(found)


@pytest.mark.parametrize("containment", [1.0, 0.8, 0.5])
def test_notices_match_a_search_of_all_blocks(spark, documents, containment):
    random.seed(3)
    known = sorted({w for wording in WORDINGS for w in wording.split()})
    texts = [None, "", "...", "Red fox. LICENSE", *WORDINGS, " ".join(["red fox license"] * 900)]
    for _ in range(150):
        words = random.choices(known + ["other"] * 40, k=random.randint(1, 120))
        at = random.randrange(len(words))
        texts.append(" ".join(words[:at] + random.choice(list(WORDINGS)).split() + words[at:]))
    found = find_notices(documents(list(enumerate(texts))), WORDINGS, containment=containment).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [tuple(n) for n in row.notices] == notices_by_brute_force(texts[row.doc_id], containment), row.doc_id


def test_notices_of_repeated_rows_and_empty_tables(spark, documents):
    twice = documents([(1, "a red fox license"), (1, "a red fox license"), (None, "none")])
    found = find_notices(twice, WORDINGS, containment=1.0)
    assert sorted((r.doc_id or 0, r.n_words, len(r.notices)) for r in found.collect()) == [(0, 1, 0), (1, 4, 1), (1, 4, 1)]
    assert find_notices(twice.where("false"), WORDINGS).count() == 0
    assert [r.notices for r in find_notices(twice, {}).collect()] == [[]] * 3


def codes_by_full_search(vectors: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, ...]:
    units = np.floor(vectors * 1024).astype(np.int64).reshape(len(vectors), parts, -1)
    books = units[:entries].swapaxes(0, 1).copy()
    for last in [False] * rounds + [True]:
        distances = ((units.swapaxes(0, 1)[:, :, None] - books[:, None]) ** 2).sum(-1)
        codes = distances.argmin(2)
        for part in range(0 if last else parts):
            for entry in set(codes[part].tolist()):
                own = units[codes[part] == entry, part]
                books[part, entry] = own.sum(0) // len(own)
    return codes.T, distances.min(2).sum(0), books


@pytest.mark.parametrize("size", [1.0, 20_000.0])  # the larger one needs whole numbers beyond those of doubles
def test_codes_equal_those_of_a_full_search(spark, size):
    random_ = np.random.default_rng(5)
    vectors = np.round(random_.normal(size=(12, 8))[random_.integers(0, 12, 300)] + random_.normal(size=(300, 8)) * 0.2, 1) * size
    vectors[7] = vectors[3]  # equal entries: the lower index wins
    rows = [(i, v.tolist(), "x" if i % 3 else None, 0) for i, v in enumerate(vectors)]
    odd = [(-1, None, "x", 0), (-2, [1.0, None] * 4, "x", 0), (-3, [float("nan")] * 8, "x", 0), (-4, [], "x", 0),
           (-5, [float("-inf")] * 8, None, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label string, codes int").repartition(5)
    found, books = compress_vectors(table, keep=["label"], parts=2, entries=16)
    codes, errors, entries = codes_by_full_search(vectors, 2, 16, 4)
    result = found.orderBy("vec_id").collect()
    assert [r.vec_id for r in result] == list(range(300)) and [r.label for r in result] == [r[2] for r in rows]
    assert [r.codes for r in result] == codes.tolist() and [r.error for r in result] == errors.tolist()
    assert (books.entries == entries).all()
    decoded = np.array([books.decode(r.codes) for r in result])
    assert np.allclose(((np.floor(vectors * 1024) / 1024 - decoded) ** 2).sum(1), errors / 1024 ** 2)


def test_codes_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [2.0, 3.0])], "vec_id long, embedding array<float>")
    found, books = compress_vectors(table, parts=2)
    assert books.entries.shape == (2, 3, 1) and {(r.vec_id, *r.codes, r.error) for r in found.collect()} == {(1, 0, 0, 0), (None, 2, 2, 0)}
    found, books = compress_vectors(table.where("false"))
    assert found.count() == 0 and books.entries.size == 0
    with pytest.raises(ValueError):
        compress_vectors(table, parts=3)


def runs_by_brute_force(words: list[int], min_words: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(min_words, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("min_words", [12, 5, 2])
def test_runs_match_a_search_of_all_periods(min_words):
    random.seed(min_words)
    for _ in range(600):
        n = random.randint(0, 150)
        words = [random.randrange(random.choice([1, 2, 3, 40])) for _ in range(n)]
        for _ in range(random.randint(0, 4) if n > 3 else 0):
            start = random.randrange(n)
            period = random.randint(1, max(1, (n - start) // 2))
            for i in range(start + period, random.randint(start, n)):
                words[i] = words[i - period]
        assert find_runs(np.array(words, np.int64), min_words) == runs_by_brute_force(words, min_words)


def test_runs_of_long_and_odd_texts(spark, documents):
    texts = [None, "", " \n", "x", "a b " * 6, "so " * 100_000, "start " + "a b c " * 5 + "end", "a\x1cb " * 12, "same " * 12, "same " * 12]
    found = dict(documents(list(enumerate(texts))).select("doc_id", periodic_runs(F.col("text"))).collect())
    assert [[tuple(r) for r in found[i].runs] for i in range(len(texts))] == [
        [], [], [], [], [(0, 12, 2)], [(0, 100_000, 1)], [(1, 15, 3)], [(0, 12, 1)], [(0, 12, 1)], [(0, 12, 1)]]
    assert [found[i].collapsed for i in range(8)] == ["", "", "", "x", "a b", "so", "start a b c end", "a\x1cb"]
    assert documents([]).select(periodic_runs(F.col("text"))).count() == 0
