"""Texts through the operators that judge, count, fingerprint and cut them."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from leadflow.llm import queries, repeats, simhash
from leadflow.llm.line_quality import line_quality
from leadflow.llm.packing import Limits, WordIds, pack_texts
from leadflow.llm.suffix_array import suffix_array
from leadflow.llm.token_counts import token_counter
from leadflow.llm.toxicity import Settings, fit

# Made up to hit the edges of splitting and merging.
ODD_TEXTS = [None, "", " ", "\n\t ", "a", "don't I'll <|endoftext|> we've<|endoftext|>", "x" * 3000, "日本語 テキスト 𝒳",
             "Ünïcode—“q”… \t\n  end  ", "12 345, ½ ² ⅷ", "a\x1cb \x85 c", "a&&& b!!! (c)", "same text", "same text"]


def words(seed: int, n: int) -> str:
    random.seed(seed)
    return " ".join("".join(random.choices("abcdefgh", k=random.randint(2, 9))) for _ in range(n))


def test_token_counts_match_the_library(spark, documents, vocabulary):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = documents(list(enumerate(ODD_TEXTS)))
    found = dict(docs.select("doc_id", token_counter(path)(F.col("text"))).collect())
    assert found == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD_TEXTS)}
    assert docs.where("false").select(token_counter(path)(F.col("text"))).count() == 0


@pytest.mark.parametrize("limits", [Limits(), Limits(64, 3, 64), Limits(64, 5, 40)])
def test_packing_keeps_every_id_once(spark, documents, vocabulary, limits):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ODD_TEXTS + [words(i, 5 * i) for i in range(60)]
    pieces = pack_texts(documents(list(enumerate(texts))), path, end_id=1, limits=limits).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.example_tokens) == {len(ids)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= min(limits.tokens, limits.loss_tokens) and len(sequence) <= max(limits.examples, 1)


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_words_are_encoded_once_whatever_their_case_and_marks(vocabulary, kind, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr("leadflow.llm.packing.GROUP_BYTES", 50)  # several groups
    path = vocabulary("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = WordIds(file.read())
    texts = ["Harbour, harbour! HARBOUR", " (harbour) it's\tHarbour...", *ODD_TEXTS, "<|ENDOFTEXT|> <|endoftext|>, Ça ÇA? İ K K. ﬁn ǅ"]
    library = Tokenizer.from_file(path)
    expected = [np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(pa.array(texts, kind)) == expected
    assert [w for w in encoder if "harbour" in w.lower()] == ["harbour", "(harbour)"]
    assert encoder.encode(pa.array([], kind)) == []


def test_prompts_bear_no_loss(spark, vocabulary):
    docs = spark.createDataFrame([(i, "q " * 30, "a " * 10) for i in range(40)], "doc_id long, prompt string, text string")
    pieces = pack_texts(docs.coalesce(1), vocabulary("word_bpe_49k.json"), prompt_column="prompt",
                        limits=Limits(200, 10, 20)).toPandas()
    pieces["loss"] = (pieces.start + pieces.length - pieces.start.clip(lower=30)).clip(lower=0)
    assert pieces.groupby("sequence_id").loss.sum().max() <= 20 and pieces.loss.sum() == 400


def test_line_quality(documents):
    good = "\n".join(words(i, 8).capitalize() + "." for i in range(100, 112))
    menu = "Home | News | Sport | About | Contact\n" * 3
    texts = [good, menu + good, menu * 20, None, "", "too short.", "the same words " * 40 + "."]
    rows = documents(list(enumerate(texts))).select("doc_id", line_quality(F.col("text"), with_text=True).alias("q")).collect()
    found = {r.doc_id: r.q for r in rows}
    assert [found[i].kept for i in range(7)] == [True, True, False, False, False, False, False]
    assert found[1].cleaned == good and found[1].n_dup_lines == 2 and found[1].n_symbols == 12
    assert found[3].n_words == 0 and found[3].base_failed
    assert found[6].n_repeat_words == 120


def test_fingerprints_and_groups_match_all_pairs(documents, monkeypatch):
    base = words(1, 300)
    texts = ODD_TEXTS + [base, base, base + " tail", "new " + base, base.upper()] + [words(i, 80) for i in range(2, 40)]

    def expected(text):
        split = (text or "").encode().lower().split()
        shingles = [b" ".join(split[i:i + 3]) for i in range(max(len(split) - 2, 1))] if split else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [expected(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    docs = documents(list(enumerate(texts)))
    for large in (simhash.LARGE_GROUP, 1):  # also with every group cut further
        monkeypatch.setattr(simhash, "LARGE_GROUP", large)
        found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
        assert [found[i].fingerprint % 2 ** 64 for i in range(len(texts))] == prints
        assert [found[i].component_id for i in range(len(texts))] == group
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_gray_index_finds_all_near_pairs():
    random.seed(5)
    centres = [random.getrandbits(64) for _ in range(20)]
    prints = np.array(sorted({c ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 4)))
                              for c in centres for _ in range(40)}), np.uint64)
    index = simhash.GrayIndex(np.zeros(len(prints), np.int64), prints)
    a, b = index.near(np.arange(len(prints)), 3)
    found = {frozenset((int(index.prints[x]), int(index.prints[y]))) for x, y in zip(a, b)}
    assert found == {frozenset((int(x), int(y))) for x in prints for y in prints if 0 < (int(x) ^ int(y)).bit_count() <= 3}


def test_suffix_array_against_sorting():
    random.seed(3)
    for _ in range(2000):
        n = random.randint(1, 20)
        text = [random.randint(1, min(n, random.choice([1, 2, 20]))) for _ in range(n)] + [0]
        assert suffix_array(text) == sorted(range(n + 1), key=lambda i: text[i:])


@pytest.mark.parametrize("large", [repeats.LARGE_KEY, 1])
def test_repeats_against_all_windows(documents, monkeypatch, large):
    monkeypatch.setattr(repeats, "LARGE_KEY", large)
    shared, other = words(50, 90), words(51, 200)
    texts = [shared, shared + " one", "two é " + shared, other, other, other[300:900] + words(52, 50), None, "",
             "ab" * 500, words(53, 100), words(54, 40) + other[100:505] + shared[20:419] + words(55, 9), "é" * 300]
    data = [(t or "").encode() for t in texts]
    starts: dict[bytes, int] = {}
    for text in data:
        for i in range(len(text) - 399):
            starts[text[i:i + 400]] = starts.get(text[i:i + 400], 0) + 1
    found = {r.doc_id: r.repeats for r in repeats.remove_repeats(documents(list(enumerate(texts)))).collect()}
    for number, text in enumerate(data):
        gone = [False] * len(text)
        for i in range(len(text) - 399):
            if starts[text[i:i + 400]] > 1:
                gone[i:i + 400] = [True] * 400
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(g and not before for before, g in zip([False, *gone], gone))
        assert hashlib.sha256(found[number].kept).digest() == hashlib.sha256(kept).digest(), number
        assert (found[number].n_removed, found[number].n_spans) == (sum(gone), runs)


def test_passages_of_over_50_words_go_however_short(documents):
    short = [f"{c}{i}" for i, c in enumerate("abcdefghijklmnopqrstuvwxyz" * 3)]
    passage, near = " ".join(short[:51]), " ".join(short[20:70])
    own = [words(200 + i, 70) for i in range(6)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]}\n{passage}", passage.replace(" ", "\n "), " " + passage + "\n",
             f"{own[3]} {near}", f"{near} {own[4]}", own[5], None, ""]
    assert len(passage) < 400
    for_words = repeats.remove_repeats(documents(list(enumerate(texts))), words=51, as_text=True)
    found = {r.doc_id: r.repeats.kept for r in for_words.collect()}
    assert [found[i] for i in range(9)] == [f"{own[0]} {own[1]}", own[2] + "\n", "", "", *texts[4:7], "", ""]


def test_short_passages_go_from_the_text_but_not_from_what_is_counted(documents, tmp_path):
    short, long = words(60, 52)[:390], words(61, 90)
    own = ["klmno"[i] + words(400 + i, 60) for i in range(5)]
    assert len(short.split()) > 50 and len(long) > 400
    texts = [f"{own[0]} {short} {own[1]}", f"{own[2]} {short}", f"{long} {own[3]}", f"{long} {own[4]}", None]
    documents(list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.documents_without_repeats(documents([]).sparkSession, str(tmp_path)).collect()}
    assert [found[i].text.split() for i in range(5)] == [" ".join(own[:2]).split(), *(t.split() for t in [own[2], own[3], own[4], ""])]
    for i, kept in enumerate([*texts[:2], own[3], own[4], ""]):  # the space after the long passage is common too
        assert found[i].kept_text == kept and found[i].n_removed == len(texts[i] or "") - len(kept)
        assert found[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_repeated_words_against_all_windows(documents):
    random.seed(8)
    pool = [words(300 + i, random.randint(45, 130)).split() for i in range(12)]
    texts = [sum((random.choice(pool)[random.randint(0, 20):random.randint(40, 130)] for _ in range(5)), []) for _ in range(30)]
    starts: dict[tuple, int] = {}
    for text in texts:
        for i in range(len(text) - 50):
            starts[tuple(text[i:i + 51])] = starts.get(tuple(text[i:i + 51]), 0) + 1
    docs = documents([(i, " ".join(t)) for i, t in enumerate(texts)])
    found = {r.doc_id: r.repeats.kept for r in repeats.remove_repeats(docs, length=100_000, words=51, as_text=True).collect()}
    for number, text in enumerate(texts):
        gone = [False] * len(text)
        for i in range(len(text) - 50):
            if starts[tuple(text[i:i + 51])] > 1:
                gone[i:i + 51] = [True] * 51
        assert found[number].split() == [w for w, g in zip(text, gone) if not g], number


def test_toxicity_finds_held_out_insults():
    # Invented insults among invented words, the second half misspelt.
    insults = ["glorkface", "snivelwort", "drabnoggin"]
    texts, labels = [], []
    for i in range(400):
        text = words(1000 + i % 97, 60).split()
        if i % 4 == 0:
            insult = insults[i % 3]
            text[i % 50] = insult if i < 300 else insult[:-1] + "xx"
        texts.append(" ".join(text))
        labels.append(int(i % 4 == 0))
    model = fit(texts[:300], labels[:300], Settings(buckets=1 << 14))
    scores = model.scores([*texts[300:], ""])
    right = [(s >= 0.5) == bool(y) for s, y in zip(scores, labels[300:])]
    assert np.mean(right) > 0.9 and scores[-1] < 0.5
    assert fit([], []).scores(["x"])[0] == 0.5


def test_repeats_leave_clashing_columns_alone(spark):
    passage = words(77, 100)
    docs = spark.createDataFrame([(i, passage, 1, "own", "x", "y") for i in range(2)],
                                 "doc_id long, text string, _spans int, row string, _own string, repeats string")
    found = repeats.remove_repeats(docs).collect()
    assert [(r._spans, r.row, r._own, bytes(r.repeats.kept)) for r in found] == [(1, "own", "x", b"")] * 2
