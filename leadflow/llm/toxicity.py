"""A toxicity classifier over bags of subwords, trained here in numpy.

A word is the average vector of its character n-grams, so an unseen misspelling
shares most of its vector with the word it hides. The words of a short passage
are averaged and a linear softmax turns the average into a chance of toxicity.
Vectors and softmax are trained together. A text is as toxic as its most toxic
passage: an insult counts no less because much harmless text surrounds it.

Only the trained weights travel to the executors. Since average and softmax are
both linear, a word adds a fixed amount to its passage, which each task works
out once per word.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType

from leadflow.llm.arrow_text import as_text
from leadflow.llm.worker_memory import forget

PUNCTUATION = string.punctuation + "“”‘’„«»…–—¡¿"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Texts whose new words are worked out together.
TEXTS_AT_ONCE = 200
MEMO_ENTRIES = 200_000


@dataclass(frozen=True)
class Settings:
    """Size of the model and bounds of the sample that it is trained on."""

    buckets: int = 1 << 17
    dimensions: int = 8
    shortest: int = 3
    longest: int = 5
    passage_words: int = 8
    # Texts of each class at most, and characters of one text, in the training sample.
    texts_per_class: int = 2500
    text_characters: int = 20_000
    steps: int = 120
    rate: float = 0.05
    decay: float = 1e-5
    seed: int = 1


def subwords(words: list[str], settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words' character n-grams, and where each word's begin.

    Letter case and punctuation around a word don't count.
    """
    marked = [f"<{w.lower().strip(PUNCTUATION) or w}>" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))  # characters up to the word's end
    number = np.repeat(np.arange(len(marked)), lengths)
    shift = np.uint64(64 - (settings.buckets.bit_length() - 1))
    hashed, buckets, owners = codes.copy(), [], []
    for n in range(2, settings.longest + 1):
        hashed = hashed[:-1] * MULTIPLIER + codes[n - 1:]
        if n >= settings.shortest:
            whole = np.flatnonzero(left[:len(hashed)] >= n)
            buckets.append((hashed[whole] * MULTIPLIER >> shift).astype(np.int64))
            owners.append(number[whole])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(buckets)[order], np.searchsorted(owners[order], np.arange(len(marked)))


class WordWeights(dict):
    """What each word adds to the log-odds of its passage."""

    def __init__(self, weights: np.ndarray, settings: Settings):
        super().__init__()
        self.weights, self.settings = weights, settings

    def learn(self, words: set[str]) -> None:
        """Work out new words together."""
        new = [w for w in words if w not in self]
        if not new:
            return
        if len(self) + len(new) > MEMO_ENTRIES:
            self.clear()
            new = list(words)
        buckets, starts = subwords(new, self.settings)
        sums = np.add.reduceat(self.weights[buckets], starts)
        self.update(zip(new, (sums / np.diff([*starts, len(buckets)])).tolist()))


@dataclass
class ToxicityModel:
    """Log-odds per subword bucket, and those of an empty passage."""

    weights: np.ndarray
    bias: float
    settings: Settings

    def scores(self, texts: Iterable[str], known: WordWeights | None = None) -> np.ndarray:
        """The chance that each text is toxic. ``known`` keeps words for later calls."""
        known = WordWeights(self.weights, self.settings) if known is None else known
        size, highest, texts = self.settings.passage_words, [], iter(texts)
        while split := [t.split() for t in islice(texts, TEXTS_AT_ONCE)]:
            known.learn(set().union(*split))
            for words in split:
                if not words:
                    highest.append(0.0)
                    continue
                values = np.fromiter(map(known.__getitem__, words), float, len(words))
                # Passages overlap by half, so each word has company on both sides.
                halves = np.add.reduceat(values, np.arange(0, len(values), size // 2))
                highest.append((halves[:-1] + halves[1:]).max() if len(halves) > 1 else halves[0])
        return 1 / (1 + np.exp(-np.clip(self.bias + np.array(highest, float) / size, -500, 500)))

    def score(self, text: Column) -> Column:
        """A column with each text's chance of being toxic. Null counts as empty."""
        model, known = self, []

        @F.arrow_udf(DoubleType())
        def scored(texts: pa.Array) -> pa.Array:
            if not known:
                forget()
                known.append(WordWeights(model.weights, model.settings))
            return pa.array(model.scores(as_text(texts), known[0]))

        return scored(text)


def _passages(texts: list[str], size: int) -> Iterator[tuple[int, list[str]]]:
    for i, text in enumerate(texts):
        words = text.split()
        for start in range(0, max(len(words) - size // 2, 1), size // 2):
            yield i, words[start:start + size]


def fit(texts: list[str], toxic: list[int], settings: Settings = Settings()) -> ToxicityModel:
    """Train on texts and their labels (1: toxic).

    Each step scores all passages and corrects every text by its most toxic
    passage. With labels of one class only, the model gives that class's share.
    """
    share = (sum(toxic) + 0.5) / (len(toxic) + 1)
    bias = float(np.log(share / (1 - share)))
    if min(toxic, default=0) == max(toxic, default=0):
        return ToxicityModel(np.zeros(settings.buckets), bias, settings)
    size, labels = settings.passage_words, np.array(toxic, float)
    # Words of one text alone say nothing about others.
    texts_with = Counter(w for t in texts for w in set(t.split()))
    vocabulary = sorted(w for w, n in texts_with.items() if n > 1) or sorted(texts_with)
    word_numbers = {w: i for i, w in enumerate(vocabulary)}
    owner, length, words = [], [], []
    for i, passage in _passages(texts, size):
        if known := [word_numbers[w] for w in passage if w in word_numbers]:
            owner.append(i)
            length.append(len(known))
            words += known
    if not owner:
        return ToxicityModel(np.zeros(settings.buckets), bias, settings)
    owner, words = np.array(owner), np.array(words)
    starts = np.concatenate([[0], np.cumsum(length)[:-1]])
    text_starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    labelled = labels[owner[text_starts]]

    grams, gram_starts = subwords(vocabulary, settings)
    gram_counts = np.diff([*gram_starts, len(grams)])
    used, grams = np.unique(grams, return_inverse=True)

    random = np.random.default_rng(settings.seed)
    vectors = random.normal(0, 0.1, (len(used), settings.dimensions))
    softmax = random.normal(0, 0.1, (settings.dimensions, 2))
    offset = np.zeros(2)
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in (vectors, softmax, offset)]
    for step in range(1, settings.steps + 1):
        contrast = softmax[:, 1] - softmax[:, 0]
        of_word = np.add.reduceat((vectors @ contrast)[grams], gram_starts) / gram_counts
        odds = np.add.reduceat(of_word[words], starts) / size + offset[1] - offset[0]
        # The most toxic passage of each text; early on all count, to find what sets them apart.
        sharpness = 0.2 * step
        peak = np.maximum.reduceat(odds, text_starts)
        passages_of = np.diff([*text_starts, len(odds)])
        attention = np.exp(np.clip(sharpness * (odds - np.repeat(peak, passages_of)), -50, 0))
        attention /= np.repeat(np.add.reduceat(attention, text_starts), passages_of)
        text_odds = np.add.reduceat(attention * odds, text_starts)
        error = (1 / (1 + np.exp(-np.clip(text_odds, -50, 50))) - labelled) / len(labelled)
        passage_error = np.repeat(error, passages_of) * attention
        word_error = np.bincount(words, np.repeat(passage_error, length), len(word_numbers)) / size
        gram_error = np.bincount(grams, np.repeat(word_error / gram_counts, gram_counts), len(used))
        toward = vectors.T @ gram_error
        slopes = (np.outer(gram_error, contrast) + settings.decay * vectors,
                  np.stack([-toward, toward], 1), np.array([-error.sum(), error.sum()]))
        for value, slope, (mean, square) in zip((vectors, softmax, offset), slopes, state):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            value -= settings.rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    weights = np.zeros(settings.buckets)
    weights[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights, float(offset[1] - offset[0]), settings)


def train_toxicity(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", settings: Settings = Settings()) -> ToxicityModel:
    """Fit a model on a sample of labelled texts.

    The sample holds ``settings.texts_per_class`` texts of each class at most,
    those whose ids have the lowest hashes, so reruns agree. Longer texts than
    ``settings.text_characters``, null texts and null labels are left out. The
    labels decide everything; other columns are never read.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("id").isNotNull())
    order = F.xxhash64("id")
    sample = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(order, "id").limit(settings.texts_per_class)
        sample = part if sample is None else sample.unionByName(part)
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).where(
        F.col("text").isNotNull() & (F.length("text") <= settings.text_characters))
    # The sample's size is bounded by the settings, so it may go to every executor.
    rows = texts.join(F.broadcast(sample), texts.doc == sample.id).select("id", "text", "label").collect()
    rows.sort(key=lambda r: (r.id, r.text, r.label))
    return fit([r.text for r in rows], [r.label for r in rows], settings)
