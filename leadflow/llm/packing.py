"""Packing examples into training sequences under several limits at once.

A sequence has room for so many tokens, so many examples and so many tokens
that bear loss. Examples are vectors of these three amounts. While a sequence
is open, the example whose vector has the largest dot product with the room
left goes in next, each amount weighted by how scarce it is, so examples that
need much of what is plentiful are taken first. What room is then left is
filled by cutting one more example.

Each task packs the rows of its own partition and keeps a bounded number of
examples at a time: nothing is shuffled, and only a task's last sequences can
be short. Those get lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from leadflow.llm.worker_memory import remembered

# A word of letters, then marks: one piece each for the vocabulary's library.
LETTERS_AND_MARKS = r"^(?P<letters>\pL+)(?P<marks>[[:punct:]]*)$"
# Texts encoded together have about so many bytes.
GROUP_BYTES = 4 << 20
MEMO_ENTRIES = 500_000
MEMO_LENGTH = 64
# Sequence ids hold the partition above this many bits.
SEQUENCE_BITS = 40


@dataclass(frozen=True)
class Limits:
    """What one sequence has room for."""

    tokens: int = 2048
    examples: int = 64
    loss_tokens: int = 2048


@dataclass
class Example:
    """An example, or what is left of it: ``start`` ids are already placed."""

    key: object
    ids: bytes
    n_prompt: int
    start: int = 0

    def size(self) -> int:
        return len(self.ids) // 4 - self.start

    def loss(self, length: int) -> int:
        """Loss-bearing tokens among the next ``length`` ones."""
        return max(0, self.start + length - max(self.n_prompt, self.start))

    def longest(self, tokens: int, loss_tokens: int) -> int:
        """The longest next piece within both limits."""
        return min(self.size(), tokens, max(self.n_prompt - self.start, 0) + loss_tokens)


def _stretches(values: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of ``values``, which holds stretches of ``sizes``, in another order, and their sizes."""
    starts, sizes_found = np.cumsum(sizes) - sizes, sizes[order]
    shift = starts[order] - (np.cumsum(sizes_found) - sizes_found)
    return values[np.repeat(shift, sizes_found) + np.arange(sizes_found.sum())], sizes_found


class WordIds(dict):
    """Token ids of words as little-endian unsigned 32-bit numbers.

    For vocabularies that drop white space, a text's ids are its words' ids in
    a row. Arrow finds the different words of a group of texts, the
    vocabulary's library encodes those that are new, and NumPy puts their ids in
    the order of the texts. The first words seen, which the frequent ones are
    among, are remembered.
    """

    def __init__(self, vocabulary_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        content = json.loads(vocabulary_json)
        suffix = content["model"].get("end_of_word_suffix")
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.ends_word[[i for token, i in content["model"]["vocab"].items() if token.endswith(suffix)]] = True
        # Special tokens are found before letters become small.
        self.ignores_case = (self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("AZ") == "az"
                             and not any(t["content"].isalpha() for t in content["added_tokens"]))

    def _encoded(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word. New words of letters are encoded together, as one token ends each."""
        found = list(map(self.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        plain = [i for i in new if words[i].isalpha()]
        for i in range(0, len(plain), 2000):
            part = plain[i:i + 2000]
            ids = self._encoded(" ".join([words[j] for j in part]))
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(part):
                data, begin = ids.tobytes(), 0
                for j, end in zip(part, (4 * ends).tolist()):
                    found[j] = data[begin:end]
                    begin = end
        for i in new:
            if found[i] is None:
                found[i] = self._encoded(words[i]).tobytes()
        if room := MEMO_ENTRIES - len(self):
            self.update(islice(((words[i], found[i]) for i in new if len(words[i]) <= MEMO_LENGTH), room))
        return found

    def _encode_group(self, texts: pa.Array) -> list[bytes]:
        split = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = split.flatten().dictionary_encode()
        parts = pc.extract_regex(words.dictionary, LETTERS_AND_MARKS)
        letters, marks = pc.struct_field(parts, [0]), pc.struct_field(parts, [1])
        if self.ignores_case:
            letters = pc.ascii_lower(letters)
        pieces = pa.concat_arrays([pc.coalesce(letters, words.dictionary), pc.fill_null(marks, "")]).dictionary_encode()
        # No piece holds a space.
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(pieces.dictionary)], pieces.dictionary), " ")
        ids = self._ids(joined[0].as_py().split(" "))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        of_word = pieces.indices.to_numpy().reshape(2, -1).T.ravel()
        values, sizes = _stretches(np.frombuffer(b"".join(ids), "<u4"), sizes, of_word)
        values, sizes = _stretches(values, sizes.reshape(-1, 2).sum(1), words.indices.to_numpy())
        ends = np.append(0, np.cumsum(sizes))[np.cumsum(pc.list_value_length(split).to_numpy())]
        data, ends = values.tobytes(), (4 * ends).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        group = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // GROUP_BYTES
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        return [ids for a, b in zip(edges, edges[1:]) if a < b for ids in self._encode_group(texts.slice(a, b - a))]


class Packer:
    """Packs the examples of one task, a block at a time."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence = limits, first_sequence
        self.waiting: list[Example] = []
        self.pieces: list[tuple] = []

    def _place(self, example: Example, length: int, offset: int) -> None:
        begin = example.start
        self.pieces.append((example.key, begin, length, example.ids[4 * begin:4 * (begin + length)],
                            len(example.ids) // 4, self.sequence, offset))
        example.start += length

    def add(self, example: Example) -> None:
        """Take an example; what fills whole sequences by itself is placed at once."""
        limits = self.limits
        while (n := example.longest(limits.tokens, limits.loss_tokens)) < example.size() or n == limits.tokens:
            self._place(example, n, 0)
            self.sequence += 1
        if example.size():
            self.waiting.append(example)

    def pack(self, last: bool) -> None:
        """Pack the waiting examples. Unless it is the task's ``last`` block,
        those of the sequence that stays open wait for the next one."""
        limits, items = self.limits, self.waiting
        tokens = np.array([e.size() for e in items], float)
        loss = np.array([e.loss(e.size()) for e in items], float)
        free = np.ones(len(items), bool)
        capacity = np.array([limits.tokens, limits.examples, limits.loss_tokens], float)
        demand = np.array([tokens.sum(), len(items), loss.sum()]) / capacity
        weight = demand / demand.sum() / capacity ** 2 if len(items) else capacity
        self.waiting = []
        while free.any():
            room, members = capacity.copy(), []
            while True:
                fits = free & (tokens <= room[0]) & (loss <= room[2])
                if room[1] < 1 or not fits.any():
                    break
                score = np.where(fits, weight[0] * room[0] * tokens + weight[2] * room[2] * loss, -1.0)
                best = int(score.argmax())
                free[best] = False
                members.append((items[best], items[best].size()))
                room -= (tokens[best], 1, loss[best])
            if room[0] and room[1] and free.any():  # cut one more example to fill the rest
                best = int(np.where(free, tokens, -1.0).argmax())
                if n := items[best].longest(int(room[0]), int(room[2])):
                    members.append((items[best], n))
                    tokens[best] -= n
                    loss[best] -= items[best].loss(n)
            elif not free.any() and not last:
                self.waiting = [e for e, _ in members]
                return
            elif not free.any():
                self._close_short([e for e, _ in members])
                return
            offset = 0
            for example, n in members:
                self._place(example, n, offset)
                offset += n
            self.sequence += 1

    def _close_short(self, members: list[Example]) -> None:
        """Place the task's last examples in sequences whose lengths are powers of two."""
        left = sum(e.size() for e in members)
        queue = iter(members)
        example = next(queue)
        while left:
            length = min(1 << left.bit_length() - 1, self.limits.tokens)
            offset = 0
            while offset < length:
                if not example.size():
                    example = next(queue)
                n = min(example.size(), length - offset)
                self._place(example, n, offset)
                offset += n
            left -= length
            self.sequence += 1


def pack_texts(docs: DataFrame, vocabulary_path: str, *, id_column: str = "doc_id",
               text_column: str = "text", prompt_column: str | None = None, end_id: int | None = None,
               limits: Limits = Limits(), block: int = 2000) -> DataFrame:
    """Tokenize texts and pack them into sequences.

    ``vocabulary_path`` names a JSON file of the ``tokenizers`` library whose
    vocabulary drops white space. Each example is its prompt's ids, if there is
    a ``prompt_column``, then its text's ids, then ``end_id`` if given. Only
    what follows the prompt bears loss. Null texts are empty; an example
    without ids has no piece. Equal rows are separate examples. A task keeps
    ``block`` examples at a time.

    Returns a row per piece: the id column, ``start`` (ids of the example
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit numbers),
    ``example_tokens``, ``sequence_id`` and ``offset`` in the sequence. Sequence
    ids are unique in the result and follow its partitions, so the same files
    and settings give the same sequences.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.array([] if end_id is None else [end_id], "<u4").tobytes()
    id_type = docs.schema[id_column].dataType
    schema = StructType([StructField(id_column, id_type), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("ids", BinaryType()),
                         StructField("example_tokens", LongType()), StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = remembered(("word ids", vocabulary), lambda: WordIds(vocabulary))
        packer = Packer(limits, TaskContext.get().partitionId() << SEQUENCE_BITS)
        types = None

        def flush() -> Iterator[pa.RecordBatch]:
            while packer.pieces:
                rows, packer.pieces = packer.pieces[:block], packer.pieces[block:]
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

        for batch in batches:
            types = types or [batch.schema.types[0], pa.int64(), pa.int64(), pa.binary(),
                              pa.int64(), pa.int64(), pa.int64()]
            for i in range(0, batch.num_rows, block):
                part = batch.slice(i, block)
                texts = encoder.encode(part.column(1))
                prompts = encoder.encode(part.column(2)) if prompt_column else [b""] * len(texts)
                for key, text, prompt in zip(part.column(0).to_pylist(), texts, prompts):
                    packer.add(Example(key, prompt + text + end, len(prompt) // 4))
                packer.pack(last=False)
                yield from flush()
        packer.pack(last=True)
        yield from flush()

    columns = [F.col(id_column), F.col(text_column).alias("text")]
    if prompt_column:
        columns.append(F.col(prompt_column).alias("prompt"))
    return docs.select(*columns).mapInArrow(packed, schema)
