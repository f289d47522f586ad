"""Token counts of byte-level BPE vocabularies, without building token ids.

Each piece of text starts as one symbol per byte. A heap holds the adjacent
pairs that the vocabulary can merge, a linked list holds the symbols; the pair
of the lowest rank merges first, the leftmost of equals. The piece has as many
tokens as it had bytes, less the merges made.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, functions as F
from pyspark.sql.types import LongType

from leadflow.llm.arrow_text import as_text
from leadflow.llm.worker_memory import remembered

# Python and the vocabulary's library agree on what letters and numbers are
# below this code point, and for the punctuation of the second range. Above it,
# Unicode versions differ, so the library splits such texts.
SETTLED = 0x530
UNSETTLED = re.compile("[\u0530-\u1fff\u2070-\U0010ffff]")
# Pieces longer than this are rarely repeated and not remembered.
MEMO_LENGTH = 64
MEMO_ENTRIES = 600_000
# In the heap, a pair's rank stands above this many bits for its position.
POSITION_BITS = 40


def piece_pattern() -> re.Pattern:
    """How the byte-level vocabulary splits a text before merging."""
    def members(*kinds: str) -> str:
        return "".join(re.escape(chr(c)) for c in range(SETTLED) if unicodedata.category(chr(c))[0] in kinds)

    letter, number = members("L"), members("N")
    space = r"\t-\r \x85\xa0\u2000-\u200a\u2028\u2029\u202f\u205f"
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+"
                      f"| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+")


def byte_alphabet() -> list[str]:
    """The printable character by which a byte-level vocabulary writes each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class PairMerger(dict):
    """Counts the tokens of texts for one vocabulary file's content.

    As a dictionary it remembers the token counts of short pieces.
    """

    def __init__(self, vocabulary_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        content = json.loads(vocabulary_json)
        vocabulary = content["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.pair_of_rank = [vocabulary[a] << 32 | vocabulary[b] for a, b in merges]
        self.merged_of_rank = [vocabulary[a + b] for a, b in merges]
        self.rank_of_pair = {pair: rank for rank, pair in enumerate(self.pair_of_rank)}
        self.symbol_of_byte = [vocabulary[c] for c in byte_alphabet()]
        self.vocabulary = vocabulary
        specials = sorted((t["content"] for t in content["added_tokens"]), key=len, reverse=True)
        self.specials = re.compile("|".join(map(re.escape, specials)) or r"(?!)")
        self.splitter = Tokenizer.from_str(vocabulary_json).pre_tokenizer
        self.pieces = piece_pattern()

    def merged_length(self, symbols: list[int]) -> int:
        """How many symbols are left when no pair can merge."""
        rank_of, end = self.rank_of_pair.get, len(symbols)
        heap = []
        for i in range(end - 1):
            if (rank := rank_of(symbols[i] << 32 | symbols[i + 1])) is not None:
                heap.append(rank << POSITION_BITS | i)
        if not heap:
            return end
        heapq.heapify(heap)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        pop, push, merges = heapq.heappop, heapq.heappush, 0
        while heap:
            top = pop(heap)
            rank, i = top >> POSITION_BITS, top & (1 << POSITION_BITS) - 1
            j = after[i]
            if j == end or symbols[i] << 32 | symbols[j] != self.pair_of_rank[rank]:
                continue  # one of the two has merged meanwhile
            symbols[i] = merged = self.merged_of_rank[rank]
            symbols[j] = -1
            merges += 1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (rank := rank_of(merged << 32 | symbols[k])) is not None:
                    push(heap, rank << POSITION_BITS | i)
            if (h := before[i]) >= 0 and (rank := rank_of(symbols[h] << 32 | merged)) is not None:
                push(heap, rank << POSITION_BITS | h)
        return end - merges

    def __missing__(self, piece: str) -> int:
        symbol = self.symbol_of_byte
        n = self.merged_length([symbol[b] for b in piece.encode()])
        if len(piece) <= MEMO_LENGTH and len(self) < MEMO_ENTRIES:
            self[piece] = n  # the first ones seen, which the frequent ones are among
        return n

    def _plain(self, text: str) -> int:
        if UNSETTLED.search(text):
            return sum(self.merged_length([self.vocabulary[c] for c in piece])
                       for piece, _ in self.splitter.pre_tokenize_str(text))
        return sum(map(self.__getitem__, self.pieces.findall(text)))

    def count(self, text: str) -> int:
        """Tokens of ``text``; a special token's string inside it is one token."""
        first, *others = self.specials.split(text)
        return self._plain(first) + sum(1 + self._plain(part) for part in others)


def token_counter(vocabulary_path: str):
    """A function of a text column that gives each text's number of tokens.

    ``vocabulary_path`` names a byte-level BPE file in the JSON format of the
    ``tokenizers`` library. It is read where the query is built, so executors
    need no copy of it. A null or empty text has 0 tokens.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    @F.arrow_udf(LongType())
    def n_tokens(texts: pa.Array) -> pa.Array:
        merger = remembered(("pair merger", vocabulary), lambda: PairMerger(vocabulary))
        return pa.array([merger.count(t) for t in as_text(texts)], pa.int64())

    def counted(text: Column) -> Column:
        return n_tokens(text)

    return counted
