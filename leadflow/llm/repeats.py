"""Removal of long passages that occur more than once, by suffix arrays.

A passage of ``length`` bytes is a window. Each window has an anchor, its piece
of text with the lowest hash, so equal windows have the same anchor at the same
place. Neighbouring windows with one anchor form a block; the text that all
windows of a block share gives the block's key. Only blocks whose key occurs
twice can hold repeated windows, and these meet by key.

Where the blocks of a key differ, a suffix array over them decides. It is built
over the numbers of 32-byte pieces, aligned to the anchor, so it is short and
its order is still that of the bytes. Windows are equal when they lie next to
each other in it with enough bytes in common and agree on the few bytes before.

Passages can be measured in words too. Each word then counts as a code of a few
bytes, and the search runs over the codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from leadflow.llm.arrow_text import as_bytes
from leadflow.llm.storage import Workspace
from leadflow.llm.suffix_array import suffix_array
from leadflow.llm.worker_memory import forget

U = np.uint64
ANCHOR = 64          # bytes whose hash makes an anchor
BLOCK = 128          # most windows of a block
PIECE = 32           # bytes that one symbol of the suffix array stands for
PART = 1 << 18       # windows of a text looked at together
BATCH = 4_000        # blocks in one suffix array, more only if one key has more
LARGE_KEY = 20_000   # different blocks of a key above which its windows meet one by one
WORD = 4             # bytes of a word's code
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(7).integers(0, 2 ** 63, 256, U) * U(2) + U(1)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
WORD_BYTE_CODES = np.where(IS_SPACE, U(0), BYTE_CODES)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, U)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Hashes:
    """Hashes of any stretch of a text of bounded length."""

    up: np.ndarray | None = None
    down: np.ndarray | None = None

    def __init__(self, data: np.ndarray):
        if Hashes.up is None or len(Hashes.up) < len(data):
            n = max(len(data), PART + 4096)
            Hashes.up, Hashes.down = _powers(BASE, n), _powers(pow(BASE, -1, 2 ** 64), n)
        # Bytes have codes of their own; larger symbols are spread by a factor.
        codes = BYTE_CODES[data] if data.dtype == np.uint8 else data * BYTE_CODES[0] + BYTE_CODES[1]
        self.sums = np.concatenate([np.zeros(1, U), np.cumsum(codes * Hashes.up[:len(data)], dtype=U)])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * Hashes.down[start]
        mixed ^= mixed >> U(32)
        mixed *= U(0xD6E8FEB86659FD93)
        return mixed ^ mixed >> U(32)


def blocks(data: bytes, length: int, symbol: int = 1) -> tuple[np.ndarray, ...]:
    """The blocks of a text: key, first window, end of windows, start of the shared text.

    A text of words has ``symbol`` bytes for each, and windows start at words only.
    """
    data = np.frombuffer(data, np.uint8) if symbol == 1 else np.frombuffer(data, "<u4").astype(U)
    length, anchor_size, block_size = length // symbol, ANCHOR // symbol, BLOCK // symbol
    found = []
    windows = len(data) - length + 1
    for offset in range(0, windows, PART):
        part = data[offset:offset + min(PART, windows - offset) + length - 1]
        hashes = Hashes(part)
        n = len(part) - anchor_size + 1
        span = length - anchor_size + 1
        # The hash's upper bits, then the position: of equal hashes, the first one wins.
        place = U((1 << 20) - 1)
        order = hashes.of(slice(0, n), slice(anchor_size, None)) & ~place | np.arange(n, dtype=U)
        padded = np.concatenate([order, np.full(-n % span, 2 ** 64 - 1, U)]).reshape(-1, span)
        after = np.minimum.accumulate(padded, axis=1).ravel()
        before = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        anchor = (np.minimum(before[:n - span + 1], after[span - 1:n]) & place).astype(np.int64)
        band = (anchor - np.arange(len(anchor))) // block_size
        first = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(band) != 0)]))
        core = anchor[first] - block_size * band[first]
        key = hashes.of(core, core + length - block_size + 1)
        last = np.concatenate([first[1:], [len(anchor)]]) - 1
        found.append((key.view(np.int64), symbol * (first + offset), symbol * (last + offset) + 1, symbol * (core + offset)))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def repeated_windows(texts: list[bytes], leads: list[int], counts: list[int], length: int) -> list[np.ndarray]:
    """Which windows of different blocks occur again in one of them.

    Text ``i`` starts with its first window, holds ``counts[i]`` windows and has
    the start of the shared text at ``leads[i]``.
    """
    width = -(-(BLOCK + PIECE + length) // PIECE) * PIECE
    pad = -np.array(leads) % PIECE
    rows = np.zeros((len(texts), width), np.uint8)
    for row, text, skip in zip(rows, texts, pad):
        row[skip:skip + len(text)] = np.frombuffer(text, np.uint8)
    words = rows.view(">u8").astype(U).reshape(-1, PIECE // 8)
    order = np.lexsort(words.T[::-1])
    changes = np.concatenate([[0], (words[order[1:]] != words[order[:-1]]).any(1)])
    names = np.empty(len(words), np.int64)
    names[order] = np.cumsum(changes) + 2
    pieces = width // PIECE
    symbols = np.ones((len(texts), pieces + 1), np.int64)
    symbols[:, :-1] = names.reshape(-1, pieces)
    text = symbols.ravel().tolist()
    text[-1] = 0
    row, piece = np.divmod(np.array(suffix_array(text)), pieces + 1)

    # Only pieces that begin at or just after a window matter.
    counts = np.array(counts)
    use = (piece < pieces) & (piece * PIECE >= pad[row]) & (piece * PIECE < pad[row] + counts[row] + PIECE - 1)
    row, piece = row[use], piece[use]
    flat = np.concatenate([words.ravel(), np.zeros(length // 8 + 1, U)])
    start = row * (width // 8) + piece * (PIECE // 8)
    common = np.zeros(len(row), np.int64)
    going = np.arange(1, len(row))
    for step in range(length // 8 + 1):  # bytes in common with the one before
        differ = flat[start[going] + step] ^ flat[start[going - 1] + step]
        ended = differ != 0
        at, differ = going[ended], differ[ended]
        common[at] = 8 * step + sum((differ >> U(s) == 0).astype(np.int64) for s in range(8, 64, 8))
        going = going[~ended]
    common[going] = length

    repeated = [np.zeros(n, bool) for n in counts]
    flags = np.zeros((len(texts), BLOCK), bool)
    before = np.concatenate([np.zeros((1, PIECE // 8), U), words])[row * pieces + piece]
    for extra in range(PIECE):  # bytes of the window before the piece
        window = piece * PIECE - extra - pad[row]
        valid = np.flatnonzero((window >= 0) & (window < counts[row]))
        run = np.cumsum(common < length - extra)[valid].astype(U)
        left = np.zeros(len(valid), U)
        for w in range(PIECE // 8):
            known = min(max(extra - 8 * (PIECE // 8 - 1 - w), 0), 8)
            if known:
                left = (left ^ before[valid, w] & U(2 ** (8 * known) - 1)) * U(BASE)
                left ^= left >> U(29)
        by = np.lexsort((left, run))
        same = (run[by][1:] == run[by][:-1]) & (left[by][1:] == left[by][:-1])
        again = by[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
        flags[row[valid[again]], window[valid[again]]] = True
    for i, n in enumerate(counts):
        repeated[i] = flags[i, :n]
    return repeated


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where the words of a text start, which ASCII white space parts."""
    space = IS_SPACE[data]
    return np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))


def word_codes(text: bytes) -> bytes:
    """``WORD`` bytes for each word of a text: a hash of the word's bytes and their places in it."""
    data = np.frombuffer(text, np.uint8)
    starts = word_starts(data)
    if not len(starts):
        return b""
    data = data[starts[0]:]
    starts = starts - starts[0]
    sizes = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    powers = _powers(BASE, int(sizes.max()))
    codes = np.add.reduceat(WORD_BYTE_CODES[data] * powers[place], starts, dtype=U)
    codes ^= codes >> U(32)
    codes *= U(0xD6E8FEB86659FD93)
    return (codes >> U(32)).astype("<u4").tobytes()


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def repeated_spans(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                   length: int = 400, words: int | None = None) -> DataFrame:
    """The bytes and words of each different text that lie in a passage found elsewhere.

    Returns ``digest`` (SHA-256 of the text in hexadecimal), ``spans`` and
    ``word_spans``, arrays of (from, to) that may overlap, for texts with such
    bytes or words. A passage is any ``length`` bytes; elsewhere is any other
    start, in the same text too. If ``words`` is given, any ``words`` words are a
    passage as well; their spans are those of ``word_codes``. One search finds
    both: the last bit of a block's key tells what it is measured in.
    """
    work = Workspace(docs.sparkSession, "repeats")
    measures = [(bytes, length, 1)] + ([(word_codes, words * WORD, WORD)] if words else [])
    lengths = [size for _, size, _ in measures]
    least_bytes = min(length, 2 * words - 1) if words else length
    texts = docs.select(F.col(id_column).alias("id"), F.encode(F.coalesce(F.col(text_column), F.lit("")), "utf-8")
                        .alias("data")).where(F.length("data") >= least_bytes)

    def measured(text: bytes) -> Iterator[tuple]:
        """For each measure its number, the text in it and the text's blocks."""
        for kind, (searched, size, symbol) in enumerate(measures):
            data = searched(text)
            key, *places = blocks(data, size, symbol)
            yield kind, data, (key & ~1 | kind, *places)

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            digests, sizes, keys = [], [], []
            for text in as_bytes(batch.column(1)):
                found = list(measured(text))
                digests.append(hashlib.sha256(text).hexdigest())
                sizes.append([len(data) for _, data, _ in found])
                keys.append(np.concatenate([own[0] for *_, own in found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.string()), pa.array(sizes, pa.list_(pa.int64())),
                 pa.array(keys, pa.list_(pa.int64()))], names=["id", "digest", "sizes", "keys"])

    id_type = docs.schema[id_column].dataType
    keyed = texts.mapInArrow(keys_of, StructType([
        StructField("id", id_type), StructField("digest", StringType()), StructField("sizes", ArrayType(LongType())),
        StructField("keys", ArrayType(LongType()))])).withColumn("row", F.monotonically_increasing_id())
    # One row stands for all copies of a text.
    first = work.save(keyed.groupBy("digest").agg(F.min_by(F.struct("id", "row", "sizes", "keys"), "row").alias("first"),
                                                  F.count("*").alias("copies")).select("digest", "first.*", "copies"))
    exploded = first.select("row", F.explode("keys").alias("key"))
    again = exploded.groupBy("key").count().where("count > 1").select("key")
    wanted = (exploded.join(again, "key").groupBy("row").agg(F.collect_set("key").alias("keys"))
              .join(first.select("row", "digest", F.col("id").alias("first_id")), "row"))

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[bytes] = set()
        for batch in batches:
            rows = []
            for row, text, keys in zip(*(batch.column(i).to_pylist() for i in range(3))):
                keys = np.array(keys)
                for kind, data, found in measured(text):
                    keep = np.isin(found[0], keys)
                    for key, start, end, core in zip(*(x[keep].tolist() for x in found)):
                        part = data[start:end + lengths[kind] - 1]
                        # Alignment to the anchor is part of what a block is.
                        block = hashlib.blake2b(part, digest_size=16, salt=(core - start).to_bytes(2, "little"),
                                                person=bytes([kind])).digest()
                        new = block not in sent  # a task sends each different block once
                        if new and len(sent) < 1_000_000:
                            sent.add(block)
                        rows.append((key, block, row, start, end - start, core - start, part if new else None))
            if rows:
                kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["key", "block", "row", "start", "n", "lead", "text"])

    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn(
        "digest", F.sha2("text", 256))
    matched = named.join(wanted, "digest").where(F.col("id").eqNullSafe(F.col("first_id")))
    found = work.save(matched.select("row", F.encode("text", "utf-8").alias("data"), "keys").mapInArrow(
        blocks_of, "key long, block binary, row long, start long, n long, lead long, text binary"))

    # A block found in two places is repeated as a whole.
    place = F.struct("row", "start")
    different = work.save(found.groupBy("key", "block").agg((F.min(place) != F.max(place)).alias("repeated")))
    per_key = different.groupBy("key").agg(F.count("*").alias("blocks")).where("blocks > 1")
    single = different.where("not repeated").groupBy("key").count().select("key")  # else nothing is open
    open_keys = per_key.join(single, "key")
    sent = found.where("text is not null").select("key", "block", "n", "lead", "text").join(open_keys, "key")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[bytes, tuple]] = [{} for _ in measures]
        last = None

        def decided(kind: int) -> pa.RecordBatch:
            names, rows = list(held[kind]), list(held[kind].values())
            held[kind].clear()
            flags = repeated_windows([r[2] for r in rows], [r[1] for r in rows], [r[0] for r in rows], lengths[kind])
            runs = [(name, a, b) for name, flag in zip(names, flags) for a, b in _runs(flag)]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in runs], k) for i, k in enumerate((pa.binary(), pa.int64(), pa.int64()))],
                names=["block", "from", "to"])

        for batch in batches:
            for key, block, n, lead, text in zip(*(batch.column(i).to_pylist() for i in range(5))):
                kind = key & 1
                if key != last and len(held[kind]) >= BATCH:
                    yield decided(kind)
                last = key
                held[kind][block] = (n, lead, text)
        for kind in range(len(measures)):
            if held[kind]:
                yield decided(kind)

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, block, n, text in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4))):
                window = [hashlib.blake2b(text[i:i + lengths[key & 1]], digest_size=16, person=bytes([key & 1])).digest()
                          for i in range(n)]
                yield pa.RecordBatch.from_arrays([pa.array(window), pa.array([block] * n), pa.array(range(n), pa.int64())],
                                                 names=["window", "block", "from"])

    usual = (sent.where(F.col("blocks") <= LARGE_KEY).drop("blocks").repartition("key").sortWithinPartitions("key")
             .mapInArrow(compare, "block binary, from long, to long"))
    # Too many different blocks for one task: their windows meet by content instead.
    windows = (sent.where(F.col("blocks") > LARGE_KEY).drop("blocks").mapInArrow(
        windows_of, "window binary, block binary, from long").distinct())
    many = windows.groupBy("window").count().where("count > 1").select("window")
    large = windows.join(many, "window").select("block", "from", (F.col("from") + 1).alias("to"))

    kind = F.col("key").bitwiseAND(1).cast("int")
    places = found.select("row", "start", "block", "n", kind.alias("kind"),
                          F.get(F.array(*map(F.lit, lengths)), kind).alias("length"))
    parts = places.join(usual.unionByName(large), "block").select(
        "row", "kind", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to") - 1 + F.col("length")).alias("to"))
    wholes = places.join(different.where("repeated").select("block").distinct(), "block").select(
        "row", "kind", F.col("start").alias("from"), (F.col("start") + F.col("n") - 1 + F.col("length")).alias("to"))
    copies = first.where("copies > 1").select("row", F.posexplode("sizes").alias("kind", "to")).where(
        F.col("to") >= F.get(F.array(*map(F.lit, lengths)), F.col("kind"))).select("row", "kind", F.lit(0).cast("long").alias("from"), "to")
    span = F.struct("from", "to")
    spans = parts.unionByName(wholes).unionByName(copies).groupBy("row").agg(
        F.collect_set(F.when(F.col("kind") == 0, span)).alias("spans"),
        F.collect_set(F.when(F.col("kind") == 1, span)).alias("word_spans"))
    result = work.save(first.select("row", "digest").join(spans, "row").drop("row"))
    for table in (first, found, different):  # what comes after needs the room
        work.drop(table)
    return result


def merged(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans in order, those of a row that touch or overlap as one."""
    if not len(row):
        return row, start, end
    room = int(end.max()) + 2  # sets the rows apart
    order = np.lexsort((start, row))
    row = row[order]
    start, reach = row * room + start[order], np.maximum.accumulate(row * room + end[order])
    first = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
    row, start, end = row[first], start[first], reach[np.append(first[1:], len(row)) - 1]
    return row, start - row * room, end - row * room


def spans_of(column: pa.Array) -> tuple[np.ndarray, ...]:
    """The merged spans of all rows: row, start and end."""
    counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    start, end = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in column.flatten().flatten())
    return merged(np.repeat(np.arange(len(column)), counts), start, end)


def bytes_of_words(texts: list[bytes], row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """The bytes of the whole words in spans of ``word_codes``, with the white space
    after them. White space before a text's first word belongs to it."""
    start, end = -(-start // WORD), end // WORD
    edges = np.flatnonzero(np.diff(row, prepend=-1, append=-1)) if len(row) else []
    for a, b in zip(edges, edges[1:]):
        data = np.frombuffer(texts[row[a]], np.uint8)
        places = np.append(word_starts(data), len(data))
        places[0] = 0
        start[a:b], end[a:b] = places[start[a:b]], places[end[a:b]]
    return row, start, end


def without_spans(text: Column, spans: Column, word_spans: Column, as_text: bool = False) -> Column:
    """A struct of ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans``.

    ``spans`` are those of the text's bytes, ``word_spans`` those of its words.
    ``as_text`` gives ``kept`` as text, without what is left of cut characters.
    """
    schema = StructType([StructField("kept", StringType() if as_text else BinaryType()),
                         StructField("n_removed", LongType()), StructField("n_spans", LongType())])

    @F.arrow_udf(schema)
    def cut(texts: pa.Array, found: pa.Array, found_words: pa.Array) -> pa.Array:
        texts = list(as_bytes(texts))
        words = bytes_of_words(texts, *spans_of(found_words))
        row, start, end = merged(*map(np.concatenate, zip(spans_of(found), words)))
        counts = np.bincount(row, minlength=len(texts))
        removed = np.bincount(row, end - start, len(texts)).astype(np.int64)
        edges, start, end = np.append(0, np.cumsum(counts)).tolist(), start.tolist(), end.tolist()
        kept = [b"".join([data[i:j] for i, j in zip([0, *end[a:b]], [*start[a:b], len(data)])]) if a < b else data
                for data, a, b in zip(texts, edges, edges[1:])]
        if as_text:
            kept = [data.decode("utf-8", "ignore") for data in kept]
        return pa.StructArray.from_arrays([pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(removed, pa.int64()),
                                           pa.array(counts, pa.int64())], ["kept", "n_removed", "n_spans"])

    return cut(text, spans, word_spans)


def remove_repeats(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                   length: int = 400, words: int | None = None, as_text: bool = False,
                   bytes_column: str | None = None) -> DataFrame:
    """``docs`` with a column ``repeats``: what is left of each text and how much went.

    Every byte goes that lies in a passage of ``length`` bytes which also starts
    anywhere else, in this text or another; matches never cross texts. If
    ``words`` is given, passages of so many words go as well, however short
    they are and whatever white space parts their words. See ``without_spans``
    for the fields. ``bytes_column`` names a further column of this kind, in
    bytes, for which only the passages of ``length`` bytes go. A null text is
    empty. Columns of ``docs`` with these names are replaced.
    """
    found = repeated_spans(docs, id_column=id_column, text_column=text_column, length=length, words=words)
    # The caller's columns stay together, so that none can clash with those of the search.
    rows = docs.select(F.struct("*").alias("row"), F.sha2(F.col(text_column), 256).alias("_own"))
    joined = rows.join(found, F.col("_own") == F.col("digest"), "left")
    text = F.col("row")[text_column]
    cuts = {"repeats": without_spans(text, F.col("spans"), F.col("word_spans"), as_text)}
    if bytes_column:
        cuts[bytes_column] = without_spans(text, F.col("spans"), F.lit(None).cast(found.schema["spans"].dataType))
    return joined.select("row", *[cut.alias(name) for name, cut in cuts.items()]).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in cuts], *cuts)
