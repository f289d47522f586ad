"""Licence notices in texts, by a set-similarity join with their wordings.

A wording is found in a block of text that contains most of its different words.
All words are put in one order, the rarest in the corpus first. If a block and a
wording share enough words, they also share one of the rarest of each, so blocks
and wordings meet by those alone (prefix filter). Blocks with too few known words
never meet any (length filter), and a pair goes no further once too few words are
left after the one that joins it (positional filter). The words in common are
then counted for the pairs that remain, so the result is that of comparing every
block with every wording.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Fewest words from one block to the next.
SHORTEST_STEP = 16

# Names of licences as texts mention them.
MENTIONS = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Notices by which works are placed under a licence.
NOTICES = {
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "licensed under the GNU General Public License, version 3": "gpl-3.0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
}


def _split(wording: str) -> list[str]:
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(WORD, wording.translate(lower))


def _words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def _array(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def find_notices(docs: DataFrame, wordings: Mapping[str, str], *, id_column: str = "doc_id",
                 text_column: str = "text", containment: float = 0.9) -> DataFrame:
    """Where each text holds one of ``wordings``, which are mapped to their labels.

    Returns a row per row of ``docs``: the id column, ``n_words`` and ``notices``,
    an array of structs by position: ``start`` (the block's first word, from 0),
    ``wording``, ``label``, ``containment`` (the share of the wording's different
    words that the block has, at least the parameter of that name) and ``places``
    (where in the block the wording stands word for word).

    Words are runs of ASCII letters and digits and of all other non-ASCII
    characters, ASCII letters in lower case. Blocks are twice as long as the steps
    between them, and a step is at least as long as the wording, so any passage of
    its length lies within a block. Each place is listed once. A null or empty text
    has no words and no notices; a wording without words is never found.
    """
    known = {text: _split(text) for text in wordings}
    known = {text: words for text, words in known.items() if words}
    steps = {text: max(SHORTEST_STEP, 1 << (len(words) - 1).bit_length()) for text, words in known.items()}
    vocabulary = sorted({w for words in known.values() for w in words})
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                       _words(F.col(text_column)).alias("words"))
    if not known:
        return rows.select(F.col("id").alias(id_column), F.size("words").cast("long").alias("n_words"), F.array().cast(
            "array<struct<start: bigint, wording: string, label: string, containment: double, places: array<bigint>>>")
            .alias("notices"))

    # In how many texts each word of the wordings occurs, as one row: the words, rarest first.
    spark = docs.sparkSession
    counts = rows.select(F.explode(F.array_intersect(_array(vocabulary), "words")).alias("word")).groupBy("word").count()
    ranked = (spark.range(1).select(F.explode(_array(vocabulary)).alias("word")).join(counts, "word", "left")
              .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("texts"), "word")))["word"]
                   .alias("ranked")))

    # The rarest words of each wording: whatever has enough of its words has one of these.
    def entry(text: str) -> Column:
        words = sorted(set(known[text]))
        return F.struct(F.lit(text).alias("wording"), F.lit(wordings[text]).alias("label"), F.lit(steps[text]).alias("step"),
                        _array(known[text]).alias("phrase"), _array(words).alias("own"),
                        F.lit(max(1, math.ceil(containment * len(words) - 1e-9))).alias("needed"))

    index = (spark.range(1).select(F.inline(F.array(*map(entry, known)))).crossJoin(F.broadcast(ranked))
             .withColumn("own", F.array_intersect("ranked", "own"))
             .select("*", F.posexplode(F.slice("own", F.lit(1), F.size("own") - F.col("needed") + 1)).alias("own_place", "word"))
             .drop("ranked"))
    rare = index.groupBy().agg(*[F.collect_set(F.when(F.col("step") == step, F.col("word"))).alias(f"rare{step}")
                                 for step in sorted(set(steps.values()))])

    def blocks(words: Column, step: int) -> Column:
        """Blocks that have a rare word, with their known words, rarest first."""
        own = sorted({w for text, s in steps.items() if s == step for w in known[text]})

        def block(start: Column) -> Column:
            part = F.slice(words, start + 1, F.lit(2 * step))
            return F.struct(F.lit(step).alias("step"), start.cast("long").alias("start"), part.alias("part"),
                            F.array_intersect("ranked", F.array_intersect(_array(own), part)).alias("found"))

        starts = F.sequence(F.lit(0), F.size(words) - 1, F.lit(step))
        found = F.filter(F.transform(starts, block), lambda b: F.arrays_overlap(b["found"], F.col(f"rare{step}")))
        return F.when(F.arrays_overlap(words, F.col(f"rare{step}")), found)

    # The words pass through a lambda, so that they are split once for a text and not for each block.
    split = F.transform(F.array("words"), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.flatten(F.array_compact(F.array(*[blocks(words, step) for step in sorted(set(steps.values()))]))).alias("blocks")))[0]
    parts = (rows.crossJoin(F.broadcast(ranked.crossJoin(F.broadcast(rare)))).select("row", "id", split.alias("split"))
             .select("row", "id", "split.n_words", F.explode_outer("split.blocks").alias("block"))
             .select("row", "id", "n_words", "block.*")
             .select("*", F.posexplode_outer("found").alias("place", "rare_word")))
    left = F.least(F.size("own") - F.col("own_place"), F.size("found") - F.col("place"))
    near = parts.withColumnRenamed("step", "block_step").join(
        F.broadcast(index), (F.col("rare_word") == F.col("word")) & (F.col("block_step") == F.col("step"))
        & (left >= F.col("needed")), "left")
    common = F.array_intersect("found", "own")
    places = F.filter(F.sequence(F.lit(0), F.col("step") - 1), lambda i: F.slice("part", i + 1, F.size("phrase")) == F.col("phrase"))
    # Several rare words may join a pair; the first one of those in common counts.
    notice = F.when((F.size(common) >= F.col("needed")) & (common[0] == F.col("word")), F.struct(
        "start", "wording", "label", (F.size(common) / F.size("own")).alias("containment"),
        F.transform(places, lambda i: F.col("start") + i).alias("places")))
    return (near.groupBy("row", "id", "n_words").agg(F.array_sort(F.collect_list(notice)).alias("notices"))
            .select(F.col("id").alias(id_column), "n_words", "notices"))
