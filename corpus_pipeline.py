"""From raw documents to packed training sequences.

Toxic documents go, one document of each near-duplicate group stays, passages
found elsewhere are cut out, sources are mixed to their weights, and the result
is packed into sequences. Each stage is written before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadflow.llm.mixing import mix_sources
from leadflow.llm.packing import pack_texts
from leadflow.llm.repeats import remove_repeats
from leadflow.llm.simhash import near_duplicates
from leadflow.llm.storage import Workspace
from leadflow.llm.toxicity import train_toxicity


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """A written table of ``docs`` with a key per row, ``_row``, as ids may repeat or be missing."""
    return Workspace(spark, "rows").save(docs.withColumn("_row", F.monotonically_increasing_id()))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones finds harmless."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train_toxicity(docs, labels)
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: that with the lowest id, missing ids last."""
    rows = with_row_keys(spark, docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = near_duplicates(rows.select(place.alias("place"), "text"), id_column="place", shingle_words=3, max_bits=3)
    first = groups.where("place = component_id").select("place._row")
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of over 50 words, or of 400 bytes, that are found elsewhere.

    The bytes catch text that has few spaces. Documents of which nothing is left are dropped.
    """
    kept = remove_repeats(docs, length=400, words=51, as_text=True)
    text = F.when(F.col("repeats.n_removed") > 0, F.col("repeats.kept")).otherwise(F.col("text"))
    cut = kept.withColumn("text", text).where((F.col("repeats.n_removed") == 0) | (F.length("text") > 0))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As many copies of each document as the mix takes."""
    rows = with_row_keys(spark, docs)
    draw_by = [F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text"))]
    mix = mix_sources(rows, weights=(5, 2, 1), share=1.5, max_copies=2, id_column="_row", draw_by=draw_by)
    copies = mix.where("copies > 0").select("_row", F.col("copies").alias("_copies"))
    repeated = rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return repeated.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 2,048 tokens, a row per piece with its ids."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, folder))
    return docs
