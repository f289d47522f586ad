"""Each operator of this subpackage over a folder of Parquet tables.

Every function takes the session and the folder, reads whole tables and
returns one row per document, vector, page or piece.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from leadflow.llm.license_notices import MENTIONS, NOTICES, find_notices
from leadflow.llm.line_quality import line_quality
from leadflow.llm.mixing import mix_sources, n_words
from leadflow.llm.packing import pack_texts
from leadflow.llm.periodic_runs import periodic_runs
from leadflow.llm.repeats import remove_repeats
from leadflow.llm.simhash import near_duplicates
from leadflow.llm.token_counts import token_counter
from leadflow.llm.toxicity import train_toxicity
from leadflow.llm.url_filter import filter_urls
from leadflow.llm.vector_codes import compress_vectors
from leadflow.llm.vector_dedup import near_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counted = token_counter(_vocabulary("byte_bpe_50k.json"))
    return (_table(spark, folder, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    counted(F.col("text")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > 512))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, a row per piece with its place."""
    pieces = pack_texts(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the first document of its near-duplicate group."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that each document gives to a mix of half as many words again,
    its sources weighted 5, 2 and 1 in turn. Fragments of under 50 words are
    taken half as often as other documents."""
    docs = _table(spark, folder, "documents")
    grade = F.when(n_words(F.col("text")) < 50, 0.5).otherwise(1.0)
    return mix_sources(docs, weights=(5, 2, 1), share=1.5, max_copies=2, preference=grade)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repeat counts of every document, and whether it is kept."""
    return (_table(spark, folder, "documents").select("doc_id", line_quality(F.col("text")).alias("found"))
            .select("doc_id", "found.*"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being toxic. Labels of a fifth of the
    documents are held out, to measure the model."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = train_toxicity(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes found elsewhere.

    The counts, the digest and ``kept_text`` follow from these passages alone.
    ``text`` also lacks passages of over 50 words, many of which are shorter.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = remove_repeats(docs, length=400, words=51, as_text=True, bytes_column="long")
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "long.n_removed", "long.n_spans", F.sha2("long.kept", 256).alias("kept_sha256"),
        # A cut may go through a character; what is left of it shows as a replacement mark.
        F.make_valid_utf8(F.col("long.kept").cast("string")).alias("kept_text"), F.col("repeats.kept").alias("text"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return near_vectors(_table(spark, folder, "embeddings"), min_cosine=0.9)


def filtered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL, by rules and by what they teach."""
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
    return filter_urls(_table(spark, folder, "pages"), rules)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document mentions, and those whose notices it holds."""
    found = find_notices(_table(spark, folder, "documents"), MENTIONS | NOTICES)
    mentions = F.filter("notices", lambda n: n["wording"].isin(list(MENTIONS)) & (F.size(n["places"]) > 0))
    places = F.flatten(F.col("mentions")["places"])
    notices = F.filter("notices", lambda n: n["wording"].isin(list(NOTICES)))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.withColumn("mentions", mentions).withColumn("notices", notices).select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), joined(F.col("mentions")["label"]).alias("base_labels"),
        joined(F.concat(F.col("mentions")["label"], F.col("notices")["label"])).alias("labels"),
        F.coalesce(F.array_max(F.concat(F.col("mentions")["containment"], F.col("notices")["containment"])), F.lit(0.0))
        .alias("score"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings as codes of four bytes, with the error of each and of its label."""
    coded, books = compress_vectors(_table(spark, folder, "embeddings"), keep=["label"])
    numbers = ",".join(map(str, books.entries.ravel().tolist()))
    per_label = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id", code.alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """The longest periodic run of each document, and digests of all of them and of the collapsed text."""
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # The longest run, the first of equal ones.
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
