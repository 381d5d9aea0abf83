"""Each operator applied to the whole tables of one folder.

Every function takes ``(spark, tables_dir)``, reads ``<name>.parquet`` there
and returns one row per document (or vector), with digests in place of long
lists and texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.decontamination import scan_for_benchmarks
from flightdeck.llm.hard_negatives import hard_negatives
from flightdeck.llm.language_id import identify_language, learn_languages
from flightdeck.llm.line_dedup import repeated_lines
from flightdeck.llm.minhash_dedup import near_duplicates
from flightdeck.llm.mixing import mix_sources
from flightdeck.llm.passage_dedup import remove_repeated_passages
from flightdeck.llm.quality import draw_labels, learn_quality, score_quality
from flightdeck.llm.sentencepiece_codec import encode
from flightdeck.llm.sharding import balanced_shards
from flightdeck.llm.vector_dedup import near_vectors
from flightdeck.llm.whitening import whiten
from flightdeck.tables import Tables

SHARDS = 24

# Documents with a lower score are predicted to be of low quality.
GOOD_QUALITY = 0.3

# Weights of the sources of a mix, in order of their names, over and over.
SOURCE_WEIGHTS = (5, 2, 1)


def vocabulary() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is in the fold that nothing is learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and items of the benchmark that occur in each document."""
    tables = Tables(spark, tables_dir)
    found = scan_for_benchmarks(tables.read("documents"), tables.read("benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeated_passages(Tables(spark, tables_dir).read("documents").select("doc_id", "text"))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of each document that repeat an earlier line of the corpus, exactly or nearly."""
    lines = repeated_lines(Tables(spark, tables_dir).read("documents"))
    return lines.groupBy("doc_id").agg(F.count("*").alias("n_removed"), F.count_if("near").alias("n_near"), F.sort_array(F.collect_list("line")).alias("removed_lines"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of each vector; the smallest id of a component is kept."""
    return near_vectors(Tables(spark, tables_dir).read("embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the piece ids of each document and of the text decoded from them."""
    documents = Tables(spark, tables_dir).read("documents")
    both = encode(documents, vocabulary(), keep=["doc_id"], decoded=True)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document; one without words is alone."""
    documents = Tables(spark, tables_dir).read("documents")
    groups = documents.select("doc_id").join(near_duplicates(documents), "doc_id", "left")
    return groups.select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id")).withColumn("kept", F.col("doc_id") == F.col("group_id"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    documents = Tables(spark, tables_dir).read("documents").withColumn("held_out", _held_out(4, 2))
    return identify_language(documents, learn_languages(documents.where("not held_out")), keep=["doc_id", "held_out"])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document, learned from four fifths of the labelled ones."""
    tables = Tables(spark, tables_dir)
    documents = tables.read("documents").withColumn("held_out", _held_out(5, 0))
    labels = draw_labels(tables.read("labels").where(~_held_out(5, 0) & F.col("quality").isNotNull()).select("doc_id", "quality"))
    labelled = documents.join(F.broadcast(labels), "doc_id")
    scored = score_quality(documents, learn_quality(labelled), keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in shards of nearly equal bytes."""
    placed = balanced_shards(Tables(spark, tables_dir).read("documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of each document."""
    documents = Tables(spark, tables_dir).read("documents")
    sources = sorted((row.source for row in documents.select("source").distinct().collect()), key=lambda s: (s is None, s))
    return mix_sources(documents, {source: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, source in enumerate(sources)})


def _whole_vectors(scale: int) -> Column:
    """Embeddings in whole steps of 1 / ``scale``; NULL where a component is NULL or not finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first whitened components of each vector, one per row."""
    vectors = Tables(spark, tables_dir).read("embeddings")
    steps = F.transform(_whole_vectors(64), lambda x: x + 1_000_000)
    white = whiten(vectors.select("vec_id", steps.alias("vector"))).select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "component"))
    return white.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "component.whitened", "component.explained", "identity_error")


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for each hundredth vector, where each seventh has a wrong label."""
    vectors = Tables(spark, tables_dir).read("embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.select("vec_id", label.alias("label"), _whole_vectors(256).alias("vector")), F.col("vec_id") % 100 == 0)
