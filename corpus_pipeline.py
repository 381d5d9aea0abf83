"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes all documents that the stage before it kept.  Its result is
written as Parquet in the shared folder that ``spark.checkpoint.dir`` names,
and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.decontamination import scan_for_benchmarks
from flightdeck.llm.language_id import learn_languages, texts_in_a_language
from flightdeck.llm.line_dedup import remove_repeated_lines
from flightdeck.llm.minhash_dedup import near_duplicates
from flightdeck.llm.queries import vocabulary
from flightdeck.llm.sentencepiece_codec import encode
from flightdeck.llm.storage import stored
from flightdeck.tables import Tables

# A text this far from every learned language of its script is no language.  Sentences in languages that
# were not learned reach 0.06 to 0.14, and strings of random letters mostly stay below 0.05.
LEAST_LANGUAGE_SCORE = 0.05


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, and texts that resemble no language although their script is known."""
    return texts_in_a_language(docs, learn_languages(docs), LEAST_LANGUAGE_SCORE)


# As the line stage sees words: ASCII letters and digits, and all non-ASCII characters.
WORD_CHARACTER = r"[0-9A-Za-z]|[^\x00-\x7F]"


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents that lose all their words by it."""
    cut = remove_repeated_lines(docs).where((F.col("removed") == 0) | F.col("text").rlike(WORD_CHARACTER))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("doc_id <> group_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return scan_for_benchmarks(docs, Tables(spark, sf_dir).read("benchmark")).where("n_hit = 0").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of each text, and whether they decode to the same text."""
    both = encode(docs, vocabulary(), decoded=True)
    return both.withColumn("intact", F.col("decoded") == F.coalesce("text", F.lit(""))).withColumn("n_tokens", F.size("ids")).drop("decoded")


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = Tables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
