"""Preparing a training corpus from raw documents, stage by stage.

Each stage takes the documents that the stage before it kept.  Between stages
they are written to the shared folder, so a lost executor never costs more
than the running stage, and plans stay short.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterseries.llm import decontamination, language, line_chunks, mixing, near_duplicates
from meterseries.workspace import new_location

#: Similarity, in hundredths, from which only one of two documents stays.
SIMILARITY = 80


def _judged(docs: DataFrame, accepted: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``accepted`` returns, each judged by its own text.

    Ids may be missing or repeated, so ``accepted`` gets ids made of id and text.
    """
    own = F.xxhash64("doc_id", "text")
    kept = accepted(docs.withColumn("doc_id", own)).select(F.col("doc_id").alias("kept_row"))
    return docs.join(kept, own == F.col("kept_row"), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; those without letters or with too low a score go.

    If no document is labelled with a language, none can be recognised, and all
    documents with letters stay.
    """
    model = language.fit(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _judged(docs, lambda rows: language.identify(rows, model).where("accepted"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without groups of lines that an earlier document or line has."""
    result = line_chunks.remove_repeats(docs)
    return result.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else result


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, or one without an id if none has one.

    Texts with the same id are told apart.  Of rows with the same id and text, one stays.
    """
    own = F.xxhash64("doc_id", "text")
    groups = near_duplicates.near_duplicates(docs.withColumn("doc_id", own), SIMILARITY).select("doc_id", "component_id")
    ids = docs.select(own.alias("kept_row"), "doc_id").distinct()
    first = (groups.toDF("row", "component").join(ids, F.col("row") == F.col("kept_row"))
             .groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("least"))
             .select(F.col("least.row").alias("kept_row")))
    return docs.withColumn("kept_row", own).join(first, "kept_row", "left_semi").dropDuplicates(["kept_row", "doc_id"]).drop("kept_row")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't contain an item of the benchmark."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _judged(docs, lambda rows: decontamination.overlaps(rows, items).where("item_id is null"))


def in_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix in training order: a row for each time a document is read, with its position and number of words."""
    own = ("doc_id", "size", "source_size", "target", "taken", "readings", "position", "words")
    return mixing.training_order(mixing.mix(docs, keep=tuple(c for c in docs.columns if c not in own)))


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mix", in_training_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = new_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
