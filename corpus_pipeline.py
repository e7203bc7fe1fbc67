"""From raw documents to a training mix, in stages that each write a table.

Quality rules drop junk, repeated line runs and near duplicates go, documents
that hold benchmark items are removed, and what is left is mixed to the target
weights of its sources. Run it on a folder with the tables ``documents`` and
``benchmark``:

    run(spark, "/data/corpus").write.parquet("/data/mix")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift.llm import decontamination, line_runs, mixing, near_duplicates, quality
from rowsift.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the fixed rules and are no outliers of their
    language and source."""
    return quality.passing(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of line runs; those left without a word
    by this are dropped."""
    cut = line_runs.delete_repeated_lines(docs)
    left = cut.where((F.col("deleted_lines") == 0) | F.col("text").rlike(mixing.WORD))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.one_of_each(docs, shingle=3, max_bits=3)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``: how often."""
    mixed = mixing.mix_sources(docs, F.array("source"), mixing.word_count(F.col("text")), (5, 2, 1), keep=docs.columns)
    return mixed.where("copies > 0").select(*[c for c in docs.columns if c != "copies"], "copies")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontaminate),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
