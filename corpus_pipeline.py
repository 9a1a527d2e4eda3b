"""From raw documents to packed training sequences, in five stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.llm.curriculum import mix_sources
from liftlens.llm.frames import stored
from liftlens.llm.language import fit_languages, identify_language
from liftlens.llm.line_dedup import remove_repeated_lines
from liftlens.llm.near_dedup import keep_one_of_each_group
from liftlens.llm.packing import pack_documents


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those far from every language learned from the labelled ones.

    Where no document has both a text and a label there is nothing to compare with, and all of them stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    accepted = identify_language(docs.withColumn("_row", F.struct(*docs.columns)), model).where("accepted")
    return accepted.select("_row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that nearly repeat an earlier one, and documents of which nothing else is left."""
    cleaned = remove_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training order, each as often as its source's schedule takes it; ``position`` is added."""
    return mix_sources(docs).where(F.col("pass").isNotNull()).select(*(c for c in docs.columns if c != "position"), "position")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences, numbered in training order."""
    return pack_documents(docs, order="position")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each reads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
