"""One job per training-data operator: ``(spark, root) -> DataFrame`` over the tables in ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.llm import chat, curriculum, exact_search, language, line_dedup, near_dedup, near_search, packing, repeats, sharding, vector_codes


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def mix_by_curriculum(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    mixed = curriculum.mix_sources(_table(spark, root, "documents").select("doc_id", "source", "text"))
    first = mixed.where("pass = 0 or pass is null")
    return first.select("doc_id", "size", "source_size", "target", "taken", "position")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of each document, with sizes in bytes near equal."""
    dealt = sharding.assign_shards(_table(spark, root, "documents").select("doc_id", "text"), 8)
    law = {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    return dealt.withColumns(law).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(_table(spark, root, "documents"))


def rendered_chats(spark: SparkSession, root: str) -> DataFrame:
    """Maximal conversations as training text."""
    return chat.render_conversations(_table(spark, root, "conversations"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out quarter."""
    documents = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.fit_languages(documents.where(~held_out))
    guessed = language.identify_language(documents.select("doc_id", "text"), model)
    return guessed.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """About the ten nearest vectors of every hundredth one."""
    return near_search.near_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def highest_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth vector."""
    return exact_search.highest_products(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat a passage of an earlier one, and a digest of the rest."""
    kept = repeats.remove_repeats(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document, and whether it is the one to keep."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"))


def without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier one."""
    return line_dedup.remove_repeated_lines(_table(spark, root, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as sixteen codebook entries, with what the codes lose."""
    return vector_codes.compress_vectors(_table(spark, root, "embeddings"))
