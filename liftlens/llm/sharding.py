"""Balanced shards by vector bin packing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.llm.frames import running_totals, stored, word_count

#: Small groups are bundled by hash into this many items; a group above 1 / (shards * FINENESS) of any total is an item
#: of its own. Both bound the number of items, whatever the number of documents.
BUNDLES = 4096
FINENESS = 256
#: A group of more than 1 / (shards * PIECES) of any total is cut into pieces of about that size, or into single rows.
PIECES = 32
#: By this share a shard may exceed its even part of a total.
SLACK = 0.002
MEASURES = ("_bytes", "_words", "_rows")


def place(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item (a row of shares of the totals), largest items first.

    Of the shards that can take an item in every measure, it goes to the one whose residual capacity has the highest
    dot product with it: the one with most room in those measures in which the item is heavy. Where no shard can, the
    one with most room in the first measure takes it.
    """
    room = np.full((shards, items.shape[1]), (1.0 + SLACK) / shards)
    chosen = np.zeros(len(items), dtype=np.int32)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        fits = (room >= items[i]).all(axis=1)
        chosen[i] = np.argmax(np.where(fits, room @ items[i], -np.inf)) if fits.any() else np.argmax(room[:, 0])
        room[chosen[i]] -= items[i]
    return chosen


def assign_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Deal documents to ``shards`` shards with near equal bytes, words and rows, equal texts together where they fit.

    Needs ``doc_id`` and ``text``; other columns are carried along. Adds ``size`` (UTF-8 bytes plus 1), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard). A group of equal texts stays in one shard unless
    it is too large to balance; then its rows are dealt out to pieces that are placed on their own. Null texts are one
    group of size 1 each, with a null checksum. Repeated rows each take a slot; which of them takes which is arbitrary.
    Result columns replace columns of the same name.
    """
    spark = documents.sparkSession
    rows = documents.drop("shard", "slot", "row_index").withColumns({
        "size": (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long"),
        "text_crc32": F.crc32(F.col("text").cast("binary")),
        "_group": F.xxhash64("text"),
        "_hash": F.xxhash64("doc_id", "text"),
    })
    measures = {"_bytes": F.sum("size"), "_words": F.sum(word_count("text")), "_rows": F.count(F.lit(1))}
    groups = stored(rows.groupBy("_group").agg(*(v.alias(k) for k, v in measures.items())), "text-groups")
    totals = groups.agg(*(F.sum(m).alias(m) for m in MEASURES)).first()
    whole = [float(totals[m] or 0) or 1.0 for m in MEASURES]
    share = F.greatest(*(F.col(m) / w for m, w in zip(MEASURES, whole, strict=True)))
    pieces = F.greatest(F.lit(1), F.least(F.ceil(share * shards * PIECES), F.col("_rows")))
    alone = share * shards * FINENESS > 1
    large = groups.where(alone).withColumn("_pieces", pieces.cast("int")).orderBy("_group").collect()
    bundles = groups.where(~alone).groupBy(F.pmod("_group", F.lit(BUNDLES)).alias("_item")).agg(*(F.sum(m).alias(m) for m in MEASURES))
    bundles = bundles.collect()

    keys, weights, firsts = [r["_item"] for r in bundles], [[r[m] for m in MEASURES] for r in bundles], []
    item = BUNDLES
    for r in large:
        firsts.append((r["_group"], item, r["_pieces"]))
        keys += range(item, item + r["_pieces"])
        weights += [[r[m] / r["_pieces"] for m in MEASURES]] * r["_pieces"]
        item += r["_pieces"]
    chosen = place(np.array(weights, dtype=float).reshape(-1, len(MEASURES)) / whole, shards)
    # Both tables are bounded by BUNDLES and FINENESS.
    cut = F.broadcast(spark.createDataFrame(firsts, "_group long, _first long, _pieces int"))
    shard_of = F.broadcast(spark.createDataFrame(list(zip(map(int, keys), map(int, chosen), strict=True)), "_item long, shard int"))
    found = rows.join(cut, "_group", "left")
    items = found.where("_pieces is null or _pieces = 1").withColumn("_item", F.coalesce("_first", F.pmod("_group", F.lit(BUNDLES))))
    if any(r["_pieces"] > 1 for r in large):
        # The rows of a cut group are dealt out in turn, so that its pieces are even however few rows it has.
        dealt_out = running_totals(found.where("_pieces > 1"), "_group", F.col("_hash"), [])
        items = items.unionByName(dealt_out.withColumn("_item", F.col("_first") + F.pmod("row_index", F.col("_pieces"))).drop("row_index"))
    dealt = items.join(shard_of, "_item")
    numbered = running_totals(dealt, "shard", F.xxhash64("_hash", F.lit("slot")), [])
    return numbered.withColumnRenamed("row_index", "slot").drop("_group", "_hash", "_item", "_first", "_pieces")
