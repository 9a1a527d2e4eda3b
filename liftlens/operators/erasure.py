"""Erasing the data of users who ask for it, with a receipt for each request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.config import SkewSettings
from liftlens.operators.skew import skew_safe_join

#: Up to this many devices, the list of those to erase is copied to every task.
MAX_BROADCAST_DEVICES = 1_000_000


def device(user_id: Column) -> Column:
    """The device an id means: 32 hexadecimal digits, whatever the hyphens, white space and letter case.

    Null for any other text, and for the all-zero id, which stands for many users.
    """
    digits = F.lower(F.regexp_replace(user_id, r"(?U)[-\s]", ""))
    return F.when(digits.rlike("^[0-9a-f]{32}$") & (digits != "0" * 32), digits)


def erase_users(tables: dict[str, DataFrame], requests: DataFrame, target: str, skew: SkewSettings | None = None) -> DataFrame:
    """Write each table without the rows of devices that ``requests`` name, and return one receipt per request.

    Each table has ``user_id``; its remaining rows go to ``<target>/<name>`` unchanged, repeats included. A receipt has
    ``request_id``, ``status`` (``invalid``, ``not_found`` or ``erased``) and, per table, the number of rows erased for its
    device as ``<name>``. Requests for the same device show the same numbers. Fails if an erased device is left anywhere.
    """
    spark = requests.sparkSession
    asked = requests.select("request_id", device(F.col("user_id")).alias("device"))
    asked.select("device").where("device is not null").distinct().write.parquet(f"{target}/_devices")
    devices = spark.read.schema("device string").parquet(f"{target}/_devices")
    few = devices.count() <= MAX_BROADCAST_DEVICES
    receipts = asked
    for name, table in tables.items():
        rows = table.withColumn("device", device(F.col("user_id")))

        def matching(frame: DataFrame, how: str) -> DataFrame:
            if few:
                return frame.join(F.broadcast(devices), "device", how)
            return skew_safe_join(frame, devices, ["device"], how, skew)

        matching(rows, "left_anti").select(*table.columns).write.parquet(f"{target}/{name}")
        counts = matching(rows.select("device").where("device is not null"), "left_semi").groupBy("device").agg(F.count(F.lit(1)).alias(name))
        counts.write.parquet(f"{target}/_erased/{name}")
        left = spark.read.schema(table.schema).parquet(f"{target}/{name}").select(device(F.col("user_id")).alias("device"))
        if not matching(left.where("device is not null"), "left_semi").isEmpty():
            raise RuntimeError(f"erased users are left in {name}")
        erased = spark.read.schema(counts.schema).parquet(f"{target}/_erased/{name}")
        receipts = receipts.join(erased, "device", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    found = F.greatest(*tables, F.lit(0)) > 0
    status = F.when(F.col("device").isNull(), "invalid").when(found, "erased").otherwise("not_found")
    return receipts.select("request_id", status.alias("status"), *tables)
