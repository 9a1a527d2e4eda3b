"""Hash parity with the xxhash and hashlib packages for XXH64, XXH32 and SHA-1."""

from __future__ import annotations

import hashlib
import random
import struct
import uuid

import xxhash
from pyspark.sql import functions as F

from liftlens.functions.hashing import user_key, with_assignment_hash, with_assignment_score


def test_known_values(spark):
    rows = [
        ("3b9d2f4e-71c8-4a05-9e6b-c4f08d17a2e9", 1621209600000000000, 2689053757, 3471555650471446597),
        ("3b9d2f4e-71c8-4a05-9e6b-c4f08d17a2e9", 42, 3047075690, 3471555650471446597),
        ("3B9D2F4E-71C8-4A05-9E6B-C4F08D17A2E9", 1621209600000000000, 265978857, -6218471087759984032),
        ("00000000-0000-0000-0000-000000000000", 1621209600000000000, 313220641, -319072994553078839),
        ("5d0c7e21-93ab-4f6e-b8d2-0a4f1c9e7b35", 1708905600000000000, 115624584, -700150380160967365),
    ]
    df = spark.createDataFrame([(u, s) for u, s, _, _ in rows], "user_id string, salt long")
    out = with_assignment_hash(df, "user_id", "salt", "h").withColumn("k", user_key(F.col("user_id")))
    got = [(r.user_id, r.salt, r.h, r.k) for r in out.collect()]
    assert sorted(got) == sorted(rows)
    score = with_assignment_score(df, "user_id", "salt").where(F.col("salt") == 42).first().score
    assert score == 0.7094525943299412


def test_random_ids_match_the_packages(spark):
    rng = random.Random(7)
    ids = [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(300)]
    ids += [i.upper() for i in ids[:50]] + [" padded ", "", "ünï-cödé", "x" * 100]
    salts = [rng.randrange(0, 2**63) for _ in ids]
    df = spark.createDataFrame(list(zip(ids, salts)), "user_id string, salt long")
    out = with_assignment_hash(df, "user_id", "salt", "h").withColumn("k", user_key(F.col("user_id"))).collect()
    for r in out:
        digest = hashlib.sha1(r.user_id.encode()).digest() + struct.pack("<Q", r.salt)
        assert r.h == xxhash.xxh32(digest, seed=6530).intdigest()
        assert r.k == struct.unpack("<q", struct.pack("<Q", xxhash.xxh64(r.user_id.encode(), seed=0).intdigest()))[0]


def test_null_id_has_no_key(spark):
    df = spark.createDataFrame([(None,)], "user_id string")
    assert df.select(user_key(F.col("user_id")).alias("k")).first().k is None
