"""Hash expressions built from Spark's own functions, so they run inside whole-stage code generation.

Two hashes matter to the experiment:

* ``user_key``: the 64-bit XXH64 digest (seed 0) of a device id, used as a compact join and grouping key.
* ``assignment_hash``: the 32-bit XXH32 digest (seed 6530) of the SHA-1 of a device id followed by a salt,
  which decides the arm a user is put into.

Spark ships ``xxhash64`` with a fixed seed of 42 and no XXH32 at all. Both are rebuilt here from the public
xxHash specification with column arithmetic; no Python runs per row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's xxhash64 chains its arguments: each argument's hash seeds the next one, starting from seed 42.
# This long hashes to exactly 0 under seed 42, so putting it first makes the id hashed with seed 0.
_SEED_ZERO_PREFIX = -365884300664092260

# XXH32 primes from the xxHash specification, and their signed 32-bit forms. Multiplying a 32-bit value by
# the signed form keeps the product inside a long, and the low 32 bits are the same as with the unsigned form.
PRIME32_1 = 2654435761
PRIME32_2 = 2246822519
PRIME32_3 = 3266489917
PRIME32_4 = 668265263
PRIME32_5 = 374761393

#: Seed of the assignment hash.
ASSIGNMENT_SEED = 6530

_MASK32 = 0xFFFFFFFF


def _signed32(value: int) -> int:
    return value - (1 << 32) if value >= (1 << 31) else value


def user_key(user_id: Column) -> Column:
    """XXH64 with seed 0 of the UTF-8 bytes of ``user_id``, as a signed 64-bit integer.

    Spark skips NULL arguments of ``xxhash64``, so a NULL id gives NULL here instead of the hash of nothing.
    """
    return F.when(user_id.isNotNull(), F.xxhash64(F.lit(_SEED_ZERO_PREFIX), user_id))


def _mask(c: Column) -> Column:
    return c.bitwiseAND(F.lit(_MASK32))


def _mul(c: Column, prime: int) -> Column:
    return _mask(c * F.lit(_signed32(prime)))


def _rotl(c: Column, r: int) -> Column:
    return _mask(F.shiftleft(c, r).bitwiseOR(F.shiftright(c, 32 - r)))


def _le_word(hex_digest: Column, index: int) -> Column:
    """The ``index``-th little-endian 32-bit word of a hex digest, as a long."""
    start = 8 * index + 1
    swapped = F.concat(*(F.substring(hex_digest, start + 2 * k, 2) for k in (3, 2, 1, 0)))
    return F.conv(swapped, 16, 10).cast("long")


def with_assignment_hash(df: DataFrame, user_id: str, salt: str, out: str = "assignment_hash") -> DataFrame:
    """Add ``out``: XXH32 (seed 6530) of SHA-1(user_id) as 20 raw bytes followed by ``salt`` as 8 little-endian bytes.

    The input is always 28 bytes: one 16-byte stripe, then three 4-byte words, then the final avalanche. Every
    step gets its own projection, because a rotation reads its input twice and one nested expression would grow
    exponentially. ``salt`` must be a non-negative long column.
    """
    tmp = [f"__xxh_{i}" for i in range(12)]
    seed = ASSIGNMENT_SEED
    digest = F.sha1(F.col(user_id).cast("binary"))
    df = df.withColumn(tmp[0], digest)
    words = [_le_word(F.col(tmp[0]), i) for i in range(5)]
    salt_col = F.col(salt)
    words.append(salt_col.bitwiseAND(F.lit(_MASK32)))
    words.append(F.shiftright(salt_col, 32).bitwiseAND(F.lit(_MASK32)))
    df = df.select("*", *(w.alias(f"__xxh_w{i}") for i, w in enumerate(words)))
    w = [F.col(f"__xxh_w{i}") for i in range(7)]

    accs = [
        (seed + PRIME32_1 + PRIME32_2) & _MASK32,
        (seed + PRIME32_2) & _MASK32,
        seed & _MASK32,
        (seed - PRIME32_1) & _MASK32,
    ]
    # One stripe: acc = rotl(acc + lane * P2, 13) * P1 for each of the four lanes.
    df = df.select("*", *(_mask(F.lit(accs[i]) + _mul(w[i], PRIME32_2)).alias(f"__xxh_a{i}") for i in range(4)))
    df = df.select("*", *(_mul(_rotl(F.col(f"__xxh_a{i}"), 13), PRIME32_1).alias(f"__xxh_v{i}") for i in range(4)))
    v = [F.col(f"__xxh_v{i}") for i in range(4)]
    h = _mask(_rotl(v[0], 1) + _rotl(v[1], 7) + _rotl(v[2], 12) + _rotl(v[3], 18) + F.lit(28))
    df = df.withColumn(tmp[1], h)
    # Three remaining words: h = rotl(h + word * P3, 17) * P4.
    step = 2
    for i in (4, 5, 6):
        df = df.withColumn(tmp[step], _mask(F.col(tmp[step - 1]) + _mul(w[i], PRIME32_3)))
        df = df.withColumn(tmp[step + 1], _mul(_rotl(F.col(tmp[step]), 17), PRIME32_4))
        step += 2
    # Avalanche.
    cur = F.col(tmp[step - 1])
    df = df.withColumn(tmp[step], _mul(cur.bitwiseXOR(F.shiftright(cur, 15)), PRIME32_2))
    cur = F.col(tmp[step])
    df = df.withColumn(tmp[step + 1], _mul(cur.bitwiseXOR(F.shiftright(cur, 13)), PRIME32_3))
    cur = F.col(tmp[step + 1])
    df = df.withColumn(out, cur.bitwiseXOR(F.shiftright(cur, 16)))
    drop = [c for c in df.columns if c.startswith("__xxh_")]
    return df.drop(*drop)


def with_assignment_score(df: DataFrame, user_id: str, salt: str, out: str = "score") -> DataFrame:
    """Add ``out`` = assignment hash / (2^32 - 1), a reproducible score in [0, 1]."""
    hashed = with_assignment_hash(df, user_id, salt, "__assignment_hash")
    return hashed.withColumn(out, F.col("__assignment_hash").cast("double") / F.lit(float(_MASK32))).drop(
        "__assignment_hash"
    )


def assignment_hashes(digests: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """The same hash for every pair of a user and a salt: one row per SHA-1 digest (five little-endian 32-bit words).

    Only the last two words of the hashed bytes depend on the salt, so the others are mixed once per user.
    """
    p1, p2, p3, p4 = (np.uint32(p) for p in (PRIME32_1, PRIME32_2, PRIME32_3, PRIME32_4))

    def turned(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << np.uint32(bits)) | (x >> np.uint32(32 - bits))

    starts = [(ASSIGNMENT_SEED + x) & _MASK32 for x in (PRIME32_1 + PRIME32_2, PRIME32_2, 0, -PRIME32_1)]
    lanes = [turned(np.uint32(start) + digests[:, i] * p2, 13) * p1 for i, start in enumerate(starts)]
    mixed = sum(turned(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18), strict=True)) + np.uint32(28)
    mixed = (turned(mixed + digests[:, 4] * p3, 17) * p4)[:, None]
    for word in ((salts & _MASK32).astype(np.uint32), (salts >> 32).astype(np.uint32)):
        mixed = turned(mixed + word * p3, 17) * p4
    mixed = (mixed ^ (mixed >> np.uint32(15))) * p2
    mixed = (mixed ^ (mixed >> np.uint32(13))) * p3
    return mixed ^ (mixed >> np.uint32(16))
