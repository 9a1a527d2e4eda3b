"""Independent SQL for the assignment queries, for DuckDB over the tables registered as views under their own names.

DuckDB has SHA-1 but no xxHash, so the 32-bit XXH32 (seed 6530) of the 20 digest bytes followed by the salt's 8
little-endian bytes is spelled out with integer arithmetic, one query layer per step: values stay below 2^32, a
product with a prime's signed 32-bit form stays inside BIGINT, and masking keeps the low 32 bits.
"""

from __future__ import annotations

from liftlens.plans.report_sql import _marks_cte

_M = 4294967295
_P1, _P2, _P3, _P4 = 2654435761, 2246822519, 3266489917, 668265263
_SEED = 6530


def _s32(p: int) -> int:
    return p - (1 << 32) if p >= (1 << 31) else p


def _mul(x: str, p: int) -> str:
    return f"(({x}) * ({_s32(p)}) & {_M})"


def _rotl(x: str, r: int) -> str:
    return f"((({x}) << {r}) | (({x}) >> {32 - r})) & {_M}"


def _word(i: int) -> str:
    b = 8 * i + 1
    hexed = " || ".join(f"substr(__hex, {b + 2 * k}, 2)" for k in (3, 2, 1, 0))
    return f"('0x' || {hexed})::BIGINT"


def with_score(source: str, id_col: str = "user_id", salt_col: str = "salt_used") -> str:
    """``source`` (a query) with a ``score`` column: the assignment hash of ``id_col`` and ``salt_col`` / (2^32 - 1)."""
    acc = [(_SEED + _P1 + _P2) & _M, (_SEED + _P2) & _M, _SEED & _M, (_SEED - _P1) & _M]
    layers = [f"SELECT *, sha1({id_col}) AS __hex FROM ({source})"]
    words = ", ".join(f"{_word(i)} AS __w{i}" for i in range(5))
    layers.append(f"SELECT *, {words}, ({salt_col} & {_M}) AS __w5, (({salt_col} >> 32) & {_M}) AS __w6 FROM ({{prev}})")
    layers.append(
        "SELECT *, " + ", ".join(f"(({acc[i]} + {_mul(f'__w{i}', _P2)}) & {_M}) AS __a{i}" for i in range(4)) + " FROM ({prev})"
    )
    layers.append("SELECT *, " + ", ".join(f"{_mul(_rotl(f'__a{i}', 13), _P1)} AS __v{i}" for i in range(4)) + " FROM ({prev})")
    layers.append(
        f"SELECT *, (({_rotl('__v0', 1)}) + ({_rotl('__v1', 7)}) + ({_rotl('__v2', 12)}) + ({_rotl('__v3', 18)}) + 28)"
        f" & {_M} AS __h0 FROM ({{prev}})"
    )
    step = 0
    for w in ("__w4", "__w5", "__w6"):
        layers.append(f"SELECT *, ((__h{step} + {_mul(w, _P3)}) & {_M}) AS __h{step + 1} FROM ({{prev}})")
        layers.append(f"SELECT *, {_mul(_rotl(f'__h{step + 1}', 17), _P4)} AS __h{step + 2} FROM ({{prev}})")
        step += 2
    layers.append(f"SELECT *, {_mul(f'xor(__h{step}, __h{step} >> 15)', _P2)} AS __x1 FROM ({{prev}})")
    layers.append(f"SELECT *, {_mul('xor(__x1, __x1 >> 13)', _P3)} AS __x2 FROM ({{prev}})")
    layers.append(f"SELECT *, xor(__x2, __x2 >> 16) / {float(_M)} AS score FROM ({{prev}})")
    query = layers[0]
    for layer in layers[1:]:
        query = layer.replace("{prev}", query)
    temp = ["__hex", *[f"__w{i}" for i in range(7)], *[f"__a{i}" for i in range(4)], *[f"__v{i}" for i in range(4)]]
    temp += [f"__h{i}" for i in range(step + 1)] + ["__x1", "__x2"]
    return f"SELECT * EXCLUDE ({', '.join(temp)}) FROM ({query})"


_SALTS = """
  SELECT experiment, audience, control_share, reshuffle_date, salt,
         coalesce(salt, CAST(date_diff('day', DATE '1970-01-01', reshuffle_date) AS BIGINT) * 86400000000000) AS salt_used
  FROM experiments
  WHERE (salt IS NOT NULL) <> (reshuffle_date IS NOT NULL) AND control_share BETWEEN 0 AND 1"""

_SCORED = with_score(
    f"SELECT r.request_id, r.experiment, r.user_id, s.salt_used, s.control_share FROM assignment_requests r "
    f"JOIN ({_SALTS}) s USING (experiment) WHERE r.user_id IS NOT NULL"
)

ASSIGNMENT_SCORES_SQL = f"SELECT request_id, experiment, user_id, salt_used, score FROM ({_SCORED})"

ASSIGN_ARMS_SQL = f"""
SELECT request_id, experiment, user_id, score, CASE WHEN score <= control_share THEN 'control' ELSE 'test' END AS arm
FROM ({_SCORED})"""

CONTROL_SHARE_SWEEP_SQL = f"""
WITH scored AS (SELECT DISTINCT experiment, user_id, score FROM ({_SCORED})),
shares AS (SELECT CAST(round(0.05 * i, 2) AS DOUBLE) AS share FROM range(1, 11) t(i))
SELECT experiment, share, count(*) AS users, count(*) FILTER (WHERE score <= share) AS control_users
FROM scored, shares GROUP BY experiment, share"""

RESHUFFLE_ARM_CHANGES_SQL = f"""
WITH users AS (SELECT DISTINCT user_id FROM assignment_requests WHERE user_id IS NOT NULL),
per_exp AS ({with_score(f"SELECT u.user_id, s.experiment, s.audience, s.salt_used, s.control_share FROM users u, ({_SALTS}) s")}),
arms AS (SELECT user_id, experiment, audience, CASE WHEN score <= control_share THEN 'control' ELSE 'test' END AS arm
         FROM per_exp)
SELECT a.audience, a.experiment AS experiment_a, b.experiment AS experiment_b, a.arm AS arm_a, b.arm AS arm_b,
       count(*) AS users
FROM arms a JOIN arms b ON a.user_id = b.user_id AND a.audience = b.audience AND a.experiment < b.experiment
GROUP BY ALL"""

ASSIGNMENT_AUDIT_SQL = f"""
WITH ms AS ({_marks_cte()}),
firsts AS (
  SELECT audience, user_id, arg_min(is_test, ts * 2 + CASE WHEN is_test THEN 0 ELSE 1 END) AS is_test
  FROM ms WHERE event_type = 'mark' GROUP BY audience, user_id),
current AS (
  SELECT audience, arg_max(salt_used, (reshuffle_date, experiment)) AS salt_used,
         arg_max(control_share, (reshuffle_date, experiment)) AS control_share
  FROM ({_SALTS}) WHERE reshuffle_date IS NOT NULL AND reshuffle_date <= DATE '2024-03-01' GROUP BY audience),
scored AS ({with_score("SELECT f.audience, f.user_id, f.is_test, c.salt_used, c.control_share FROM firsts f JOIN current c USING (audience)")})
SELECT audience, CASE WHEN is_test THEN 'test' ELSE 'control' END AS exported_arm,
       CASE WHEN score <= control_share THEN 'control' ELSE 'test' END AS expected_arm, count(*) AS users
FROM scored GROUP BY ALL"""
