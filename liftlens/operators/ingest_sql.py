"""Independent SQL for the ingest and cleaning queries whose rows carry the 64-bit ``user_key``.

DuckDB has no xxHash, so XXH64 with seed 0 of a 36-byte id is spelled out in integer arithmetic: one 32-byte stripe
of four 8-byte lanes, one 4-byte tail word, then the final mix, as in the public xxHash specification. Products of two
64-bit values are taken in 128-bit unsigned integers and reduced modulo 2^64; rotations mask before shifting. Bytes are
read with ``ascii``, so ids are assumed to be ASCII, as valid device ids are.
"""

from __future__ import annotations

from liftlens.plans.report_sql import _marks_cte, _ts

_MOD = 2**64
_P1, _P2, _P3, _P4 = 11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579
_U = f"{_MOD}::UHUGEINT"


def _mul(x: str, p: int) -> str:
    return f"(CAST((CAST({x} AS UHUGEINT) * {p}::UHUGEINT) % {_U} AS UBIGINT))"


def _add(*xs: str) -> str:
    return "(CAST((" + " + ".join(f"CAST({x} AS UHUGEINT)" for x in xs) + f") % {_U} AS UBIGINT))"


def _rotl(x: str, r: int) -> str:
    return f"(((({x}) & {2 ** (64 - r) - 1}::UBIGINT) << {r}) | (({x}) >> {64 - r}))"


def _byte(i: int, col: str) -> str:
    return f"CAST(ascii(substr({col}, {i + 1}, 1)) AS UBIGINT)"


def with_user_key(source: str, col: str = "user_id") -> str:
    """``source`` (a query over rows with 36-character ``col``) with ``user_key``: XXH64, seed 0, as a signed long."""
    lanes = ", ".join(
        "(" + " | ".join(f"({_byte(8 * i + k, col)} << {8 * k})" for k in range(8)) + f") AS __l{i}" for i in range(4)
    )
    tail = "(" + " | ".join(f"({_byte(32 + k, col)} << {8 * k})" for k in range(4)) + ") AS __t"
    acc = [(_P1 + _P2) % _MOD, _P2, 0, (-_P1) % _MOD]
    layers = [f"SELECT *, {lanes}, {tail} FROM ({{prev}})"]
    layers.append("SELECT *, " + ", ".join(f"{_add(f'{acc[i]}::UBIGINT', _mul(f'__l{i}', _P2))} AS __a{i}" for i in range(4)) + " FROM ({prev})")
    layers.append("SELECT *, " + ", ".join(f"{_mul(_rotl(f'__a{i}', 31), _P1)} AS __v{i}" for i in range(4)) + " FROM ({prev})")
    layers.append("SELECT *, " + _add(_rotl("__v0", 1), _rotl("__v1", 7), _rotl("__v2", 12), _rotl("__v3", 18)) + " AS __h0 FROM ({prev})")
    for i in range(4):
        layers.append(f"SELECT *, {_mul(f'__v{i}', _P2)} AS __m{i} FROM ({{prev}})")
        layers.append(f"SELECT *, {_mul(_rotl(f'__m{i}', 31), _P1)} AS __r{i} FROM ({{prev}})")
        layers.append(f"SELECT *, {_add(_mul(f'xor(__h{i}, __r{i})', _P1), f'{_P4}::UBIGINT')} AS __h{i + 1} FROM ({{prev}})")
    layers.append(f"SELECT *, {_add('__h4', '36::UBIGINT')} AS __h5 FROM ({{prev}})")
    layers.append(f"SELECT *, xor(__h5, {_mul('__t', _P1)}) AS __h6 FROM ({{prev}})")
    layers.append(f"SELECT *, {_add(_mul(_rotl('__h6', 23), _P2), f'{_P3}::UBIGINT')} AS __h7 FROM ({{prev}})")
    layers.append(f"SELECT *, {_mul('xor(__h7, __h7 >> 33)', _P2)} AS __h8 FROM ({{prev}})")
    layers.append(f"SELECT *, {_mul('xor(__h8, __h8 >> 29)', _P3)} AS __h9 FROM ({{prev}})")
    layers.append(f"SELECT *, xor(__h9, __h9 >> 32) AS __h10 FROM ({{prev}})")
    layers.append(
        "SELECT *, CAST(CAST(__h10 AS HUGEINT) - CASE WHEN __h10 >= 9223372036854775808::UBIGINT "
        f"THEN {_MOD}::HUGEINT ELSE 0::HUGEINT END AS BIGINT) AS user_key FROM ({{prev}})"
    )
    query = source
    for layer in layers:
        query = layer.replace("{prev}", query)
    temp = [f"__l{i}" for i in range(4)] + ["__t"] + [f"__a{i}" for i in range(4)] + [f"__v{i}" for i in range(4)]
    temp += [f"__m{i}" for i in range(4)] + [f"__r{i}" for i in range(4)] + [f"__h{i}" for i in range(11)]
    return f"SELECT * EXCLUDE ({', '.join(temp)}) FROM ({query})"


_MARK_COLUMNS = "ts, user_id, user_key, is_test, campaign_id, cost_eur, event_type, audience, export_date"
_EVENT_COLUMNS = "ts, user_id, user_key, revenue_eur, appsflyer_deduplicated, audience, export_date"

_MARKS_KEYED = with_user_key(_marks_cte())

INGEST_MARKS_AND_SPEND_SQL = f"SELECT {_MARK_COLUMNS} FROM ({_MARKS_KEYED})"

READ_CURATED_DAYS_SQL = f"""
SELECT {_MARK_COLUMNS} FROM ({_MARKS_KEYED})
WHERE audience IN ('lapsed_buyers_7d', 'cart_abandoners')
  AND export_date BETWEEN DATE '2024-03-08' AND DATE '2024-03-14'"""

REMOVE_DOUBLE_MARKED_SQL = f"""
WITH ms AS ({_MARKS_KEYED}),
dm AS (SELECT user_id FROM ms WHERE event_type = 'mark' GROUP BY user_id HAVING bool_or(is_test) AND bool_or(NOT is_test))
SELECT {_MARK_COLUMNS} FROM ms ANTI JOIN dm USING (user_id)"""

UPGRADE_LEGACY_CURATED_SQL = f"""
SELECT {_MARK_COLUMNS} FROM ({with_user_key(f'''
  SELECT {_ts('ts')} AS ts, user_id, ab_test_group = 'test' AS is_test, campaign_id, cost_eur, event_type,
         audience, export_date
  FROM legacy_marks_and_spend''')})"""

_EVENTS = f"""
  SELECT {_ts('ts')} AS ts, user_id, revenue_eur, appsflyer_deduplicated, audience, export_date
  FROM attributions
  WHERE partner_event = 'purchase' AND length(user_id) = 36
    AND user_id IN (SELECT user_id FROM marks_and_spend WHERE event_type = 'mark'
                    AND ab_test_group IN ('test', 'control') AND length(user_id) = 36)"""

INGEST_ATTRIBUTIONS_SQL = f"SELECT {_EVENT_COLUMNS} FROM ({with_user_key(_EVENTS)})"

USER_ID_HASHES_SQL = f"""
SELECT user_id, user_key FROM ({with_user_key('''
  SELECT DISTINCT user_id FROM (SELECT user_id FROM marks_and_spend UNION ALL SELECT user_id FROM attributions)
  WHERE length(user_id) = 36''')})"""

CURATE_EXPORTS_INCREMENTAL_SQL = """
SELECT audience, 'marks_and_spend' AS source, export_date,
       count(*) FILTER (WHERE ab_test_group IN ('test', 'control') AND length(user_id) = 36) AS rows
FROM marks_and_spend GROUP BY audience, export_date
UNION ALL
SELECT audience, 'attributions', export_date,
       count(*) FILTER (WHERE partner_event = 'purchase' AND length(user_id) = 36)
FROM attributions GROUP BY audience, export_date"""

VALID_ARMS_SQL = "SELECT * FROM marks_and_spend WHERE ab_test_group IN ('test', 'control')"

ENCODE_ARMS_SQL = """
SELECT ts, user_id, ab_test_group = 'test' AS is_test, campaign_id, audience, export_date
FROM marks_and_spend WHERE ab_test_group IN ('test', 'control')"""

SELECT_KNOWN_COLUMNS_SQL = """
SELECT ts, user_id, ab_test_group, campaign_id, cost_eur, event_type, audience, export_date, 'marks_and_spend' AS source,
       NULL::VARCHAR AS partner_event, NULL::BIGINT AS revenue_eur, NULL::BOOLEAN AS appsflyer_deduplicated
FROM marks_and_spend
UNION ALL
SELECT ts, user_id, NULL, NULL, NULL, NULL, audience, export_date, 'attributions', partner_event, revenue_eur,
       appsflyer_deduplicated
FROM attributions"""

VALID_USER_IDS_SQL = f"SELECT * FROM ({SELECT_KNOWN_COLUMNS_SQL}) WHERE length(user_id) = 36"

NORMALIZE_TIMESTAMPS_SQL = f"""
SELECT source, audience, export_date, ts, {_ts('ts')} AS epoch_seconds FROM ({SELECT_KNOWN_COLUMNS_SQL})"""

MARK_EVENTS_SQL = f"""
SELECT ts, user_id, user_key, is_test, campaign_id, audience, export_date FROM ({_MARKS_KEYED}) WHERE event_type = 'mark'"""

FILTER_CAMPAIGNS_SQL = f"""
WITH clean AS ({REMOVE_DOUBLE_MARKED_SQL})
SELECT c.campaign_id, c.ts, c.user_id, c.user_key, c.is_test, c.cost_eur, c.event_type, c.audience, c.export_date,
       g.segment
FROM clean c JOIN (SELECT DISTINCT segment, campaign_id FROM campaign_groups) g ON c.campaign_id = g.campaign_id"""

REVENUE_EVENTS_SQL = f"""
SELECT {_EVENT_COLUMNS} FROM ({with_user_key(f'''
  SELECT {_ts('ts')} AS ts, user_id, revenue_eur, appsflyer_deduplicated, audience, export_date
  FROM attributions WHERE partner_event = 'purchase' AND length(user_id) = 36''')})"""

#: The rows a scan of the daily CSV exports of both tables returns: every row, typed, with its source.
SCANNED_EXPORTS_SQL = """
SELECT ts, user_id, ab_test_group, campaign_id, cost_eur, event_type, audience, export_date, 'marks_and_spend' AS source,
       NULL::VARCHAR AS partner_event, NULL::BIGINT AS revenue_eur, NULL::BOOLEAN AS appsflyer_deduplicated,
       NULL::VARCHAR AS event_value
FROM marks_and_spend
UNION ALL
SELECT ts, user_id, NULL, NULL, NULL, NULL, audience, export_date, 'attributions', partner_event, revenue_eur,
       appsflyer_deduplicated, event_value
FROM attributions"""
