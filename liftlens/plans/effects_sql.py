"""Independent SQL for billing, effect over time, planning and erasure, written separately for DuckDB."""

from __future__ import annotations

from liftlens.operators.diagnostics_sql import FIRST_MARKS_SQL, POST_MARK_CONVERSIONS_SQL
from liftlens.plans.report_sql import _METRIC_ORDER, REPORT_BY_AUDIENCE_SQL, _marks_cte, _p_value, report_sql

SPEND_BY_AUDIENCE_DAY_SQL = f"""
WITH dm AS (SELECT user_id FROM ({_marks_cte()}) WHERE event_type = 'mark' GROUP BY user_id
            HAVING bool_or(is_test) AND bool_or(NOT is_test)),
clicks AS (
  SELECT audience, export_date, coalesce(cost_eur, 0) AS cost,
         coalesce(length(user_id) = 36 AND user_id NOT IN (SELECT user_id FROM dm), FALSE) AS counted
  FROM marks_and_spend WHERE event_type = 'buying_conversion' AND ab_test_group = 'test')
SELECT audience, export_date, count(*) FILTER (WHERE counted) AS clicks,
       coalesce(sum(cost) FILTER (WHERE counted), 0) / 1e6 AS ad_spend,
       count(*) FILTER (WHERE NOT counted) AS excluded_clicks,
       coalesce(sum(cost) FILTER (WHERE NOT counted), 0) / 1e6 AS excluded_spend
FROM clicks GROUP BY audience, export_date"""

_VALUES = ", ".join(
    f"('{m}', {i + 1}, CAST({'CAST(significant AS INTEGER)' if m == 'significant' else m} AS DOUBLE))"
    for i, m in enumerate(_METRIC_ORDER)
)
REPORT_LAYOUT_BY_AUDIENCE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY segment) AS place FROM ({REPORT_BY_AUDIENCE_SQL}))
SELECT v.metric, v.metric_order, r.segment AS audience, r.place AS audience_order, v.value
FROM r, LATERAL (VALUES {_VALUES}) AS v(metric, metric_order, value)"""

_X = "CASE WHEN nt > 0 AND nc > 0 THEN x END"
EFFECT_BY_DAYS_SINCE_MARK_SQL = f"""
WITH last AS (SELECT epoch(max(export_date) + INTERVAL 1 DAY)::BIGINT AS ends FROM attributions),
days AS (SELECT unnest(range(1, 29))::INTEGER AS d),
sizes AS (
  SELECT d, count(*) FILTER (WHERE is_test) AS nt, count(*) FILTER (WHERE NOT is_test) AS nc
  FROM days, last, ({FIRST_MARKS_SQL}) WHERE mark_ts + d * 86400 <= ends GROUP BY d),
bought AS (
  SELECT d, count(DISTINCT user_id) FILTER (WHERE is_test) AS ut, count(DISTINCT user_id) FILTER (WHERE NOT is_test) AS uc,
         coalesce(sum(revenue_eur) FILTER (WHERE is_test), 0) / 1e6 AS rt,
         coalesce(sum(revenue_eur) FILTER (WHERE NOT is_test), 0) / 1e6 AS rc
  FROM days, last, ({POST_MARK_CONVERSIONS_SQL})
  WHERE mark_ts + d * 86400 <= ends AND ts - mark_ts <= d * 86400 GROUP BY d),
joined AS (
  SELECT d, coalesce(nt, 0) AS nt, coalesce(nc, 0) AS nc, coalesce(ut, 0) AS ut, coalesce(uc, 0) AS uc,
         coalesce(rt, 0) AS rt, coalesce(rc, 0) AS rc
  FROM days LEFT JOIN sizes USING (d) LEFT JOIN bought USING (d)),
tested AS (
  SELECT *, CASE WHEN ut + uc = 0 OR ut + uc = nt + nc THEN 0.0 ELSE (nt + nc)::DOUBLE
    * pow(ut::DOUBLE * (nc - uc) - (nt - ut)::DOUBLE * uc, 2) / (nt::DOUBLE * nc * (ut + uc) * (nt + nc - ut - uc)) END AS x
  FROM joined)
SELECT d AS within_days, nt, nc, ut, uc, rt / nullif(nt, 0), rc / nullif(nc, 0), rt / nullif(nt, 0) - rc / nullif(nc, 0),
       {_p_value(f"({_X})")} AS p_value
FROM tested"""

PLAN_NEXT_EXPERIMENT_SQL = f"""
WITH sizes AS (SELECT * FROM ({report_sql(("total",), by_audience=True, select="SELECT segment AS audience, nt, nc, uc FROM report")})),
days AS (SELECT audience, count(DISTINCT export_date) AS n FROM marks_and_spend GROUP BY audience),
rates AS (
  SELECT audience, unnest(range(5, 55, 5))::INTEGER AS percent,
         CASE WHEN nt > 0 AND nc > 0 THEN uc::DOUBLE / nc END AS p, coalesce(nt + nc, 0)::DOUBLE / n AS daily
  FROM days LEFT JOIN sizes USING (audience)),
needed AS (
  SELECT *, CASE WHEN p > 0 AND 1.1 * p <= 1 THEN pow(2.801585, 2) * (1.1 * p * (1 - 1.1 * p) / (1 - percent / 100.0)
    + p * (1 - p) / (percent / 100.0)) / pow(0.1 * p, 2) END AS users FROM rates)
SELECT audience, percent, p, daily, users, users / nullif(daily, 0) FROM needed"""


def _device(column: str) -> str:
    bare = f"lower(regexp_replace({column}, '[-\\s]', '', 'g'))"
    return f"CASE WHEN regexp_full_match({bare}, '[0-9a-f]{{32}}') AND {bare} != repeat('0', 32) THEN {bare} END"


_ERASED = ("marks_and_spend", "attributions", "legacy_marks_and_spend", "assignment_requests")
_COUNTS = ", ".join(f"(SELECT count(*) FROM {t} WHERE {_device('user_id')} = device) AS n{i}" for i, t in enumerate(_ERASED))
ERASE_USERS_SQL = f"""
WITH asked AS (SELECT request_id, {_device('user_id')} AS device FROM erasure_requests),
counted AS (SELECT *, {_COUNTS} FROM asked)
SELECT request_id, CASE WHEN device IS NULL THEN 'invalid' WHEN n0 + n1 + n2 + n3 > 0 THEN 'erased' ELSE 'not_found' END,
       n0, n1, n2, n3
FROM counted"""
