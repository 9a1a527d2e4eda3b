"""Independent SQL for the users' timelines and the effect on reached users, written separately for DuckDB."""

from __future__ import annotations

from liftlens.plans.report_sql import _marks_cte, _ts, report_sql

USER_TIMELINE_SQL = f"""
WITH exported AS (SELECT * FROM ({_marks_cte()}) WHERE event_type = 'mark'),
marks AS (
  SELECT 'total' AS kind, 'total' AS seg, * FROM exported UNION ALL SELECT 'audience', audience, * FROM exported),
bought AS (
  SELECT {_ts('ts')} AS ts, user_id, revenue_eur, audience FROM attributions
  WHERE partner_event = 'purchase' AND length(user_id) = 36),
purchases AS (
  SELECT 'total' AS kind, 'total' AS seg, * FROM bought UNION ALL SELECT 'audience', audience, * FROM bought),
firsts AS (
  SELECT kind, seg, user_id, ts, is_test FROM marks
  QUALIFY row_number() OVER (PARTITION BY kind, seg, user_id ORDER BY ts, NOT is_test) = 1),
removed AS (
  SELECT kind, seg, user_id, min(export_date) AS day FROM (
    SELECT *, bool_or(is_test) OVER so_far AND bool_or(NOT is_test) OVER so_far AS twice FROM marks
    WINDOW so_far AS (PARTITION BY kind, seg, user_id ORDER BY export_date RANGE UNBOUNDED PRECEDING))
  WHERE twice GROUP BY kind, seg, user_id)
SELECT kind, seg, user_id, 'first_mark', make_timestamp(ts * 1000000)::DATE, ts, is_test, NULL::BIGINT FROM firsts
UNION ALL SELECT kind, seg, user_id, 'removed', day, NULL, NULL, NULL FROM removed
UNION ALL
SELECT kind, seg, user_id, 'purchase', make_timestamp(p.ts * 1000000)::DATE, p.ts, f.is_test, p.revenue_eur
FROM purchases p JOIN firsts f USING (kind, seg, user_id) ANTI JOIN removed USING (kind, seg, user_id)
WHERE p.ts > f.ts"""

_REACHED = """
, met AS (
  SELECT kind, seg, count(DISTINCT user_id) FILTER (WHERE fm.is_test) AS t, count(DISTINCT user_id) FILTER (WHERE NOT fm.is_test) AS c
  FROM fm JOIN seg_rows r USING (kind, seg, user_id)
  WHERE r.event_type IN ('impression', 'click', 'buying_conversion') AND r.ts >= fm.mark_ts GROUP BY kind, seg),
shares AS (
  SELECT b.*, coalesce(t, 0) AS t, coalesce(c, 0) AS c, coalesce(t, 0) / nullif(nt, 0) - coalesce(c, 0) / nullif(nc, 0) AS d
  FROM base b LEFT JOIN met USING (kind, seg))
SELECT kind, seg, t, c, d, CASE WHEN d > 0 THEN (ut / nt - uc / nc) / d END, CASE WHEN d > 0 THEN (rt / nt - rc / nc) / 1e6 / d END
FROM shares"""
EFFECT_ON_REACHED_USERS_SQL = report_sql(select=_REACHED)
