"""Independent SQL for the cleaning, cohort, diagnostic and assignment queries, written separately from the
DataFrame code, for DuckDB over the raw tables registered as views under their own names.

Hash columns (``user_key``, assignment scores) have no DuckDB counterpart and are left out of these statements.
"""

from __future__ import annotations

from liftlens.plans.report_sql import _marks_cte, _ts

_MS = f"ms AS ({_marks_cte()})"
_CLEAN = f"""{_MS},
dm AS (SELECT user_id FROM ms WHERE event_type = 'mark' GROUP BY user_id
       HAVING bool_or(is_test) AND bool_or(NOT is_test)),
clean AS (SELECT ms.* FROM ms ANTI JOIN dm USING (user_id))"""
_EVENTS = f"""marked AS (SELECT DISTINCT user_id FROM ms WHERE event_type = 'mark'),
ev AS (
  SELECT {_ts('ts')} AS ts, user_id, revenue_eur, appsflyer_deduplicated, audience, export_date
  FROM attributions SEMI JOIN marked USING (user_id)
  WHERE partner_event = 'purchase' AND length(user_id) = 36)"""
_FIRST = """fm AS (
  SELECT user_id, ts AS mark_ts, is_test, campaign_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
      ORDER BY ts, CASE WHEN is_test THEN 0 ELSE 1 END, campaign_id NULLS LAST) AS rn
    FROM clean WHERE event_type = 'mark')
  WHERE rn = 1)"""

DOUBLE_MARKED_USERS_SQL = f"""
WITH {_MS}
SELECT user_id, count(*) AS marks, count(*) FILTER (WHERE is_test) AS test_marks,
       count(*) FILTER (WHERE NOT is_test) AS control_marks, min(ts) AS first_ts
FROM ms WHERE event_type = 'mark' GROUP BY user_id
HAVING bool_or(is_test) AND bool_or(NOT is_test)"""

DOUBLE_MARK_RATE_SQL = f"""
WITH {_MS},
dm AS (SELECT user_id FROM ms WHERE event_type = 'mark' GROUP BY user_id
       HAVING bool_or(is_test) AND bool_or(NOT is_test))
SELECT (SELECT count(*) FROM dm) AS double_marked, count(DISTINCT user_id) AS all_users,
       CASE WHEN count(DISTINCT user_id) > 0
            THEN 100.0 * (SELECT count(*) FROM dm) / count(DISTINCT user_id) END AS percentage
FROM ms"""

FIRST_MARKS_SQL = f"""
WITH {_CLEAN}, {_FIRST}
SELECT user_id, mark_ts, is_test, campaign_id FROM fm"""

FIRST_MARKS_BY_CAMPAIGN_SQL = f"""
WITH {_CLEAN}
SELECT campaign_id, user_id, ts AS mark_ts, is_test FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id, user_id
    ORDER BY ts, CASE WHEN is_test THEN 0 ELSE 1 END) AS rn
  FROM clean WHERE event_type = 'mark' AND campaign_id IS NOT NULL)
WHERE rn = 1"""

POST_MARK_CONVERSIONS_SQL = f"""
WITH {_CLEAN}, {_EVENTS}, {_FIRST}
SELECT fm.user_id, fm.is_test, fm.mark_ts, ev.ts, ev.revenue_eur
FROM ev JOIN fm ON ev.user_id = fm.user_id AND ev.ts > fm.mark_ts"""

PRE_MARK_REVENUE_SQL = f"""
WITH {_CLEAN}, {_EVENTS}, {_FIRST}
SELECT fm.is_test, count(*) AS purchases, count(DISTINCT fm.user_id) AS users,
       coalesce(sum(ev.revenue_eur), 0) / 1e6 AS revenue
FROM ev JOIN fm ON ev.user_id = fm.user_id AND ev.ts <= fm.mark_ts
GROUP BY fm.is_test"""

CONVERSION_LAG_BY_ARM_SQL = f"""
WITH {_CLEAN}, {_EVENTS}, {_FIRST}
SELECT fm.is_test, floor((ev.ts - fm.mark_ts) / 86400)::BIGINT AS lag_days, count(*) AS conversions,
       count(DISTINCT fm.user_id) AS converters, coalesce(sum(ev.revenue_eur), 0) / 1e6 AS revenue
FROM ev JOIN fm ON ev.user_id = fm.user_id AND ev.ts > fm.mark_ts
GROUP BY 1, 2"""

UNMARKED_SPEND_SQL = f"""
WITH {_CLEAN}, {_FIRST}
SELECT CASE WHEN fm.user_id IS NULL THEN 'unmarked' WHEN c.ts < fm.mark_ts THEN 'before_mark' ELSE 'after_mark' END
         AS timing,
       count(*) AS clicks, coalesce(sum(c.cost_eur), 0) / 1e6 AS ad_spend
FROM clean c LEFT JOIN fm ON c.user_id = fm.user_id
WHERE c.event_type = 'buying_conversion' AND c.is_test
GROUP BY 1"""

DAILY_AD_SPEND_SQL = f"""
WITH {_CLEAN}
SELECT campaign_id, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS spend_date, count(*) AS clicks,
       coalesce(sum(cost_eur), 0) / 1e6 AS ad_spend
FROM clean WHERE event_type = 'buying_conversion' AND is_test AND campaign_id IS NOT NULL
GROUP BY 1, 2"""

SEGMENT_MEMBERSHIP_SQL = f"""
WITH {_CLEAN},
campaigns AS (SELECT DISTINCT campaign_id FROM clean WHERE campaign_id IS NOT NULL)
SELECT 'campaign' AS segment_kind, 'c_' || CAST(campaign_id AS VARCHAR) AS segment, campaign_id FROM campaigns
UNION ALL
SELECT DISTINCT 'group', g.segment, g.campaign_id FROM campaign_groups g JOIN campaigns USING (campaign_id)"""

AUDIENCE_OVERLAP_USERS_SQL = f"""
WITH {_CLEAN},
ua AS (SELECT DISTINCT audience, user_id FROM clean WHERE event_type = 'mark')
SELECT a.audience AS audience_a, b.audience AS audience_b, count(*) AS users
FROM ua a JOIN ua b ON a.user_id = b.user_id AND a.audience < b.audience
GROUP BY 1, 2"""

CAMPAIGN_OVERLAP_SQL = f"""
WITH {_CLEAN},
uc AS (SELECT campaign_id, user_id, bool_or(is_test) AS is_test FROM clean
       WHERE event_type = 'mark' AND campaign_id IS NOT NULL GROUP BY 1, 2)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS users,
       count(*) FILTER (WHERE a.is_test) AS test_users
FROM uc a JOIN uc b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id
GROUP BY 1, 2"""

FREQUENT_USER_IDS_SQL = """
WITH counts AS (SELECT user_id, count(*) AS rows FROM marks_and_spend WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, user_id) AS INTEGER) AS rank, user_id, rows,
       rows / (SELECT count(*) FROM marks_and_spend) AS share
FROM counts ORDER BY rows DESC, user_id LIMIT 20"""

PARTNER_EVENT_COUNTS_SQL = """
SELECT partner_event, count(*) AS rows, count(revenue_eur) AS with_revenue,
       CAST(coalesce(sum(revenue_eur), 0) AS BIGINT) AS revenue_eur, count(DISTINCT user_id) AS users
FROM attributions GROUP BY partner_event"""

CROSS_AUDIENCE_EVENTS_SQL = f"""
WITH {_MS}, {_EVENTS}
SELECT user_id, ts, revenue_eur, count(DISTINCT audience) AS audiences, count(*) AS copies
FROM ev GROUP BY user_id, ts, revenue_eur HAVING count(DISTINCT audience) >= 2"""

LATE_EXPORT_ROWS_SQL = """
WITH rows AS (
  SELECT 'marks_and_spend' AS source, export_date, try_cast(ts AS TIMESTAMP) AS t FROM marks_and_spend
  UNION ALL SELECT 'attributions', export_date, try_cast(ts AS TIMESTAMP) FROM attributions)
SELECT source, CAST(date_diff('day', CAST(t AS DATE), export_date) AS INTEGER) AS delay_days, count(*) AS rows
FROM rows WHERE t IS NOT NULL GROUP BY 1, 2"""

REPEATED_EXPORT_ROWS_SQL = """
SELECT 'marks_and_spend' AS source, audience, export_date, count(*) AS repeated_lines, sum(n - 1)::BIGINT AS extra_rows
FROM (SELECT *, count(*) AS n FROM marks_and_spend GROUP BY ALL HAVING count(*) > 1) GROUP BY audience, export_date
UNION ALL
SELECT 'attributions', audience, export_date, count(*), sum(n - 1)::BIGINT
FROM (SELECT *, count(*) AS n FROM attributions GROUP BY ALL HAVING count(*) > 1) GROUP BY audience, export_date"""

MISSING_EXPORT_DAYS_SQL = """
WITH aud AS (SELECT unnest(['lapsed_buyers_7d', 'lapsed_buyers_30d', 'cart_abandoners', 'high_value_payers',
                            'reactivation_ios']) AS audience),
req AS (
  SELECT audience, 'marks_and_spend' AS source, CAST(d AS DATE) AS export_date
  FROM aud, generate_series(DATE '2024-03-01', DATE '2024-03-28', INTERVAL 1 DAY) t(d)
  UNION ALL
  SELECT audience, 'attributions', CAST(d AS DATE)
  FROM aud, generate_series(DATE '2024-03-01', DATE '2024-04-04', INTERVAL 1 DAY) t(d)),
present AS (
  SELECT DISTINCT audience, 'marks_and_spend' AS source, export_date FROM marks_and_spend
  UNION SELECT DISTINCT audience, 'attributions', export_date FROM attributions)
SELECT audience, source, export_date FROM req ANTI JOIN present USING (audience, source, export_date)"""

QUARANTINE_INVALID_ROWS_SQL = """
SELECT * FROM (
  SELECT 'marks_and_spend' AS source,
    CASE WHEN user_id IS NULL OR length(user_id) <> 36 THEN 'bad_user_id'
         WHEN ab_test_group IS NULL OR ab_test_group NOT IN ('test', 'control') THEN 'bad_arm'
         WHEN try_cast(ts AS TIMESTAMP) IS NULL THEN 'bad_ts' END AS reason,
    ts, user_id, audience, export_date
  FROM marks_and_spend
  UNION ALL
  SELECT 'attributions',
    CASE WHEN user_id IS NULL OR length(user_id) <> 36 THEN 'bad_user_id'
         WHEN try_cast(ts AS TIMESTAMP) IS NULL THEN 'bad_ts' END,
    ts, user_id, audience, export_date
  FROM attributions)
WHERE reason IS NOT NULL"""

PURCHASE_MATCH_RATE_SQL = f"""
WITH {_MS},
marked AS (SELECT DISTINCT user_id FROM ms WHERE event_type = 'mark'),
lowered AS (SELECT DISTINCT lower(user_id) AS lid FROM marked),
p AS (SELECT audience, user_id FROM attributions WHERE partner_event = 'purchase' AND length(user_id) = 36)
SELECT p.audience, count(*) AS purchases,
       count(*) FILTER (WHERE m.user_id IS NOT NULL) AS matched,
       count(*) FILTER (WHERE m.user_id IS NULL AND l.lid IS NOT NULL) AS case_only
FROM p LEFT JOIN marked m ON p.user_id = m.user_id LEFT JOIN lowered l ON lower(p.user_id) = l.lid
GROUP BY p.audience"""

EXPERIMENT_SALTS_SQL = """
SELECT experiment, audience, control_share,
       coalesce((salt IS NOT NULL) <> (reshuffle_date IS NOT NULL) AND control_share BETWEEN 0 AND 1, false) AS valid,
       CASE WHEN coalesce((salt IS NOT NULL) <> (reshuffle_date IS NOT NULL) AND control_share BETWEEN 0 AND 1, false)
            THEN coalesce(salt, CAST(date_diff('day', DATE '1970-01-01', reshuffle_date) AS BIGINT) * 86400000000000)
       END AS salt_used
FROM experiments"""


_RANK = "CASE WHEN appsflyer_deduplicated IS NULL THEN 0 WHEN NOT appsflyer_deduplicated THEN 1 ELSE 2 END"

DEDUP_WINDOW_SQL = f"""
WITH {_MS}, {_EVENTS}
SELECT user_id, ts, revenue_eur, appsflyer_deduplicated FROM (
  SELECT *, CASE WHEN ts < 1710460800 THEN lag(ts) OVER (
      PARTITION BY user_id, revenue_eur, ts < 1710460800 ORDER BY ts, {_RANK}) END AS prev
  FROM ev)
WHERE ts >= 1710460800 OR appsflyer_deduplicated IS TRUE OR revenue_eur IS NULL OR prev IS NULL OR ts - prev > 60"""

DEDUP_COLLAPSE_SQL = f"""
WITH {_MS}, {_EVENTS}
SELECT user_id, ts, revenue_eur, appsflyer_deduplicated FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, revenue_eur ORDER BY ts, {_RANK}) AS rn FROM ev)
WHERE rn = 1 OR appsflyer_deduplicated IS TRUE OR revenue_eur IS NULL"""

OBSERVED_CONTROL_SHARE_SQL = f"""
WITH {_CLEAN},
firsts AS (
  SELECT audience, user_id, arg_min(is_test, ts * 2 + CASE WHEN is_test THEN 0 ELSE 1 END) AS is_test
  FROM clean WHERE event_type = 'mark' GROUP BY audience, user_id),
per_audience AS (
  SELECT audience, count(*) AS users, count(*) FILTER (WHERE NOT is_test) AS control_users FROM firsts GROUP BY audience),
valid AS (
  SELECT * FROM experiments
  WHERE (salt IS NOT NULL) <> (reshuffle_date IS NOT NULL) AND control_share BETWEEN 0 AND 1),
current AS (
  SELECT audience, arg_max(control_share, (reshuffle_date, experiment)) AS configured_share FROM valid
  WHERE reshuffle_date IS NOT NULL AND reshuffle_date <= DATE '2024-03-01' GROUP BY audience)
SELECT p.audience, p.users, p.control_users, p.control_users / p.users AS observed_share, c.configured_share
FROM per_audience p LEFT JOIN current c USING (audience)"""

EXPORT_ARM_MEMBERS_SQL = f"""
WITH {_MS}
SELECT DISTINCT audience, export_date, CASE WHEN is_test THEN 'test' ELSE 'control' END AS arm, user_id FROM ms"""

DAILY_NEW_MARKS_SQL = f"""
WITH {_MS},
firsts AS (SELECT user_id, min(ts * 2 + CASE WHEN is_test THEN 0 ELSE 1 END) AS code
           FROM ms WHERE event_type = 'mark' GROUP BY user_id)
SELECT DATE '1970-01-01' + CAST(floor((code // 2) / 86400) AS INTEGER) AS mark_date, code % 2 = 0 AS is_test,
       count(*) AS new_users
FROM firsts GROUP BY ALL"""

_SPARK_TYPE = (
    "CASE {t} WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'BOOLEAN' THEN 'boolean' "
    "WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double' ELSE lower({t}) END"
)
_PROFILED = {
    "marks_and_spend": ["ts", "user_id", "ab_test_group", "campaign_id", "cost_eur", "event_type", "audience", "export_date"],
    "attributions": [
        "ts", "user_id", "partner_event", "revenue_eur", "appsflyer_deduplicated", "event_value", "audience", "export_date",
    ],
}

PROFILE_INPUTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
    f"{_SPARK_TYPE.format(t=f'any_value(typeof({col}))')} AS column_type, count(*) AS row_count, count({col}) AS non_null "
    f"FROM {table}"
    for table, cols in _PROFILED.items()
    for col in cols
)

EXPAND_SEGMENTS_SQL = f"""
WITH {_CLEAN},
uc AS (
  SELECT user_id, campaign_id,
         min(CASE WHEN event_type = 'mark' THEN ts * 2 + CASE WHEN is_test THEN 0 ELSE 1 END END) AS code,
         sum(CASE WHEN event_type = 'buying_conversion' AND is_test THEN coalesce(cost_eur, 0) END) AS spend
  FROM clean GROUP BY user_id, campaign_id),
rows AS (
  SELECT 'total' AS segment_kind, 'total' AS segment, * FROM uc
  UNION ALL
  SELECT 'campaign', 'c_' || CAST(campaign_id AS VARCHAR), * FROM uc WHERE campaign_id IS NOT NULL
  UNION ALL
  SELECT 'group', g.segment, uc.* FROM uc JOIN (SELECT DISTINCT segment, campaign_id FROM campaign_groups) g
    ON uc.campaign_id = g.campaign_id)
SELECT segment_kind, segment, user_id, campaign_id, code // 2 AS first_mark_ts, code % 2 = 0 AS first_mark_is_test,
       spend
FROM rows"""
