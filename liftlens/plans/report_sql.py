"""Independent SQL for the report family, written separately from the DataFrame plan.

These statements run on DuckDB over the raw export tables registered as views under their own names
(``marks_and_spend``, ``attributions``, ``legacy_marks_and_spend``, ``campaign_groups``). They follow the
definitions row by row, with window functions and plain joins instead of the engine's pre-aggregated plan, so that
the two can check each other. The p-value uses the series
``erfc(sqrt(x/2)) = 1 - sqrt(2x/pi) * exp(-x/2) * sum_n x^n / (2n+1)!!``, which is exact to about 1e-15.
"""

from __future__ import annotations

_TS = "floor(epoch(strptime({c}, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])))::BIGINT"


def _ts(col: str) -> str:
    return _TS.format(c=col)


def _marks_cte(source: str = "marks_and_spend", where: str = "TRUE") -> str:
    return f"""
  SELECT {_ts('ts')} AS ts, user_id, ab_test_group = 'test' AS is_test, campaign_id, cost_eur, event_type,
         audience, export_date
  FROM {source}
  WHERE ab_test_group IN ('test', 'control') AND length(user_id) = 36 AND ({where})"""


_LEGACY_CTE = f"""
  SELECT {_ts('ts')} AS ts, user_id, ab_test_group = 'test' AS is_test, campaign_id, cost_eur, event_type,
         audience, export_date
  FROM legacy_marks_and_spend"""


def _p_value(x: str) -> str:
    series = (
        f"list_sum(list_transform(range(0, 200), lambda n: exp(n * ln({x}) - "
        f"(lgamma(2 * n + 2) - n * ln(2) - lgamma(n + 1)))))"
    )
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} <= 0 THEN 1.0 WHEN {x} > 72 THEN 0.0 "
        f"ELSE greatest(0.0, 1 - sqrt(2 * {x} / pi()) * exp(-{x} / 2) * {series}) END"
    )


def _dedup_cte(method: str, cutoff: int = 1710460800, gap: int = 60) -> str:
    """Purchase rows kept by a duplicate rule, from the ``ev`` CTE, as ``evd``."""
    if method == "none":
        return "SELECT * FROM ev"
    rank = "CASE WHEN appsflyer_deduplicated IS NULL THEN 0 WHEN NOT appsflyer_deduplicated THEN 1 ELSE 2 END"
    if method == "collapse":
        return f"""
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, revenue_eur ORDER BY ts, {rank}) AS rn FROM ev)
  WHERE rn = 1 OR appsflyer_deduplicated IS TRUE OR revenue_eur IS NULL"""
    return f"""
  SELECT * EXCLUDE (prev) FROM (
    SELECT *, CASE WHEN ts < {cutoff} THEN lag(ts) OVER (
        PARTITION BY user_id, revenue_eur, ts < {cutoff} ORDER BY ts, {rank}) END AS prev FROM ev)
  WHERE ts >= {cutoff} OR appsflyer_deduplicated IS TRUE OR revenue_eur IS NULL OR prev IS NULL
     OR ts - prev > {gap}"""


def report_sql(
    kinds: tuple[str, ...] = ("total", "group", "campaign"),
    marks_where: str = "TRUE",
    events_where: str = "TRUE",
    dedup: str = "none",
    converters: bool = False,
    by_audience: bool = False,
    with_legacy: bool = False,
    select: str | None = None,
    revenue_event: str = "purchase",
) -> str:
    """The report (or, with ``select``, one of its intermediate tables) as one DuckDB statement."""
    scope = "audience, " if by_audience else ""
    ms = _marks_cte(where=marks_where)
    if with_legacy:
        ms = f"{ms}\n  UNION ALL {_LEGACY_CTE}"
    segs = []
    if "total" in kinds:
        kind_name = "'audience' AS kind, c.audience AS seg" if by_audience else "'total' AS kind, 'total' AS seg"
        segs.append(f"SELECT {kind_name}, c.* FROM clean c")
    if "campaign" in kinds:
        segs.append(
            "SELECT 'campaign' AS kind, 'c_' || CAST(c.campaign_id AS VARCHAR) AS seg, c.* FROM clean c"
            " WHERE c.campaign_id IS NOT NULL"
        )
    if "group" in kinds:
        segs.append(
            "SELECT 'group' AS kind, g.segment AS seg, c.* FROM clean c"
            " JOIN (SELECT DISTINCT segment, campaign_id FROM campaign_groups) g ON c.campaign_id = g.campaign_id"
        )
    catalog = []
    if "total" in kinds:
        if by_audience:
            catalog.append("SELECT DISTINCT 'audience' AS kind, audience AS seg, audience, 1 AS hyp FROM clean")
        else:
            catalog.append("SELECT 'total' AS kind, 'total' AS seg, 1 AS hyp")
    if "group" in kinds:
        catalog.append(
            "SELECT 'group' AS kind, segment AS seg, count(*) OVER () AS hyp"
            " FROM (SELECT DISTINCT segment FROM campaign_groups)"
        )
    if "campaign" in kinds:
        catalog.append(
            "SELECT 'campaign' AS kind, 'c_' || CAST(campaign_id AS VARCHAR) AS seg, count(*) OVER () AS hyp FROM "
            "(SELECT DISTINCT campaign_id FROM clean WHERE campaign_id IS NOT NULL)"
        )
    a = "ut" if converters else "CASE WHEN ct > nt OR cc > nc THEN ut ELSE ct END"
    c = "uc" if converters else "CASE WHEN ct > nt OR cc > nc THEN uc ELSE cc END"
    body = f"""
WITH ms AS ({ms}),
dm AS (SELECT {scope}user_id FROM ms WHERE event_type = 'mark' GROUP BY {scope}user_id
       HAVING bool_or(is_test) AND bool_or(NOT is_test)),
clean AS (SELECT ms.* FROM ms ANTI JOIN dm USING ({scope}user_id)),
marked AS (SELECT DISTINCT {scope}user_id FROM ms WHERE event_type = 'mark'),
ev AS (
  SELECT {_ts('ts')} AS ts, user_id, revenue_eur, appsflyer_deduplicated, audience, export_date
  FROM attributions SEMI JOIN marked USING ({scope}user_id)
  WHERE partner_event = '{revenue_event}' AND length(user_id) = 36 AND ({events_where})),
evd AS ({_dedup_cte(dedup)}),
segs AS ({' UNION ALL '.join(segs)}),
seg_rows AS (SELECT * FROM segs),
fm AS (
  SELECT kind, seg, audience AS scope_audience, user_id, ts AS mark_ts, is_test FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, seg, user_id
      ORDER BY ts, CASE WHEN is_test THEN 0 ELSE 1 END) AS rn
    FROM seg_rows WHERE event_type = 'mark')
  WHERE rn = 1),
sizes AS (SELECT kind, seg, count(*) FILTER (WHERE is_test) AS nt, count(*) FILTER (WHERE NOT is_test) AS nc
          FROM fm GROUP BY kind, seg),
conv AS (
  SELECT f.kind, f.seg, f.user_id, f.is_test, count(*) AS n, sum(coalesce(e.revenue_eur, 0)) AS rev
  FROM fm f JOIN evd e ON e.user_id = f.user_id {"AND e.audience = f.scope_audience " if by_audience else ""}AND e.ts > f.mark_ts
  GROUP BY f.kind, f.seg, f.user_id, f.is_test),
outc AS (
  SELECT kind, seg,
    sum(n) FILTER (WHERE is_test) AS ct, count(*) FILTER (WHERE is_test) AS ut, sum(rev) FILTER (WHERE is_test) AS rt,
    sum(n) FILTER (WHERE NOT is_test) AS cc, count(*) FILTER (WHERE NOT is_test) AS uc,
    sum(rev) FILTER (WHERE NOT is_test) AS rc
  FROM conv GROUP BY kind, seg),
spend AS (
  SELECT kind, seg, sum(coalesce(cost_eur, 0)) FILTER (WHERE event_type = 'buying_conversion' AND is_test) AS s
  FROM seg_rows GROUP BY kind, seg),
catalog AS ({' UNION ALL '.join(f"SELECT kind, seg, hyp FROM ({q})" for q in catalog)}),
base AS (
  SELECT cat.kind, cat.seg, cat.hyp,
    coalesce(sizes.nt, 0) AS nt, coalesce(sizes.nc, 0) AS nc,
    coalesce(outc.ct, 0) AS ct, coalesce(outc.ut, 0) AS ut, coalesce(outc.rt, 0)::DOUBLE AS rt,
    coalesce(outc.cc, 0) AS cc, coalesce(outc.uc, 0) AS uc, coalesce(outc.rc, 0)::DOUBLE AS rc,
    coalesce(spend.s, 0)::DOUBLE / 1e6 AS s
  FROM catalog cat LEFT JOIN sizes USING (kind, seg) LEFT JOIN outc USING (kind, seg)
  LEFT JOIN spend USING (kind, seg)),
k AS (SELECT *, nt::DOUBLE / nullif(nc, 0) AS k FROM base),
chi AS (
  SELECT *, {a} AS sa, {c} AS sc FROM k),
chi2 AS (
  SELECT *, CASE WHEN sa + sc = 0 OR (nt - sa) + (nc - sc) = 0 THEN 0.0
    ELSE (nt + nc)::DOUBLE * pow(sa::DOUBLE * (nc - sc) - (nt - sa)::DOUBLE * sc, 2)
         / (nt::DOUBLE * nc * (sa + sc) * ((nt - sa) + (nc - sc))) END AS x FROM chi),
report AS (
  SELECT kind AS segment_kind, seg AS segment, hyp::BIGINT AS hypotheses, nt, nc,
    CASE WHEN nt > 0 AND nc > 0 THEN 1 END AS ok, s, rt, rc, ct, cc, ut, uc, k, x
  FROM chi2)
"""
    if select is not None:
        return body + select
    p = _p_value("x")
    metrics = f"""
SELECT segment_kind, segment, hypotheses,
  CASE WHEN ok = 1 THEN s END AS ad_spend,
  CASE WHEN ok = 1 THEN (rt + rc) / 1e6 END AS total_revenue,
  CASE WHEN ok = 1 THEN nt END AS test_size,
  CASE WHEN ok = 1 THEN ct END AS test_conversions,
  CASE WHEN ok = 1 THEN ut END AS test_converters,
  CASE WHEN ok = 1 THEN rt / 1e6 END AS test_revenue,
  CASE WHEN ok = 1 THEN nc END AS control_size,
  CASE WHEN ok = 1 THEN cc END AS control_conversions,
  CASE WHEN ok = 1 THEN uc END AS control_converters,
  CASE WHEN ok = 1 THEN rc / 1e6 END AS control_revenue,
  CASE WHEN ok = 1 THEN k END AS arm_ratio,
  CASE WHEN ok = 1 THEN cc * k END AS scaled_control_conversions,
  CASE WHEN ok = 1 THEN rc * k / 1e6 END AS scaled_control_revenue,
  CASE WHEN ok = 1 THEN ct - cc * k END AS incremental_conversions,
  CASE WHEN ok = 1 THEN ut - uc * k END AS incremental_converters,
  CASE WHEN ok = 1 THEN (rt - rc * k) / 1e6 END AS incremental_revenue,
  CASE WHEN ok = 1 THEN CASE WHEN ct > 0 THEN rt / 1e6 / ct ELSE 0.0 END END AS test_revenue_per_conversion,
  CASE WHEN ok = 1 THEN CASE WHEN cc > 0 THEN rc / 1e6 / cc ELSE 0.0 END END AS control_revenue_per_conversion,
  CASE WHEN ok = 1 THEN ct::DOUBLE / nt END AS test_cvr,
  CASE WHEN ok = 1 THEN cc::DOUBLE / nc END AS control_cvr,
  CASE WHEN ok = 1 THEN CASE WHEN cc > 0 THEN (ct::DOUBLE / nt) / (cc::DOUBLE / nc) - 1 ELSE 0.0 END END AS cvr_lift,
  CASE WHEN ok = 1 THEN ((rt - rc * k) / 1e6) / nullif(s, 0) END AS iroas,
  CASE WHEN ok = 1 THEN s / nullif(ut - uc * k, 0) END AS cost_per_incremental_converter,
  CASE WHEN ok = 1 THEN s / nullif(ct - cc * k, 0) END AS icpa,
  CASE WHEN ok = 1 THEN x END AS chi2,
  CASE WHEN ok = 1 THEN {p} END AS p_value,
  CASE WHEN ok = 1 THEN ({p}) < 0.05 / hypotheses END AS significant
FROM report"""
    return body + metrics


REPORT_TOTAL_SQL = report_sql(("total",))
REPORT_BY_GROUP_SQL = report_sql(("group",))
REPORT_BY_CAMPAIGN_SQL = report_sql(("campaign",))
REPORT_ALL_SEGMENTS_SQL = report_sql()
REPORT_CONVERTER_SIGNIFICANCE_SQL = report_sql(converters=True)
REPORT_COLLAPSE_DEDUP_SQL = report_sql(("total",), dedup="collapse")
REPORT_WINDOW_DEDUP_SQL = report_sql(("total",), dedup="window")
REPORT_BY_AUDIENCE_SQL = report_sql(("total",), by_audience=True)
REPORT_PERIOD_SQL = report_sql(
    ("total",),
    marks_where="export_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-14'",
    events_where="export_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-21'",
)
_LAPSED = "audience IN ('lapsed_buyers_7d', 'lapsed_buyers_30d') AND export_date BETWEEN DATE '2024-03-01' AND "
_CARTS = "audience = 'cart_abandoners' AND export_date BETWEEN DATE '2024-03-04' AND DATE '2024-03-28'"
_LAPSED_REPORT = report_sql(("total", "group"), f"{_LAPSED} DATE '2024-03-21'", f"{_LAPSED} DATE '2024-04-04'", dedup="collapse")
_CARTS_REPORT = report_sql(("total", "campaign"), _CARTS, _CARTS, converters=True, revenue_event="add_to_cart")
#: Two runs with other audiences, days, events and options.
REPORT_WITH_SETTINGS_SQL = f"""
SELECT 'lapsed' AS run, * FROM ({_LAPSED_REPORT})
UNION ALL
SELECT 'carts' AS run, * FROM ({_CARTS_REPORT})"""
REPORT_WITH_LEGACY_SQL = report_sql(("total",), with_legacy=True)
SEGMENT_CATALOG_SQL = report_sql(select="SELECT segment_kind, segment, hypotheses FROM report")
ARM_SIZES_BY_SEGMENT_SQL = report_sql(
    select="SELECT segment_kind, segment, nt AS test_size, nc AS control_size FROM report"
)
ARM_OUTCOMES_BY_SEGMENT_SQL = report_sql(
    select="SELECT segment_kind, segment, ct AS test_conversions, ut AS test_converters, rt / 1e6 AS test_revenue,"
    " cc AS control_conversions, uc AS control_converters, rc / 1e6 AS control_revenue FROM report"
)
AD_SPEND_BY_SEGMENT_SQL = report_sql(select="SELECT segment_kind, segment, s AS ad_spend FROM report")


def _dedup_impact_part(method: str) -> str:
    select = f"""
SELECT '{method}' AS method, (SELECT count(*) FROM evd) AS purchase_rows,
  CASE WHEN ok = 1 THEN ct END AS test_conversions, CASE WHEN ok = 1 THEN cc END AS control_conversions,
  CASE WHEN ok = 1 THEN rt / 1e6 END AS test_revenue, CASE WHEN ok = 1 THEN rc / 1e6 END AS control_revenue,
  CASE WHEN ok = 1 THEN (rt - rc * k) / 1e6 END AS incremental_revenue,
  CASE WHEN ok = 1 THEN ((rt - rc * k) / 1e6) / nullif(s, 0) END AS iroas
FROM report"""
    return f"SELECT * FROM ({report_sql(('total',), dedup=method, select=select)})"


DEDUP_IMPACT_SQL = "\nUNION ALL\n".join(_dedup_impact_part(m) for m in ("none", "window", "collapse"))

_METRIC_ORDER = [
    "ad_spend", "total_revenue", "test_size", "test_conversions", "test_converters", "test_revenue", "control_size",
    "control_conversions", "control_converters", "control_revenue", "arm_ratio", "scaled_control_conversions",
    "scaled_control_revenue", "incremental_conversions", "incremental_converters", "incremental_revenue",
    "test_revenue_per_conversion", "control_revenue_per_conversion", "test_cvr", "control_cvr", "cvr_lift", "iroas",
    "cost_per_incremental_converter", "icpa", "chi2", "p_value", "significant",
]


def _layout_sql() -> str:
    values = ", ".join(
        f"('{m}', {i + 1}, CAST({'CAST(significant AS INTEGER)' if m == 'significant' else m} AS DOUBLE))"
        for i, m in enumerate(_METRIC_ORDER)
    )
    return f"""
WITH r AS ({REPORT_ALL_SEGMENTS_SQL}),
ordered AS (
  SELECT *, CAST(CASE WHEN segment_kind = 'total' THEN 0 ELSE row_number() OVER (
      ORDER BY CASE segment_kind WHEN 'total' THEN 0 WHEN 'group' THEN 1 ELSE 2 END,
               CASE WHEN segment_kind = 'campaign' THEN CAST(substr(segment, 3) AS BIGINT) END, segment) - 1 END
    AS INTEGER) AS segment_order
  FROM r)
SELECT v.metric, CAST(v.metric_order AS INTEGER) AS metric_order, o.segment, o.segment_order, v.value
FROM ordered o, LATERAL (VALUES {values}) AS v(metric, metric_order, value)"""


REPORT_LAYOUT_SQL = _layout_sql()


def _report_columns_sql(columns: list[str]) -> str:
    return f"SELECT segment_kind, segment, {', '.join(columns)} FROM ({REPORT_ALL_SEGMENTS_SQL})"


SCALED_CONTROL_SQL = _report_columns_sql(["arm_ratio", "scaled_control_conversions", "scaled_control_revenue"])
INCREMENTAL_METRICS_SQL = _report_columns_sql(["incremental_conversions", "incremental_converters", "incremental_revenue"])
COST_EFFICIENCY_SQL = _report_columns_sql(["iroas", "icpa", "cost_per_incremental_converter"])
CONVERSION_RATES_SQL = _report_columns_sql(
    ["test_revenue_per_conversion", "control_revenue_per_conversion", "test_cvr", "control_cvr", "cvr_lift"]
)
CHI_SQUARED_TEST_SQL = _report_columns_sql(["chi2", "p_value"])
BONFERRONI_SQL = _report_columns_sql(["hypotheses", "p_value", "significant"])
STREAM_REPORT_TOTAL_SQL = f"""
SELECT segment_kind, segment, hypotheses, test_size, control_size, test_conversions, control_conversions, test_revenue,
       control_revenue, ad_spend, incremental_revenue, iroas, chi2, p_value, significant
FROM ({REPORT_TOTAL_SQL})"""


def _cumulative_sql() -> str:
    import datetime as dt

    parts = []
    for i in range(28):
        day = dt.date(2024, 3, 1) + dt.timedelta(days=i)
        total = report_sql(
            ("total",), marks_where=f"export_date <= DATE '{day}'", events_where=f"export_date <= DATE '{day}'"
        )
        parts.append(f"SELECT DATE '{day}' AS as_of, * EXCLUDE (segment_kind, segment) FROM ({total})")
    return "\nUNION ALL\n".join(parts)


#: The total report over rows exported on or before each day of March 2024, one recomputation per day.
CUMULATIVE_DAILY_REPORT_SQL = _cumulative_sql()
