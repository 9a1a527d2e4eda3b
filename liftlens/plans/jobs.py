"""Jobs over an export root: each function takes a session and the folder holding the tables, and returns a DataFrame.

The tables are ``<root>/<name>.parquet``: ``marks_and_spend``, ``attributions``, ``legacy_marks_and_spend``,
``experiments``, ``assignment_requests`` and ``campaign_groups``. Jobs that write files put them in a fresh folder
inside the session's shared folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.config import MARK_EVENT, MICROS_PER_EURO, SPEND_EVENT, ReportSettings
from liftlens.operators import approx, assignment, cleaning, cohorts, corrections, diagnostics, erasure
from liftlens.operators.dedup import expand_weighted, weighted_events
from liftlens.operators.skew import skew_safe_join
from liftlens.operators.ingest import (
    CURATED_EVENT_COLUMNS,
    CURATED_MARKS_COLUMNS,
    curate_marks_and_spend,
    curate_revenue_events,
    quarantine_attributions,
    quarantine_marks_and_spend,
    revenue_events_of_marked_users,
    upgrade_legacy,
)
from liftlens.plans import certainty, effects, layout, users
from liftlens.plans.report import REPORT_COLUMNS, incrementality_report, segment_inputs, segment_sizes
from liftlens.plans.run import RunSettings, run_report
from liftlens.session import new_run_dir
from liftlens.sources import curated, sinks
from liftlens.sources.tables import read_table

log = logging.getLogger(__name__)

SETTINGS = ReportSettings()
#: The five audiences of the experiment and the export days the report covers.
AUDIENCES = ["lapsed_buyers_7d", "lapsed_buyers_30d", "cart_abandoners", "high_value_payers", "reactivation_ios"]
MARK_DAYS = (dt.date(2024, 3, 1), dt.date(2024, 3, 28))
ATTRIBUTION_DAYS = (dt.date(2024, 3, 1), dt.date(2024, 4, 4))
#: Experiments that reshuffled on or before this day are the ones the exports should follow.
AUDIT_DAY = dt.date(2024, 3, 1)
SWEEP_SHARES = [round(0.05 * i, 2) for i in range(1, 11)]
CUSTOMER = "customer"
FULL_RUN = RunSettings(CUSTOMER, tuple(AUDIENCES), MARK_DAYS, ATTRIBUTION_DAYS, report=SETTINGS)
#: Users who stopped buying: groups of campaigns, with repeated purchases removed and the members written out.
LAPSED_RUN = RunSettings(
    "lapsed",
    ("lapsed_buyers_7d", "lapsed_buyers_30d"),
    (dt.date(2024, 3, 1), dt.date(2024, 3, 21)),
    (dt.date(2024, 3, 1), dt.date(2024, 4, 4)),
    export_members=True,
    report=ReportSettings(dedup="collapse", per_campaign_results=False),
)
#: Users who left a full cart: each campaign on its own, judged by how many users fill one again.
CARTS_RUN = RunSettings(
    "carts",
    ("cart_abandoners",),
    (dt.date(2024, 3, 4), dt.date(2024, 3, 28)),
    report=ReportSettings(revenue_event="add_to_cart", use_converters_for_significance=True),
)

_MP = float(MICROS_PER_EURO)


# ---------------------------------------------------------------- inputs


def raw_marks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "marks_and_spend")


def raw_attributions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "attributions")


def marks(spark: SparkSession, root: str) -> DataFrame:
    """Valid, typed marks and spend."""
    return curate_marks_and_spend(raw_marks(spark, root))


def revenue_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid, typed purchases of any user."""
    return curate_revenue_events(raw_attributions(spark, root), SETTINGS.revenue_event)


def groups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "campaign_groups")


def clean_summary(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.clean_user_campaigns(cohorts.user_campaign_summary(marks(spark, root)))


def purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchases of marked users (ingest_attributions rows), not yet written."""
    return revenue_events_of_marked_users(revenue_events(spark, root), marks(spark, root), SETTINGS.skew).select(
        *CURATED_EVENT_COLUMNS
    )


# ---------------------------------------------------------------- ingest and curation


def ingest_marks_and_spend(spark: SparkSession, root: str) -> DataFrame:
    """Validate and type every marks-and-spend export and store it partitioned by audience and export day."""
    target = new_run_dir(spark, "curated_marks_and_spend")
    curated.write_partitioned(marks(spark, root), target)
    return curated.read_curated(spark, target, "marks_and_spend").select(*CURATED_MARKS_COLUMNS)


def ingest_attributions(spark: SparkSession, root: str) -> DataFrame:
    """Typed purchases of marked users, stored partitioned by audience and export day."""
    target = new_run_dir(spark, "curated_attributions")
    curated.write_partitioned(purchases(spark, root), target)
    return curated.read_curated(spark, target, "attributions").select(*CURATED_EVENT_COLUMNS)


def ingest_attributions_dedup_window(spark: SparkSession, root: str) -> DataFrame:
    weighted = weighted_events(purchases(spark, root), "window", SETTINGS.dedup_gap_seconds, SETTINGS.cutoff_epoch)
    return expand_weighted(weighted)


def ingest_attributions_dedup_collapse(spark: SparkSession, root: str) -> DataFrame:
    return expand_weighted(weighted_events(purchases(spark, root), "collapse"))


def upgrade_legacy_curated(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite old curated copies in the current layout to a new location; the old copies stay as they are."""
    target = new_run_dir(spark, "upgraded_marks_and_spend")
    curated.write_partitioned(upgrade_legacy(read_table(spark, root, "legacy_marks_and_spend")), target)
    return curated.read_curated(spark, target, "marks_and_spend").select(*CURATED_MARKS_COLUMNS)


def read_curated_days(spark: SparkSession, root: str) -> DataFrame:
    """Curate, then read back only two audiences over one week of export days (partition pruning)."""
    target = new_run_dir(spark, "curated_marks_and_spend")
    curated.write_partitioned(marks(spark, root), target)
    return curated.read_days(
        spark,
        target,
        "marks_and_spend",
        ["lapsed_buyers_7d", "cart_abandoners"],
        dt.date(2024, 3, 8),
        dt.date(2024, 3, 14),
    ).select(*CURATED_MARKS_COLUMNS)


def curate_exports_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Curate both sources day by day into a stored table; a second run finds every day finished and skips it."""
    target = new_run_dir(spark, "curated_exports")
    curated.curate_incremental(spark, raw_marks(spark, root), raw_attributions(spark, root), target)
    curated.curate_incremental(spark, raw_marks(spark, root), raw_attributions(spark, root), target)
    return curated.finished_days(spark, target)


def apply_corrected_exports(spark: SparkSession, root: str) -> DataFrame:
    """Curate the exports, then replace the days delivered again; one row per such day tells what changed."""
    target = new_run_dir(spark, "curated_exports")
    curated.curate_incremental(spark, raw_marks(spark, root), raw_attributions(spark, root), target)
    return corrections.apply_corrections(target, read_table(spark, root, "corrected_exports"), SETTINGS.revenue_event)


def erase_users(spark: SparkSession, root: str) -> DataFrame:
    """Erase the users who asked for it from exports, old copies and assignment requests; one receipt per request."""
    names = {
        "mark_rows": "marks_and_spend",
        "event_rows": "attributions",
        "legacy_rows": "legacy_marks_and_spend",
        "assignment_rows": "assignment_requests",
    }
    tables = {name: read_table(spark, root, name) for name in names.values()}
    receipts = erasure.erase_users(tables, read_table(spark, root, "erasure_requests"), new_run_dir(spark, "erased"), SETTINGS.skew)
    return receipts.select("request_id", "status", *(F.col(table).alias(name) for name, table in names.items()))


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that fail validation, with the reason, written to their own table."""
    rows = quarantine_marks_and_spend(raw_marks(spark, root)).unionByName(
        quarantine_attributions(raw_attributions(spark, root))
    )
    target = new_run_dir(spark, "quarantine")
    rows.write.mode("overwrite").partitionBy("source").parquet(target)
    return spark.read.parquet(target).select("source", "reason", "ts", "user_id", "audience", "export_date")


def missing_export_days(spark: SparkSession, root: str) -> DataFrame:
    m = diagnostics.missing_export_days(raw_marks(spark, root), "marks_and_spend", AUDIENCES, *MARK_DAYS)
    a = diagnostics.missing_export_days(raw_attributions(spark, root), "attributions", AUDIENCES, *ATTRIBUTION_DAYS)
    return m.unionByName(a)


def profile_inputs(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.profile(raw_marks(spark, root), "marks_and_spend").unionByName(
        diagnostics.profile(raw_attributions(spark, root), "attributions")
    )


# ---------------------------------------------------------------- cleaning and cohorts


def _clean_rows(spark: SparkSession, root: str, events: list[str], columns: list[str]) -> DataFrame:
    """Rows of some event types with some columns, without double-marked users."""
    m = marks(spark, root)
    rows = m.where(F.col("event_type").isin(*events)).select(*cleaning.USER, "event_type", *columns)
    return cleaning.remove_double_marked(m, SETTINGS.skew, rows)


def double_marked_users(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.double_marked_users(marks(spark, root)).select(
        "user_id", "marks", "test_marks", "control_marks", "first_ts"
    )


def double_mark_rate(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.double_mark_rate(marks(spark, root))


def remove_double_marked(spark: SparkSession, root: str) -> DataFrame:
    """Rows of users not marked in both arms; the number and share of removed users is logged."""
    m = marks(spark, root)
    cleaning.log_double_mark_rate(m)
    return cleaning.remove_double_marked(m, SETTINGS.skew).select(*CURATED_MARKS_COLUMNS)


def first_marks(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.first_marks(clean_summary(spark, root)).select("user_id", "mark_ts", "is_test", "campaign_id")


def first_marks_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.first_marks_by_campaign(clean_summary(spark, root)).select(
        "campaign_id", "user_id", "mark_ts", "is_test"
    )


def _post_mark_conversions(spark: SparkSession, root: str) -> DataFrame:
    fm = cohorts.first_marks(clean_summary(spark, root)).select("user_key", "user_id", "mark_ts", "is_test")
    bought = revenue_events(spark, root).select("user_key", "user_id", "ts", "revenue_eur")
    joined = skew_safe_join(bought, fm, ["user_key", "user_id"], "inner", SETTINGS.skew)
    return joined.where(F.col("ts") > F.col("mark_ts"))


def post_mark_conversions(spark: SparkSession, root: str) -> DataFrame:
    return _post_mark_conversions(spark, root).select("user_id", "is_test", "mark_ts", "ts", "revenue_eur")


def _segment_inputs(spark: SparkSession, root: str) -> DataFrame:
    return segment_inputs(marks(spark, root), revenue_events(spark, root), groups(spark, root), SETTINGS)


def _segment_sizes(spark: SparkSession, root: str) -> DataFrame:
    return segment_sizes(marks(spark, root), groups(spark, root))


def segment_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _segment_sizes(spark, root).select("segment_kind", "segment", "hypotheses")


def arm_sizes_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return _segment_sizes(spark, root).select("segment_kind", "segment", "test_size", "control_size")


def arm_outcomes_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return _segment_inputs(spark, root).select(
        "segment_kind",
        "segment",
        "test_conversions",
        "test_converters",
        (F.col("test_revenue_micros") / F.lit(_MP)).alias("test_revenue"),
        "control_conversions",
        "control_converters",
        (F.col("control_revenue_micros") / F.lit(_MP)).alias("control_revenue"),
    )


def ad_spend_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return _segment_sizes(spark, root).select(
        "segment_kind", "segment", (F.col("spend_micros") / F.lit(_MP)).alias("ad_spend")
    )


def segment_membership(spark: SparkSession, root: str) -> DataFrame:
    """(segment, campaign) for every campaign on a cleaned row: its own segment and each group listing it."""
    campaigns = clean_summary(spark, root).where(F.col("campaign_id").isNotNull()).select("campaign_id").distinct()
    own = campaigns.select(
        F.lit("campaign").alias("segment_kind"),
        F.concat(F.lit("c_"), F.col("campaign_id").cast("string")).alias("segment"),
        "campaign_id",
    )
    listed = (
        groups(spark, root)
        .join(campaigns, "campaign_id")
        .select(F.lit("group").alias("segment_kind"), "segment", "campaign_id")
        .distinct()
    )
    return own.unionByName(listed)


# ---------------------------------------------------------------- reports


def report(
    spark: SparkSession,
    root: str,
    kinds: tuple[str, ...] = ("total", "group", "campaign"),
    settings: ReportSettings = SETTINGS,
) -> DataFrame:
    return incrementality_report(
        marks(spark, root), revenue_events(spark, root), groups(spark, root), settings, kinds
    ).select(*REPORT_COLUMNS)


def report_total(spark: SparkSession, root: str) -> DataFrame:
    return report(spark, root, ("total",))


def report_by_group(spark: SparkSession, root: str) -> DataFrame:
    return report(spark, root, ("group",))


def report_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    return report(spark, root, ("campaign",))


def report_collapse_dedup(spark: SparkSession, root: str) -> DataFrame:
    return report(spark, root, ("total",), ReportSettings(dedup="collapse"))


def report_window_dedup(spark: SparkSession, root: str) -> DataFrame:
    return report(spark, root, ("total",), ReportSettings(dedup="window"))


def report_converter_significance(spark: SparkSession, root: str) -> DataFrame:
    return report(spark, root, settings=ReportSettings(use_converters_for_significance=True))


def corrected_report_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every figure of the report before and after the corrected exports, and whether it changed."""
    exports = {"marks_and_spend": raw_marks(spark, root), "attributions": raw_attributions(spark, root)}
    corrected = read_table(spark, root, "corrected_exports")
    mended = [corrections.with_corrections(e, *corrections.read_corrections(corrected, s)[:2]) for s, e in exports.items()]
    published = run_report(*exports.values(), FULL_RUN, groups(spark, root))
    return layout.changed_metrics(published, run_report(*mended, FULL_RUN, groups(spark, root)))


def report_by_audience(spark: SparkSession, root: str) -> DataFrame:
    """Each audience as a separate experiment: the marks, doubles and purchases of that audience only.

    An audience without a valid user has a row of null metrics.
    """
    found = incrementality_report(
        marks(spark, root), revenue_events(spark, root), None, SETTINGS, ("total",), scope=["audience"]
    )
    exported = read_table(spark, root, "marks_and_spend").select("audience").where("audience is not null").distinct()
    out = exported.join(found, "audience", "left").withColumn("hypotheses", F.coalesce("hypotheses", F.lit(1)))
    return out.withColumn("segment_kind", F.lit("audience")).withColumn("segment", F.col("audience")).select(
        *REPORT_COLUMNS
    )


def report_period(spark: SparkSession, root: str) -> DataFrame:
    """The total for the first two weeks of mark exports, with one more week of purchase exports."""
    m = marks(spark, root).where(F.col("export_date").between(dt.date(2024, 3, 1), dt.date(2024, 3, 14)))
    e = revenue_events(spark, root).where(F.col("export_date").between(dt.date(2024, 3, 1), dt.date(2024, 3, 21)))
    return incrementality_report(m, e, None, SETTINGS, ("total",)).select(*REPORT_COLUMNS)


def report_with_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The total over February (upgraded old copies) and March (current exports) together."""
    upgraded = upgrade_legacy(read_table(spark, root, "legacy_marks_and_spend")).select(*CURATED_MARKS_COLUMNS)
    both = marks(spark, root).select(*CURATED_MARKS_COLUMNS).unionByName(upgraded)
    return incrementality_report(both, revenue_events(spark, root), None, SETTINGS, ("total",)).select(
        *REPORT_COLUMNS
    )


def report_run(spark: SparkSession, root: str) -> DataFrame:
    """The analyst's job: ingest, remove double-marked users (logged), report all segments, write the CSV."""
    return run_report(raw_marks(spark, root), raw_attributions(spark, root), FULL_RUN, groups(spark, root))


def report_with_settings(spark: SparkSession, root: str) -> DataFrame:
    """Two customers' runs with different settings, one after the other; ``run`` names the customer."""
    exports = raw_marks(spark, root), raw_attributions(spark, root)
    lapsed = run_report(*exports, LAPSED_RUN, groups(spark, root)).withColumn("run", F.lit(LAPSED_RUN.customer))
    carts = run_report(*exports, CARTS_RUN).withColumn("run", F.lit(CARTS_RUN.customer))
    return lapsed.unionByName(carts).select("run", *REPORT_COLUMNS)


def revenue_confidence_intervals(spark: SparkSession, root: str) -> DataFrame:
    """How certain the incremental revenue and the return on ad spend are, for every report segment."""
    return certainty.revenue_intervals(marks(spark, root), revenue_events(spark, root), groups(spark, root), SETTINGS)


def revenue_reassignment_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether the incremental revenue could be chance, judged by redrawing everyone's arm many times."""
    return certainty.reassignment_test(marks(spark, root), revenue_events(spark, root), SETTINGS)


def _stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a result that several steps need, and read it back."""
    target = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(target)
    return frame.sparkSession.read.schema(frame.schema).parquet(target)


def report_layout(spark: SparkSession, root: str) -> DataFrame:
    return layout.report_layout(_stored(report(spark, root), "report"))


def report_layout_by_audience(spark: SparkSession, root: str) -> DataFrame:
    """Every audience's own report side by side, also written as a CSV file with one column per audience."""
    found = layout.layout_by_audience(_stored(report_by_audience(spark, root), "report_by_audience"))
    columns = found.withColumnsRenamed({"audience": "segment", "audience_order": "segment_order"})
    sinks.write_report_csv(columns, new_run_dir(spark, "report_csv"), f"{CUSTOMER}_audiences", *MARK_DAYS)
    return found


def effect_by_days_since_mark(spark: SparkSession, root: str) -> DataFrame:
    """How the effect builds up in the days after the first mark, to decide how long to wait for purchases."""
    last_day = raw_attributions(spark, root).agg(F.max("export_date")).first()[0] or ATTRIBUTION_DAYS[1]
    return effects.effect_by_days(first_marks(spark, root), post_mark_conversions(spark, root), last_day)


def effect_on_reached_users(spark: SparkSession, root: str) -> DataFrame:
    """The effect per user the ads really reached, for every report segment."""
    return users.effect_on_reached_users(marks(spark, root), revenue_events(spark, root), groups(spark, root), SETTINGS)


def user_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each user's first mark, removal and counted purchases, behind the total report and each audience's."""
    return users.user_timeline(marks(spark, root), revenue_events(spark, root), SETTINGS.skew)


def plan_next_experiment(spark: SparkSession, root: str) -> DataFrame:
    """How many users and days each audience's next experiment needs, at a range of control shares."""
    sizes = segment_inputs(marks(spark, root), revenue_events(spark, root), None, SETTINGS, ("total",), ["audience"])
    return effects.next_experiment(sizes.select("audience", "test_size", "control_size", "control_converters"), raw_marks(spark, root))


def export_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the transposed report as one CSV file and return its rows read back in long form."""
    target = new_run_dir(spark, "report_csv")
    path = sinks.write_report_csv(report_layout(spark, root), target, CUSTOMER, *MARK_DAYS)
    return sinks.read_report_csv(spark, path)


def dedup_impact(spark: SparkSession, root: str) -> DataFrame:
    """Purchases kept and the headline figures under each duplicate rule; the exports are read once for all of them."""
    m = marks(spark, root)
    summary = _stored(cohorts.user_campaign_summary(m), "user_campaigns")
    p = _stored(purchases(spark, root), "purchases")
    parts = []
    for method in ("none", "window", "collapse"):
        w = weighted_events(p, method, SETTINGS.dedup_gap_seconds, SETTINGS.cutoff_epoch)
        kept = w.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long")).scalar()
        rep = incrementality_report(m, p, None, SETTINGS, ("total",), weighted=w, summary=summary)
        parts.append(
            rep.select(
                F.lit(method).alias("method"),
                kept.alias("purchase_rows"),
                "test_conversions",
                "control_conversions",
                "test_revenue",
                "control_revenue",
                "incremental_revenue",
                "iroas",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- assignment


def _experiments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "experiments")


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "assignment_requests")


def experiment_salts(spark: SparkSession, root: str) -> DataFrame:
    exps = _experiments(spark, root)
    for row in assignment.experiment_errors(exps).collect():
        log.warning("experiment %s cannot assign users: %s", row.experiment, row.reason)
    return assignment.experiment_salts(exps)


def assignment_scores(spark: SparkSession, root: str) -> DataFrame:
    return assignment.assignment_scores(_requests(spark, root), _experiments(spark, root))


def assign_arms(spark: SparkSession, root: str) -> DataFrame:
    """Arms of assignable requests; the others are written with their reason to a quarantine table."""
    requests, exps = _requests(spark, root), _experiments(spark, root)
    target = new_run_dir(spark, "unassignable_requests")
    assignment.unassignable_requests(requests, exps).write.mode("overwrite").parquet(target)
    return assignment.assign_arms(requests, exps)


def assignment_audit(spark: SparkSession, root: str) -> DataFrame:
    return assignment.assignment_audit(marks(spark, root), _experiments(spark, root), AUDIT_DAY)


def observed_control_share(spark: SparkSession, root: str) -> DataFrame:
    clean = _clean_rows(spark, root, [MARK_EVENT], ["audience", "ts", "is_test"])
    return assignment.observed_control_share(clean, _experiments(spark, root), AUDIT_DAY)


def control_share_sweep(spark: SparkSession, root: str) -> DataFrame:
    return assignment.control_share_sweep(_requests(spark, root), _experiments(spark, root), SWEEP_SHARES)


def reshuffle_arm_changes(spark: SparkSession, root: str) -> DataFrame:
    return assignment.reshuffle_arm_changes(_requests(spark, root), _experiments(spark, root))


# ---------------------------------------------------------------- diagnostics


def frequent_user_ids(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.frequent_user_ids(raw_marks(spark, root))


def partner_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.partner_event_counts(raw_attributions(spark, root))


def cross_audience_events(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.cross_audience_events(purchases(spark, root))


def user_id_hashes(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.user_id_hashes(raw_marks(spark, root), raw_attributions(spark, root))


def late_export_rows(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.late_export_rows(raw_marks(spark, root), "marks_and_spend").unionByName(
        diagnostics.late_export_rows(raw_attributions(spark, root), "attributions")
    )


def repeated_export_rows(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.repeated_export_rows(raw_marks(spark, root), "marks_and_spend").unionByName(
        diagnostics.repeated_export_rows(raw_attributions(spark, root), "attributions")
    )


def conversion_lag_by_arm(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.conversion_lag_by_arm(_post_mark_conversions(spark, root))


def pre_mark_revenue(spark: SparkSession, root: str) -> DataFrame:
    fm = cohorts.first_marks(clean_summary(spark, root))
    return diagnostics.pre_mark_revenue(fm, revenue_events(spark, root), SETTINGS.skew)


def daily_ad_spend(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.daily_ad_spend(
        _clean_rows(spark, root, [SPEND_EVENT], ["is_test", "campaign_id", "ts", "cost_eur"])
    )


def spend_by_audience_day(spark: SparkSession, root: str) -> DataFrame:
    """The report's ad spend against billing, per audience and export day."""
    return diagnostics.spend_by_audience_day(raw_marks(spark, root), cleaning.double_marked_users(marks(spark, root)))


def unmarked_spend(spark: SparkSession, root: str) -> DataFrame:
    clean = _clean_rows(spark, root, [SPEND_EVENT], ["is_test", "ts", "cost_eur"])
    fm = cohorts.first_marks(clean_summary(spark, root))
    return diagnostics.unmarked_spend(clean, fm, SETTINGS.skew)


def purchase_match_rate(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.purchase_match_rate(marks(spark, root), revenue_events(spark, root), SETTINGS.skew)


def audience_overlap_users(spark: SparkSession, root: str) -> DataFrame:
    clean = _clean_rows(spark, root, [MARK_EVENT], ["audience", "is_test"])
    return diagnostics.overlap_pairs(clean, "audience")


def campaign_overlap(spark: SparkSession, root: str) -> DataFrame:
    clean = _clean_rows(spark, root, [MARK_EVENT], ["campaign_id", "is_test"])
    return diagnostics.overlap_pairs(clean, "campaign_id", with_arm=True).withColumnRenamed(
        "campaign_id_a", "campaign_a"
    ).withColumnRenamed("campaign_id_b", "campaign_b")


# ---------------------------------------------------------------- files


def export_arm_members(spark: SparkSession, root: str) -> DataFrame:
    """Write one member file per audience, export day and arm, and return the members read back."""
    target = new_run_dir(spark, "arm_members")
    sinks.write_arm_members(marks(spark, root), target)
    return sinks.read_arm_members(spark, target)


def cumulative_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """The total report as it stood after each mark export day."""
    from liftlens.plans.cumulative import cumulative_report

    return cumulative_report(marks(spark, root), revenue_events(spark, root), *MARK_DAYS, SETTINGS.alpha, SETTINGS.skew)


# ---------------------------------------------------------------- approximate monitoring


def approx_daily_reach(spark: SparkSession, root: str) -> DataFrame:
    return approx.daily_reach(_clean_rows(spark, root, [MARK_EVENT, "impression"], ["campaign_id", "ts", "is_test"]))


def approx_arm_counts_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    return approx.arm_counts_by_campaign(marks(spark, root), revenue_events(spark, root), SETTINGS.skew)


def approx_conversion_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.conversion_lag_quantiles(_post_mark_conversions(spark, root), [0.5, 0.9, 0.99])
