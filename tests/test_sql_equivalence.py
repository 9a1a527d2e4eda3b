"""Each query against its independent SQL statement, on the sf0.01 tables and on the odd-rows tables."""

from __future__ import annotations

import pytest

from liftlens.operators import assignment_sql as asql
from liftlens.operators import diagnostics_sql as dsql
from liftlens.operators import ingest_sql as isql
from liftlens.plans import effects_sql, jobs, report_sql, steps, users_sql

from .compare import duckdb_over, same_rows

CASES = {
    "report_total": (jobs.report_total, report_sql.REPORT_TOTAL_SQL),
    "report_by_group": (jobs.report_by_group, report_sql.REPORT_BY_GROUP_SQL),
    "report_by_campaign": (jobs.report_by_campaign, report_sql.REPORT_BY_CAMPAIGN_SQL),
    "report_converter_significance": (jobs.report_converter_significance, report_sql.REPORT_CONVERTER_SIGNIFICANCE_SQL),
    "report_collapse_dedup": (jobs.report_collapse_dedup, report_sql.REPORT_COLLAPSE_DEDUP_SQL),
    "report_window_dedup": (jobs.report_window_dedup, report_sql.REPORT_WINDOW_DEDUP_SQL),
    "report_by_audience": (jobs.report_by_audience, report_sql.REPORT_BY_AUDIENCE_SQL),
    "report_period": (jobs.report_period, report_sql.REPORT_PERIOD_SQL),
    "report_with_legacy": (jobs.report_with_legacy, report_sql.REPORT_WITH_LEGACY_SQL),
    "report_with_settings": (jobs.report_with_settings, report_sql.REPORT_WITH_SETTINGS_SQL),
    "spend_by_audience_day": (jobs.spend_by_audience_day, effects_sql.SPEND_BY_AUDIENCE_DAY_SQL),
    "report_layout_by_audience": (jobs.report_layout_by_audience, effects_sql.REPORT_LAYOUT_BY_AUDIENCE_SQL),
    "effect_by_days_since_mark": (jobs.effect_by_days_since_mark, effects_sql.EFFECT_BY_DAYS_SINCE_MARK_SQL),
    "plan_next_experiment": (jobs.plan_next_experiment, effects_sql.PLAN_NEXT_EXPERIMENT_SQL),
    "effect_on_reached_users": (jobs.effect_on_reached_users, users_sql.EFFECT_ON_REACHED_USERS_SQL),
    "user_timeline": (jobs.user_timeline, users_sql.USER_TIMELINE_SQL),
    "erase_users": (jobs.erase_users, effects_sql.ERASE_USERS_SQL),
    "segment_catalog": (jobs.segment_catalog, report_sql.SEGMENT_CATALOG_SQL),
    "arm_sizes_by_segment": (jobs.arm_sizes_by_segment, report_sql.ARM_SIZES_BY_SEGMENT_SQL),
    "arm_outcomes_by_segment": (jobs.arm_outcomes_by_segment, report_sql.ARM_OUTCOMES_BY_SEGMENT_SQL),
    "ad_spend_by_segment": (jobs.ad_spend_by_segment, report_sql.AD_SPEND_BY_SEGMENT_SQL),
    "double_marked_users": (jobs.double_marked_users, dsql.DOUBLE_MARKED_USERS_SQL),
    "double_mark_rate": (jobs.double_mark_rate, dsql.DOUBLE_MARK_RATE_SQL),
    "first_marks": (jobs.first_marks, dsql.FIRST_MARKS_SQL),
    "first_marks_by_campaign": (jobs.first_marks_by_campaign, dsql.FIRST_MARKS_BY_CAMPAIGN_SQL),
    "post_mark_conversions": (jobs.post_mark_conversions, dsql.POST_MARK_CONVERSIONS_SQL),
    "pre_mark_revenue": (jobs.pre_mark_revenue, dsql.PRE_MARK_REVENUE_SQL),
    "conversion_lag_by_arm": (jobs.conversion_lag_by_arm, dsql.CONVERSION_LAG_BY_ARM_SQL),
    "unmarked_spend": (jobs.unmarked_spend, dsql.UNMARKED_SPEND_SQL),
    "daily_ad_spend": (jobs.daily_ad_spend, dsql.DAILY_AD_SPEND_SQL),
    "segment_membership": (jobs.segment_membership, dsql.SEGMENT_MEMBERSHIP_SQL),
    "audience_overlap_users": (jobs.audience_overlap_users, dsql.AUDIENCE_OVERLAP_USERS_SQL),
    "campaign_overlap": (jobs.campaign_overlap, dsql.CAMPAIGN_OVERLAP_SQL),
    "frequent_user_ids": (jobs.frequent_user_ids, dsql.FREQUENT_USER_IDS_SQL),
    "partner_event_counts": (jobs.partner_event_counts, dsql.PARTNER_EVENT_COUNTS_SQL),
    "cross_audience_events": (jobs.cross_audience_events, dsql.CROSS_AUDIENCE_EVENTS_SQL),
    "late_export_rows": (jobs.late_export_rows, dsql.LATE_EXPORT_ROWS_SQL),
    "repeated_export_rows": (jobs.repeated_export_rows, dsql.REPEATED_EXPORT_ROWS_SQL),
    "missing_export_days": (jobs.missing_export_days, dsql.MISSING_EXPORT_DAYS_SQL),
    "quarantine_invalid_rows": (jobs.quarantine_invalid_rows, dsql.QUARANTINE_INVALID_ROWS_SQL),
    "purchase_match_rate": (jobs.purchase_match_rate, dsql.PURCHASE_MATCH_RATE_SQL),
    "experiment_salts": (jobs.experiment_salts, dsql.EXPERIMENT_SALTS_SQL),
    "ingest_attributions_dedup_window": (jobs.ingest_attributions_dedup_window, dsql.DEDUP_WINDOW_SQL),
    "ingest_attributions_dedup_collapse": (jobs.ingest_attributions_dedup_collapse, dsql.DEDUP_COLLAPSE_SQL),
    "observed_control_share": (jobs.observed_control_share, dsql.OBSERVED_CONTROL_SHARE_SQL),
    "export_arm_members": (jobs.export_arm_members, dsql.EXPORT_ARM_MEMBERS_SQL),
    "dedup_impact": (jobs.dedup_impact, report_sql.DEDUP_IMPACT_SQL),
    "report_layout": (jobs.report_layout, report_sql.REPORT_LAYOUT_SQL),
    "export_report_csv": (jobs.export_report_csv, report_sql.REPORT_LAYOUT_SQL),
    "assignment_scores": (jobs.assignment_scores, asql.ASSIGNMENT_SCORES_SQL),
    "assign_arms": (jobs.assign_arms, asql.ASSIGN_ARMS_SQL),
    "control_share_sweep": (jobs.control_share_sweep, asql.CONTROL_SHARE_SWEEP_SQL),
    "reshuffle_arm_changes": (jobs.reshuffle_arm_changes, asql.RESHUFFLE_ARM_CHANGES_SQL),
    "assignment_audit": (jobs.assignment_audit, asql.ASSIGNMENT_AUDIT_SQL),
    "ingest_marks_and_spend": (jobs.ingest_marks_and_spend, isql.INGEST_MARKS_AND_SPEND_SQL),
    "read_curated_days": (jobs.read_curated_days, isql.READ_CURATED_DAYS_SQL),
    "remove_double_marked": (jobs.remove_double_marked, isql.REMOVE_DOUBLE_MARKED_SQL),
    "upgrade_legacy_curated": (jobs.upgrade_legacy_curated, isql.UPGRADE_LEGACY_CURATED_SQL),
    "ingest_attributions": (jobs.ingest_attributions, isql.INGEST_ATTRIBUTIONS_SQL),
    "purchases": (jobs.purchases, isql.INGEST_ATTRIBUTIONS_SQL),
    "user_id_hashes": (jobs.user_id_hashes, isql.USER_ID_HASHES_SQL),
    "curate_exports_incremental": (jobs.curate_exports_incremental, isql.CURATE_EXPORTS_INCREMENTAL_SQL),
    "valid_arms": (steps.valid_arms, isql.VALID_ARMS_SQL),
    "encode_arms": (steps.encode_arms, isql.ENCODE_ARMS_SQL),
    "select_known_columns": (steps.select_known_columns, isql.SELECT_KNOWN_COLUMNS_SQL),
    "valid_user_ids": (steps.valid_user_ids, isql.VALID_USER_IDS_SQL),
    "normalize_timestamps": (steps.normalize_timestamps, isql.NORMALIZE_TIMESTAMPS_SQL),
    "mark_events": (steps.mark_events, isql.MARK_EVENTS_SQL),
    "filter_campaigns": (steps.filter_campaigns, isql.FILTER_CAMPAIGNS_SQL),
    "scaled_control": (steps.scaled_control, report_sql.SCALED_CONTROL_SQL),
    "bonferroni": (steps.bonferroni, report_sql.BONFERRONI_SQL),
    "profile_inputs": (jobs.profile_inputs, dsql.PROFILE_INPUTS_SQL),
    "expand_segments": (steps.expand_segments, dsql.EXPAND_SEGMENTS_SQL),
    "cumulative_daily_report": (jobs.cumulative_daily_report, report_sql.CUMULATIVE_DAILY_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_independent_sql(spark, data_dir, folder, name):
    query, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    got = [tuple(r) for r in query(spark, root).collect()]
    expected = duckdb_over(root).sql(sql).fetchall()
    ok, why = same_rows(got, expected)
    assert ok, why
