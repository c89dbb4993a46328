"""Check each exact-result query against its reference SQL on typical, edge-case and empty tables."""

import pytest

from tagrip.plans import (
    arms,
    arms_sql,
    devices,
    devices_sql,
    labelling,
    labelling_sql,
    loading,
    loading_sql,
    staff,
    staff_sql,
    trends,
    trends_sql,
)
from tests.helpers import assert_matches_sql

SQL_BY_QUERY = {
    labelling.label_backlog: labelling_sql.LABEL_BACKLOG,
    labelling.label_run: labelling_sql.LABEL_RUN,
    labelling.label_then_trend: labelling_sql.TRENDING_AFTER_LABELLING,
    labelling.label_service_stream: labelling_sql.LABELLED_ON_ARRIVAL,
    labelling.label_run_log: labelling_sql.LABEL_RUN_LOG,
    labelling.label_trend_stream: labelling_sql.RANKINGS_AFTER_EACH_RUN,
    labelling.label_enforce_rules: labelling_sql.LABELS_WITHIN_RULES,
    labelling.label_requests: labelling_sql.TAGGING_REQUESTS,
    labelling.parse_label_responses: labelling_sql.PARSED_LABEL_RESPONSES,
    labelling.validate_label_responses: labelling_sql.VALIDATED_LABEL_RESPONSES,
    labelling.rules_tagger: labelling_sql.TAGS_BY_RULES,
    labelling.canonical_tags: labelling_sql.CANONICAL_TAGS,
    labelling.label_rule_audit: labelling_sql.MARKER_RECALL,
    labelling.repost_cleanup: labelling_sql.CLEANED_REPOSTS,
    labelling.labelled_csv_roundtrip: labelling_sql.LABELLED_POSTS_FROM_CSV,
    trends.trending_tags: trends_sql.TRENDING_TAGS,
    trends.trending_recent: trends_sql.TRENDING_RECENT,
    trends.trending_backfill: trends_sql.TRENDING_BACKFILL,
    trends.trending_refresh_stream: trends_sql.TRENDING_AT_LAST_MIDNIGHT,
    trends.tag_hourly_stream: trends_sql.TAG_HOURLY_TOTALS,
    trends.tag_mentions_in_window: trends_sql.TAG_MENTIONS_IN_WINDOW,
    trends.tag_usage: trends_sql.TAG_USAGE,
    trends.unique_tags: trends_sql.UNIQUE_TAGS,
    trends.latest_tag_posts: trends_sql.LATEST_TAG_POSTS,
    trends.tag_digest: trends_sql.TAG_DIGEST,
    trends.tag_digest_prompts: trends_sql.TAG_DIGEST_PROMPTS,
    trends.tag_extractive_summary: trends_sql.TAG_EXTRACTIVE_SUMMARY,
    trends.sql_phrase_search: trends_sql.PHRASE_COUNTS,
    loading.conform_feed: loading_sql.CONFORMED_FEED,
    loading.token_feed_load: loading_sql.FEED_LOAD_REPORT,
    loading.merge_overwrite: loading_sql.TOKENS_AFTER_OVERWRITE,
    loading.merge_coalesce: loading_sql.TOKENS_AFTER_COALESCE,
    loading.merge_append: loading_sql.TOKENS_AFTER_APPEND,
    loading.merge_composite_key: loading_sql.LISTINGS,
    loading.merge_ignore: loading_sql.SNAPSHOTS,
    loading.merge_update_by_id: loading_sql.POSTS_AFTER_RELABELLING,
    loading.merge_update_natural_key: loading_sql.ARCHIVE_AFTER_RELABELLING,
    loading.token_upsert_stream: loading_sql.TOKENS_AFTER_STREAM,
    staff.survey_csv_load: staff_sql.STAFF_FROM_CSV,
    staff.survey_preview: staff_sql.PREVIEW,
    staff.survey_column_overview: staff_sql.COLUMN_OVERVIEW,
    staff.survey_numeric_profile: staff_sql.NUMERIC_PROFILE,
    staff.survey_value_counts: staff_sql.VALUE_COUNTS,
    staff.survey_decode_ordinals: staff_sql.DECODED_ORDINALS,
    staff.survey_correlations: staff_sql.CORRELATIONS,
    staff.survey_histograms: staff_sql.HISTOGRAMS,
    staff.survey_density_curves: staff_sql.DENSITY_CURVES,
    staff.attrition_crosstab: staff_sql.CROSS_TABLES,
    staff.attrition_chi_square: staff_sql.CHI_SQUARE_TESTS,
    staff.attrition_counts: staff_sql.LEAVER_COUNTS,
    staff.attrition_box_stats: staff_sql.BOX_STATISTICS,
    staff.attrition_report: staff_sql.HEADLINE_FIGURES,
    devices.gripper_control_replay: devices_sql.CONTROL_REPLAY,
    devices.gripper_state_durations: devices_sql.STATE_DURATIONS,
    devices.gripper_idle_gaps: devices_sql.IDLE_GAPS,
    devices.sample_throttle: devices_sql.THROTTLED_SAMPLES,
    devices.light_hysteresis: devices_sql.LIGHT_SIGNAL,
    devices.light_level_changes: devices_sql.SIGNAL_CHANGES,
    devices.proximity_alerts: devices_sql.PROXIMITY_ALERTS,
    devices.proximity_alerts_configured: devices_sql.CONFIGURED_PROXIMITY_ALERTS,
    devices.proximity_sessions: devices_sql.PROXIMITY_SESSIONS,
    devices.gesture_frames: devices_sql.GESTURE_FRAMES,
    devices.gesture_decode: devices_sql.GESTURES,
    devices.light_words: devices_sql.LIGHT_WORDS,
    devices.register_drift: devices_sql.SETTING_CHANGES,
    devices.mode_mask_replay: devices_sql.ENABLE_MASKS,
    devices.servo_pulses: devices_sql.SERVO_PULSES,
    devices.sample_throttle_stream: devices_sql.LIVE_THROTTLED_SAMPLES,
    devices.light_hysteresis_stream: devices_sql.LIVE_SIGNAL_CHANGES,
    devices.proximity_alerts_stream: devices_sql.LIVE_PROXIMITY_ALERTS,
    devices.gripper_states_stream: devices_sql.LIVE_STATE_CHANGES,
    devices.gesture_decode_stream: devices_sql.LIVE_GESTURES,
    arms.pose_normalise: arms_sql.NORMALISED_POSITIONS,
    arms.pose_group_summary: arms_sql.RUN_SUMMARIES,
    arms.nearest_poses: arms_sql.NEAREST_POSES,
    arms.pair_poses_iterative: arms_sql.REPEATED_PAIRING,
    arms.pair_round_stats: arms_sql.PAIRING_PROGRESS,
    arms.pair_distance_stats: arms_sql.PAIR_DISTANCES_PER_RUN,
    arms.arm_positions: arms_sql.ARM_POSITIONS,
    arms.model_metrics: arms_sql.MODEL_METRICS,
    arms.path_report: arms_sql.PATH_ERRORS,
    arms.distance_loss: arms_sql.DISTANCE_LOSSES,
    arms.refine_predictions: arms_sql.REFINED_PREDICTIONS,
    arms.refinement_comparison: arms_sql.REFINEMENT_GAINS,
}


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tables, query, data):
    assert_matches_sql(query(spark, tables(data)), SQL_BY_QUERY[query], tables(data))
