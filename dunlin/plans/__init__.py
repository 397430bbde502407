"""Batch job entry points.

Each job takes a Spark session and the input table directory, and returns its result. Jobs that write output
accept an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Jobs that train a model
accept a `budget`, which defaults to the full training budget.
"""

from dunlin.plans.behaviour import (
    call_answer_backtest,
    lead_segments,
    transcript_intent_model,
)
from dunlin.plans.decisions import (
    action_success_cube,
    action_uplift,
    budget_worklist,
    capacity_action_plan,
    next_best_action,
    policy_comparison,
    roi_intervals,
    roi_report,
)
from dunlin.plans.features import (
    approx_feature_bins,
    category_vocabulary,
    encode_categories,
    feature_auc,
    feature_correlations,
    feature_drift,
    feature_matrix,
    feature_statistics,
    remark_keyword_discovery,
    stratified_folds,
    target_strata,
    undeclared_column_features,
)
from dunlin.plans.ingestion import (
    infer_log_schemas,
    ingest_log_files,
    input_validation,
    lead_code_repairs,
    log_coverage,
)
from dunlin.plans.outreach import (
    approx_duration_quantiles,
    approx_heavy_leads,
    approx_reach,
    best_call_hour,
    call_fatigue,
    call_limit_breaches,
    call_streaks,
    channel_overlap,
    channel_transitions,
    contact_timeline,
    daily_channel_activity,
    distant_visits,
    dormant_leads,
    message_before_call,
    recent_activity_features,
    segment_engagement,
    visit_worklists,
    visit_zones,
)
from dunlin.plans.profiles import (
    bot_and_human_recency,
    customer_profile,
    five_channel_profile,
    message_funnel,
    profile_snapshots,
    profile_upsert,
    remark_flags,
    sms_delivery,
    transcript_signals,
    visit_summary,
    voice_summary,
)

__all__ = [
    "action_success_cube",
    "action_uplift",
    "approx_duration_quantiles",
    "approx_feature_bins",
    "approx_heavy_leads",
    "approx_reach",
    "best_call_hour",
    "bot_and_human_recency",
    "budget_worklist",
    "call_answer_backtest",
    "call_fatigue",
    "call_limit_breaches",
    "call_streaks",
    "capacity_action_plan",
    "category_vocabulary",
    "channel_overlap",
    "channel_transitions",
    "contact_timeline",
    "customer_profile",
    "daily_channel_activity",
    "distant_visits",
    "dormant_leads",
    "encode_categories",
    "feature_auc",
    "feature_correlations",
    "feature_drift",
    "feature_matrix",
    "feature_statistics",
    "five_channel_profile",
    "infer_log_schemas",
    "ingest_log_files",
    "input_validation",
    "lead_code_repairs",
    "lead_segments",
    "log_coverage",
    "message_before_call",
    "message_funnel",
    "next_best_action",
    "policy_comparison",
    "profile_snapshots",
    "profile_upsert",
    "recent_activity_features",
    "remark_flags",
    "remark_keyword_discovery",
    "roi_intervals",
    "roi_report",
    "segment_engagement",
    "sms_delivery",
    "stratified_folds",
    "target_strata",
    "transcript_intent_model",
    "transcript_signals",
    "undeclared_column_features",
    "visit_summary",
    "visit_worklists",
    "visit_zones",
    "voice_summary",
]
