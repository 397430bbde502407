"""Every job with an exact result must match its SQL specification."""

import pytest

from dunlin import plans
from dunlin.sources.schemas import SCHEMAS
from tests.support import (
    LARGE_DATA_CONF,
    override_spark_conf,
    run_concurrently,
    write_tables,
)

EXACT_JOBS = [
    "action_success_cube",
    "best_call_hour",
    "bot_and_human_recency",
    "budget_worklist",
    "call_fatigue",
    "call_limit_breaches",
    "call_streaks",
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
    "log_coverage",
    "message_before_call",
    "message_funnel",
    "profile_snapshots",
    "profile_upsert",
    "recent_activity_features",
    "remark_flags",
    "remark_keyword_discovery",
    "roi_report",
    "segment_engagement",
    "sms_delivery",
    "target_strata",
    "transcript_signals",
    "visit_summary",
    "visit_worklists",
    "visit_zones",
    "voice_summary",
]

# Row counts for reports that return a fixed set of rows even on empty input.
ROWS_WITHOUT_DATA = {
    "feature_auc": 27,
    "feature_correlations": 378,
    "feature_drift": 30,
    "feature_statistics": 54,
    "input_validation": 35,
    "log_coverage": 4,
}


def run_exact_jobs(spark, data_dir):
    return run_concurrently(
        lambda job: getattr(plans, job)(spark, data_dir), EXACT_JOBS
    )


@pytest.fixture(scope="module")
def on_ordinary(spark, small_dir):
    return run_exact_jobs(spark, small_dir)


@pytest.fixture(scope="module")
def on_messy(spark, messy_dir):
    with override_spark_conf(spark, LARGE_DATA_CONF):
        return run_exact_jobs(spark, messy_dir)


@pytest.fixture(scope="module")
def on_empty(spark, tmp_path_factory):
    return run_exact_jobs(
        spark,
        write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ())),
    )


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_runs_on_empty_tables(on_empty, job):
    assert len(on_empty[job].result()) == ROWS_WITHOUT_DATA.get(job, 0)
