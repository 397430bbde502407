"""Structured Streaming jobs.

Each job streams from the `<table>.parquet` folders in its input folder, commits every micro-batch to a `BatchStore`
in its output folder, and returns the stored result once all available data is processed. Restarting with the same
folders resumes from the checkpoint. Results are independent of batch size, arrival order and restarts.
"""

from dunlin.streaming.jobs import (
    stream_contact_sessions,
    stream_customer_profile,
    stream_hourly_funnel,
    stream_latest_intent,
    stream_log_deliveries,
    stream_missed_call_followup,
    stream_score_examples,
)

__all__ = [
    "stream_contact_sessions",
    "stream_customer_profile",
    "stream_hourly_funnel",
    "stream_latest_intent",
    "stream_log_deliveries",
    "stream_missed_call_followup",
]
