"""Jobs that model borrowers using only behavioural data."""

from pyspark.sql import DataFrame, SparkSession

from dunlin.models import backtest, intents, segments
from dunlin.operators.auc import roc_auc
from dunlin.profiles.summaries import customer_profile
from dunlin.sources.inputs import read_table, read_tables
from dunlin.sources.schemas import CALL_LOGS, LEAD, REMOTE_LOGS
from dunlin.sources.storage import resolve_output_folder


def lead_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster leads into eight segments by their response rates on each channel.

    Writes each segment's size and mean rates to `segment_means`, and the result to `lead_segments`.
    """
    output = resolve_output_folder(spark, output_dir)
    assignments = segments.assign_segments(
        customer_profile(read_tables(spark, data_dir, *REMOTE_LOGS))
    )
    centroids = (output / "segment_means").write_table(
        segments.compute_centroids(assignments)
    )
    return (output / "lead_segments").write_table(
        segments.with_centroid_distance(assignments, centroids)
    )


def transcript_intent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an intent classifier on transcripts and predict intents for bot calls without a usable label."""
    return intents.predict_intents(read_table(spark, data_dir, "callbacks"))


def call_answer_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest a model that predicts whether each human call is answered from prior data, retraining monthly.

    Writes `call_history` (the calls with their point-in-time features), `call_scores` and `monthly_auc`.
    """
    output = resolve_output_folder(spark, output_dir)
    history = backtest.build_call_history(
        read_tables(spark, data_dir, "messages", *CALL_LOGS)
    )
    calls = (output / "call_history").write_table(history, ["month"])
    scores = (output / "call_scores").write_table(backtest.backtest_by_month(calls))
    (output / "monthly_auc").write_table(roc_auc(scores, ["month"]))
    return scores.select(
        LEAD,
        "start_time",
        "label",
        *backtest.COUNTS,
        "idle_days",
        "training_rows",
        "score"
    )
