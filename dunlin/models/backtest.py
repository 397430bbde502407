"""Walk-forward backtest of call answer prediction, using only past data for both features and training rows."""

from itertools import accumulate

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.functions.numbers import flag, zero_if_null
from dunlin.functions.times import days_since, month_start
from dunlin.operators.running import (
    with_running_aggregates_by_key,
    previous,
    sum_before,
)
from dunlin.operators.skew import join_category_dimension
from dunlin.outreach.contacts import contacts
from dunlin.session import map_concurrently, create_small_dataframe
from dunlin.sources.inputs import Tables
from dunlin.sources.schemas import LEAD

# Profile column names for each channel's total and successful contact attempts.
CHANNEL_COUNTS = {
    "message": ("whatsapp_total_messages", "whatsapp_read_messages"),
    "call": ("call_placed_total_calls", "call_placed_answered_calls"),
    "bot": ("teleco_total_callbacks", "teleco_answered_callbacks"),
}
COUNTS = tuple(name for names in CHANNEL_COUNTS.values() for name in names)

REG_PARAM = 0.001
HOURS_PER_SLOT = 2


def build_call_history(logs: Tables) -> DataFrame:
    """Return one row per lead and human call time, with `month`, `label`, and the prior `COUNTS` and `idle_days`."""
    count_exprs = {}
    for channel, (attempts, reached) in CHANNEL_COUNTS.items():
        on_channel = F.col("channel") == channel
        count_exprs |= {
            attempts: F.count_if(on_channel),
            reached: F.count_if(on_channel & F.col("reached")),
        }
    contacts_df = contacts(logs)
    start_time = F.col("start_time")
    counts_df = contacts_df.groupBy(LEAD, F.col("event_time").alias("start_time")).agg(
        F.struct(*(expr.alias(name) for name, expr in count_exprs.items())).alias("now")
    )
    prior_counts = {name: sum_before(F.col("now")[name]) for name in COUNTS}
    history_df = with_running_aggregates_by_key(
        counts_df,
        LEAD,
        [start_time],
        weigh=contacts_df,
        last_contact=previous(start_time),
        **prior_counts,
    )
    calls, answered = (F.col("now")[name] for name in CHANNEL_COUNTS["call"])
    return history_df.filter(calls > 0).select(
        LEAD,
        start_time,
        flag(answered > 0).alias("label"),
        *COUNTS,
        days_since(F.col("last_contact"), start_time).alias("idle_days"),
        month_start(start_time).alias("month"),
    )


def backtest_by_month(calls_df: DataFrame) -> DataFrame:
    """Score each month's calls with a logistic regression trained on all earlier months.

    Adds `score` and `training_rows` to the materialised output of `build_call_history`. The score is null until
    the earlier months include both an answered and a missed call.
    """
    spark = calls_df.sparkSession
    monthly_counts = sorted(
        calls_df.groupBy("month")
        .agg(F.count("*").alias("calls"), F.sum("label").alias("answered"))
        .collect()
    )
    prior_totals = [
        accumulate([row[name] for row in monthly_counts], initial=0)
        for name in ("calls", "answered")
    ]

    def fit_month(month_stats: tuple) -> tuple:
        month, num_rows, num_answered = month_stats
        if not 0 < num_answered < num_rows:
            return month, num_rows, None, None
        train_df = calls_df.filter(F.col("month") < month).select(
            "label", array_to_vector(_build_features()).alias("features")
        )
        model = LogisticRegression(regParam=REG_PARAM, tol=1e-4).fit(train_df)
        return month, num_rows, model.intercept, model.coefficients.toArray().tolist()

    model_rows = map_concurrently(
        spark, fit_month, zip((row["month"] for row in monthly_counts), *prior_totals)
    )
    models_df = create_small_dataframe(
        spark,
        model_rows,
        "month date, training_rows bigint, intercept double, weights array<double>",
    )
    terms = F.zip_with(
        "weights", _build_features(), lambda weight, value: weight * value
    )
    log_odds = F.aggregate(terms, F.col("intercept"), lambda acc, term: acc + term)
    scored_df = join_category_dimension(calls_df, "month", models_df).withColumn(
        "score", 1 / (1 + F.exp(-log_odds))
    )
    return scored_df.drop("intercept", "weights")


def _build_features() -> Column:
    """Build the feature array: per-channel volume and smoothed contact log-odds, recency, weekend and time of day."""
    features = []
    for names in CHANNEL_COUNTS.values():
        attempts, reached = map(F.col, names)
        features += [
            F.log1p(attempts),
            flag(attempts == 0),
            F.log1p(reached) - F.log1p(attempts - reached),
        ]
    idle_days = F.col("idle_days")
    slot = F.floor(F.hour("start_time") / HOURS_PER_SLOT)
    features += [
        F.log1p(zero_if_null(idle_days)),
        flag(idle_days.isNull()),
        flag(F.weekday(F.col("start_time").cast("date")) >= 5),
    ]
    features += [flag(slot == index) for index in range(24 // HOURS_PER_SLOT)]
    return F.array(*features)
