"""Behavioural segmentation: cluster leads by their response rates on each channel."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.features.folds import SEED
from dunlin.features.space import FEATURES_COLUMN
from dunlin.functions.numbers import row_total
from dunlin.models.boosting import checkpoint_for_training
from dunlin.session import map_concurrently
from dunlin.sources.schemas import LEAD
from dunlin.sources.storage import pin

RESPONSE_RATES = (
    "whatsapp_read_rate",
    "whatsapp_reply_rate",
    "ai_sms_delivered_rate",
    "call_placed_answer_rate",
    "teleco_callback_answer_rate",
)
NUM_SEGMENTS = 8
NUM_INITIALIZATIONS = 3


def assign_segments(
    profile_df: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Return each lead's `RESPONSE_RATES` and k-means `segment`, using the lowest-cost of several initialisations."""
    rates_df = pin(profile_df.select(LEAD, *RESPONSE_RATES))
    num_leads = rates_df.count()
    if num_leads < 2:
        return rates_df.withColumn("segment", F.lit(0))
    features_df = checkpoint_for_training(
        rates_df.withColumn(FEATURES_COLUMN, array_to_vector(F.array(*RESPONSE_RATES))),
        num_leads,
        LEAD,
    )
    estimators = [
        KMeans(
            k=num_segments,
            seed=seed + offset,
            maxIter=50,
            tol=1e-3,
            predictionCol="segment",
        )
        for offset in range(NUM_INITIALIZATIONS)
    ]
    models = map_concurrently(
        profile_df.sparkSession,
        lambda estimator: estimator.fit(features_df),
        estimators,
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop(FEATURES_COLUMN)


def compute_centroids(assignments_df: DataFrame) -> DataFrame:
    """Compute the number of `leads` and the mean of each response rate per segment."""
    means = (F.avg(rate).alias(f"mean_{rate}") for rate in RESPONSE_RATES)
    return assignments_df.groupBy("segment").agg(F.count("*").alias("leads"), *means)


def with_centroid_distance(
    assignments_df: DataFrame, centroids_df: DataFrame
) -> DataFrame:
    """Return each lead's segment and Euclidean `distance` to its centroid. `centroids_df` has one row per segment."""
    squared_distance = row_total(
        [(F.col(rate) - F.col(f"mean_{rate}")) ** 2 for rate in RESPONSE_RATES]
    )
    return assignments_df.join(F.broadcast(centroids_df), "segment").select(
        LEAD, "segment", F.sqrt(squared_distance).alias("distance")
    )
