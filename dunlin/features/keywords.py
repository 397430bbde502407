"""Correlate words in visit remarks with the outcome of recovery actions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.numbers import threshold_label
from dunlin.functions.text import WORD_CHARACTER, ascii_lower
from dunlin.operators.skew import join_dimensions
from dunlin.sources.schemas import LEAD
from dunlin.sources.storage import pin


def compute_word_correlations(visits: DataFrame, examples: DataFrame) -> DataFrame:
    """Return each word's `leads`, `examples` and `positives` counts and its `correlation` with success.

    Only examples of visited leads are included, each with the words from all of its lead's remarks. Examples are
    pre-aggregated by lead to avoid a words-by-examples join fan-out for high-volume leads.
    """
    outcomes_df = examples.groupBy(LEAD).agg(
        F.count("*").alias("examples"),
        F.sum(threshold_label(F.col("target"))).alias("positives"),
    )
    visited_df = pin(outcomes_df.join(visits.select(LEAD).distinct(), LEAD))
    words = F.array_distinct(
        F.regexp_extract_all(
            ascii_lower(F.col("remarks")), F.lit(f"{WORD_CHARACTER}+"), 0
        )
    )
    words_df = pin(visits.select(LEAD, F.explode(words).alias("word")).distinct())
    sums = [F.sum(name).alias(name) for name in ("examples", "positives")]
    counts_df = (
        join_dimensions(words_df, LEAD, visited_df, how="inner")
        .groupBy("word")
        .agg(F.count("*").alias("leads"), *sums)
    )

    n_word, n_word_pos, n_total, n_pos = (
        F.col(name).cast("double")
        for name in ("examples", "positives", "overall.examples", "overall.positives")
    )
    denominator = F.sqrt(n_word * (n_total - n_word) * n_pos * (n_total - n_pos))
    stats_df = counts_df.withColumn("overall", visited_df.agg(F.struct(*sums)).scalar())
    return stats_df.withColumn(
        "correlation", F.try_divide(n_total * n_word_pos - n_word * n_pos, denominator)
    ).drop("overall")
