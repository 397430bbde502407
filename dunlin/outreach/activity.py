"""Recent contact activity metrics, by lead and by day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.numbers import zero_if_null
from dunlin.functions.times import fractional_days_since
from dunlin.operators.frames import alias_columns
from dunlin.operators.skew import route_hot_keys
from dunlin.outreach.contacts import union_attempts, contacts, is_contact
from dunlin.sources.inputs import Tables
from dunlin.sources.schemas import LEAD

HORIZON_DAYS = (7, 30, 90)
HALF_LIFE_DAYS = 14.0
REACH_DAYS = 7

# Active days are counted using a 64-bit bitmask.
DAYS_PER_MASK = 64


def compute_recent_activity(
    logs: Tables,
    lookback_days: Sequence[int] = HORIZON_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Compute each lead's contact counts per lookback window, active days and exponentially decayed engagement.

    Ages are measured from the latest event in the logs. Each contact that reached the lead adds
    0.5 ** (age / half_life_days) to `engagement`.
    """
    attempts_df = union_attempts(logs)
    max_event_time = attempts_df.agg(F.max("event_time")).scalar()
    age, reached = F.col("age"), F.col("reached")
    epoch_day = F.unix_date(F.col("event_time").cast("date"))
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(epoch_day, DAYS_PER_MASK)
    )
    aggs = {
        **{f"contacts_{days}d": F.count_if(age < days) for days in lookback_days},
        **{
            f"reached_{days}d": F.count_if(reached & (age < days))
            for days in lookback_days
        },
        "active_days": F.bit_count(F.bit_or(day_bit)),
        "engagement": F.sum(F.when(reached, F.pow(0.5, age / half_life_days))),
    }

    def aggregate_by_lead(df: DataFrame) -> DataFrame:
        with_age_df = df.withColumn(
            "age", fractional_days_since(F.col("event_time"), max_event_time)
        )
        periods_df = with_age_df.groupBy(LEAD, F.floor(epoch_day / DAYS_PER_MASK)).agg(
            *alias_columns(aggs)
        )
        return periods_df.groupBy(LEAD).agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in aggs)
        )

    # Map-side aggregation only helps for hot keys. For other leads it would buffer a wide row per contact.
    return route_hot_keys(
        attempts_df.filter(is_contact()),
        LEAD,
        lambda df: aggregate_by_lead(df.repartition(LEAD)),
        aggregate_by_lead,
    )


def daily_channel_activity(logs: Tables, reach_days: int = REACH_DAYS) -> DataFrame:
    """Compute each channel's daily contacts, reach rate, leads, new leads and exact rolling distinct lead count.

    Each contact day covers the dates until the lead's next contact day, capped at `reach_days`. These intervals
    never overlap, so each lead counts at most once per date and the rolling distinct count reduces to a sum.
    """
    day = F.col("day")
    lead_days_df = (
        contacts(logs)
        .groupBy("channel", LEAD, F.col("event_time").cast("date").alias("day"))
        .agg(F.count("*").alias("contacts"), F.count_if("reached").alias("reached"))
    )
    # Each window partition has one row per date, so its size is bounded by the date range.
    lead_window = Window.partitionBy("channel", LEAD).orderBy("day")
    intervals_df = lead_days_df.withColumns(
        {
            "is_first": F.lag(day).over(lead_window).isNull(),
            "vouches_for": F.least(
                F.date_diff(F.lead(day).over(lead_window), day), F.lit(reach_days)
            ),
        }
    )
    aggs = {
        "contacts": F.sum("contacts"),
        "reached": F.sum("reached"),
        "leads": F.count("*"),
        "new_leads": F.count_if("is_first"),
    }
    cohorts_df = intervals_df.groupBy("channel", "day", "vouches_for").agg(
        *alias_columns(aggs)
    )

    exploded_df = cohorts_df.withColumn(
        "contact_date",
        F.explode(F.sequence(day, F.date_add(day, F.col("vouches_for") - 1))),
    )
    is_contact_day = F.col("contact_date") == day
    reach_col = f"leads_{reach_days}d"
    daily_df = exploded_df.groupBy("channel", "contact_date").agg(
        *(F.sum(F.when(is_contact_day, F.col(name))).alias(name) for name in aggs),
        F.sum("leads").alias(reach_col),
    )
    reach_rate = (F.col("reached") / F.col("contacts")).alias("reach_rate")
    return daily_df.filter(F.col("contacts") > 0).select(
        "channel",
        "contact_date",
        "contacts",
        "reached",
        reach_rate,
        "leads",
        "new_leads",
        reach_col,
    )
