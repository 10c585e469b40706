"""Forward as-of join: match each event to the next response with the same key."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergeproof.functions.names import Names, quote_identifiers, as_list, column
from mergeproof.operators.grouping import count_by_key
from mergeproof.operators.joins import join_lookup

# Number of time buckets per tolerance interval.
_MOMENTS = 4096


def time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket that contains a ``timestamp_ntz``."""
    # Subtract directly, since timestampdiff would convert through the session time zone.
    return F.call_function(
        "div", timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01'"), F.lit(bucket_size)
    )


def join_first_within(
    events: DataFrame,
    responses: DataFrame,
    key: Names,
    event_time_col: str,
    response_time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add to each event the earliest response time for its key within ``tolerance`` after it.

    Both bounds are inclusive, and the time is null if no response matches. Instead of joining
    every event of a key to every response, distinct timestamps are sorted within small time
    buckets. Only a bucket's first response is backfilled to earlier buckets, so a skewed key is
    spread across partitions.
    """
    key_cols = quote_identifiers(key)

    def select_timestamps(df: DataFrame, time_col: str) -> DataFrame:
        return df.select(*key_cols, column(time_col).alias("_at")).dropna()

    timeline = count_by_key(
        [*as_list(key), "_at"],
        _asks=select_timestamps(events, event_time_col),
        _answers=select_timestamps(responses, response_time_col),
    )
    timeline = timeline.withColumns(
        {
            "_moment": time_bucket(
                F.col("_at"), tolerance // _MOMENTS + timedelta(microseconds=1)
            ),
            "_answer": F.when(F.col("_answers") > 0, F.col("_at")),
        }
    )
    buckets = timeline.groupBy(*key_cols, "_moment").agg(
        F.min("_answer").alias("_answer")
    )
    # A response may match an event in the previous period, so include it in both periods.
    period_offsets = F.explode(F.expr("IF(_answer IS NULL, array(0), array(0, 1))"))
    period = F.expr(f"_moment DIV {_MOMENTS} - _back")
    period_window = Window.partitionBy(*key_cols, period).orderBy(F.desc("_moment"))
    next_response = F.min("_answer").over(
        period_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    backfilled = buckets.withColumn("_back", period_offsets).withColumn(
        "_later", next_response
    )
    backfilled = backfilled.filter("_back = 0").select(*key_cols, "_moment", "_later")

    bucket_window = Window.partitionBy(*key_cols, "_moment").orderBy(F.desc("_at"))
    event_times = timeline.withColumn(
        "_next", F.min("_answer").over(bucket_window)
    ).filter("_asks > 0")
    matches = event_times.join(backfilled, [*as_list(key), "_moment"])
    matches = matches.withColumn("_next", F.coalesce("_next", "_later"))
    within_tolerance = matches.filter(F.col("_next") <= F.col("_at") + F.lit(tolerance))
    lookup = within_tolerance.select(
        *key_cols,
        F.col("_at").alias(event_time_col),
        F.col("_next").alias(response_time_col),
    )
    return join_lookup(events, lookup, [*as_list(key), event_time_col])
