"""Status duration statistics and survival analysis."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    least,
    percentile_approx,
    product,
)

from vanebook.functions.times import (
    truncate_to_day,
    timestamp_ntz_literal,
    date_or_today,
)

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def estimate_status_survival(
    statuses: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for each status code, by duration in days.

    Periods still ongoing on ``as_of`` are right-censored: they count as at risk for their observed duration.
    The windows process one row per distinct duration, regardless of how many statuses share the code.
    """
    cutoff = timestamp_ntz_literal(date_or_today(as_of))
    start = col("valid_from")
    end = col("valid_to")
    duration_counts = (
        statuses.where((start < cutoff) & (end.isNull() | (end >= start)))
        .groupBy(
            "status_code",
            datediff(truncate_to_day(least(end, cutoff)), truncate_to_day(start)).alias(
                "length_days"
            ),
        )
        .agg(count("*").alias("n_periods"), count_if(end < cutoff).alias("n_ended"))
    )
    code_window = Window.partitionBy("status_code")
    at_risk = duration_counts.withColumn(
        "n_at_risk", F.sum("n_periods").over(code_window.orderBy(desc("length_days")))
    )
    survival = product(1 - col("n_ended") / col("n_at_risk")).over(
        code_window.orderBy("length_days")
    )
    return at_risk.where(col("n_ended") > 0).select(
        "status_code", "length_days", "n_at_risk", "n_ended", survival.alias("survival")
    )


def approx_status_durations(
    statuses: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the period count, maximum duration and approximate p50, p90 and p99 durations per status code.

    Only periods that ended before ``as_of`` are included.
    """
    start = col("valid_from")
    end = col("valid_to")
    duration_seconds = (end - start).cast("bigint")
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    estimates = percentile_approx(
        duration_seconds, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        statuses.where(
            (end >= start) & (end < timestamp_ntz_literal(date_or_today(as_of)))
        )
        .groupBy("status_code")
        .agg(
            count("*").alias("n_periods"),
            F.max(duration_seconds).alias("max_seconds"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
