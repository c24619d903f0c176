"""Predict which plans will lapse (end without renewal)."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, datediff, lit, log1p

from vanebook.functions.times import truncate_to_day, max_timestamp
from vanebook.operators.joins import as_of_join
from vanebook.plans.models.regression import fit_logistic_regression
from vanebook.sources.files import materialize

GRACE_DAYS = 30
# Duration thresholds in days that separate monthly, quarterly, half-yearly, yearly and longer plans.
_TERM_LIMITS = (60, 135, 270, 540)


def score_plans(plans: DataFrame, score_from: date, as_of: date) -> DataFrame:
    """Return the ``lapsed`` label and ``lapse_probability`` for plans that ended on or after ``score_from``.

    A plan has lapsed if its object has no valid plan 30 days after it ends. Only plans whose label was
    known before ``as_of`` are included, and only those known before ``score_from`` are used for training.
    """
    grace_period = timedelta(days=GRACE_DAYS)
    examples = materialize(
        build_lapse_examples(plans, ended_before=as_of - grace_period)
    )
    probability = fit_logistic_regression(
        examples.where(col("last_day") < score_from - grace_period),
        _build_features(),
        "lapsed",
    )
    holdout = examples.where(col("last_day") >= score_from)
    return holdout.select("plan_id", "lapsed", probability.alias("lapse_probability"))


def build_lapse_examples(plans: DataFrame, ended_before: date) -> DataFrame:
    """Label each ended plan and add features from its object's plans that started on an earlier day."""
    periods = plans.select(
        "plan_id",
        "object_id",
        truncate_to_day("valid_from").alias("first_day"),
        truncate_to_day(coalesce("valid_to", max_timestamp())).alias("last_day"),
    )
    # There is one row per object and day, so the date range bounds the size of each window partition.
    cumulative_window = Window.partitionBy("object_id").orderBy("first_day")
    prior_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    coverage = materialize(
        periods.groupBy("object_id", "first_day")
        .agg(count("*").alias("n_plans"), F.max("last_day").alias("last_day"))
        .select(
            "object_id",
            "first_day",
            coalesce(F.sum("n_plans").over(prior_window), lit(0)).alias("n_earlier"),
            F.max("last_day").over(prior_window).alias("covered_before"),
            F.max("last_day").over(cumulative_window).alias("covered_until"),
        )
    )
    ended_plans = periods.where(
        (col("first_day") <= col("last_day")) & (col("last_day") < ended_before)
    )
    with_coverage = as_of_join(
        ended_plans.withColumn("day", date_add("last_day", GRACE_DAYS)),
        coverage.select("object_id", col("first_day").alias("day"), "covered_until"),
        keys=["object_id"],
        time="day",
        row_id=["plan_id"],
        event_id="covered_until",
        name="cover",
    )
    labelled = with_coverage.withColumn(
        "lapsed", col("cover.covered_until") < col("day")
    ).drop("cover", "day")
    return labelled.join(coverage.drop("covered_until"), ["object_id", "first_day"])


def _build_features() -> list[Column]:
    duration_days = datediff("last_day", "first_day")
    n_earlier = col("n_earlier")
    gap_days = coalesce(datediff("first_day", "covered_before") - 1, lit(0))
    is_covered_by_prior_plan = coalesce(
        datediff("covered_before", "last_day") >= GRACE_DAYS, lit(False)
    )
    return [
        *(duration_days > limit for limit in _TERM_LIMITS),
        n_earlier == 0,
        F.round(log1p(n_earlier), 1),
        gap_days > 0,
        gap_days >= GRACE_DAYS,
        is_covered_by_prior_plan,
    ]
