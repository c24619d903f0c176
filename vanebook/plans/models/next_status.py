"""Markov models that predict each object's next status and forecast the overall status distribution."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lead,
    lit,
    min_by,
    months_between,
    struct,
    try_divide,
    when,
)

from vanebook.functions.times import timestamp_ntz_literal, truncate_to_month
from vanebook.operators.joins import join_aggregate
from vanebook.operators.latest import latest_per_key
from vanebook.operators.ordered import with_running_values, following, previous
from vanebook.sources.files import materialize

# Below this sample size, a pair of codes is a less reliable predictor than the last code alone.
_MIN_PAIR_EXAMPLES = 30
_FORECAST_MONTHS = 12


def predict_next_status(statuses: DataFrame, score_from: date) -> DataFrame:
    """Return the actual and predicted next code for each status whose successor starts on or after ``score_from``.

    Predicts the most frequent successor of the object's last two codes, using transitions before that date.
    Falls back to the last code alone, then to the most frequent successor overall.
    """
    transitions = with_running_values(
        statuses.drop("valid_to"),
        ["object_id"],
        ["valid_from", "status_id"],
        earlier_code=previous(col("status_code")),
        next=following(struct("status_code", "valid_from")),
    )
    examples = materialize(
        transitions.where(col("next").isNotNull()).select(
            "status_id",
            "object_id",
            "status_code",
            struct("earlier_code", "status_code").alias("last_two"),
            col("next.status_code").alias("next_code"),
            (col("next.valid_from") < timestamp_ntz_literal(score_from)).alias(
                "is_training"
            ),
        )
    )
    counts = materialize(
        examples.where("is_training")
        .groupBy("last_two", "status_code", "next_code")
        .count()
    )

    def get_next_code_mode(output_col: str, *group_cols: str) -> DataFrame:
        candidates = counts.groupBy(*group_cols, "next_code").agg(
            F.sum("count").alias("count")
        )
        mode = min_by("next_code", struct(-col("count"), "next_code"))
        return candidates.groupBy(*group_cols).agg(
            mode.alias(output_col), F.sum("count").alias(f"n_{output_col}")
        )

    pair_modes = get_next_code_mode("after_pair", "last_two").where(
        col("n_after_pair") >= _MIN_PAIR_EXAMPLES
    )
    overall_mode = lit(get_next_code_mode("overall").first().overall).cast("bigint")
    scored = join_aggregate(
        examples.where(~col("is_training")), pair_modes, ["last_two"], "left"
    )
    scored = join_aggregate(
        scored, get_next_code_mode("after_code", "status_code"), ["status_code"], "left"
    )
    predicted = coalesce("after_pair", "after_code", overall_mode).alias(
        "predicted_code"
    )
    return scored.select(
        "status_id", "object_id", "status_code", "next_code", predicted
    )


def forecast_status_mix(statuses: DataFrame, as_of: date) -> DataFrame:
    """Forecast the object count per status code at the start of ``as_of``'s month and each of the next twelve.

    Assumes the monthly transition probabilities of the previous twelve months stay constant.
    """
    transitions = materialize(
        _count_monthly_transitions(statuses, as_of.replace(day=1))
    )
    has_next = col("to_code").isNotNull()
    code = col("status_code")
    initial = transitions.groupBy(code).agg(
        F.sum(when(has_next, 0.0).otherwise(col("n"))).alias("expected_objects")
    )
    initial = materialize(initial.select(lit(0).alias("months_ahead"), "*"))
    # A code with no observed transitions has only a zero-count self-transition, so treat it as an absorbing state.
    probability = coalesce(
        try_divide("n", F.sum("n").over(Window.partitionBy(code))), lit(1.0)
    )
    transition_matrix = materialize(
        transitions.where(has_next).select(code, "to_code", probability.alias("chance"))
    )

    # Each iteration advances the whole forecast by one month, then adds the initial distribution back as month 0.
    forecast = initial
    for _ in range(_FORECAST_MONTHS):
        advanced = forecast.join(transition_matrix, "status_code").groupBy(
            col("months_ahead") + 1, "to_code"
        )
        forecast = initial.union(
            advanced.agg(F.sum(col("expected_objects") * col("chance")))
        )
    return forecast


def _count_monthly_transitions(statuses: DataFrame, last_month: date) -> DataFrame:
    """Count transitions from ``status_code`` at the start of one month to ``to_code`` at the start of the next.

    The last month has no successor, so its objects are counted under a null ``to_code``. Every code gets a
    self-transition, possibly with a count of 0, so codes with no incoming transitions stay in the forecast.
    """
    valid_from = col("valid_from")
    is_mid_month = (
        valid_from > truncate_to_month(valid_from).cast("timestamp_ntz")
    ).cast("int")
    month_offset = (
        months_between(truncate_to_month(valid_from), lit(last_month)).cast("int")
        + is_mid_month
    )
    observed = statuses.where(valid_from <= timestamp_ntz_literal(last_month)).drop(
        "valid_to"
    )
    states = latest_per_key(
        observed.withColumn("month", greatest(month_offset, lit(-_FORECAST_MONTHS))),
        keys=["object_id", "month"],
        order=["valid_from", "status_id"],
    )
    month_window = Window.partitionBy("object_id").orderBy("month")
    periods = states.select(
        "status_code",
        lead("status_code").over(month_window).alias("next_code"),
        (lead("month", 1, 1).over(month_window) - col("month") - 1).alias("n_stays"),
    )
    self_transitions = struct(
        col("status_code").alias("to_code"), col("n_stays").alias("n")
    )
    next_transition = struct(col("next_code").alias("to_code"), lit(1).alias("n"))
    transitions = periods.select(
        "status_code", inline(array(self_transitions, next_transition))
    )
    return transitions.groupBy("status_code", "to_code").agg(F.sum("n").alias("n"))
