"""PII detection and redaction: regexes generate candidate spans, and boosted trees classify the ambiguous ones.

The trees are compiled to SQL, so detection uses only built-in functions and requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    upper,
    xxhash64,
)

from vanebook.llm.boosting import BoostedTrees
from vanebook.llm.frames import unique_column_name
from vanebook.llm.personal_candidates import KINDS, find_candidates
from vanebook.llm.spans import replace_spans

_REJECT_ALL_THRESHOLD = 2.0


@dataclass(frozen=True)
class SpanClassifier:
    """Calibrated boosted trees and the minimum probability required to accept a span of each kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def train_span_classifier(
    labelled_df: DataFrame, min_precision: float = 0.98, max_candidates: int = 50_000
) -> SpanClassifier:
    """Train on up to ``max_candidates`` candidates from texts with ground-truth ``spans`` (kind, start, end).

    The trees are fitted on two thirds of the sample. The holdout is used to calibrate them and to select a threshold
    per kind: the lowest value of at least 0.5 that reaches ``min_precision``. With no training examples, the classifier
    accepts only spans confirmed by their format.
    """
    candidates_df = labelled_df.select(
        "spans", xxhash64("text").alias("draw"), inline(find_candidates(col("text")))
    )
    keys = ("kind", "start", "end")
    is_pii = exists(
        "spans", lambda span: struct(*(span[key] for key in keys)) == struct(*keys)
    )
    ambiguous_df = candidates_df.where("NOT certain").select(
        "draw", *keys, "features", is_pii.eqNullSafe(True).alias("label")
    )
    sample = ambiguous_df.orderBy("draw", *keys).limit(max_candidates).collect()
    if not sample:
        return SpanClassifier(
            BoostedTrees((0.0,)), dict.fromkeys(KINDS, _REJECT_ALL_THRESHOLD)
        )
    kinds, features, labels = (
        np.array([row[name] for row in sample])
        for name in ("kind", "features", "label")
    )
    is_holdout = np.array([row.draw % 3 == 0 for row in sample])
    trees = BoostedTrees.fitted(features[~is_holdout], labels[~is_holdout]).calibrated(
        features[is_holdout], labels[is_holdout]
    )
    scores = trees.probabilities(features)
    holdout_masks = {kind: is_holdout & (kinds == kind) for kind in KINDS}
    return SpanClassifier(
        trees,
        {
            kind: _select_threshold(scores[mask], labels[mask], min_precision)
            for kind, mask in holdout_masks.items()
        },
    )


def find_personal_data(
    documents: DataFrame, classifier: SpanClassifier, output_col: str = "spans"
) -> DataFrame:
    """Add an array of PII spans (``start``, ``end``, ``kind``, ``certain``, ``score``), sorted by position.

    Offsets are in code points, and spans of different kinds may overlap. Spans confirmed by their format are always
    included, with score 1. Thresholds are inclusive. Null and empty texts have no spans. Every row, including
    duplicates and long texts, is scanned in full within its partition, and empty input gives empty output. Only
    ``text`` is read, and only ``output_col`` is added or overwritten.
    """
    probability_sql = classifier.trees.sql(lambda feature: f"span.features[{feature}]")
    thresholds_sql = ", ".join(
        f"'{kind}', {threshold!r}D" for kind, threshold in classifier.thresholds.items()
    )
    scored_span_sql = f"struct(span.start, span.end, span.kind, span.certain, IF(span.certain, 1D, {probability_sql}) AS score)"
    predicate_sql = f"span.certain OR span.score >= map({thresholds_sql})[span.kind]"
    accepted_spans_sql = f"filter(transform(`{output_col}`, span -> {scored_span_sql}), span -> {predicate_sql})"
    return documents.withColumn(output_col, find_candidates(col("text"))).withColumn(
        output_col, sort_array(expr(accepted_spans_sql))
    )


def redact_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Texts without spans, including null and empty ones, are unchanged.
    No rows are dropped.
    """
    spans_col = unique_column_name(documents, "spans")

    def build_placeholder(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    spans_df = find_personal_data(documents, classifier, spans_col)
    return spans_df.withColumn(
        "text", replace_spans(col("text"), col(spans_col), build_placeholder)
    ).drop(spans_col)


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in [0.5, *np.unique(scores[scores > 0.5]).tolist()]:
        accepted_labels = labels[scores >= threshold]
        if accepted_labels.sum() >= min_precision * len(accepted_labels):
            return threshold
    return _REJECT_ALL_THRESHOLD
