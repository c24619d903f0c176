"""Language identification using a byte-level convolutional network trained on the corpus's own labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    create_map,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from vanebook.llm.byte_network import PADDING_BYTE, WINDOW_BYTES, ByteNetwork
from vanebook.llm.frames import prepare_python_tasks, with_struct_fields
from vanebook.llm.words import (
    concat_text_bytes,
    counts_to_offsets,
    concat_ranges,
    iter_text_slices,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. If there was no labelled training text, ``languages`` is empty and ``network`` is None."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's most likely language by averaging its window probabilities, weighted by byte count."""
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        if self.network and is_valid.any():
            windows, window_offsets = _split_byte_windows(texts.drop_null())
            weighted_probs = self.network.probabilities(windows) * (
                windows != PADDING_BYTE
            ).sum(axis=1, keepdims=True)
            prob_sums = np.add.reduceat(weighted_probs, window_offsets)
            label_indices[is_valid], scores[is_valid] = prob_sums.argmax(
                axis=1
            ), prob_sums.max(axis=1) / prob_sums.sum(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores.round(6))], ["lang_pred", "score"]
        )


def train_language_model(
    labelled_df: DataFrame, max_windows: int = 20_000
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a sample of at most ``max_windows`` 64-byte windows.

    The sample is roughly balanced across languages and depends only on the texts, not on row order.
    Rows with no label or no letters are ignored, and duplicate texts add no extra windows.
    """
    sample = _sample_windows(
        labelled_df.select("lang", "text").where(col("lang").isNotNull()), max_windows
    )
    if not sample:
        return LanguageModel((), None)
    languages = tuple(sorted({row.lang for row in sample}))
    labels = np.array([languages.index(row.lang) for row in sample])
    windows, _ = _split_byte_windows(pa.array([bytes(row.window) for row in sample]))
    return LanguageModel(
        languages, ByteNetwork.trained(windows, labels, len(languages))
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` (0 to 1), predicted from the full text and no other column.

    Texts that are null, empty or have no letters get ``und`` with score 0, as do all texts if the model had no training
    data. Ties are broken by language name. Every row, including duplicates, is scored without a shuffle, and empty
    input gives empty output. Existing columns are preserved unless they share a name with an output column.
    """
    prepare_python_tasks(documents.sparkSession)

    @arrow_udf("lang_pred STRING, score DOUBLE")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )

    model_input = when(col("text").rlike(_LETTER_PATTERN), col("text").cast("binary"))
    # Mark the UDF nondeterministic so Spark does not run inference again for a filter on its result.
    return with_struct_fields(documents, predict.asNondeterministic()(model_input))


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, predicted as one of ``languages`` (default: all the model's) with at least ``min_score``.

    Texts that are null, empty or have no letters are dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return documents.where(col("text").rlike(_LETTER_PATTERN))
    predictions_df = identify_languages(
        documents.select(struct("*").alias("row"), "text"), model
    )
    is_target_language = col("lang_pred").isin(*(languages or model.languages)) & (
        col("lang_pred") != UNDETERMINED
    )
    return predictions_df.where(
        is_target_language & (col("score") >= min_score)
    ).select("row.*")


def _split_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split non-empty texts into padded, ASCII-lowercased byte windows; also return each text's first window index."""
    data, offsets = concat_text_bytes(texts)
    counts = -((1 - np.diff(offsets)) // WINDOW_BYTES)
    starts = np.repeat(offsets[:-1], counts) + concat_ranges(0, counts) * WINDOW_BYTES
    padded = np.frombuffer(data.lower() + bytes(WINDOW_BYTES), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)[starts]
    windows[
        np.arange(WINDOW_BYTES)
        >= (np.repeat(offsets[1:] - 1, counts) - starts)[:, None]
    ] = PADDING_BYTE
    return windows, counts_to_offsets(counts)[:-1]


def _sample_windows(labelled_df: DataFrame, max_windows: int) -> list:
    counts = labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not counts:
        return []
    sampling_rates = create_map(
        *(
            lit(value)
            for lang, num_rows in counts
            for value in (lang, max_windows / len(counts) / num_rows)
        )
    )
    # The rate is the number of windows to sample per text; a rate below 1 is the probability of sampling one window.
    uniform_draw = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    sampled_df = labelled_df.withColumns(
        {"draw": uniform_draw, "rate": sampling_rates[col("lang")]}
    ).where("draw < rate")
    sampled_df = sampled_df.where(col("text").rlike(_LETTER_PATTERN)).withColumn(
        "text", col("text").cast("binary")
    )
    num_windows = least(ceil("rate"), ceil(2 * length("text") / WINDOW_BYTES))
    num_positions = greatest(length("text") - WINDOW_BYTES + 1, lit(1))
    windows = transform(
        sequence(lit(1), num_windows),
        lambda idx: substring(
            "text", pmod(F.hash("draw", idx), num_positions) + 1, lit(WINDOW_BYTES)
        ),
    )
    windows_df = sampled_df.select("lang", explode(windows).alias("window")).distinct()
    return windows_df.orderBy(xxhash64("window"), "lang").limit(max_windows).collect()
