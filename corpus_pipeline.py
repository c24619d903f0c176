"""Training data pipeline that converts raw documents into token ID sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the last
preserve their input columns, regardless of column names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from vanebook.llm.decontamination import decontaminate
from vanebook.llm.frames import read_table, staged
from vanebook.llm.jaccard import drop_near_duplicates
from vanebook.llm.language import filter_by_language, train_language_model
from vanebook.llm.packing import build_training_sequences
from vanebook.llm.personal_data import redact_personal_data, train_span_classifier
from vanebook.llm.personal_examples import generate_training_examples


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the corpus labels and drop documents where no known language has a majority.

    Text that is null, empty or has no letters is dropped. A null label only excludes its row from the training sample.
    """
    return filter_by_language(docs, train_language_model(docs), min_score=0.5)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping one row per cluster with the smallest ID."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item with at most 20% of its words edited. Null text is kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted_df = redact_personal_data(
        docs, train_span_classifier(generate_training_examples(spark))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into token sequences of power-of-two length. Null or empty text yields only the EOS token."""
    return build_training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
