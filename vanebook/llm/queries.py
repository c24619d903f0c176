"""Queries that apply the corpus operators to the tables in a folder. Texts and token ids are reported as checksums."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    sort_array,
    struct,
    transform,
)

from vanebook.llm.decontamination import find_benchmark_items
from vanebook.llm.fingerprints import fingerprint_documents
from vanebook.llm.frames import null_to_empty, read_table, staged, split_words
from vanebook.llm.jaccard import cluster_near_duplicates
from vanebook.llm.language import identify_languages, train_language_model
from vanebook.llm.licenses import scan_licenses
from vanebook.llm.packing import renumber_by_bucket, build_training_sequences
from vanebook.llm.personal_candidates import KINDS
from vanebook.llm.personal_data import find_personal_data, train_span_classifier
from vanebook.llm.personal_examples import generate_training_examples
from vanebook.llm.sharding import assign_shards, stored_size
from vanebook.llm.substrings import remove_repeated_passages
from vanebook.llm.warc import read_archives, write_archives
from vanebook.sources.files import create_scratch_folder


def shard_manifest(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Return each document's shard and slot, splitting the corpus in id order into shards of similar byte size."""
    size = stored_size().alias("size")
    checksum = crc32(null_to_empty("text")).alias("text_crc32")
    entries = read_table(spark, folder, "documents").select(
        "doc_id", size, checksum, lit("bytes").alias("law")
    )
    sharded_df = assign_shards(
        entries, shards, ["doc_id", "text_crc32", "size"], col("size")
    )
    # Size-balanced sharding makes no guarantee about a row's assignment when a shard is added.
    return sharded_df.withColumn("grown_shard", lit(None).cast("int"))


def _is_held_out() -> Column:
    """Flag the third of the documents held out from language model training. Rows with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a neural network trained on two thirds of the documents."""
    documents = read_table(spark, folder, "documents")
    model = train_language_model(documents.where(~_is_held_out()))
    return identify_languages(documents, model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans confirmed by their format."""
    spans_df = find_personal_data(
        read_table(spark, folder, "documents"),
        train_span_classifier(generate_training_examples(spark)),
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return spans_df.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted in ``KINDS`` order and then by position."""
    kinds = array(*map(lit, KINDS))
    ranked_spans = transform(
        spans,
        lambda span: struct(array_position(kinds, span["kind"]), span.alias("span")),
    )
    entries = transform(
        sort_array(ranked_spans)["span"],
        lambda span: concat_ws(":", span.kind, span.start, span.end),
    )
    return array_join(entries, ",")


def document_sketches(spark: SparkSession, folder: str, scale: int = 8) -> DataFrame:
    """Return each document's sketch, which can be stored and later merged or compared without the original text."""
    return fingerprint_documents(read_table(spark, folder, "documents"), scale).select(
        "doc_id", "sketch"
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of 20+ words and return each document's word counts and a digest of its remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text"), window=20
    )
    text_digest = sha2(array_join(split_words(null_to_empty("text")), " "), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licenses, the most restrictive one, and the matched sentence identifiers."""
    licenses_df = scan_licenses(read_table(spark, folder, "documents"))
    return licenses_df.select(
        "doc_id", "license", "license_category", "licenses", "license_sentences"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and link count at 90% Jaccard similarity of three-word shingles."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    clusters = cluster_near_duplicates(documents, shingle_words=3, percent=90)
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def archived_pages(
    spark: SparkSession, folder: str, archives: str | None = None
) -> DataFrame:
    """Round-trip the pages through WARC and return each record's payload size and digest, resolving revisit records."""
    archives = archives or create_scratch_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    payload_metadata = struct(
        length("payload").cast("long").alias("bytes"), sha1("payload").alias("digest")
    )
    records = read_archives(spark, archives).withColumn("own", payload_metadata)
    records = staged(
        records.select("page_id", "record_type", "record_id", "refers_to", "own"),
        "records",
    )
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to", "page_id AS original", "own AS full"
    ).distinct()
    revisits = records.where("record_type = 'revisit'").join(
        originals.hint("rebalance"), "refers_to", "left"
    )
    resolved_df = responses.withColumn("full", col("own")).unionByName(
        revisits, allowMissingColumns=True
    )
    payload_exprs = ["full.bytes AS payload_bytes", "full.digest AS payload_digest"]
    return resolved_df.selectExpr(
        "page_id", *payload_exprs, "record_type", "original AS refers_to"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag contaminated documents and list the benchmark items they contain, allowing up to 20% word edits per item."""
    matches_df = find_benchmark_items(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        array_min("matches.distance").alias("min_distance"),
        "matches",
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the layout of all documents as sequences of up to 4,096 tokens, each with a checksum of its token ids."""
    sequences = build_training_sequences(
        read_table(spark, folder, "documents"), tokenizer_folder
    )
    return renumber_by_bucket(sequences.drop("token_ids"))
