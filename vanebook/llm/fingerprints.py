"""Scaled sketches of texts: every shingle hash in a fixed fraction of the hash range.

Unlike a sketch of fixed size, such a sketch grows with its text (Broder, "On the Resemblance and Containment of
Documents", 1997). All texts keep the same shingles, so a paragraph can be found in a book, and the sketch of a union
is the union of the sketches. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from vanebook.llm.frames import evaluate_once, split_words


def sketch(text: Column, scale: int = 8, shingle_words: int = 5) -> Column:
    """The sorted, distinct hashes of the text's lower-case word shingles that lie in the lowest ``1 / scale`` of all.

    A text shorter than a shingle is one shingle. Null and wordless texts have an empty sketch, as may very short ones.
    """
    if scale < 1 or shingle_words < 1:
        raise ValueError("scale and shingle_words must be positive")
    highest = -(1 << 63) + (1 << 64) // scale - 1

    def retained(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts, lambda start: xxhash64(F.slice(words, start, shingle_words))
        )
        low = sort_array(
            array_distinct(F.filter(hashes, lambda value: value <= highest))
        )
        return when(size(words) > 0, low).otherwise(array())

    return evaluate_once(split_words(lower(text)), retained)


def fingerprint_documents(
    documents: DataFrame, scale: int = 8, shingle_words: int = 5
) -> DataFrame:
    """Add the ``sketch`` of each row's whole text, however long, without a shuffle.

    Equal texts, and so repeated rows, have equal sketches; those of null and empty texts are empty. An empty table
    stays empty. No other column is read, and only one called ``sketch`` is replaced.
    """
    return documents.withColumn("sketch", sketch(col("text"), scale, shingle_words))


def sketch_to_hex(hashes: Column) -> Column:
    """A sketch as 16 hexadecimal digits per hash; an empty one is the empty string."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def merge_sketches(one: Column, other: Column) -> Column:
    """The sketch of both texts' shingles together."""
    return sort_array(array_union(one, other))


def estimate_containment(part: Column, whole: Column) -> Column:
    """Estimates the share of ``part``'s shingles that ``whole`` has too. It is null if ``part`` is empty."""
    return try_divide(size(array_intersect(part, whole)), size(part))


def estimate_jaccard(one: Column, other: Column) -> Column:
    """Estimates the Jaccard similarity. Equal sketches give 1, also if both are empty."""
    shared = size(array_intersect(one, other))
    either = size(array_union(one, other))
    return coalesce(try_divide(shared, either), lit(1.0))


def build_corpus_sketch(sketched: DataFrame, *keys: str) -> DataFrame:
    """The merged sketch of all rows, or of each group of ``keys``. It has a row per ``hash``, so it can be any size."""
    return sketched.select(*keys, explode("sketch").alias("hash")).distinct()


def containment_in_corpus(sketched: DataFrame, corpus: DataFrame) -> DataFrame:
    """Each ``doc_id`` with its ``containment`` in a ``merge_corpus`` result; null if its sketch is empty.

    Rows with the same id count as one document.
    """
    hashes = sketched.select("doc_id", explode_outer("sketch").alias("hash")).distinct()
    known = (
        corpus.select("hash")
        .distinct()
        .withColumn("known", lit(True))
        .hint("rebalance")
    )
    share = try_divide(count("known"), count("hash"))
    return (
        hashes.join(known, "hash", "left")
        .groupBy("doc_id")
        .agg(share.alias("containment"))
    )
