"""Column expressions that find and replace text spans. Offsets are in code points, and end offsets are exclusive.

Runtime stays close to linear in the text length, even for texts with many spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from vanebook.llm.frames import evaluate_once

_CONTEXT_CHARS = 32
_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_match_spans(text: Column, pattern: Column) -> Column:
    """Return leftmost non-overlapping matches with ``start``, ``end``, ``value`` and ``before``/``after`` context.

    Spark does not expose match offsets, so they are derived from the cumulative lengths of the matches and the gaps
    between them. The pattern must not match the empty string.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        ends = _prefix_scan(
            transform(matches, lambda value, i: length(gaps[i]) + length(value)),
            lambda a, b: a + b,
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            evaluate_once(
                split(text, pattern), lambda gaps: build_spans(matches, gaps)
            ),
        )

    return coalesce(
        evaluate_once(regexp_extract_all(text, pattern, 0), build_spans_if_matched),
        array(),
    )


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Replace ``spans``, which must be sorted by ``start``. Overlapping spans share the first one's replacement."""

    def rebuild_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(_UTF32_BOM),
                    substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_max_end = zeroifnull(get(max_ends, i - 1))
            return when(
                span["start"] >= prev_max_end,
                concat(slice_text(prev_max_end, span["start"]), replacement_fn(span)),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(element_at(max_ends, -1), length(text)),
        )

    # Use fixed-width UTF-32, because slicing UTF-8 would rescan the text from the start for every span.
    running_max_ends = _prefix_scan(spans["end"], lambda a, b: greatest(a, b))
    replaced_text = evaluate_once(
        encode(text, "UTF-32"),
        lambda utf32_bytes: evaluate_once(
            running_max_ends, lambda max_ends: rebuild_text(utf32_bytes, max_ends)
        ),
    )
    return when(size(spans) > 0, replaced_text).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-empty array of non-negative numbers with a Hillis-Steele scan."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda value, i: combine(value, zeroifnull(get(acc, i - stride)))
        )

    return evaluate_once(
        values,
        lambda initial: aggregate(
            sequence(lit(0), ceil(log2(size(initial)))), initial, scan_step
        ),
    )
