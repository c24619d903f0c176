import gzip
import hashlib
import io
import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    generate_text,
    with_conflicting_columns,
)
from tests.support import fail_first_attempt
from vanebook.llm.queries import archived_pages
from vanebook.llm.warc import read_archives, write_archives
from vanebook.llm.warc_records import (
    CorruptArchiveError,
    encode_record,
    read_records_in_range,
)

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "page_id BIGINT, url STRING, html STRING"
        ).repartition(2)
    )


def read_blocks_by_range(archive, split_bytes):
    byte_ranges = [
        (start, min(start + split_bytes, len(archive)))
        for start in range(0, len(archive), split_bytes)
    ]
    return [
        record.block
        for byte_range in byte_ranges
        for record in read_records_in_range(
            io.BytesIO(archive), len(archive), *byte_range
        )
    ]


def test_pages_round_trip_for_any_split_size(spark, tmp_path):
    rows = [
        (page_id, f"http://example.com/é{page_id}", html)
        for page_id, html in EDGE_CASE_ROWS
    ]
    rows += [
        (
            number,
            "http://example.com/",
            f"\r\n\r\nWARC/1.1\r\n{generate_text(number, 30)}",
        )
        for number in range(60)
    ]
    folder = str(tmp_path / "with space")
    invalid_url_rows = [(70, None, "a"), (71, "x\r\nWARC-Type: y", "b")]
    assert (
        write_archives(create_pages_df(spark, rows + invalid_url_rows), folder)
        == len(rows) + 2
    )
    rows += [(70, "about:blank", "a"), (71, "x%0D%0AWARC-Type: y", "b")]
    for split_bytes in (211, 1 << 20):
        records_df = read_archives(spark, folder, split_bytes).selectExpr(
            "page_id", "url", "string(payload)"
        )
        assert collect_multiset(records_df) == Counter(
            (page_id, url, html or "") for page_id, url, html in rows
        )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.rglob("*.gz")
    )
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, rows), folder)


def test_task_retries_write_each_record_exactly_once(spark, tmp_path):
    rows = [(number, "u", generate_text(number, 9)) for number in range(30)]
    write_archives(
        fail_first_attempt(
            create_pages_df(spark, rows).select("page_id", "url", "html")
        ),
        str(tmp_path),
    )
    assert collect_multiset(
        read_archives(spark, str(tmp_path)).selectExpr(
            "page_id", "url", "string(payload)"
        )
    ) == Counter(rows)


def test_large_payloads_are_deduplicated(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (1, large_html),
        (9, large_html),
        (9, large_html),
        (None, large_html),
        (2, small_html),
        (3, small_html),
        (4, None),
    ]
    create_pages_df(
        spark, [(page_id, "u", html) for page_id, html in rows]
    ).write.parquet(str(tmp_path / "pages.parquet"))
    expected_outcomes = [
        ("revisit", 9),
        ("response", None),
        ("response", None),
        ("revisit", 9),
        *[("response", None)] * 3,
    ]
    payloads = [(page_id, (html or "").encode()) for page_id, html in rows]
    assert collect_multiset(
        archived_pages(spark, tmp_path, str(tmp_path / "archives"))
    ) == Counter(
        (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *outcome)
        for (page_id, payload), outcome in zip(payloads, expected_outcomes)
    )
    revisits_df = read_archives(spark, str(tmp_path / "archives")).where(
        "record_type = 'revisit'"
    )
    assert collect_multiset(revisits_df.selectExpr("length(payload)")) == {(0,): 2}


@pytest.mark.parametrize("step", [97, 4_096, 70_001, 1 << 30])
def test_nested_archive_is_not_parsed_as_separate_records(step):
    rng = random.Random(1)
    nested_archive = b"".join(
        encode_record(FIELDS, rng.randbytes(3_000)) for _ in range(50)
    )
    blocks = [b"first", nested_archive, b"\x1f\x8b\x08" * 50, b"", b"last"]
    assert (
        read_blocks_by_range(
            b"".join(encode_record(FIELDS, block, level=0) for block in blocks), step
        )
        == blocks
    )


@pytest.mark.parametrize("step", [1, 50, 1 << 30])
def test_corrupt_archive_raises_for_any_split_size(step):
    member = encode_record(FIELDS, b"block")
    assert read_blocks_by_range(member * 3, step) == [b"block"] * 3
    # Deliberately corrupted: a bad magic number, a truncated archive, and a gzip member that is not a WARC record.
    for archive in (
        member + b"\0" + member[1:] + member,
        (member * 2)[:-3],
        member + gzip.compress(b"WARC/x"),
    ):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_range(archive, step)
