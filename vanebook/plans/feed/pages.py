"""Download all pages of a paginated list endpoint."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, when

from vanebook.functions.text import fill_template
from vanebook.operators.merge import union_by_name
from vanebook.plans.feed.recovery import Requester, is_page_not_found
from vanebook.plans.feed.responses import Endpoint, is_valid


class FeedUnavailable(Exception):
    """Raised when retries are exhausted without a valid response, or without finding the feed's last page."""


class Pagination(NamedTuple):
    """Pagination settings for a list endpoint. If the URL contains ``{page}``, pages are requested starting at 1.

    Pagination stops at a page beyond the ``expected`` count that is empty, not found, or a duplicate of the previous one.
    """

    url: str
    expected: int = 1


def download(
    spark: SparkSession,
    requester: Requester,
    pagination: Pagination,
    endpoint: Endpoint,
    run_date: date,
) -> DataFrame:
    """Fetch pages in parallel batches, doubling the page range each time, and return the validated attempts."""

    def fetch_pages(first_page: int, last_page: int) -> DataFrame:
        url = fill_template(pagination.url, page=col("requested_id"))
        requests_df = (
            spark.range(first_page, last_page + 1)
            .select(lit(run_date), "id")
            .toDF("run_date", "requested_id")
        )
        return requester.ask(requests_df.withColumn("url", url), endpoint)

    if "{page}" not in pagination.url:
        return fetch_pages(1, 1)
    batches, first_page, last_page = [], 1, max(pagination.expected, 1) + 1
    while True:
        batches.append(fetch_pages(first_page, last_page))
        if _is_past_last_page(batches[-1], last_page):
            break
        if batches[-1].where(is_valid()).isEmpty():
            raise FeedUnavailable(
                f"pages {first_page} to {last_page} of the {endpoint.name} feed failed, so its end is unknown"
            )
        first_page, last_page = last_page + 1, 2 * last_page

    # A missing page is an error only if it comes before the last valid page.
    attempts_df = union_by_name(batches)
    last_valid_page = (
        attempts_df.where(is_valid()).agg(F.max("requested_id")).first()[0] or 0
    )
    return attempts_df.where(
        ~is_page_not_found() | (col("requested_id") < last_valid_page)
    )


def _is_past_last_page(attempts_df: DataFrame, page: int) -> bool:
    final_attempts_df = attempts_df.where(
        col("is_last") & (col("requested_id") >= page - 1)
    )
    digest = when(is_valid(), sha2("body", 256)).alias("digest")
    is_empty = (is_page_not_found() | (is_valid() & (col("n_items") == 0))).alias(
        "is_empty"
    )
    previous, current = sorted(
        final_attempts_df.select("requested_id", digest, is_empty).collect()
    )
    return current.is_empty or (
        current.digest is not None and current.digest == previous.digest
    )
