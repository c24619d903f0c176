"""Endpoint reliability and latency metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from vanebook.operators.merge import union_by_name
from vanebook.operators.quantiles import exact_percentiles
from vanebook.sources.files import materialize


def compute_endpoint_health(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute call and failure counts and exact p50, p95 and maximum latency per endpoint and run."""
    status = col("http_status")
    keys = ["endpoint", "run_date"]
    count_conditions = {
        "n_calls": lit(True),
        "n_unanswered": status.isNull(),
        "n_client_errors": status.between(400, 499),
        "n_server_errors": status >= 500,
    }
    calls_df = union_by_name(
        log_df.withColumn("endpoint", lit(name)) for name, log_df in logs.items()
    )
    histogram_df = calls_df.groupBy(*keys, "elapsed_ms").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "max_ms": 100}
    totals = [F.sum(name).alias(name) for name in count_conditions]
    health_df = exact_percentiles(
        materialize(histogram_df), keys, "elapsed_ms", "n_calls", percentiles, *totals
    )
    return health_df.select(*keys, *count_conditions, *percentiles)
