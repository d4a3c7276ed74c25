"""Request-log operators: one row per request and which requests can be searched.

The log is delivered at least once, so requests repeat; repeats are
identical, so deduplication keeps any one copy (a partial aggregate, cheap
even when one request is repeated very often).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import vector_problem

REQUEST_COLUMNS = ["request_id", "user_id", "query", "query_vec", "requested_at", "received_at"]


def distinct_requests(requests: DataFrame, columns: list[str] | None = None) -> DataFrame:
    cols = columns or REQUEST_COLUMNS
    return requests.select(*cols).dropDuplicates(["request_id"])


def with_search_problem(requests: DataFrame, dims: int = 32) -> DataFrame:
    return requests.withColumn("reason", vector_problem("query_vec", dims=dims))


def unsearchable_requests(requests: DataFrame, dims: int = 32) -> DataFrame:
    """Requests whose query vector is null, of the wrong length, non-finite or zero."""
    req = with_search_problem(distinct_requests(requests, ["request_id", "user_id", "query", "query_vec"]), dims)
    return req.filter(F.col("reason").isNotNull()).select("request_id", "user_id", "query", "reason")


def load_requests(requests: DataFrame, dims: int = 32) -> DataFrame:
    """One row per request, columns unchanged, plus a ``searchable`` flag."""
    req = with_search_problem(distinct_requests(requests), dims)
    return req.select(*REQUEST_COLUMNS, F.col("reason").isNull().alias("searchable"))


def searchable_requests(requests: DataFrame, dims: int = 32,
                        columns: tuple[str, ...] = ("request_id", "user_id", "query", "query_vec")) -> DataFrame:
    """Requests that search can serve, one per ``request_id``."""
    req = with_search_problem(distinct_requests(requests, list(columns)), dims)
    return req.filter(F.col("reason").isNull()).drop("reason")
