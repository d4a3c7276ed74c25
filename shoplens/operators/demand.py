"""What people search for, and how well the catalogue answers it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import collapse_whitespace


def query_text() -> Column:
    """What was searched for, whatever its case and spacing."""
    return F.lower(collapse_whitespace(F.coalesce("query", F.lit(""))))


def search_demand(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Requests, users, time span and mean scores per query text, whatever its case and spacing.

    ``requests`` has one row per request; ``results`` has the ranked
    ``semantic_score`` of their results. Scores are null where nothing was found.
    """
    found = results.groupBy("request_id").agg(
        F.max(F.when(F.col("rank") == 1, F.col("semantic_score"))).alias("best"),
        F.sum("semantic_score").alias("total"), F.count("semantic_score").alias("n"))
    return (requests.withColumn("query_text", query_text()).join(found, "request_id", "left").groupBy("query_text").agg(
        F.count_distinct("request_id").alias("n_requests"), F.count_distinct("user_id").alias("n_users"),
        F.min("requested_at").alias("first_requested_at"), F.max("requested_at").alias("last_requested_at"),
        F.avg("best").alias("best_score"), F.try_divide(F.sum("total"), F.sum("n")).alias("top10_score")))


def daily_searches(requests: DataFrame) -> DataFrame:
    """Requests per UTC day of ``requested_at`` and query text: ``day, query_text, n``. Blank queries do not count."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / 86_400_000_000).cast("int"))
    return (requests.select(day.alias("day"), query_text().alias("query_text")).where("query_text != ''")
            .groupBy("day", "query_text").agg(F.count("*").alias("n")))


def trending(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` searches of each day that rose most: ``day, rank, query_text, n_requests, usual, rise``.

    ``daily`` holds counts ``n`` per ``day`` and ``query_text``, in any number of
    parts. A search's usual level is its mean over the seven days before.
    """
    counts = daily.groupBy("day", "query_text").agg(F.sum("n").alias("n_requests"))
    week = Window.partitionBy("query_text").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    usual = F.coalesce(F.sum("n_requests").over(week), F.lit(0)) / 7
    risen = counts.withColumn("usual", usual).withColumn("rise", F.round(F.col("n_requests") - F.col("usual"), 9)).where("rise > 0")
    order = Window.partitionBy("day").orderBy(F.desc("rise"), "query_text")
    return risen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "day", "rank", "query_text", "n_requests", "usual", "rise")
