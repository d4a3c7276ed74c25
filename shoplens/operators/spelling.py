"""Corrected queries: a typed word that no product contains is replaced by a similarly spelt one that some do.

Two words at most two edits apart have a common rest once up to two characters
are deleted from each. So words meet by an ordinary join on such rests, and only
those that meet are compared in full. The rests of the first ten characters are
enough, which keeps their number small for words of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .keywords import words

#: Characters whose rests are joined.
PREFIX = 10


def _shorter(rests: str) -> str:
    """SQL for all strings that one deletion makes of those in an array."""
    return (f"flatten(transform({rests}, r -> transform(sequence(1, greatest(length(r), 1)), "
            "i -> concat(left(r, i - 1), substring(r, i + 1)))))")


def rests(word: str, edits: str) -> Column:
    """What remains of a word's start after up to ``edits`` deletions (0, 1 or 2)."""
    start = f"array(left({word}, {PREFIX}))"
    once = _shorter(start)
    return F.expr(f"array_distinct(concat({start}, if({edits} > 0, {once}, array()), if({edits} > 1, {_shorter(once)}, array())))")


def corrections(typed: DataFrame, known: DataFrame) -> DataFrame:
    """The best known word for each ``typed`` one: ``word, fixed``.

    ``known`` holds ``word`` and ``n``, the products that contain it. Up to two
    edits are allowed, and at most one for every three characters typed. Fewer
    edits win, then more products, then code-point order.
    """
    allowed = F.least(F.lit(2), F.floor(F.length("word") / 3)).cast("int")
    asked = typed.select("word", allowed.alias("edits")).where("edits > 0")
    asked = asked.select("word", "edits", F.explode(rests("word", "edits")).alias("rest"))
    offered = known.select(F.col("word").alias("fixed"), "n", F.explode(rests("word", "2")).alias("rest"))
    met = asked.join(offered, "rest").select("word", "edits", "fixed", "n").distinct()
    near = met.withColumn("distance", F.levenshtein("word", "fixed")).where("distance <= edits")
    return near.groupBy("word").agg(F.min(F.struct("distance", (-F.col("n")).alias("less"), "fixed")).alias("best")).select("word", "best.fixed")


def correct_queries(queries: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct query with its unknown words replaced: ``query_text, suggestion, n_changed``.

    ``queries`` holds ``query``, ``products`` holds ``product_text``. Words with
    a digit are neither replaced nor offered.
    """
    texts = queries.select(words("query").alias("all")).where("size(all) > 0").select(F.array_join("all", " ").alias("query_text")).distinct()
    placed = texts.select("query_text", F.posexplode(F.split("query_text", " ")).alias("at", "word"))
    held = products.select(F.explode(F.array_distinct(words("product_text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    plain = ~F.col("word").rlike(r"\p{Nd}")
    unknown = placed.select("word").distinct().where(plain).join(held, "word", "left_anti")
    fixed = placed.join(corrections(unknown, held.where(plain)), "word", "left")
    return fixed.groupBy("query_text").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", F.coalesce("fixed", "word").alias("word")))),
                                 lambda x: x["word"]), " ").alias("suggestion"), F.count("fixed").alias("n_changed"))
