"""Rewording step: prompts, model runs, parsing of the answers, polished documents.

The language model is supplied by the caller as a picklable factory; it is
built once per Python worker and fed Arrow batches of prompts through
``mapInPandas``. Parsing and merging are pure Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.rewrite import parse_rewrite, rewrite_prompt
from ..functions.text import feature_tags
from .workers import once_per_worker


def rewrite_prompts(docs: DataFrame) -> DataFrame:
    """``(request_id, query, prompt)`` for each explanation document."""
    return docs.select("request_id", "query", rewrite_prompt("query", "overview", "why_best_overall").alias("prompt"))


def generate_text(prompts: DataFrame, generator_factory: Callable, prompt_col: str = "prompt",
                  max_new_tokens: int = 220, batch_size: int = 8, attempt: int = 1) -> DataFrame:
    """Greedy completion of every prompt, returning only the new text.

    ``generator_factory()`` returns an object with
    ``generate(prompts: list[str], max_new_tokens: int) -> list[str]``.
    Output: the input key columns plus ``attempt`` and ``raw_text``.
    """
    keys = [c for c in prompts.columns if c != prompt_col]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prompts.schema.fields if f.name in keys)
    schema = (schema + ", " if schema else "") + "attempt int, raw_text string"

    loaded = once_per_worker(generator_factory)

    def run(batches):
        model = loaded()
        for pdf in batches:
            texts = pdf[prompt_col].fillna("").tolist()
            outs: list[str] = []
            for i in range(0, len(texts), batch_size):
                outs.extend(model.generate(texts[i:i + batch_size], max_new_tokens))
            out = pdf[keys].copy()
            out["attempt"] = attempt
            out["raw_text"] = pd.Series(outs, index=pdf.index, dtype=object)
            yield out

    return prompts.mapInPandas(run, schema)


def parse_completions(completions: DataFrame) -> DataFrame:
    """Per request, the highest attempt whose answer parses, with its two texts."""
    attempts = (completions.select("request_id", "attempt", "raw_text").dropDuplicates(["request_id", "attempt"])
                .withColumn("p", parse_rewrite("raw_text")))
    ok = F.when(F.col("p.parsed"), F.struct("attempt", F.col("p.overview").alias("overview"),
                                             F.col("p.why_best_overall").alias("why_best_overall")))
    agg = attempts.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max(ok).alias("best"),
    )
    return agg.select(
        "request_id", "n_attempts",
        F.col("best.attempt").alias("attempt"),
        F.col("best").isNotNull().alias("parsed"),
        F.col("best.overview").alias("overview"),
        F.col("best.why_best_overall").alias("why_best_overall"),
    )


def polish(docs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Documents plus reworded texts; the drafts stand in where no rewrite parsed."""
    p = parsed.select("request_id", F.col("parsed").alias("rewrite_parsed"),
                      F.col("overview").alias("_ov"), F.col("why_best_overall").alias("_wb"))
    out = docs.join(p, "request_id", "left")
    ok = F.coalesce("rewrite_parsed", F.lit(False))
    return (out.withColumn("overview_polished", F.when(ok, F.col("_ov")).otherwise(F.col("overview")))
            .withColumn("why_best_overall_polished", F.when(ok, F.col("_wb")).otherwise(F.col("why_best_overall")))
            .withColumn("rewrite_parsed", ok)
            .drop("_ov", "_wb"))


def fact_check(completions: DataFrame, requests: DataFrame, top: DataFrame, patterns=config.FEATURE_PATTERNS) -> DataFrame:
    """Features that a reworded explanation claims, and those of them that nothing supports.

    A claim is supported by the ``key_features`` of one of the request's rows in
    ``top``, or by its query, which the explanation quotes. Unlike in product
    texts, "anc" counts only as a word of its own, so "balance" claims nothing.
    """
    words = [(tag, pattern.replace("|anc", r"|\banc\b")) for tag, pattern in patterns]
    told = F.concat_ws(" ", "overview", "why_best_overall")
    known = top.groupBy("request_id").agg(F.flatten(F.collect_set("key_features")).alias("known"))
    asked = requests.select("request_id", feature_tags(F.col("query"), F.lit(""), words).alias("asked"))
    return (completions.where("parsed").join(known, "request_id").join(asked, "request_id")
            .withColumn("mentioned", feature_tags(told, F.lit(""), words))
            .withColumn("unsupported", F.array_except(F.array_except("mentioned", "known"), "asked"))
            .select("request_id", "attempt", "mentioned", "unsupported", (F.size("unsupported") == 0).alias("faithful")))
