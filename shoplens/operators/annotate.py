"""Annotate each request's top results, then pick winners among them.

All of it works on the top ``k`` (10) rows of each request: windows are
partitioned by ``request_id`` and every per-request array holds at most ``k``
structs, so nothing grows with the catalogue or the review volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..config import OverallWeights, ValueWeights
from ..functions import text as tx
from .ranking import minmax_norm_eps

ANNOTATED_COLUMNS = ["request_id", "rank", "item_id", "title", "final_score", "avg_rating", "review_count",
                     "total_helpful_votes", "verified_purchase_ratio", "price", "price_bucket", "short_title",
                     "display_title", "key_features", "trust_label"]


def enrich(ranked: DataFrame, stats: DataFrame, products: DataFrame) -> DataFrame:
    """Attach review statistics and the product's text, price (and any other given columns) to ranked rows.

    ``products`` has one row per ``item_id`` with ``product_text`` and
    ``price``; extra columns such as precomputed tags ride along.
    """
    s = stats.select("item_id", "avg_rating", "review_count", "total_helpful_votes", "verified_purchase_ratio")
    return (ranked.join(s, "item_id", "left")
            .join(products, "item_id", "left")
            .withColumn("product_text", F.coalesce("product_text", F.lit("")))
            .withColumn("price", tx.nan_to_null("price")))


def annotate_top(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` rows per request with filled statistics, title, tags, trust and price labels.

    Display titles and tags already attached per product (``short_title``,
    ``key_features``) are used as they are; otherwise they are derived here.
    """
    top = enriched.filter(F.col("rank") <= k)
    have_tags = "key_features" in enriched.columns and "short_title" in enriched.columns
    filled = top.select(
        "request_id", "rank", "item_id", "title", "final_score",
        F.coalesce(tx.nan_to_null("avg_rating"), F.lit(0.0)).alias("avg_rating"),
        F.coalesce("review_count", F.lit(0).cast("bigint")).alias("review_count"),
        F.coalesce("total_helpful_votes", F.lit(0).cast("bigint")).alias("total_helpful_votes"),
        F.coalesce(tx.nan_to_null("verified_purchase_ratio"), F.lit(0.0)).alias("verified_purchase_ratio"),
        "price",
        F.coalesce("product_text", F.lit("")).alias("product_text"),
        *([F.coalesce("short_title", F.lit("")).alias("short_title"),
           F.coalesce("key_features", F.array().cast("array<string>")).alias("key_features")] if have_tags else []),
    )
    st = F.col("short_title") if have_tags else tx.short_title("title")
    tags = F.col("key_features") if have_tags else tx.feature_tags("title", "product_text")
    return filled.select(
        "request_id", "rank", "item_id", "title", "final_score", "avg_rating", "review_count",
        "total_helpful_votes", "verified_purchase_ratio", "price",
        tx.price_bucket("price").alias("price_bucket"),
        st.alias("short_title"), st.alias("display_title"),
        tags.alias("key_features"),
        tx.trust_label("avg_rating", "review_count").alias("trust_label"),
    )


def buyer_norms(annotated: DataFrame, weights: OverallWeights = OverallWeights(), eps: float = 1e-9) -> DataFrame:
    """Per-request [0, 1) rescaling of buyer signals and the best-overall score."""
    df = (annotated
          .withColumn("rating_norm", minmax_norm_eps("avg_rating", eps=eps))
          .withColumn("review_norm", minmax_norm_eps("review_count", eps=eps))
          .withColumn("helpful_norm", minmax_norm_eps("total_helpful_votes", eps=eps))
          .withColumn("verified_norm", F.col("verified_purchase_ratio").cast("double")))
    score = (F.lit(weights.final_score) * F.col("final_score") + F.lit(weights.rating) * F.col("rating_norm")
             + F.lit(weights.reviews) * F.col("review_norm") + F.lit(weights.verified) * F.col("verified_norm")
             + F.lit(weights.helpful) * F.col("helpful_norm"))
    return df.withColumn("explanation_rank", score)


def filter_candidates(df: DataFrame, feature: str | None = None, exclude: DataFrame | None = None) -> DataFrame:
    """Rows carrying ``feature`` among their tags and not in ``exclude`` (same request and item)."""
    if feature is not None:
        df = df.filter(F.array_contains("key_features", feature))
    if exclude is not None:
        df = df.join(exclude.select("request_id", "item_id"), ["request_id", "item_id"], "left_anti")
    return df


def winners(annotated: DataFrame, overall: OverallWeights = OverallWeights(), value: ValueWeights = ValueWeights(),
            eps: float = 1e-9) -> DataFrame:
    """One window pass marking each request's best-overall and best-value rows.

    The overall winner has the highest ``explanation_rank`` (ties to the lower
    item id). The value norms and ``value_rank`` are computed over the other
    rows only (the winner is removed before normalising), and the value
    winner is the best of those; a request with one row has none.
    """
    w = Window.partitionBy("request_id")
    df = buyer_norms(annotated, overall, eps)
    df = df.withColumn("is_overall", F.row_number().over(
        w.orderBy(F.col("explanation_rank").desc(), F.col("item_id").asc())) == 1)

    def rest(c):
        return F.when(~F.col("is_overall"), F.col(c).cast("double"))

    def rest_norm(c):
        lo, hi = F.min(rest(c)).over(w), F.max(rest(c)).over(w)
        return (rest(c) - lo) / ((hi - lo) + F.lit(eps))

    df = (df.withColumn("value_bonus", tx.value_bonus("price_bucket"))
          .withColumn("value_rating_norm", rest_norm("avg_rating"))
          .withColumn("value_review_norm", rest_norm("review_count")))
    score = (F.lit(value.final_score) * F.col("final_score") + F.lit(value.bonus) * F.col("value_bonus")
             + F.lit(value.rating) * F.col("value_rating_norm") + F.lit(value.reviews) * F.col("value_review_norm"))
    df = df.withColumn("value_rank", F.when(~F.col("is_overall"), score))
    order = w.orderBy(F.col("is_overall").asc(), F.col("value_rank").desc(), F.col("item_id").asc())
    return df.withColumn("is_value", (F.row_number().over(order) == 1) & ~F.col("is_overall"))


def _slot_array(slots=config.PICK_SLOTS):
    return F.array(*[F.struct(F.lit(i).alias("slot_order"), F.lit(s).alias("slot"), F.lit(t).alias("tag"))
                     for i, (s, t) in enumerate(slots, start=1)])


def _tag_array(patterns=config.FEATURE_PATTERNS):
    return F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(t).alias("tag")) for i, (t, _) in enumerate(patterns, 1)])


def _fold_picks(rows, bo, bv, slots=config.PICK_SLOTS):
    """Fill the slots in order with the best unused row carrying each slot's tag.

    Slots depend on each other (a row taken by an earlier slot is not
    available later), so the request's rows are folded over the slot list.
    """
    # Sorted ascending on (-final_score, item_id): the first match is the best.
    ranked = F.sort_array(F.transform(rows, lambda r: F.struct(
        (-r["final_score"]).alias("neg_score"), r["item_id"].alias("item_id"), r["rank"].alias("rank"),
        r["key_features"].alias("key_features"))))
    pick_type = "array<struct<slot_order:int,slot:string,item_id:string,rank:int>>"
    init = F.struct(F.array_compact(F.array(bo, bv)).alias("used"), F.array().cast(pick_type).alias("picks"))

    def step(acc, slot):
        cands = F.filter(ranked, lambda x: F.array_contains(x["key_features"], slot["tag"])
                         & ~F.array_contains(acc["used"], x["item_id"]))
        best = F.get(cands, 0)
        pick = F.struct(slot["slot_order"].alias("slot_order"), slot["slot"].alias("slot"),
                        best["item_id"].alias("item_id"), best["rank"].alias("rank"))
        return F.when(F.size(cands) > 0, F.struct(
            F.array_append(acc["used"], best["item_id"]).alias("used"),
            F.array_append(acc["picks"], pick).alias("picks"))).otherwise(acc)

    return F.aggregate(_slot_array(slots), init, step)["picks"]


def _common_tags(rows, n: int, patterns=config.FEATURE_PATTERNS):
    """Tags carried by most rows; ties to the lowest rank carrying them, then tag order."""
    def tag_stats(t):
        having = F.filter(rows, lambda r: F.array_contains(r["key_features"], t["tag"]))
        return F.struct((-F.size(having)).alias("neg_n"),
                        F.array_min(F.transform(having, lambda r: r["rank"])).alias("first_rank"),
                        t["pos"].alias("pos"), t["tag"].alias("tag"))
    stats = F.filter(F.transform(_tag_array(patterns), tag_stats), lambda x: x["neg_n"] < 0)
    return F.transform(F.slice(F.sort_array(stats), 1, n),
                       lambda x: F.struct(x["tag"].alias("tag"), (-x["neg_n"]).cast("bigint").alias("n_products")))


def request_payload(scored: DataFrame, requests: DataFrame | None = None, n_tags: int = 5) -> DataFrame:
    """One row per request: its top rows, both winners, the picks, common tags and family.

    ``scored`` is the output of ``winners``. The per-request aggregate reuses
    the window's partitioning, so apart from the request lookup no further
    shuffle is needed.
    """
    others = [c for c in scored.columns if c not in ("request_id", "rank")]
    per = scored.groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct("rank", *others))).alias("rows"))
    if requests is not None:
        per = per.join(requests.select("request_id", "query"), "request_id", "left")
    else:
        per = per.withColumn("query", F.lit(None).cast("string"))
    rows = F.col("rows")
    overall = F.get(F.filter(rows, lambda r: r["is_overall"]), 0)
    value = F.get(F.filter(rows, lambda r: r["is_value"]), 0)
    titles = F.array_join(F.transform(rows, lambda r: F.coalesce(r["title"], F.lit(""))), " ")
    text = F.concat(F.coalesce(F.col("query"), F.lit("")), F.lit(" "), titles)
    return per.select(
        "request_id", "query", "rows",
        overall.alias("overall"), value.alias("value"),
        _fold_picks(rows, overall["item_id"], value["item_id"]).alias("picks"),
        _common_tags(rows, n_tags).alias("common"),
        tx.product_family(text).alias("family"),
    )


def payload(annotated: DataFrame, requests: DataFrame | None = None, overall: OverallWeights = OverallWeights(),
            value: ValueWeights = ValueWeights(), eps: float = 1e-9, n_tags: int = 5) -> DataFrame:
    """``request_payload`` of ``winners`` of the annotated top rows."""
    return request_payload(winners(annotated, overall, value, eps), requests, n_tags)


def best_overall(pay: DataFrame) -> DataFrame:
    """Best overall row per request: highest explanation_rank, ties to the lower item id."""
    o = F.col("overall")
    return pay.select("request_id", o["item_id"].alias("item_id"), o["rank"].alias("rank"),
                      o["explanation_rank"].alias("explanation_rank"), o["rating_norm"].alias("rating_norm"),
                      o["review_norm"].alias("review_norm"), o["helpful_norm"].alias("helpful_norm"),
                      o["verified_norm"].alias("verified_norm"))


def best_value(pay: DataFrame) -> DataFrame:
    """Best value row per request among the rows other than the overall winner."""
    v = F.col("value")
    return pay.filter(v.isNotNull()).select(
        "request_id", v["item_id"].alias("item_id"), v["rank"].alias("rank"), v["value_bonus"].alias("value_bonus"),
        v["value_rating_norm"].alias("rating_norm"), v["value_review_norm"].alias("review_norm"),
        v["value_rank"].alias("value_rank"))


def specialized_picks(pay: DataFrame) -> DataFrame:
    """One row per filled pick slot: ``request_id, slot_order, slot, item_id, rank``."""
    return pay.select("request_id", F.explode("picks").alias("p")).select(
        "request_id", "p.slot_order", "p.slot", "p.item_id", "p.rank")


def common_features(pay: DataFrame) -> DataFrame:
    """The most common tags per request: ``request_id, position, tag, n_products``."""
    return pay.select("request_id", F.posexplode("common").alias("pos", "c")).select(
        "request_id", (F.col("pos") + 1).cast("int").alias("position"), "c.tag", "c.n_products")


def product_family(pay: DataFrame) -> DataFrame:
    """Product family per request, from its query and all its top titles together."""
    return pay.select("request_id", "family")
