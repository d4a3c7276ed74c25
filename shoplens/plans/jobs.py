"""Batch jobs of the product, one function per job, each taking ``(spark, base_dir)``.

``base_dir`` is a folder holding the source tables as ``<name>.parquet``
(products, reviews, item_embeddings, requests, completions). Each function
returns its result as a DataFrame; jobs that publish a table write it to the
shared store first and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import annotate as an
from ..operators import (catalog, cells, collaborative, demand, diversity, explain, fold_in, history, index, keywords, listings,
                         opinions, ranking, related, requests, reviews, rewrite, rings, search, spelling, tuning)
from ..sources.files import write_csv, write_json
from .context import Pipeline


def _p(spark: SparkSession, base_dir: str) -> Pipeline:
    return Pipeline.of(spark, base_dir)


# --- catalogue --------------------------------------------------------------

def ingest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current catalogue table: newest version per item, cleaned, with its text to embed."""
    p = _p(spark, base_dir)
    return p.store.write(catalog.ingest_products(p.source("products")), "products_current")


def product_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text to embed per current product: title, bullets, description, white space collapsed."""
    return catalog.product_texts(_p(spark, base_dir).source("products"))


def short_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short display title per current product."""
    return catalog.short_titles(_p(spark, base_dir).source("products"))


def feature_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered feature tags per current product."""
    return catalog.feature_tag_table(_p(spark, base_dir).source("products"))


def price_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-level price bucket per current product."""
    return catalog.price_buckets(_p(spark, base_dir).source("products"))


# --- reviews ----------------------------------------------------------------

def ingest_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current valid reviews table; failing versions go to the quarantine table beside it."""
    p = _p(spark, base_dir)
    raw = p.source("reviews")
    p.store.write(reviews.quarantine_reviews(raw), "reviews_quarantine")
    return p.store.write(reviews.current_reviews(raw), "reviews_current")


def quarantine_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw review versions failing validation, with the reason."""
    p = _p(spark, base_dir)
    return p.store.write(reviews.quarantine_reviews(p.source("reviews")), "reviews_quarantine")


def review_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyer statistics per item from current valid reviews."""
    p = _p(spark, base_dir)
    return p.store.write(reviews.review_stats(p.reviews_current()), "review_stats")


def orphan_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewed items that have no product row."""
    p = _p(spark, base_dir)
    return reviews.orphan_reviews(p.reviews_current(), p.source("products"))


def trust_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyer-trust label per catalogue item."""
    p = _p(spark, base_dir)
    return reviews.trust_labels(p.source("products"), p.review_stats())


def review_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of accounts that review mostly the same products at the same time, to be checked."""
    return rings.review_rings(_p(spark, base_dir).reviews_current())


def feature_opinions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings by buyers who write about a feature, per product and feature tag."""
    p = _p(spark, base_dir)
    return opinions.feature_opinions(p.reviews_current(), p.review_stats(), p.product_annotations())


def stats_at_search_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyer statistics of every candidate as they stood when the search was made."""
    p = _p(spark, base_dir)
    asked = p.candidates().select("request_id", "item_id", "rank").join(p.requests().select("request_id", "requested_at"), "request_id")
    return history.stats_at(asked, p.source("reviews"))


# --- vectors and index --------------------------------------------------------

def invalid_item_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embedding rows search cannot use, with the reason."""
    s = _p(spark, base_dir).settings.search
    return index.invalid_item_vectors(_p(spark, base_dir).source("item_embeddings"), s.model, s.dims)


def normalize_item_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored vector at unit length."""
    return index.normalize_item_vectors(_p(spark, base_dir).source("item_embeddings"))


def items_missing_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue items that search cannot find for lack of a usable vector."""
    p = _p(spark, base_dir)
    s = p.settings.search
    return index.items_missing_vectors(p.source("products"), p.source("item_embeddings"), s.model, s.dims)


def build_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search index table: unit vector and current title per indexed item."""
    p = _p(spark, base_dir)
    s = p.settings.search
    return p.store.write(index.build_index(p.source("products"), p.source("item_embeddings"), s.model, s.dims),
                         "index")


def index_upsert(spark: SparkSession, base_dir: str, cutoff=None, n_buckets: int = 16) -> DataFrame:
    """Index built from exports before a cut-off, then refreshed with the later ones.

    The cut-off defaults to the median export time, so about half the inputs
    arrive in the refresh.
    """
    p = _p(spark, base_dir)
    s = p.settings.search
    prods, embs = p.source("products"), p.source("item_embeddings")
    if cutoff is None:
        cutoff = prods.agg(F.percentile_approx("updated_at", 0.5)).first()[0]
    early_p, late_p = prods.filter(F.col("updated_at") < cutoff), prods.filter(F.col("updated_at") >= cutoff)
    early_e, late_e = embs.filter(F.col("embedded_at") < cutoff), embs.filter(F.col("embedded_at") >= cutoff)
    path, staging = p.store.path("index_state"), p.store.path("index_state_staging")
    index.write_index_state(index.index_state(early_p, early_e, n_buckets, s.model, s.dims), path)
    changes = index.index_changes(late_p, late_e, s.model, s.dims)
    index.upsert_index_state(spark, path, changes, n_buckets, staging)
    return index.publish_index(index.read_index_state(spark, path))


# --- requests and retrieval ---------------------------------------------------

def unsearchable_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests whose query vector cannot be used, with the reason."""
    p = _p(spark, base_dir)
    return requests.unsearchable_requests(p.source("requests"), p.settings.search.dims)


def load_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request table: one row per request with a searchable flag."""
    p = _p(spark, base_dir)
    return p.store.write(requests.load_requests(p.source("requests"), p.settings.search.dims), "requests")


def cosine_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine of every searchable request with every indexed item."""
    p = _p(spark, base_dir)
    return search.cosine_scores(p.searchable(), p.index())


def semantic_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact top-10 items per searchable request."""
    p = _p(spark, base_dir)
    return search.semantic_search(p.searchable(), p.index(), p.settings.search.top_k)


def search_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demand per query text and how well the catalogue answers it, to find products worth adding."""
    p = _p(spark, base_dir)
    asked = p.requests().where("searchable")
    return demand.search_demand(asked, search.semantic_search(p.searchable(), p.index(), p.settings.search.top_k))


def retrieve_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate table: the 100 most similar indexed items per searchable request."""
    p = _p(spark, base_dir)
    df = search.semantic_search(p.searchable(), p.index(), p.settings.search.candidates)
    return p.store.write(df, "candidates")


def approx_semantic_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate top-10 items per searchable request from the two-level index."""
    p = _p(spark, base_dir)
    found = cells.search_cells(p.searchable(), *p.item_cells(), p.settings.search.top_k).withColumnRenamed("id", "item_id")
    return found.join(p.index().select("item_id", "title"), "item_id").select(
        "request_id", "rank", "item_id", "title", "semantic_score")


def approx_semantic_search_large(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate top-10 marketplace listings per searchable request, comparing only a small share of them."""
    p = _p(spark, base_dir)
    return cells.search_cells(p.searchable(), *p.listing_cells(), p.settings.search.top_k).withColumnRenamed("id", "listing_id")


def group_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketplace listings of the same product, grouped, so that search can show each product once."""
    return listings.group_listings(_p(spark, base_dir).usable_listings())


def keyword_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten best products per request by common words; also serves requests whose vector failed."""
    p = _p(spark, base_dir)
    return keywords.keyword_search(p.requests(), p.products_current(), p.settings.search.top_k)


def correct_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggestions for queries with words that no product contains but nearly spells."""
    p = _p(spark, base_dir)
    return spelling.correct_queries(p.requests(), p.products_current())


def diverse_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten relevant products per request that are no near-copies of each other."""
    p = _p(spark, base_dir)
    return diversity.diverse_results(p.candidates(), p.index(), p.settings.search.top_k)


def candidate_score_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request, the number and spread of candidate scores."""
    return ranking.score_ranges(_p(spark, base_dir).candidates())


def semantic_only_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates ranked by relevance alone (zero collaborative score)."""
    return _p(spark, base_dir).semantic_ranking()


# --- explanation inputs and picks ----------------------------------------------

def enrich_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched results table: ranked candidates with buyer statistics, text and price.

    The stored table also keeps each product's display title and tags for the
    explanation job.
    """
    p = _p(spark, base_dir)
    stored = p.store.write(an.enrich(p.semantic_ranking(), p.review_stats(), p.product_details()), "enriched")
    return stored.select("request_id", "rank", "item_id", "title", "semantic_score", "final_score", "avg_rating",
                         "review_count", "total_helpful_votes", "verified_purchase_ratio", "product_text", "price")


def annotated_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's ten best candidates with titles, tags, labels and filled statistics."""
    return _p(spark, base_dir).annotated().select(*an.ANNOTATED_COLUMNS)


def buyer_norms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rescaled buyer signals and best-overall score of each top row."""
    p = _p(spark, base_dir)
    df = an.buyer_norms(p.annotated(), p.settings.overall, p.settings.explain.norm_eps)
    return df.select("request_id", "rank", "item_id", "rating_norm", "review_norm", "helpful_norm",
                     "verified_norm", "explanation_rank")


def _payload(p: Pipeline) -> DataFrame:
    ex = p.settings.explain
    return an.payload(p.annotated(), p.requests(), p.settings.overall, p.settings.value, ex.norm_eps, ex.common_tags)


def best_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best overall product per request."""
    return an.best_overall(_payload(_p(spark, base_dir)))


def best_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-value product per request, other than the best overall one."""
    return an.best_value(_payload(_p(spark, base_dir)))


def specialized_picks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six feature-based pick slots per request, filled in order without reuse."""
    return an.specialized_picks(_payload(_p(spark, base_dir)))


def common_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most common tags among each request's top products."""
    return an.common_features(_payload(_p(spark, base_dir)))


def product_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product family per request from its query and top titles."""
    return an.product_family(_payload(_p(spark, base_dir)))


# --- explanation texts and documents -----------------------------------------

def _documents(p: Pipeline) -> DataFrame:
    return explain.explain(p.annotated(), p.requests(), p.settings)


def overview_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-paragraph overview per request."""
    return _documents(_p(spark, base_dir)).select("request_id", "query", "overview")


def why_best_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why-best sentences per request."""
    return _documents(_p(spark, base_dir)).select("request_id", "why_best_overall")


def explain_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explanation documents, one per request, written as JSON Lines."""
    p = _p(spark, base_dir)
    docs = p.store.write(_documents(p), "explanations")
    write_json(docs, p.store.path("explanations_json"))
    return docs


def rewrite_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite prompt per explanation document."""
    p = _p(spark, base_dir)
    return rewrite.rewrite_prompts(_stored_documents(p))


def _stored_documents(p: Pipeline) -> DataFrame:
    return p.store.table("explanations", lambda: _documents(p))


def parse_completions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest parsing rewrite per request from the raw model answers."""
    return rewrite.parse_completions(_p(spark, base_dir).source("completions"))


def rewrite_fact_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reworded explanations with the product features they claim without support, to hold them back."""
    p = _p(spark, base_dir)
    return rewrite.fact_check(rewrite.parse_completions(p.source("completions")), p.requests(), p.annotated())


def polish_explanations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explanation documents with reworded texts, drafts kept where no rewrite parsed."""
    p = _p(spark, base_dir)
    docs = _stored_documents(p)
    polished = rewrite.polish(docs, rewrite.parse_completions(p.source("completions")))
    out = p.store.write(polished, "explanations_polished")
    write_json(out, p.store.path("explanations_polished_json"))
    return out


# --- collaborative model ------------------------------------------------------

def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One rating per user and item from current valid reviews."""
    return collaborative.filter_interactions(_p(spark, base_dir).reviews_current())


def prepare_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer-keyed rating table and the stored user and item lookups."""
    return _p(spark, base_dir).interactions()


def split_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating rows labelled train or test by a seeded hash."""
    return _p(spark, base_dir).split()


def train_als_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trained user and item factors (the model is saved with overwrite)."""
    return collaborative.factor_table(_p(spark, base_dir).model())


def als_holdout_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out RMSE of the saved model against predicting the mean train rating."""
    p = _p(spark, base_dir)
    sp = p.split()
    return collaborative.holdout_rmse(p.model(), sp.filter(F.col("split") == "train"),
                                      sp.filter(F.col("split") == "test"))


def recommend_for_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten items for every user with factors."""
    return collaborative.recommend(_p(spark, base_dir).model(), None, 10)


def train_and_recommend(spark: SparkSession, base_dir: str, n_users: int = 500, n: int = 10) -> DataFrame:
    """Nightly model job: split, train, evaluate, save, recommend for a user sample."""
    p = _p(spark, base_dir)
    model = p.model(retrain=True)
    sp = p.split()
    rmse = collaborative.holdout_rmse(model, sp.filter(F.col("split") == "train"), sp.filter(F.col("split") == "test"))
    p.store.write(rmse, "als_holdout_rmse")
    sample = collaborative.sample_users(p.ratings(), n_users, model)
    recs = collaborative.recommend(model, sample, n)
    out = (collaborative.decode_ids(recs, p.user_lookup(), p.item_lookup())
           .select("user_idx", "user_id", "rank", "item_idx", "item_id", "als_score"))
    return p.store.write(out, "recommendations")


def fold_in_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Factors of rated users whom the saved model does not know, stored beside it; the model stays as it is."""
    p = _p(spark, base_dir)
    model, als = p.model(), p.settings.als
    found = fold_in.fold_in(p.ratings(), model.userFactors, model.itemFactors, als.rank, als.reg)
    return p.store.write(found.join(p.user_lookup(), "user_idx").select("user_id", "user_idx", "n_ratings", "features"),
                         "folded_in_users")


def also_reviewed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten related items per reviewed item, by the reviewers they share; for visitors without any history."""
    return related.also_reviewed(_p(spark, base_dir).interactions())


def tune_factor_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out error of nine settings; a model of the best one, trained on all ratings, is saved beside the current one."""
    p = _p(spark, base_dir)
    table, best = tuning.tune_factors(p.split(), p.settings.als, (5, 10, 20), (0.03, 0.1, 0.3),
                                      lambda setting: p.model() if setting == p.settings.als else None)
    collaborative.save_model(collaborative.train_als(p.ratings(), best), p.store.path("als_model_tuned"))
    return p.store.write(table.coalesce(1), "factor_tuning")


def tune_blend_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eleven weights of relevance against taste, judged by held-out products the searcher rated 4 or more."""
    p = _p(spark, base_dir)
    a = p.settings.als
    rated = collaborative.split_ratings(p.interactions(), a.train_weight, a.split_seed)
    liked = rated.where("split = 'test' and rating >= 4").select("user_id", "item_id")
    return tuning.tune_blend(p.store.table(p.ranking_name(), lambda: _hybrid(p)), liked, p.settings.blend.alpha)


def resolve_request_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searchable requests from users the model knows."""
    p = _p(spark, base_dir)
    return collaborative.resolve_users(p.searchable(), p.user_lookup())


def known_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates in the model's item space."""
    p = _p(spark, base_dir)
    return collaborative.known_candidates(p.candidates(), p.item_lookup())


def _scoring_pairs(p: Pipeline) -> DataFrame:
    known = collaborative.known_candidates(p.candidates(), p.item_lookup())
    return collaborative.scoring_pairs(known, collaborative.resolve_users(p.searchable(), p.user_lookup()))


def scoring_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known candidates paired with their request's known user."""
    return _scoring_pairs(_p(spark, base_dir))


def _score_pairs(p: Pipeline) -> DataFrame:
    return collaborative.score_pairs(p.model(), _scoring_pairs(p), p.user_lookup(), p.item_lookup())


def score_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Factor score of each requesting user for each known candidate."""
    return _score_pairs(_p(spark, base_dir)).select("request_id", "item_id", "user_id", "als_score")


def _hybrid(p: Pipeline) -> DataFrame:
    scored = _score_pairs(p).select("request_id", "item_id", "user_id", "semantic_score", "als_score")
    titles = p.candidates().select("request_id", "item_id", "title")
    df = ranking.hybrid_blend(scored.join(titles, ["request_id", "item_id"]), p.settings.blend)
    return df.select("request_id", "rank", "item_id", "title", "user_id", "semantic_score", "als_score",
                     "semantic_norm", "als_norm", "final_score")


def hybrid_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked results table: candidates personalised with the saved model and lookups."""
    p = _p(spark, base_dir)
    return p.store.write(_hybrid(p), p.ranking_name())


def hybrid_rank_explanations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explanation documents of the personalised ranking, one per request of a known user.

    Same fields as ``explain_results``; these tell signed-in buyers about the results they are shown.
    """
    p = _p(spark, base_dir)
    ranked = p.store.table(p.ranking_name(), lambda: _hybrid(p))
    docs = p.store.write(explain.explain(p.annotate(ranked), p.requests(), p.settings), "hybrid_explanations")
    write_json(docs, p.store.path("hybrid_explanations_json"))
    return docs


def hybrid_rank_cold_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personalised ranking keeping every candidate; no factors means a zero score."""
    p = _p(spark, base_dir)
    cands = p.candidates().select("request_id", "item_id", "title", "semantic_score")
    scored = collaborative.cold_zero_scores(cands, p.searchable(), p.model(), p.user_lookup(), p.item_lookup())
    df = ranking.hybrid_blend(scored, p.settings.blend)
    return df.select("request_id", "rank", "item_id", "title", "semantic_score", "als_score", "semantic_norm",
                     "als_norm", "final_score")


def preview_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 personalised results per request, also written as one CSV file."""
    p = _p(spark, base_dir)
    ranked = p.store.table(p.ranking_name(), lambda: _hybrid(p))
    top = ranked.filter(F.col("rank") <= p.settings.explain.preview_rows).select(
        "request_id", "rank", "item_id", "title", "semantic_score", "als_score", "final_score")
    write_csv(top.orderBy("request_id", "rank"), p.store.path("preview_csv"))
    return top


def cold_start_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each request's candidates the model cannot score."""
    p = _p(spark, base_dir)
    cands = p.candidates()
    known = collaborative.known_candidates(cands, p.item_lookup())
    resolved = collaborative.resolve_users(p.searchable(), p.user_lookup())
    return collaborative.cold_start_share(cands, known, resolved)



# --- models supplied by the caller ------------------------------------------------

def embed_product_texts(spark: SparkSession, base_dir: str, encoder_factory, batch_size: int = 64,
                        max_length: int = 256) -> DataFrame:
    """Unit vector per current product from its text, with the caller's encoder."""
    from ..operators.inference import embed_texts
    texts = _p(spark, base_dir).products_current().select("item_id", "product_text")
    return embed_texts(texts, "product_text", encoder_factory, ["item_id"], batch_size, max_length)


def embed_queries(spark: SparkSession, base_dir: str, encoder_factory, batch_size: int = 64,
                  max_length: int = 256) -> DataFrame:
    """Vector per distinct query text of the request table, with the caller's encoder."""
    from ..operators.inference import embed_distinct
    reqs = _p(spark, base_dir).requests().select("query")
    return embed_distinct(reqs, "query", encoder_factory, batch_size=batch_size, max_length=max_length)


def search_from_text(spark: SparkSession, base_dir: str, encoder_factory, batch_size: int = 64,
                     max_length: int = 256) -> DataFrame:
    """The ten closest products of every typed query, queries and products encoded by the caller's encoder.

    Equal queries are encoded and searched once. Blank queries give no rows.
    """
    from ..functions.text import collapse_whitespace
    from ..operators.inference import embed_texts
    p = _p(spark, base_dir)
    products = p.products_current().select("item_id", F.coalesce("title", F.lit("")).alias("title"), "product_text")
    vectors = embed_texts(products, "product_text", encoder_factory, ["item_id", "title"], batch_size, max_length)
    asked = p.requests().select("request_id", "query").where(collapse_whitespace("query") != "")
    distinct = asked.groupBy("query").agg(F.min("request_id").alias("first"))
    queries = embed_texts(distinct, "query", encoder_factory, ["first"], batch_size, max_length, out_col="query_vec")
    found = search.semantic_search(queries.withColumnRenamed("first", "request_id"), vectors, p.settings.search.top_k)
    return (asked.join(distinct, "query").join(found.withColumnRenamed("request_id", "first"), "first")
            .select("request_id", "rank", "query", "item_id", "title", "semantic_score"))


def mean_pool_tokens(spark: SparkSession, base_dir: str, encoder_factory, batch_size: int = 64,
                     max_length: int = 256) -> DataFrame:
    """Per current product, the masked mean of the encoder's token vectors (pooled in Spark)."""
    from ..functions.vectors import mean_pool
    from ..operators.inference import token_states
    texts = _p(spark, base_dir).products_current().select("item_id", "product_text")
    states = token_states(texts, "product_text", encoder_factory, ["item_id"], batch_size, max_length)
    return states.select("item_id", F.size("mask").alias("n_tokens"),
                         mean_pool("token_vectors", "mask").alias("pooled"))


def generate_rewrites(spark: SparkSession, base_dir: str, generator_factory, max_new_tokens: int = 220,
                      attempt: int = 1) -> DataFrame:
    """Run the caller's language model on every rewrite prompt; only the completion is kept."""
    p = _p(spark, base_dir)
    prompts = rewrite.rewrite_prompts(_stored_documents(p)).select("request_id", "prompt")
    out = rewrite.generate_text(prompts, generator_factory, "prompt", max_new_tokens, attempt=attempt)
    return out.withColumn("finished_at", F.current_timestamp())
