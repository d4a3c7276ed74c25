"""Shared upstream tables of the batch jobs, built once per input dataset.

``Pipeline`` wires the operators into the product's offline and online jobs.
Tables that several jobs read (current catalogue, current reviews, review
statistics, index, request table, candidates, lookups, model, enriched
results, annotated top rows) are written once to the shared store and read
back, which both avoids recomputing them and cuts long lineages, so a lost
executor only re-runs the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULTS, Settings
from ..operators import annotate as an
from ..functions.vectors import vector_problem
from ..operators import catalog, cells, collaborative, index, ranking, requests, reviews, search
from ..sources.tables import load_table
from ..workspace import Store, _hadoop_path, path_exists

_PIPELINES: dict[tuple, "Pipeline"] = {}


class Pipeline:
    """Jobs over one input dataset (a folder of the five source tables)."""

    def __init__(self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS,
                 root: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.settings = settings
        self.store = Store(spark, base_dir, root, repr(settings))
        self._model = None

    @classmethod
    def of(cls, spark: SparkSession, base_dir: str) -> "Pipeline":
        """The pipeline of a dataset, shared by jobs of the same session and inputs."""
        probe = Store(spark, base_dir)
        key = (id(spark), probe.root)
        if key not in _PIPELINES:
            _PIPELINES[key] = cls(spark, base_dir)
        return _PIPELINES[key]

    # --- sources --------------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        return load_table(self.spark, self.base_dir, name)

    # --- catalogue and reviews --------------------------------------------------
    def products_current(self) -> DataFrame:
        return self.store.table("products_current", lambda: catalog.ingest_products(self.source("products")))

    def reviews_current(self) -> DataFrame:
        return self.store.table("reviews_current", lambda: reviews.current_reviews(self.source("reviews")))

    def reviews_quarantine(self) -> DataFrame:
        return self.store.table("reviews_quarantine", lambda: reviews.quarantine_reviews(self.source("reviews")))

    def review_stats(self) -> DataFrame:
        return self.store.table("review_stats", lambda: reviews.review_stats(self.reviews_current()))

    # --- index and requests -----------------------------------------------------
    def index(self) -> DataFrame:
        s = self.settings.search
        return self.store.table("index", lambda: index.build_index(
            self.source("products"), self.source("item_embeddings"), s.model, s.dims))

    def requests(self) -> DataFrame:
        return self.store.table("requests", lambda: requests.load_requests(self.source("requests"),
                                                                           self.settings.search.dims))

    def searchable(self) -> DataFrame:
        return self.requests().filter(F.col("searchable")).select("request_id", "user_id", "query", "query_vec")

    def candidates(self) -> DataFrame:
        k = self.settings.search.candidates
        return self.store.table("candidates", lambda: search.semantic_search(self.searchable(), self.index(), k))

    def item_cells(self) -> tuple[DataFrame, DataFrame]:
        """Two-level index of the catalogue, for approximate search."""
        return self._cells("item", lambda: self.index())

    def usable_listings(self) -> DataFrame:
        """Marketplace listings with a usable vector, repeated exports counted once."""
        return self.store.table("usable_listings", lambda: self.source("listing_vectors").dropDuplicates(["listing_id"]).where(
            vector_problem("embedding", self.settings.search.dims).isNull()))

    def listing_cells(self) -> tuple[DataFrame, DataFrame]:
        """Two-level index of the usable marketplace listings."""
        return self._cells("listing", self.usable_listings)

    def _cells(self, kind: str, vectors) -> tuple[DataFrame, DataFrame]:
        names = f"{kind}_leaves", f"{kind}_cells"
        if not all(map(self.store.has, names)):
            for df, name in zip(cells.build_cells(vectors(), f"{kind}_id"), names, strict=True):
                self.store.write(df, name)
        return self.store.read(names[0]), self.store.read(names[1])

    def semantic_ranking(self) -> DataFrame:
        return ranking.semantic_only_ranking(self.candidates(), self.settings.blend)

    # --- interactions and model -------------------------------------------------
    def interactions(self) -> DataFrame:
        def build():
            pairs = collaborative.filter_interactions(self.reviews_current())
            pairs = self.store.write(pairs, "interaction_pairs")
            users = self.store.write(collaborative.dense_ids(pairs, "user_id", "user_idx"), "user_lookup")
            items = self.store.write(collaborative.dense_ids(pairs, "item_id", "item_idx"), "item_lookup")
            return collaborative.index_interactions(pairs, users, items)
        df = self.store.table("interactions", build)
        if not self.store.has("ratings"):
            self.store.write(df.select("user_idx", "item_idx", "rating"), "ratings")
        return df

    def user_lookup(self) -> DataFrame:
        self.interactions()
        return self.store.read("user_lookup")

    def item_lookup(self) -> DataFrame:
        self.interactions()
        return self.store.read("item_lookup")

    def ratings(self) -> DataFrame:
        self.interactions()
        return self.store.read("ratings")

    def split(self) -> DataFrame:
        a = self.settings.als
        return collaborative.split_ratings(self.ratings(), a.train_weight, a.split_seed)

    def model_path(self) -> str:
        return self.store.path("als_model")

    def model(self, retrain: bool = False):
        """The saved factor model, trained on the train split when not yet stored."""
        path = self.model_path()
        if not retrain and self._model is not None:
            return self._model
        if retrain or not path_exists(self.spark, path + "/itemFactors/_SUCCESS"):
            train = self.split().filter(F.col("split") == "train")
            collaborative.save_model(collaborative.train_als(train, self.settings.als), path)
        self._model = collaborative.load_model(path)
        return self._model

    def ranking_name(self) -> str:
        """Name of the stored ranking made with the model as it is saved now."""
        self.model()
        fs, saved = _hadoop_path(self.spark, self.model_path() + "/itemFactors/_SUCCESS")
        return f"hybrid_results-{fs.getFileStatus(saved).getModificationTime()}"

    # --- explanation inputs -----------------------------------------------------
    def product_annotations(self) -> DataFrame:
        return self.store.table("product_annotations",
                                lambda: catalog.product_annotations(self.products_current()))

    def product_details(self) -> DataFrame:
        """Per current product: text, price, display title and tags, for enriching ranked rows."""
        cur = self.products_current().select("item_id", "product_text", "price")
        return cur.join(self.product_annotations(), "item_id", "left")

    def enriched(self) -> DataFrame:
        return self.store.table("enriched", lambda: an.enrich(self.semantic_ranking(), self.review_stats(),
                                                              self.product_details()))

    def annotate(self, ranked: DataFrame) -> DataFrame:
        """A ranking's top rows with statistics, tags and labels; lower rows are dropped before the joins."""
        k = self.settings.explain.top_k
        top = ranked.select("request_id", "rank", "item_id", "title", "final_score").where(F.col("rank") <= k)
        return an.annotate_top(an.enrich(top, self.review_stats(), self.product_details()), k)

    def annotated(self) -> DataFrame:
        return self.store.table("annotated_top", lambda: self.annotate(self.semantic_ranking()))
