"""Streaming jobs end with the batch tables, across restarts and out-of-order arrival."""

import datetime
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from shoplens.operators.rewrite import parse_completions
from tests.compare import diff_rows
from tests.conftest import data_dir


def _split_files(spark, df, order_col, n, folder):
    """Write ``df`` as ``n`` files in ``order_col`` order, one folder per arrival slot."""
    ranked = df.withColumn("_slot", F.ntile(n).over(Window.orderBy(order_col)))
    for i in range(1, n + 1):
        ranked.filter(F.col("_slot") == i).drop("_slot").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{i:02d}"))
    return folder


def _stage(src_folder, dest_folder, upto):
    """Make the first ``upto`` arrival slots visible to the stream."""
    os.makedirs(dest_folder, exist_ok=True)
    for i in range(1, upto + 1):
        part = os.path.join(src_folder, f"part{i:02d}")
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                target = os.path.join(dest_folder, f"slot{i:02d}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(part, f), target)


def _same(a, b):
    ga, gb = diff_rows(a.toPandas(), b.toPandas())
    assert not ga and not gb, (ga[:2], gb[:2])


@pytest.fixture(scope="module")
def raw_reviews(spark):
    return spark.read.parquet(data_dir("odd") + "/reviews.parquet")


def _copy_tables(source, target, *names):
    """Copy table files without their permissions, which may forbid writing."""
    os.makedirs(target, exist_ok=True)
    for name in names:
        shutil.copyfile(f"{source}/{name}.parquet", f"{target}/{name}.parquet")


def test_new_requests_do_not_retrain_the_model(spark, scratch_dir):
    from shoplens.workspace import Store
    base = scratch_dir + "/base"
    _copy_tables(data_dir("odd"), base, "products", "reviews", "item_embeddings", "requests", "completions")
    before = Store(spark, base)
    _copy_tables(data_dir("sf0.001"), base, "requests")
    after = Store(spark, base)
    assert before.path("als_model") == after.path("als_model") and before.path("requests") != after.path("requests")


@pytest.mark.parametrize("cutoff", ["1970-01-01", "2100-01-01"])
def test_index_refresh_without_old_or_new_rows(spark, cutoff):
    from shoplens.plans import jobs
    from shoplens.plans.context import Pipeline
    got = jobs.index_upsert(spark, data_dir("odd"), F.lit(cutoff).cast("timestamp"))
    want = Pipeline.of(spark, data_dir("odd")).index()
    _same(got, want)


def test_repeated_index_refresh_rewrites_nothing(spark, scratch_dir):
    from shoplens.operators import index
    prods, embs = (spark.read.parquet(f"{data_dir('odd')}/{t}.parquet") for t in ("products", "item_embeddings"))
    index.write_index_state(index.index_state(prods, embs, 4), scratch_dir + "/state")
    changes = index.index_changes(prods, embs)
    assert index.upsert_index_state(spark, scratch_dir + "/state", changes, 4, scratch_dir + "/staging") == 0
