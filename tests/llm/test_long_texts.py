"""Texts of two million characters without a word or without a space, through every operator that reads documents."""

import pytest
from pyspark.sql import functions as F

from shoplens.llm import (chat, cutting_stock, fingerprint, language, licences, packing, quality, segmentation, simhash,
                          toxicity)

SIZE = 2_000_000


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, "x" + " " * SIZE + "y"), (2, "a" * SIZE), (3, "the river")]
    return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [("some good text " * 30 + "### $$" * (i % 2) * 40, i % 2) for i in range(40)]
    return spark.createDataFrame(rows, "text string, label int")


def test_classifiers(spark, docs, labelled):
    toxic = toxicity.scorer(spark, toxicity.fit(labelled))
    good = quality.scorer(spark, quality.fit(labelled, quality.QualityParams(steps=20)))
    lang = language.identifier(spark, language.fit(["the river"], ["en"]))
    got = docs.select(toxic("text").alias("t"), good("text").alias("q"), lang("text")["lang"].alias("l")).collect()
    assert all(0 <= r.t <= 1 and 0 <= r.q <= 1 and r.l == "en" for r in got)


@pytest.mark.parametrize("pack", [
    lambda df: packing.pack(packing.token_pieces(df, 2048), 2048),
    lambda df: cutting_stock.pack_by_patterns(cutting_stock.numbered_pieces(df, 2048, end=1), 2048)])
def test_packing(docs, pack):
    got = {r.doc_id: r.n for r in pack(docs).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert got == {1: SIZE + 2, 2: SIZE // 4 + 1, 3: 3}  # spaces are a token each, four letters a share one


def test_groups_licences_and_fingerprints(docs):
    assert {r.component_id for r in simhash.near_duplicates(docs, 4, 4).collect()} == {1, 2, 3}
    assert licences.licence_notices(docs, licences.NOTICES, 0.8).count() == 0
    versions = docs.select("doc_id", "text", F.col("text").alias("edited"), F.col("text").alias("next"))
    assert {r.near_edited for r in fingerprint.version_likeness(versions).collect()} == {1.0}


def test_chat_and_segmentation(docs):
    turns = docs.select(F.col("doc_id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), "text")
    assert {r.n_turns for r in chat.read_back(chat.format_conversations(turns)).collect()} == {1}
    # Drawing takes some 40 microseconds a character of an unbroken word, so this one is shorter.
    part = docs.withColumn("text", F.substring("text", 1, 50_000))
    assert all(r.restored for r in segmentation.segmentations(part, F.col("doc_id"), 2).collect())
