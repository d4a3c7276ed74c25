"""From raw documents to packed training sequences, one stored table per stage.

Language ID drops texts in no language, the toxicity classifier drops toxic
texts, near-duplicate detection keeps one document of each group, and packing
cuts the rest into training sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import stored, table, temporary_tables
from shoplens.llm.language import UNDETERMINED, fitted_identifier
from shoplens.llm.packing import pack, token_pieces
from shoplens.llm.simhash import near_duplicates
from shoplens.llm.toxicity import ToxicityParams, fitted_scorer


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language."""
    return docs.where(fitted_identifier(docs)(F.col("text"))["lang"] != UNDETERMINED)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not flag."""
    score = fitted_scorer(docs, table(spark, sf_dir, "labels"))
    return docs.where(score("text") < ToxicityParams().threshold)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, or one without an id if none has any.

    Rows are numbered and stored first, so repeated and missing ids stay apart.
    """
    docs = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    keyed = docs.select(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row").alias("doc_id"), "text")
    first = near_duplicates(keyed, shingle=4, max_bits=4).where("doc_id._row = component_id._row").select("doc_id._row")
    return docs.join(first, "_row", "left_semi").drop("_row")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 2048 tokens."""
    return pack(token_pieces(docs, 2048), 2048)


STAGES = [
    ("language ID", keep_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_per_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder; each result is stored and read back.

    Tables that only one stage needs are deleted when the next result is stored.
    """
    docs, before = table(spark, sf_dir, "documents"), []
    for name, stage in STAGES:
        with temporary_tables(spark) as written:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
            result = written.pop()
            written += before
        before = [result]
    return docs
