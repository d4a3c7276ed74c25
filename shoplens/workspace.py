"""Where jobs keep the tables and models they hand to each other.

Offline jobs (current catalogue, current reviews, index, lookups, model,
candidates) write their results once; later jobs read them back instead of
recomputing. Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``. A table lies in a folder keyed by the input tables it
is made from, the settings and the code version, so it is rebuilt when one of
them changes and only then. The factor model and its lookups depend on the
reviews and the settings alone. Stream progress and logs have a fixed home per
dataset, so a stream goes on where it stopped when new files arrive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_CODE_HASH: str | None = None

SOURCE_TABLES = ("products", "reviews", "item_embeddings", "requests", "completions", "listing_vectors")
#: What is trained on reviews and kept until they or the settings change, whatever else does.
MODEL_TABLES = ("interaction_pairs", "interactions", "user_lookup", "item_lookup", "ratings", "als_model", "als_model_tuned")


def code_version() -> str:
    """Hash of this package's source, so stored tables follow code changes."""
    global _CODE_HASH
    if _CODE_HASH is None:
        h = hashlib.sha1()
        root = Path(__file__).resolve().parent
        for p in sorted(root.rglob("*.py")):
            h.update(str(p.relative_to(root)).encode())
            h.update(p.read_bytes())
        _CODE_HASH = h.hexdigest()[:12]
    return _CODE_HASH


def root_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables: ``spark.checkpoint.dir`` of the session.

    Where the session names none (a bare local session), the warehouse folder
    is used and also registered as the checkpoint folder, so that
    ``DataFrame.checkpoint`` and the factorisation's own checkpoints work.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(_join(base, "_checkpoints"))
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return _join(base, "shoplens")


def _join(a: str, b: str) -> str:
    return a.rstrip("/") + "/" + b


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file on the cluster file system, or None when absent."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one line of text to a small file on the cluster file system."""
    fs, p = _hadoop_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def input_fingerprint(spark: SparkSession, base_dir: str, tables=SOURCE_TABLES) -> str:
    """Size, number of files and modification time of every input table, hashed.

    Adding, removing or replacing a file changes its folder's time, so no file
    has to be looked at one by one.
    """
    h = hashlib.sha1(base_dir.rstrip("/").encode())
    for t in tables:
        fs, p = _hadoop_path(spark, table_path(base_dir, t))
        if fs.exists(p):
            held = fs.getContentSummary(p)
            h.update(f"{t}:{held.getLength()}:{held.getFileCount()}:{fs.getFileStatus(p).getModificationTime()}".encode())
        else:
            h.update(f"{t}:absent".encode())
    return h.hexdigest()[:16]


def table_path(base_dir: str, name: str) -> str:
    """Location of an input table: ``<base_dir>/<name>.parquet``."""
    return _join(base_dir, f"{name}.parquet")


class Store:
    """Stored tables of one input dataset, under one shared root."""

    def __init__(self, spark: SparkSession, base_dir: str, root: str | None = None, settings: str = ""):
        self.spark = spark
        self.base_dir = base_dir
        self.home = root or root_dir(spark)
        chosen = hashlib.sha1(settings.encode()).hexdigest()[:8]
        self.root = _join(self.home, f"{input_fingerprint(spark, base_dir)}-{chosen}-{code_version()}")
        self.model_root = _join(self.home, f"model-{input_fingerprint(spark, base_dir, ('reviews',))}-{chosen}")

    def path(self, name: str) -> str:
        return _join(self.model_root if name in MODEL_TABLES else self.root, name)

    def live_path(self, name: str) -> str:
        """Home of a stream's progress and log: the same for a dataset folder whatever files it holds."""
        return _join(self.home, f"live-{hashlib.sha1(self.base_dir.rstrip('/').encode()).hexdigest()[:16]}/{name}")

    def has(self, name: str) -> bool:
        return path_exists(self.spark, _join(self.path(name), "_SUCCESS"))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite a stored table and return it read back (lineage cut)."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read a stored table, building and writing it first when absent."""
        if self.has(name):
            return self.read(name)
        return self.write(build(), name)

    def source(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.base_dir, name))

