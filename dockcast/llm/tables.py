"""Readers for corpus tables, each stored as a ``<name>.parquet`` file or directory."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from dockcast.storage.files import Folder


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{table}.parquet"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _read(spark, data_dir, "documents")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: ``page_id``, ``url`` and ``html``."""
    return _read(spark, data_dir, "pages")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items to exclude from the training data: ``item_id`` and ``text``."""
    return _read(spark, data_dir, "benchmark")


def labels(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read labels for a subset of documents (``doc_id``, ``quality``), or return None if absent."""
    has_labels = Folder(spark, data_dir).exists("labels.parquet")
    return _read(spark, data_dir, "labels") if has_labels else None
