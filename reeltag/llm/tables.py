"""Schemas and readers for the corpus tables, stored as ``<table>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltag.operators.joins import LookupTable
from reeltag.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from Parquet with its declared schema and no transformations."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents labelled as good quality."""
    good_labels = read_table(spark, data_dir, "labels").filter(F.col("quality") == 1)
    docs = read_table(spark, data_dir, "documents")
    return LookupTable(good_labels.select("doc_id"), ["doc_id"]).join(
        docs, "doc_id", "left_semi"
    )
