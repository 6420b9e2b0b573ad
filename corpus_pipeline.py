"""Turn raw documents into token IDs for language model training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. All stages but
the last preserve the input schema, regardless of column names. Null text is treated as empty, long
texts are not truncated, nulls in other columns are preserved, and empty input produces empty
output.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltag.llm.byte_bpe import encode_documents, load_tokenizer
from reeltag.llm.decontamination import mark_contaminated
from reeltag.llm.documents import filter_kept_documents
from reeltag.llm.exact_dedup import mark_exact_duplicates
from reeltag.llm.quality import resample
from reeltag.llm.simhash_dedup import mark_near_duplicates
from reeltag.llm.tables import read_good_documents, read_table
from reeltag.runtime import build_session
from reeltag.sources.storage import resolve_output_folder, scratch_scope, write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a sample that resembles the documents labelled as high quality.

    Duplicate rows are kept or dropped together. Empty text is kept because it is not evidence of
    low quality.
    """
    return filter_kept_documents(
        docs, resample(docs, read_good_documents(spark, sf_dir))
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest ID."""
    return filter_kept_documents(docs, mark_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each connected component of SimHash near-duplicates."""
    return filter_kept_documents(
        docs, mark_near_duplicates(docs, shingle_words=3, radius=2)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Each row's text is checked independently."""
    return filter_kept_documents(
        docs, mark_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a ``round_trips`` flag for each row."""
    encoded_df = encode_documents(docs, load_tokenizer(spark))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet to a directory named after the stage, then read back.
    These are created in ``output_dir``, by default a new directory under ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_root = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output_dir", help="folder that gets a table for each stage")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
