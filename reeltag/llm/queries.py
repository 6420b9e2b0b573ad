"""Queries that run the corpus operators on a data directory, called as ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltag.llm.arrays import get_list_offsets, pack_bytes
from reeltag.llm.batches import map_column_in_arrow
from reeltag.llm.byte_bpe import SLICE_BYTES, load_tokenizer
from reeltag.llm.decontamination import mark_contaminated
from reeltag.llm.documents import text_bytes, select_texts
from reeltag.llm.exact_dedup import mark_exact_duplicates
from reeltag.llm.html_text import extract_text
from reeltag.llm.language_id import fit_text_model, identify_languages
from reeltag.llm.lm_scoring import score_documents
from reeltag.llm.quality import resample
from reeltag.llm.simhash_dedup import mark_near_duplicates
from reeltag.llm.tables import read_good_documents, read_table
from reeltag.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

SITE_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against the good-quality documents and flag the sampled rows."""
    docs = read_table(spark, data_dir, "documents")
    return resample(docs, read_good_documents(spark, data_dir)).drop("text_hash")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to the terms in the URL."""
    return classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best-matching item."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return mark_contaminated(docs, benchmark).drop("kept", "text_hash")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(spark, ranks)

    def round_trip(texts: pa.BinaryArray) -> list:
        token_ids = tokenizer.encode(texts)
        packed_ids = pack_bytes(
            token_ids.flatten().to_numpy().astype("<u4"), get_list_offsets(token_ids)
        )
        return [
            token_ids.value_lengths(),
            _sha256(packed_ids),
            _sha256(tokenizer.decode(token_ids)),
        ]

    texts_df = select_texts(read_table(spark, data_dir, "documents"), "doc_id").select(
        "doc_id", text_bytes()
    )
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_column_in_arrow(texts_df, "text", round_trip, schema, SLICE_BYTES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    return extract_text(read_table(spark, data_dir, "pages"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component's minimum id (Hamming radius 2)."""
    marked_df = mark_near_duplicates(read_table(spark, data_dir, "documents"), 3, 2)
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return marked_df.withColumn("fingerprint", hex_fingerprint).drop("text_hash")


def lm_scores(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Score each document with language models trained on six sevenths of the corpus."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, load_tokenizer(spark, ranks), is_held_out)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page using a text model trained on the documents table."""
    model = fit_text_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def _sha256(values: pa.BinaryArray) -> list[str]:
    return [hashlib.sha256(value).hexdigest() for value in values.to_pylist()]
