"""Language identification for web pages by Bayesian fusion of text, markup, TLD and host.

``P(language | page)`` is proportional to the product of

* the likelihood of the visible text, under naive Bayes over hashed byte trigrams;
* the likelihood of the language declared in the markup;
* a hierarchical prior for the page's host. The language distribution of the host's other pages is
  smoothed towards that of its domain, which is smoothed towards that of its TLD (``suffix``), and
  that in turn towards the crawl-wide distribution, with a boost for the TLD country's language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.llm.arrays import pack_lists, sum_segments
from reeltag.llm.batches import map_column_in_arrow, compute_histogram
from reeltag.llm.documents import text_bytes, select_texts
from reeltag.llm.html_text import extract_text
from reeltag.llm.ngrams import hash_byte_trigrams
from reeltag.llm.urls import extract_host
from reeltag.operators.joins import LookupTable
from reeltag.sources.storage import materialize

UNDETERMINED = "und"

# Together these cap the text model size at 64 MiB.
BUCKET_BITS = 16
MAX_LANGUAGES = 256

# TLDs of countries with one main language, keyed by that language.
COUNTRY_SUFFIXES = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

# Public suffixes such as ``.co.uk``, under which domains are registered at the third level.
TWO_LABEL_SUFFIX = r"\.(ac|co|com|edu|gov|ne|net|or|org)\.[a-z]{2}$"

# Levels of the prior hierarchy, from coarsest to finest.
PRIOR_LEVELS = ("crawl", "suffix", "domain", "host")


@dataclass(frozen=True)
class EvidenceWeights:
    """Weights for each source of evidence.

    Attributes:
        text: Exponent of the text likelihood. Each byte appears in three trigrams.
        declaration: Fraction of declarations assumed to be deliberate. The rest are uninformative.
        country: Factor by which a country's TLD raises the odds of its language.
        smoothing: Pseudo-count, in pages, given to the parent level in a group's prior.
    """

    text: float = 1 / 3
    declaration: float = 0.85
    country: float = 20.0
    smoothing: float = 5.0


@dataclass(frozen=True)
class TextModel:
    """Supported languages and a broadcast table of trigram log probabilities for each."""

    languages: list[str]
    log_probabilities: Broadcast

    def log_likelihoods(self, texts: pa.BinaryArray) -> list[pa.ListArray]:
        """Return each text's log-likelihood per language, relative to the most likely language."""
        buckets, offsets = hash_byte_trigrams(texts, BUCKET_BITS)
        tables = self.log_probabilities.value
        scores = np.stack(
            [sum_segments(table.take(buckets), offsets) for table in tables], axis=1
        )
        scores -= scores.max(axis=1, keepdims=True)
        return [pack_lists(scores.ravel(), np.arange(len(texts) + 1) * len(tables))]


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit a trigram model on all documents with a non-null ``lang``.

    If there are no labelled documents, the model's only language is `UNDETERMINED`.
    """
    labelled = select_texts(docs, "lang").filter(F.col("lang").isNotNull())
    language_rows = (
        docs.select("lang").dropna().distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")
    languages = [row.lang for row in language_rows] or [UNDETERMINED]

    def compute_bins(batch: pa.RecordBatch) -> np.ndarray:
        buckets, offsets = hash_byte_trigrams(batch["text"], BUCKET_BITS)
        return (
            np.repeat(batch["number"].to_numpy() << BUCKET_BITS, np.diff(offsets))
            + buckets
        )

    language_index = F.array_position(F.lit(languages), F.col("lang")) - 1
    train_df = labelled.select(language_index.alias("number"), text_bytes())
    counts = compute_histogram(
        train_df, "text", compute_bins, len(languages) << BUCKET_BITS
    )
    counts = counts.reshape(len(languages), -1)
    # Unseen trigrams get the same probability in every language, regardless of training set size.
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probabilities = np.log(0.99 * frequencies + 0.01 / counts.shape[1]).astype(
        np.float32
    )
    # Bucket 0 holds the trigrams with no letters, which carry no language signal.
    log_probabilities[:, 0] = 0
    return TextModel(
        languages, docs.sparkSession.sparkContext.broadcast(log_probabilities)
    )


def identify_languages(
    pages: DataFrame, model: TextModel, weights: EvidenceWeights = EvidenceWeights()
) -> DataFrame:
    """Predict the most probable ``language`` of each page (``page_id``, ``url``, ``html``).

    Also returns ``page_id``, ``host``, the posterior ``confidence``, and per-source predictions:
    ``text_language``, ``declared_language`` and ``prior_language``. Each page is parsed once. Only
    per-host aggregates are shuffled, so the input may be arbitrarily skewed by host.

    A page with no letters, such as a null or empty one, is classified from the other evidence and
    has a null ``text_language``. Long pages are scored in full. Missing or unknown declarations
    have no effect, and pages without a host use the crawl-wide prior. Ties are broken
    alphabetically. Null ids pass through, and duplicate rows are each counted. Other columns are
    ignored, and empty input produces an empty result.
    """
    languages = model.languages
    evidence = materialize(_compute_page_evidence(pages, model, weights))
    df = _with_priors(evidence, languages, weights)
    df = df.withColumn(
        "posterior",
        F.zip_with("own", "prior", lambda likelihood, prior: likelihood * prior),
    )

    def argmax_language(column: str) -> Column:
        position = F.array_position(column, F.array_max(column))
        return F.element_at(F.lit(languages), position.cast("int"))

    return df.select(
        "page_id",
        "host",
        argmax_language("posterior").alias("language"),
        F.array_max(_normalise_weights(F.col("posterior"))).alias("confidence"),
        F.when(F.array_min("by_text") < 0, argmax_language("by_text")).alias(
            "text_language"
        ),
        "declared_language",
        argmax_language("prior").alias("prior_language"),
    )


def _compute_page_evidence(
    pages: DataFrame, model: TextModel, weights: EvidenceWeights
) -> DataFrame:
    """Compute each page's grouping keys and ``own``, its posterior from text and markup alone."""
    text_df = extract_text(pages, ("page_id", "url")).withColumn("text", text_bytes())
    df = map_column_in_arrow(
        text_df, "text", model.log_likelihoods, "by_text array<double>"
    )
    primary_tag = F.regexp_extract(
        F.lower("declared_language"), r"^\s*([a-z]{2,3})(?![a-z])", 1
    )
    df = df.select(
        "page_id",
        "by_text",
        F.nullif(primary_tag, F.lit("")).alias("declared_language"),
        F.regexp_replace(extract_host(F.col("url")), r"^.*@|\.?(:\d*)?$", "").alias(
            "host"
        ),
    )

    def compute_likelihood(text_log_likelihood: Column, language: Column) -> Column:
        p_deliberate = F.when(
            language == F.col("declared_language"), weights.declaration
        ).otherwise(0)
        p_random = (1 - weights.declaration) / len(model.languages)
        return F.exp(text_log_likelihood * weights.text) * (p_deliberate + p_random)

    return df.withColumns(
        {
            "own": _normalise_weights(
                F.zip_with("by_text", F.lit(model.languages), compute_likelihood)
            ),
            "domain": _registered_domain(F.col("host")),
            "suffix": F.substring_index("host", ".", -1),
            "crawl": F.lit("*"),
        }
    )


def _registered_domain(host: Column) -> Column:
    """Extract the registered domain from a hostname."""
    two_labels, three_labels = (F.substring_index(host, ".", -n) for n in (2, 3))
    return F.when(host.rlike(TWO_LABEL_SUFFIX), three_labels).otherwise(two_labels)


def _with_priors(
    evidence: DataFrame, languages: list[str], weights: EvidenceWeights
) -> DataFrame:
    """Add a leave-one-out host ``prior`` to each page, excluding the page's own evidence."""
    counts_agg = F.array(
        *(F.sum(F.col("mix")[n]) for n in range(len(languages)))
    ).alias("mix")
    level_counts = {}
    child_df = evidence.withColumnRenamed("own", "mix")
    for depth in range(len(PRIOR_LEVELS), 0, -1):
        level_counts[depth] = LookupTable(
            child_df.groupBy(*PRIOR_LEVELS[:depth]).agg(counts_agg),
            PRIOR_LEVELS[:depth],
        )
        child_df = level_counts[depth].table

    leave_one_out = F.zip_with(
        "mix", "own", lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    smoothed = F.zip_with(
        leave_one_out, "prior", lambda count, prior: count + weights.smoothing * prior
    )
    suffix_matches = [
        F.col("suffix").isin(COUNTRY_SUFFIXES.get(lang, "").split())
        for lang in languages
    ]
    boosts = F.array(
        *(
            F.when(is_match, weights.country).otherwise(1.0)
            for is_match in suffix_matches
        )
    )
    boosted = F.zip_with("prior", boosts, lambda prior, boost: prior * boost)

    df = evidence.withColumn(
        "prior", F.array_repeat(F.lit(1 / len(languages)), len(languages))
    )
    for depth, level in enumerate(PRIOR_LEVELS, start=1):
        if level == "suffix":
            df = df.withColumn("prior", _normalise_weights(boosted))
        prior = F.when(F.col(level) != "", _normalise_weights(smoothed)).otherwise(
            F.col("prior")
        )
        df = (
            level_counts[depth]
            .join(df, "page_id")
            .withColumn("prior", prior)
            .drop("mix")
        )
    return df


def _normalise_weights(weights: Column) -> Column:
    def divide_by_total(total: Column) -> Column:
        return F.transform(weights, lambda weight: weight / total)

    return F.aggregate(
        weights, F.lit(0.0), lambda total, weight: total + weight, divide_by_total
    )
