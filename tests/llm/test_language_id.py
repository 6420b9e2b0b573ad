"""All pages and URLs in this module are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltag.llm import queries
from reeltag.llm.language_id import fit_text_model, identify_languages
from reeltag.llm.tables import read_table
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import with_conflicting_columns

SAMPLES = {
    "de": "der schnelle braune fuchs springt über den faulen hund und läuft weg ",
    "en": "the quick brown fox jumps over the lazy dog and then runs away ",
    "fr": "le renard brun et rapide saute par dessus le chien paresseux ",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [*SAMPLES.items(), (None, "unlabelled"), ("en", None)]
    return fit_text_model(create_df(spark, rows, "lang string, text string"))


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string, html string")
    )


def test_falls_back_from_text_to_declared_language_to_domain_priors(spark, model):
    rows = [(0, "http://blog.site.com/", SAMPLES["fr"])] * 20
    rows += [(0, "http://other.com/", SAMPLES["en"])] * 30
    rows += [(0, "http://x.org/", SAMPLES["de"])] * 9
    rows += [
        (1, "http://blog.site.com/", f"<html lang=fr>{SAMPLES['de']}"),
        (2, "http://new.net/", "<html lang='DE-at'>123"),
        (3, "http://user@BLOG.site.com:8080/", "123"),
        (4, "http://shop.site.com/", "123"),
        (5, "http://new.de/", "123"),
        (6, "http://new.com/", f"<script>{SAMPLES['de']}</script>"),
    ]
    result_df = identify_languages(create_pages_df(spark, rows), model).filter(
        "page_id > 0"
    )
    assert collect_sorted(
        result_df, "page_id", "language", "text_language", "declared_language"
    ) == [
        (1, "de", "de", "fr"),
        (2, "de", None, "de"),
        (3, "fr", None, None),
        (4, "fr", None, None),
        (5, "de", None, None),
        (6, "en", None, None),
    ]


def test_domains_under_two_label_suffix_have_separate_priors(spark, model):
    rows = [(0, "http://www.bistro.co.uk/", SAMPLES["fr"])] * 10
    rows += [(0, "http://news.co.uk/", SAMPLES["en"])] * 30
    rows += [(1, "http://menu.bistro.co.uk/", "123"), (2, "http://new.co.uk/", "123")]
    result_df = identify_languages(create_pages_df(spark, rows), model).filter(
        "page_id > 0"
    )
    assert collect_sorted(result_df, "page_id", "language") == [(1, "fr"), (2, "en")]


def test_posterior_matches_brute_force(spark, model, nothing_fits_a_broadcast):
    sites = [("a.b.fr", "de")] * 200 + [
        ("c.b.fr", "en"),
        ("d.fr", "fr"),
        ("e.com", "en"),
    ] * 2
    rows = [
        (n, f"x://{host}", f"<html lang={lang}>")
        for n, (host, lang) in enumerate(sites)
    ]
    likelihoods = np.array(
        [[0.9 if name == lang else 0.05 for name in SAMPLES] for _, lang in sites]
    )

    def compute_confidence(page_id):
        prior = np.full(3, 1 / 3)
        labels = sites[page_id][0].split(".")[::-1]
        for depth in range(4):
            if depth == 1 and labels[0] == "fr":
                prior = prior * [1, 1, 20] / (prior @ [1, 1, 20])
            in_domain = [
                host.split(".")[::-1][:depth] == labels[:depth] for host, _ in sites
            ]
            prior = (
                likelihoods[in_domain].sum(axis=0) - likelihoods[page_id] + 5 * prior
            ) / (sum(in_domain) - 1 + 5)
        return (prior * likelihoods[page_id]).max() / (prior @ likelihoods[page_id])

    actual = dict(
        collect_sorted(
            identify_languages(create_pages_df(spark, rows), model),
            "page_id",
            "confidence",
        )
    )
    assert actual == pytest.approx(
        {page_id: compute_confidence(page_id) for page_id in range(len(sites))}
    )


def test_handles_edge_case_pages_ties_and_empty_input(spark, model):
    rows = [(None, None, SAMPLES["fr"] * 20_000), (1, "no host", None), (2, "", "")]
    result_df = identify_languages(create_pages_df(spark, rows), model)
    assert collect_sorted(result_df, "page_id", "language") == [
        (1, "fr"),
        (2, "fr"),
        (None, "fr"),
    ]
    assert (
        identify_languages(create_pages_df(spark, rows[1:]), model).first().language
        == "de"
    )
    assert identify_languages(create_pages_df(spark, []), model).collect() == []
    untrained_model = fit_text_model(create_df(spark, [], "lang string, text string"))
    assert (
        identify_languages(create_pages_df(spark, rows[1:]), untrained_model)
        .first()
        .language
        == "und"
    )


def test_identifies_held_out_documents_from_text_only(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    is_train = F.col("doc_id") % 2 == 0
    pages_df = docs_df.filter(~is_train).selectExpr(
        "doc_id AS page_id", "'' AS url", "text AS html", "lang"
    )
    result_df = identify_languages(
        pages_df, fit_text_model(docs_df.filter(is_train))
    ).join(pages_df, "page_id")
    assert (
        result_df.agg(F.mean((F.col("language") == F.col("lang")).cast("int"))).first()[
            0
        ]
        > 0.97
    )


def test_page_languages_query_matches_language_in_url_path(spark, medium_dir):
    urls = dict(
        collect_sorted(read_table(spark, medium_dir, "pages"), "page_id", "url")
    )
    predictions = collect_sorted(
        queries.page_languages(spark, medium_dir), "page_id", "language"
    )
    assert len(predictions) == len(urls)
    assert (
        np.mean([f"/{language}/" in urls[page_id] for page_id, language in predictions])
        > 0.97
    )
