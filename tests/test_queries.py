"""Tests that every deterministic query matches its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from reeltag.queries import (
    features,
    features_sql,
    history,
    history_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    streams,
    streams_sql,
)
from tests.comparison import assert_same_rows, run_sql

TRAINING_QUERIES = {
    streams.stream_score_plots: streams_sql.SUGGESTED_GENRES,
}

OTHER_QUERIES = {
    features.filter_labels: features_sql.LABEL_ROWS,
    features.multi_hot_genres: features_sql.LABEL_VECTORS,
    features.binary_targets: features_sql.TARGETS,
    features.sample_view_rows: features_sql.SAMPLED_ROWS,
    features.distinct_entities: features_sql.VIEW_TITLES,
    features.restrict_to_sample: features_sql.SAMPLED_LABEL_VECTORS,
    features.train_test_split: features_sql.SPLIT,
    features.tokenize_plots: features_sql.PLOT_TOKENS,
    features.hashed_term_counts: features_sql.PLOT_COUNTS,
    features.fit_plot_idf: features_sql.PLOT_IDF,
    features.min_doc_freq_idf: features_sql.MIN_DF_IDF,
    features.plot_tfidf: features_sql.PLOT_TFIDF,
    features.apply_idf_to_new_plots: features_sql.FEED_PLOT_TFIDF,
    features.collect_term_bags: features_sql.TERM_BAGS,
    features.hashed_bags: features_sql.BAG_COUNTS,
    features.binary_bags: features_sql.ACTIVE_BUCKETS,
    features.select_views: features_sql.PLOT_AND_ACTOR_FEATURES,
    features.legacy_bucket_counts: features_sql.JAVA_BUCKET_COUNTS,
    features.assemble_examples: features_sql.EXAMPLES,
    features.common_cohort_features: features_sql.COHORT_COUNTS,
    profiling.genre_distribution: profiling_sql.GENRE_SHARES,
    profiling.genre_overlap: profiling_sql.GENRE_PAIRS,
    profiling.actor_genre_loyalty: profiling_sql.ACTOR_GENRE_AFFINITY,
    profiling.view_coverage: profiling_sql.VIEW_SET_TITLES,
    profiling.stage_counts: profiling_sql.STAGE_TITLES,
    profiling.audit_title_keys: profiling_sql.UNLABELLED_TITLES,
    profiling.hash_collisions: profiling_sql.BUCKET_LOADS,
    preparation.flatten_plot_dump: preparation_sql.DUMP_PLOTS,
    preparation.convert_actor_dump: preparation_sql.DUMP_CREDITS,
    preparation.prepare_keyword_dump: preparation_sql.DUMP_KEYWORDS,
    preparation.prepare_genre_dump: preparation_sql.DUMP_GENRES,
    preparation.strip_preamble: preparation_sql.KEYWORD_BODY_LINES,
    preparation.extract_tagged_lines: preparation_sql.TAGGED_LINES,
    preparation.audit_plot_records: preparation_sql.RECORD_AUDIT,
    preparation.read_plot_list: preparation_sql.FEED_PLOTS,
    preparation.read_edge_lists: preparation_sql.FEED_PAIRS,
    preparation.reject_list_lines: preparation_sql.REJECTED_LINES,
    preparation.export_list_files: preparation_sql.EXPORTED_LINES,
    preparation.merge_plot_dump: preparation_sql.MERGED_PLOTS,
    preparation.merge_edge_dumps: preparation_sql.MERGED_PAIRS,
    history.read_run_reports: history_sql.RUN_METRICS,
    history.collate_run_reports: history_sql.METRIC_MATRIX,
    history.bundle_run_reports: history_sql.RUN_FILE_LINES,
    history.exact_match_curves: history_sql.EXACT_MATCH_RATES,
    history.audit_run_reports: history_sql.RUN_AUDIT,
    history.best_iterations_per_genre: history_sql.BEST_ITERATIONS,
    history.error_oscillation: history_sql.ERROR_OSCILLATIONS,
    history.read_detail_lines: history_sql.TITLE_DETAILS,
    history.genre_confusions: history_sql.CONFUSED_GENRES,
    streams.stream_ingest_lists: streams_sql.INGESTED_LINES,
    streams.stream_upsert_plots: streams_sql.LATEST_PLOTS,
    streams.stream_daily_genre_counts: streams_sql.DAILY_GENRE_COUNTS,
    streams.stream_complete_examples: streams_sql.COMPLETE_TITLES,
    streams.stream_plot_idf: streams_sql.CURRENT_IDF,
}

SQL_BY_QUERY = TRAINING_QUERIES | OTHER_QUERIES
CASES = [
    *((query, "odd_dir") for query in SQL_BY_QUERY),
    *((query, "empty_dir") for query in SQL_BY_QUERY),
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected case, run concurrently as training mostly waits on small jobs."""
    items = (item for item in request.session.items if item.module is request.module)
    selected_params = (item.callspec.params for item in items)
    cases = [(params["query"], params["folder"]) for params in selected_params]
    data_dirs = {
        fixture_name: request.getfixturevalue(fixture_name) for _, fixture_name in cases
    }

    def run_query(query, fixture_name):
        return query(spark, data_dirs[fixture_name]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "folder"), CASES)
def test_query_matches_reference_sql(query, folder, results, request):
    expected = run_sql(SQL_BY_QUERY[query], request.getfixturevalue(folder))
    assert_same_rows(results.pop((query, folder)).result(), expected)
