"""Streaming tests covering out-of-order micro-batches, mid-run failures and restarts."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltag import RunOptions
from reeltag.config import DEFAULT_GENRES
from reeltag.queries import preparation_sql, streams, streams_sql
from reeltag.sources.storage import StoragePath
from reeltag.sources.tables import read_catalogue, table_path
from reeltag.streaming import models, state, tables
from reeltag.streaming.feed import (
    deduplicate_lines,
    for_each_version,
    open_feed,
    parse_valid_lines,
)
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import create_catalogue, inject_failure, collect_sorted


@pytest.fixture(scope="module")
def feed(spark, odd_dir, tmp_path_factory):
    """Stream the shuffled edge-case feed in three batches so duplicates and late rows span them."""
    input_dir = tmp_path_factory.mktemp("feed")
    lines = pq.read_table(table_path(odd_dir, "list_feed"))
    for batch_id, row_indices in enumerate(
        np.array_split(np.arange(lines.num_rows), 3)
    ):
        pq.write_table(lines.take(row_indices), input_dir / f"{batch_id}.parquet")
    return open_feed(spark, str(input_dir), files_per_batch=1)


def run_with_interruptions(job):
    """Fail a job just before a commit and again just after one, then run it to completion."""
    for fail_on_call, fail_after in ((2, False), (2, True)):
        with inject_failure(StoragePath, "create_json", fail_on_call, fail_after):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                job()
    return job()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (tables.latest_plots, streams_sql.LATEST_PLOTS),
        (
            partial(tables.daily_genre_counts, genres=DEFAULT_GENRES),
            streams_sql.DAILY_GENRE_COUNTS,
        ),
        (
            partial(tables.complete_titles, genres=DEFAULT_GENRES),
            streams_sql.COMPLETE_TITLES,
        ),
    ],
    ids=["plots", "genre counts", "complete titles"],
)
def test_upserts_are_exactly_once_across_restarts(feed, odd_dir, tmp_path, job, sql):
    result_df = run_with_interruptions(lambda: job(feed, output=str(tmp_path)))
    assert_same_rows(result_df, run_sql(sql, odd_dir))


def test_idf_counts_each_title_once(spark, feed, odd_dir, tmp_path):
    catalogue = read_catalogue(spark, odd_dir)
    idf = run_with_interruptions(
        lambda: models.maintain_idf(feed, catalogue, str(tmp_path))
    )
    assert_same_rows(idf.table(), run_sql(streams_sql.CURRENT_IDF, odd_dir))


def write_feed_file(input_dir, *lines):
    """Write (list name, line text) pairs to a new Parquet file in the feed directory."""
    input_dir.mkdir(exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    list_names, line_texts = zip(*lines)
    line_ids = np.arange(len(lines)) + 1000 * file_index
    table = pa.table(
        {"line_id": line_ids, "list_name": list_names, "line_text": line_texts}
    )
    pq.write_table(table, input_dir / f"{file_index}.parquet")


@pytest.fixture
def input_rows(monkeypatch):
    """Record the input row count of each micro-batch in the test's streaming queries."""
    row_counts = []
    original_stop = StreamingQuery.stop

    def record_progress_and_stop(query):
        row_counts.extend(progress.numInputRows for progress in query.recentProgress)
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_progress_and_stop)
    return row_counts


def test_idf_bootstraps_from_catalogue_once_then_updates_incrementally(
    spark, tmp_path, input_rows
):
    plots = [(f"T{n}", "old") for n in range(50)]
    input_dir = tmp_path / "inbox"

    def update_idf(catalogue_plots):
        catalogue = create_catalogue(spark, plot=catalogue_plots)
        return models.maintain_idf(
            open_feed(spark, str(input_dir)), catalogue, str(tmp_path)
        )

    write_feed_file(input_dir, ("plot", "T1:::old new"))
    update_idf(plots)
    write_feed_file(input_dir, ("plot", "B:::new"), ("plot", "T1:::new"))
    idf = update_idf(plots + [("B", "new")])
    expected = {brute_force.bucket("old"): 50, brute_force.bucket("new"): 2}
    assert (idf.n_documents, dict(collect_sorted(idf.frequencies))) == (51, expected)
    assert input_rows == [51, 2]


def test_title_sharded_by_bucket_emits_all_counts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "ROWS_PER_SHARD", 10)
    actors = [("Serial", f"actor {n % 20}") for n in range(60)] + [("Other", "actor 1")]
    catalogue = create_catalogue(spark, actors=actors, genres=[("Serial", "Short")])
    write_feed_file(
        tmp_path / "inbox", ("actors", "actor 0\tSerial"), ("genres", "Serial\tDrama")
    )
    lines_df = parse_valid_lines(open_feed(spark, str(tmp_path / "inbox")))
    actual = []
    counts_df = state.stream_changed_titles(
        lines_df, catalogue, RunOptions(["actors"]), str(tmp_path)
    )
    for_each_version(
        counts_df,
        lambda batch_df, _: actual.extend(collect_sorted(batch_df)),
        str(tmp_path),
        None,
    )
    expected = [
        ("actors", brute_force.bucket(f"actor {n}"), 3 + (n == 0), True)
        for n in range(20)
    ]
    expected += [("genres", -1, 1, True), ("genres", 1, 1, False)]
    assert sorted(actual) == sorted(("Serial", *row) for row in expected)
    assert collect_sorted(spark.read.parquet(str(tmp_path / "seed" / "shards"))) == [
        ("Serial", 7)
    ]


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path):
    line_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("line_id")
    spark.range(30_000, numPartitions=2).select(line_id).write.parquet(
        str(tmp_path / "inbox")
    )
    deduplicated_df = deduplicate_lines(open_feed(spark, str(tmp_path / "inbox")))
    writer = (
        deduplicated_df.writeStream.format("memory")
        .queryName("thinned")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert spark.table("thinned").count() == 20_001
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_ingestion_resumes_from_checkpoint(spark, odd_dir, tmp_path):
    lines = pq.read_table(table_path(odd_dir, "list_feed"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    assert tables.ingest_lists(
        open_feed(spark, str(input_dir)), str(tmp_path)
    ).isEmpty()
    for batch_id, batch in enumerate([lines[:500], lines[300:]]):
        pq.write_table(batch, input_dir / f"{batch_id}.parquet")
        ingested_df = tables.ingest_lists(
            open_feed(spark, str(input_dir)), str(tmp_path)
        )
    assert_same_rows(ingested_df, run_sql(streams_sql.INGESTED_LINES, odd_dir))
    quarantined_df = spark.read.parquet(str(tmp_path / "lines")).filter(
        "destination = 'quarantine'"
    )
    expected = run_sql(preparation_sql.REJECTED_LINES, odd_dir)
    assert_same_rows(quarantined_df.select(expected.column_names), expected)


def test_model_update_handles_empty_input(spark, empty_dir):
    assert streams.stream_update_models(spark, empty_dir).isEmpty()
