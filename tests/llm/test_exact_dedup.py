import hashlib
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from reeltag.llm import exact_dedup, queries, queries_sql
from reeltag.llm.exact_dedup import mark_exact_duplicates
from tests.helpers import collect_sorted
from tests.llm.corpora import create_documents_df, make_edge_case_rows

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = []
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        ]
    return sorted(expected, key=repr)


def test_handles_edge_cases_and_whitespace(spark):
    rows = make_edge_case_rows() + [
        (3, "a b"),
        (-1, "a \t\x0b\r\nb"),
        (2, "a b "),
        (1, "A b"),
        (4, "a\xa0b"),
    ]
    assert collect_sorted(
        mark_exact_duplicates(create_documents_df(spark, rows)), *COLUMNS
    ) == brute_force_dedup(rows)


@pytest.mark.parametrize("fan_in", [2, 8])
def test_deduplicates_skewed_data_over_multiple_rounds(
    spark, nothing_fits_a_broadcast, fan_in
):
    rows = [(5000 - n, "hot" if n % 3 == 0 else f"text {n % 700}") for n in range(3000)]
    docs = create_documents_df(spark, rows).repartition(13)
    marked = mark_exact_duplicates(docs, fan_in, rows_per_node=100)
    assert collect_sorted(marked, *COLUMNS) == brute_force_dedup(rows)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: F.shiftleft(F.xxhash64(text), 62)
    )
    rows = [(n, f"text {n % 50:02}") for n in range(120)]
    assert collect_sorted(
        mark_exact_duplicates(create_documents_df(spark, rows)), *COLUMNS
    ) == brute_force_dedup(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(mark_exact_duplicates(create_documents_df(spark, [])), *COLUMNS)
        == []
    )


def test_query_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
    )
    expected = connection.execute(queries_sql.EXACT_DUPLICATE_GROUPS).fetchall()
    assert collect_sorted(queries.exact_duplicates(spark, medium_dir)) == sorted(
        expected, key=repr
    )
