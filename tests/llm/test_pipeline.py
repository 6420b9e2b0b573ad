import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reeltag.llm.byte_bpe import decode_documents
from reeltag.llm.simhash_dedup import fingerprint
from reeltag.llm.tables import read_table
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def corpus_dir(medium_dir, tmp_path_factory):
    """Copy the sample tables and add a near-duplicate of each of the 10 longest documents."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for table in ("labels", "benchmark"):
        shutil.copyfile(f"{medium_dir}/{table}.parquet", data_dir / f"{table}.parquet")
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    longest = docs.nlargest(10, "n_chars")
    near_duplicates = longest.assign(
        doc_id=longest.doc_id + len(docs), text=longest.text + " the"
    )
    pd.concat([docs, near_duplicates]).to_parquet(
        data_dir / "documents.parquet", index=False
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(
    spark, corpus_dir, tokenizer, tmp_path
):
    tokens_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    source_df = read_table(spark, corpus_dir, "documents")
    stage_dfs = [
        source_df,
        *(spark.read.parquet(str(tmp_path / name)) for name in list(STAGES)[:-1]),
    ]
    assert all(df.dtypes == source_df.dtypes for df in stage_dfs)
    raw, quality_filtered, exact_deduped, near_deduped, decontaminated = (
        set(df.collect()) for df in stage_dfs
    )
    assert raw > quality_filtered > exact_deduped > near_deduped > decontaminated

    before, after = (
        {" ".join(doc.text.split()) for doc in docs}
        for docs in (quality_filtered, exact_deduped)
    )
    assert before == after
    assert len({doc.text for doc in exact_deduped}) == len(exact_deduped)
    fingerprints = [fingerprint(doc.text.encode(), 3) % 2**64 for doc in near_deduped]
    assert all(
        (a ^ b).bit_count() > 2
        for n, a in enumerate(fingerprints)
        for b in fingerprints[:n]
    )
    benchmark_texts = [
        row.text for row in read_table(spark, corpus_dir, "benchmark").collect()
    ]
    assert decontaminated == {
        doc
        for doc in near_deduped
        if not any(text in doc.text for text in benchmark_texts)
    }
    decoded = collect_sorted(
        decode_documents(tokens_df, tokenizer), "doc_id", "decoded", "round_trips"
    )
    assert set(decoded) == {
        (doc.doc_id, doc.text.encode(), True) for doc in decontaminated
    }


@pytest.mark.parametrize(
    "name, ids",
    [
        ("exact_dedup", [-(2**63), 900, 902, 903, 904, 904, None]),
        ("simhash_near_dedup", [-(2**63), 900, 903, 904, 904, None]),
        ("benchmark_decontamination", [doc_id for doc_id, _ in make_edge_case_rows()]),
        ("byte_bpe", [doc_id for doc_id, _ in make_edge_case_rows()]),
    ],
)
def test_stages_handle_edge_case_rows(spark, small_dir, name, ids):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    result_df = STAGES[name](spark, docs_df, small_dir)
    assert collect_sorted(result_df, "doc_id") == sorted(zip(ids), key=repr)
    assert name == "byte_bpe" or set(result_df.collect()) <= set(docs_df.collect())


def test_quality_stage_keeps_clean_documents_in_edge_case_rows(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels").where("quality = 1")
    high_quality_df = read_table(spark, medium_dir, "documents").join(
        labels_df, "doc_id", "left_semi"
    )
    texts = [text for (text,) in collect_sorted(high_quality_df, "text")]
    rows = [(None, texts[0]), (1, None), (2, ""), (3, "\n".join(texts))]
    rows += [(4, texts[1])] * 2
    docs_df = create_documents_df(spark, rows).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert collect_sorted(
        STAGES["quality_classifier"](spark, docs_df, medium_dir)
    ) == collect_sorted(docs_df)


def test_exact_dedup_keeps_smallest_row_when_id_and_text_tie(
    spark, small_dir, nothing_fits_a_broadcast
):
    rows = [(1, "same", "b"), (1, "same", "a"), (2, "same", "a"), (3, "other", None)]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, `a.b` string")
    )
    deduped_df = STAGES["exact_dedup"](spark, docs_df, small_dir)
    assert collect_sorted(deduped_df, "doc_id", "text", "`a.b`") == [
        (1, "same", "a"),
        (3, "other", None),
    ]


@pytest.mark.parametrize("name", STAGES)
def test_stages_return_no_rows_for_empty_input(spark, small_dir, name):
    assert (
        STAGES[name](spark, create_documents_df(spark, []), small_dir).collect() == []
    )
