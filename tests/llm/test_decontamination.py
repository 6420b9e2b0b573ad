import random
import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import xxhash

from reeltag.llm import decontamination, queries
from reeltag.llm.decontamination import (
    MatchSettings,
    find_matches,
    mark_contaminated,
    join_within_radius,
)
from reeltag.llm.tables import read_table
from tests.helpers import create_df, get_physical_plan, collect_sorted
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text

BENCHMARK_ITEMS = [
    (n, generate_text(100 + n, size)) for n, size in enumerate([5, 9, 14, 30, 30, 59])
]
BENCHMARK_ITEMS += [
    (6, "la la la la la la la la la la la la"),
    (7, "too few words"),
    (8, None),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, items, "item_id bigint, text string")


def shingles(text):
    words = [word.encode() for word in re.findall(r"[^\W_]+", (text or "").lower())]
    return [
        reduce(
            lambda seed, word: xxhash.xxh64_intdigest(word, seed), words[n : n + 5], 42
        )
        for n in range(len(words) - 4)
    ]


def simhash(hashes):
    bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)
    return 2 * bits.sum(axis=0) > len(hashes)


def brute_force_matches(rows, items, settings):
    """Yield reference matches by comparing every window with every item, without pruning."""
    for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows):
        for item_id, item_shingles in (
            (item_id, shingles(text)) for item_id, text in items
        ):
            for start in range(
                max(len(doc_shingles) - len(item_shingles), 0) + 1
                if doc_shingles and item_shingles
                else 0
            ):
                window = doc_shingles[start : start + len(item_shingles)]
                window_counts = Counter(window)
                item_counts = Counter(item_shingles)
                similarity = (window_counts & item_counts).total() / (
                    window_counts | item_counts
                ).total()
                distance = int((simhash(window) != simhash(item_shingles)).sum())
                if (
                    distance <= settings.radius
                    and similarity >= settings.min_similarity
                ):
                    yield doc_id, item_id, start, len(window) + 4, distance, similarity


def make_contaminated_rows(items):
    rng, rows = random.Random(0), []
    for text in filter(None, dict(items).values()):
        for _ in range(6):
            words = text.split()
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = ["edit"] * rng.randrange(2)
            prefix, suffix = (
                generate_text(rng.random(), rng.choice([0, 3, 50, 130])) for _ in "ab"
            )
            rows.append((len(rows), " ".join([prefix, *words, suffix])))
        rows.append((len(rows), text.rsplit(" ", 2)[0]))
    return rows


@pytest.mark.parametrize(
    "items, settings",
    [
        (BENCHMARK_ITEMS, MatchSettings()),
        (BENCHMARK_ITEMS[2:] + [(9, generate_text(9, 150))], MatchSettings()),
        (
            BENCHMARK_ITEMS[2:],
            MatchSettings(min_similarity=0.5, radius=11, n_blocks=12),
        ),
    ],
)
def test_find_matches_agrees_with_brute_force(spark, items, settings):
    rows = make_contaminated_rows(items)
    actual = find_matches(
        create_documents_df(spark, rows), create_benchmark_df(spark, items), settings
    )
    assert collect_sorted(actual.drop("text_hash")) == sorted(
        brute_force_matches(rows, items, settings), key=repr
    )


def test_splits_large_benchmark_into_multiple_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 100_000)
    rows = make_contaminated_rows(BENCHMARK_ITEMS)
    actual = find_matches(
        create_documents_df(spark, rows), create_benchmark_df(spark)
    ).drop("text_hash")
    assert "Union" in get_physical_plan(actual)
    assert collect_sorted(actual) == sorted(
        brute_force_matches(rows, BENCHMARK_ITEMS, MatchSettings()), key=repr
    )


def test_join_within_radius_returns_each_match_once(spark):
    rng = random.Random(0)
    bit_flips = [rng.sample(range(64), n % 24) for n in range(2000)]
    probes = [
        (n, 7, sum(1 << bit for bit in bits) - 2**63)
        for n, bits in enumerate(bit_flips)
    ]
    windows = create_df(spark, probes, "number int, size int, fingerprint long")
    items = create_df(
        spark, [(0, 7, -(2**63))], "item_no long, size int, item_fingerprint long"
    )
    actual = (
        join_within_radius(windows, items, MatchSettings())
        .select("number", "distance")
        .collect()
    )
    assert sorted(actual) == [
        (n, len(bits)) for n, bits in enumerate(bit_flips) if len(bits) <= 17
    ]


def test_handles_edge_cases_ties_casing_and_punctuation(spark):
    item = BENCHMARK_ITEMS[3][1]
    contaminated_rows = [
        (904, generate_text(1, 70_000) + " " + item),
        (None, "!! ".join(item.upper().split())),
    ]
    items = create_benchmark_df(spark, BENCHMARK_ITEMS[2:] + [(99, item), (99, item)])
    marked = mark_contaminated(
        create_documents_df(spark, make_edge_case_rows() + contaminated_rows), items
    ).drop("text_hash")
    expected = [
        (doc_id, False, 0, None, None, None, True)
        for doc_id, _ in make_edge_case_rows()
    ]
    expected += [
        (904, True, 2, 3, 1.0, 70_000, False),
        (None, True, 2, 3, 1.0, 0, False),
    ]
    assert collect_sorted(marked) == sorted(expected, key=repr)


def test_handles_empty_inputs(spark):
    assert (
        mark_contaminated(
            create_documents_df(spark, []), create_benchmark_df(spark)
        ).collect()
        == []
    )
    marked = mark_contaminated(
        create_documents_df(spark, [(1, generate_text(1, 9))]),
        create_benchmark_df(spark, []),
    )
    assert collect_sorted(marked, "doc_id", "kept") == [(1, True)]


def test_plan_has_no_python_udfs_or_cross_joins(spark):
    plan = get_physical_plan(
        find_matches(
            create_documents_df(spark, make_edge_case_rows()),
            create_benchmark_df(spark),
        )
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_query_flags_only_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        row.text.lower() for row in read_table(spark, medium_dir, "benchmark").collect()
    ]
    docs = read_table(spark, medium_dir, "documents").collect()
    expected = {
        doc.doc_id: any(item in doc.text.lower() for item in items) for doc in docs
    }
    actual = queries.benchmark_contamination(spark, medium_dir)
    assert dict(collect_sorted(actual, "doc_id", "contaminated")) == expected
    assert any(expected.values())
