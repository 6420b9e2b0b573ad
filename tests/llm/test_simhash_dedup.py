import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltag.llm import bk_tree, queries, simhash_dedup
from reeltag.llm.components import find_roots
from reeltag.llm.simhash_dedup import link_fingerprints, mark_near_duplicates
from reeltag.llm.tables import read_table
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", lowercased)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints, radius):
    """Return the lowest index in each fingerprint's connected component by comparing all pairs."""
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= radius
    labels = np.arange(len(bits))
    while (
        (new_labels := np.where(adjacency, labels, len(bits)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def brute_force_dedup(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_groups(fingerprints, 2)
    marked_rows = [
        (row[0], fingerprints[n], rows[roots[n]][0], roots[n] == n)
        for n, row in enumerate(rows)
    ]
    return sorted(marked_rows, key=repr)


def test_edge_case_rows_and_near_duplicates_match_brute_force(spark):
    base_text = generate_text(1, 2000)
    rows = make_edge_case_rows() + [(n, f"{base_text} edit {n}") for n in range(10, 30)]
    rows += [
        (1, "One Two"),
        (2, " one\ttwo "),
        (3, "a tied vote here"),
        (4, base_text.upper()),
    ]
    marked_rows = mark_near_duplicates(create_documents_df(spark, rows)).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id, row.kept)
        for row in marked_rows
    ]
    assert sorted(actual, key=repr) == brute_force_dedup(rows)
    assert len({row.fingerprint for row in marked_rows if row.component_id == 4}) > 1


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, medium_dir):
    rows = collect_sorted(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, f"{bits:016x}", *rest)
        for doc_id, bits, *rest in brute_force_dedup(rows)
    ]
    result_df = queries.near_duplicates(spark, medium_dir).drop("group_size")
    assert collect_sorted(result_df) == sorted(expected, key=repr)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_splits_oversized_buckets_without_losing_edges(
    spark, monkeypatch, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("nothing_fits_a_broadcast")
    monkeypatch.setattr(simhash_dedup, "CELL_CAPACITY", 100)
    monkeypatch.setattr(simhash_dedup, "PROBE_BLOCK", 32)
    rng = random.Random(0)
    # These fingerprints all collide on two of the three blocks, and some differ in the sign bit.
    colliding = {
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), 7)) - 2**63
        for _ in range(600)
    }
    fingerprints = sorted(colliding)
    roots_df = find_roots(
        link_fingerprints(create_df(spark, zip(fingerprints), "fingerprint long"), 2)
    )
    expected = {
        value: fingerprints[root_index]
        for value, root_index in zip(fingerprints, reference_groups(fingerprints, 2))
    }
    assert dict(roots_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }
    assert 50 < len(set(expected.values())) < len(fingerprints) - 50


def test_finds_roots_of_chain_and_star_graphs_across_partitions(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(2000, leaf) for leaf in range(1000, 1100)]
    roots_df = find_roots(
        create_df(spark, edges, "node long, parent long").repartition(8)
    )
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 1000) for n in [*range(1001, 1100), 2000]
    ]
    assert sorted(roots_df.collect()) == expected


@settings(deadline=None)
@given(st.lists(st.integers(-300, 300), min_size=1, unique=True), st.integers(0, 64))
def test_bk_tree_search_finds_all_pairs_within_radius(values, radius):
    fingerprints = np.array(values)
    actual = bk_tree.search(
        bk_tree.build_bk_tree(fingerprints), fingerprints, radius
    ).T.tolist()
    expected = [
        [a, b]
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    assert sorted(actual) == sorted(expected)
