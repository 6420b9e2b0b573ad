"""Exact deduplication using a tree merge of sorted runs of digests.

Runs are distributed across ``2**bits`` nodes, and node ``n`` ends up owning the digests with bit
prefix ``n``. In each round, a node partitions its run by the next digit of the digest and sends
each partition to the node whose id matches its own with that digit substituted. Each digest range
is therefore merged along its own binomial tree, and no node holds more than its share of entries.

Each merge deduplicates to one entry per text, so a non-leaf node receives at most one entry for a
text from each child, regardless of how many duplicates the text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.llm.arrays import pack_bytes, find_run_starts, unpack_bytes
from reeltag.llm.documents import unique_row_id, text_hash, select_texts
from reeltag.operators.joins import LookupTable
from reeltag.sources.storage import materialize

# All fields are big-endian and unsigned, so that entries sort as raw bytes: by text, then by id.
TEXT_KEY_FIELDS = [("digest", ">u8"), ("n_bytes", ">u4"), ("sha256", "V32")]
ENTRY_DTYPE = np.dtype(
    [
        *TEXT_KEY_FIELDS,
        ("no_id", "u1"),
        ("doc_id", ">u8"),
        ("row_no", ">u8"),
        ("size", ">u8"),
    ]
)
TEXT_KEY_BYTES = np.dtype(TEXT_KEY_FIELDS).itemsize

# Flipping the sign bit maps signed ids to unsigned values while preserving their sort order.
SIGN_BIT = np.uint64(1 << 63)

RUN_SCHEMA = "node long, run binary"
GROUP_SCHEMA = "sha256 binary, keep_id long, keep_row long, group_size long"


def collapse_whitespace(text: Column) -> Column:
    """Replace each sequence of ASCII whitespace with a single space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def mark_exact_duplicates(
    docs: DataFrame, fan_in: int = 4, rows_per_node: int = 2**19, min_nodes: int = 16
) -> DataFrame:
    """Group texts that match after `collapse_whitespace`, marking each group's lowest id as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash`` for
    every document. Texts are read once and never shuffled. ``fan_in`` is the number of runs per
    merge and must be a power of two. The node count is sized for ``rows_per_node`` rows per node.

    Null text is treated as empty, and long texts are compared in full. Exactly one row per group is
    kept, even with tied ids or duplicate rows. Null ids sort last. Other columns are ignored, and
    empty input produces an empty result.
    """
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("fan_in must be a power of two, and at least 2")
    normalised = select_texts(docs, "doc_id").select(
        "doc_id", text_hash(), collapse_whitespace(F.col("text")).alias("text")
    )
    digests = materialize(
        normalised.select(
            unique_row_id(),
            "doc_id",
            "text_hash",
            _digest(F.col("text")).alias("digest"),
            F.octet_length("text").alias("n_bytes"),
            F.unhex(F.sha2("text", 256)).alias("sha256"),
        )
    )
    bits = (max(min_nodes, 2, -(-digests.count() // rows_per_node)) - 1).bit_length()
    groups = _tree_merge(digests.drop("text_hash"), bits, fan_in.bit_length() - 1)
    is_unique = F.col("group_size").isNull()
    return (
        LookupTable(groups, ["sha256"])
        .join(digests, "row_no", "left")
        .select(
            "doc_id",
            F.when(is_unique, F.col("doc_id"))
            .otherwise(F.col("keep_id"))
            .alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (is_unique | (F.col("row_no") == F.col("keep_row"))).alias("kept"),
            F.lower(F.hex("sha256")).alias("text_sha256"),
            "text_hash",
        )
    )


def merge_runs(runs: list[bytes]) -> np.ndarray:
    """Merge sorted runs, keeping one entry per text with its smallest id and total group size.

    To guard against digest collisions, entries must also match on length and SHA-256.
    """
    # The stable sort is a natural merge sort, so it detects and merges the presorted runs.
    sorted_entries = np.sort(
        np.frombuffer(b"".join(runs), f"S{ENTRY_DTYPE.itemsize}"), kind="stable"
    )
    group_starts = find_run_starts(sorted_entries.astype(f"S{TEXT_KEY_BYTES}"))
    merged = sorted_entries[group_starts].view(ENTRY_DTYPE)
    merged["size"] = np.add.reduceat(
        sorted_entries.view(ENTRY_DTYPE)["size"], group_starts
    )
    return merged


def _digest(text: Column) -> Column:
    return F.xxhash64(text)


def _tree_merge(digests: DataFrame, bits: int, digit_bits: int) -> DataFrame:
    """Return one `GROUP_SCHEMA` row for each text that occurs more than once."""
    runs = digests.mapInArrow(partial(_build_leaf_runs, bits), RUN_SCHEMA)
    for resolved_bits in range(0, bits, digit_bits):
        runs = _exchange(
            runs, bits, open_bits=max(0, bits - resolved_bits - digit_bits)
        )
    return runs.groupBy("node").applyInArrow(_find_duplicate_groups, GROUP_SCHEMA)


def _build_leaf_runs(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort each batch into a run and assign it to a leaf node by hash."""
    for batch in filter(len, batches):
        entries = np.ones(len(batch), ENTRY_DTYPE)
        for name in ("digest", "n_bytes", "row_no"):
            entries[name] = batch[name].to_numpy()
        entries["sha256"] = unpack_bytes(batch["sha256"])[0].view("V32")
        ids = batch["doc_id"].cast(pa.int64())
        entries["no_id"] = ids.is_null().to_numpy(zero_copy_only=False)
        entries["doc_id"] = ids.fill_null(0).to_numpy().view(np.uint64) ^ SIGN_BIT
        run = merge_runs([entries.tobytes()]).tobytes()
        yield pa.record_batch(
            {"node": [xxhash.xxh64_intdigest(run) % 2**bits], "run": [run]}
        )


def _exchange(runs: DataFrame, bits: int, open_bits: int) -> DataFrame:
    """Run one shuffle round: merge each node's runs and repartition them by digest prefix.

    Each target node id shares its lowest ``open_bits`` bits with the source node id.
    """

    def merge_and_partition(received: pa.Table) -> pa.Table:
        merged = merge_runs(received["run"].to_pylist())
        owner_nodes = (merged["digest"] >> (64 - bits)).astype(np.int64)
        target_nodes = (
            owner_nodes >> open_bits << open_bits
            | received["node"][0].as_py() % 2**open_bits
        )
        starts = find_run_starts(target_nodes)
        partitions = [partition.tobytes() for partition in np.split(merged, starts[1:])]
        return pa.table({"node": target_nodes[starts], "run": partitions})

    return runs.groupBy("node").applyInArrow(merge_and_partition, RUN_SCHEMA)


def _find_duplicate_groups(received: pa.Table) -> pa.Table:
    merged = merge_runs(received["run"].to_pylist())
    groups = merged[merged["size"] > 1]
    ids = (groups["doc_id"] ^ SIGN_BIT).astype(np.int64)
    return pa.table(
        {
            "sha256": pack_bytes(groups["sha256"].copy(), np.arange(len(groups) + 1)),
            "keep_id": pa.array(ids, mask=groups["no_id"] == 1),
            "keep_row": groups["row_no"].astype(np.int64),
            "group_size": groups["size"].astype(np.int64),
        }
    )
