"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Searching every tree with every fingerprint would take quadratic time, so fingerprints are sharded
by content. If a set of bits is split into ``radius + 1`` blocks, two fingerprints within the radius
match on at least one whole block. Fingerprints that match on a block form a bucket, called a
*cell*, and each shard holds several cells. Oversized cells are split recursively on the bits where
their members still differ. This keeps trees small at any scale without missing any matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reeltag.llm.arrays import pack_lists
from reeltag.llm.batches import map_column_in_arrow
from reeltag.llm.bk_tree import BkTree, build_bk_tree, search
from reeltag.llm.components import EDGE_SCHEMA, contract_edges, find_roots
from reeltag.llm.documents import unique_row_id, text_bytes, text_hash, select_texts
from reeltag.operators.joins import LookupTable
from reeltag.runtime import union_all
from reeltag.sources.storage import materialize

SHINGLE_SEED = 42

# Number of shingle hashes unpacked into bits per batch.
VOTE_BATCH_SHINGLES = 2**15

# Maximum number of fingerprints per cell, and the target number per shard.
CELL_CAPACITY = 4096

# Fingerprints per batched tree search. The blocks of a dense shard are spread across tasks.
PROBE_BLOCK = 256

TREE_SCHEMA = "shard long, fingerprints array<long>, edges array<long>"


def mark_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance ``radius``.

    Returns one row per document with ``doc_id``, its `fingerprint`, its group's minimum id as
    ``component_id``, ``group_size``, ``kept`` and ``text_hash``. Texts are read once and never
    shuffled, and fingerprints are deduplicated before the search.

    Null and empty texts have fingerprint zero, which is matched like any other. Long texts are not
    truncated, and a tied bit vote yields 0. Exactly one row per group is kept, even with duplicate
    ids or duplicate rows. Null ids sort last. Extra columns are ignored, and an empty input
    produces an empty result.
    """
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError("shingles need a word, and the radius must be from 0 to 63")

    def compute_fingerprints(texts: pa.BinaryArray) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    df = select_texts(docs, "doc_id").select(
        unique_row_id(), "doc_id", text_hash(), text_bytes()
    )
    df = materialize(
        map_column_in_arrow(df, "text", compute_fingerprints, "fingerprint long")
    )
    roots = find_roots(link_fingerprints(df.select("fingerprint"), radius))
    roots = LookupTable(roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"])
    df = roots.join(df, "row_no", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )

    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_no")
    groups = df.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("size")
    )
    canonical = F.coalesce("first", sort_key)
    return (
        LookupTable(groups.filter(F.col("size") > 1), ["root"])
        .join(df, "row_no", "left")
        .select(
            "doc_id",
            "fingerprint",
            canonical["doc_id"].alias("component_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            (canonical["row_no"] == F.col("row_no")).alias("kept"),
            "text_hash",
        )
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: a bit is 1 if set in over half the XXH64 shingle hashes.

    Words are split on ASCII whitespace, ASCII-lowercased and joined with spaces. Repeated shingles
    count once per occurrence. A text shorter than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SHINGLES):
        bits = np.unpackbits(hashes[start : start + VOTE_BATCH_SHINGLES].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def link_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return `EDGE_SCHEMA` edges connecting ``fingerprint`` values within the radius.

    The edges yield the same connected components as the full set of matching pairs. Trees are
    built on the executors. They are broadcast to the search tasks if their measured size allows
    it; otherwise they are shuffle-joined to their probe blocks.
    """
    n_shards = max(1, math.ceil(fingerprints.count() * (radius + 1) / CELL_CAPACITY))
    members = _assign_shards(materialize(fingerprints.distinct()), radius, n_shards)
    trees = LookupTable(
        members.groupBy("shard").applyInArrow(_build_shard_tree, TREE_SCHEMA), ["shard"]
    )
    block_starts = F.sequence(F.lit(1), F.size("fingerprints"), F.lit(PROBE_BLOCK))
    blocks = F.transform(
        block_starts, lambda start: F.slice("fingerprints", start, PROBE_BLOCK)
    )
    probes = trees.table.select("shard", F.explode(blocks).alias("probes")).repartition(
        "probes"
    )
    return trees.join(probes, "probes").mapInArrow(
        partial(_probe_trees, radius), EDGE_SCHEMA
    )


def _assign_shards(
    distinct_fingerprints: DataFrame, radius: int, n_shards: int
) -> DataFrame:
    """Return ``shard``, ``cell`` and ``fingerprint`` rows, splitting cells over `CELL_CAPACITY`."""
    n_blocks = radius + 1
    masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    signed_masks = np.array(masks, np.uint64).view(np.int64)
    pending_df = distinct_fingerprints.withColumns(
        {"cell": F.lit(0), "masks": F.lit(signed_masks)}
    )
    levels = []
    while True:
        blocks = pending_df.select(
            "cell", "fingerprint", F.explode("masks").alias("mask")
        )
        cell_id = F.xxhash64(
            "cell", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        members = blocks.select(cell_id.alias("cell"), "fingerprint")
        differing_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        cell_stats = members.groupBy("cell").agg(
            F.count("*").alias("size"), differing_bits.alias("bits")
        )
        # If at most `radius` bits differ, all members match each other and the cell cannot be split.
        oversized_df = cell_stats.filter(
            (F.col("size") > CELL_CAPACITY) & (F.bit_count("bits") > radius)
        )
        cells_to_split = LookupTable(
            oversized_df.withColumn("masks", _dealt(F.col("bits"), n_blocks)), ["cell"]
        )
        shard_id = F.xxhash64(F.lit(len(levels)), F.pmod("cell", F.lit(n_shards)))
        levels.append(
            cells_to_split.join(members, "fingerprint", "left_anti").withColumn(
                "shard", shard_id
            )
        )
        if cells_to_split.is_empty:
            return union_all(levels)
        pending_df = materialize(
            cells_to_split.join(members, "fingerprint").drop("size", "bits")
        )
        n_shards = math.ceil(pending_df.count() * n_blocks / CELL_CAPACITY)


def _dealt(bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``n_blocks`` masks."""
    single_bit_masks = F.lit(1 << np.arange(64, dtype=np.int64))
    set_bits = F.filter(single_bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, index: index % n_blocks == block)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), build_mask)


def _build_shard_tree(members: pa.Table) -> pa.Table:
    """Build a shard's BK-tree if needed, skipping singleton cells, which have no candidate pairs."""
    _, cell_indices, cell_sizes = np.unique(
        members["cell"], return_inverse=True, return_counts=True
    )
    tree = build_bk_tree(
        np.unique(members["fingerprint"].to_numpy()[cell_sizes[cell_indices] > 1])
    )
    list_columns = {
        name: pack_lists(array, [0, len(array)])
        for name, array in tree._asdict().items()
    }
    return pa.table({"shard": members["shard"][:1], **list_columns}).filter(
        [len(tree.edges) > 0]
    )


def _probe_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(batch["probes"], batch["fingerprints"], batch["edges"]):
            probes, *tree_arrays = (field.values.to_numpy() for field in row)
            yield contract_edges(search(BkTree(*tree_arrays), probes, radius))
