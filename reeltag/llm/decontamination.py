"""Detect benchmark contamination in documents with SimHash, using only DataFrame functions.

1. Compute a 64-bit SimHash of the shingles in every document window that is as long as some item.
2. Use multi-index hashing to find all items of that length within the Hamming radius.
3. Verify each candidate with the exact weighted Jaccard similarity of the shingles.

Nearly all windows in a corpus overlap so little with the benchmark that step 3 is certain to
reject them. `_tiles` prunes those before fingerprinting, without affecting the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.llm.documents import text_hash, select_texts
from reeltag.operators.joins import LookupTable
from reeltag.runtime import union_all
from reeltag.sources.storage import checkpoint

# Target total broadcast size per corpus scan. Larger benchmarks are split across multiple scans.
INDEX_BYTES = 128 * 2**20
INDEX_ROW_BYTES = 64

DOC_KEY_COLUMNS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class MatchSettings:
    """Criteria for matching a document window to a benchmark item.

    Attributes:
        shingle_words: Number of words per shingle.
        min_similarity: Minimum weighted Jaccard similarity, with shingles weighted by count.
        radius: Maximum Hamming distance between fingerprints. At a similarity of 0.8 the distance
            averages 10 and is at most 17 in over 99% of cases.
        n_blocks: Number of index blocks. Within the radius, at least one block differs by at most
            ``radius // n_blocks`` bits, so an item is indexed under all such block variants.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    n_blocks: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1 or not 2 <= self.n_blocks <= 64:
            raise ValueError(
                "the similarity must be in (0, 1], and the blocks from 2 to 64"
            )

    @property
    def block_radius(self) -> int:
        return self.radius // self.n_blocks

    @property
    def blocks(self) -> list[range]:
        """The range of bit positions in each block."""
        boundaries = [64 * i // self.n_blocks for i in range(self.n_blocks + 1)]
        return [range(start, stop) for start, stop in pairwise(boundaries)]

    def flips(self, block: range) -> list[int]:
        """Return all XOR masks that flip up to `block_radius` bits of a block's value."""
        bits = [1 << position for position in range(len(block))]
        return [
            sum(subset)
            for n in range(self.block_radius + 1)
            for subset in combinations(bits, n)
        ]

    def sure_run(self, size: int) -> int:
        """Return how many consecutive shingles a match must share with a ``size``-shingle item."""
        threshold = self.min_similarity * (1 - 1e-12)
        run_lengths = []
        for length in range(math.ceil(threshold * size), size + 1):
            min_overlap = math.ceil(threshold * (size + length) / (1 + threshold))
            run_lengths.append(math.ceil(min_overlap / (length - min_overlap + 1)))
        return min(run_lengths)


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Flag whether each document contains a benchmark item, according to `find_matches`.

    Returns ``doc_id``, ``contaminated``, ``n_items``, the ``item_id``, ``similarity`` and
    ``first_word`` of the best match, ``kept`` and ``text_hash``. Ties are broken by the smallest
    item id, then by the earliest position.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Long texts are
    searched in full. Rows with a null or duplicate id are evaluated on their own text. Other
    columns are ignored, and empty input gives an empty result.
    """
    sort_key = F.struct(
        (-F.col("similarity")).alias("rank"), "item_id", "first_word", "similarity"
    )
    matches = find_matches(docs, benchmark, settings).withColumn(
        "key", F.struct(*DOC_KEY_COLUMNS)
    )
    best_per_item = matches.groupBy("key", "item_id").agg(F.min(sort_key).alias("best"))
    best_per_doc = best_per_item.groupBy("key").agg(
        F.min("best").alias("best"), F.count("*").alias("n_items")
    )
    doc_keys = docs.select(F.struct("doc_id", text_hash()).alias("key"))
    return (
        LookupTable(best_per_doc, ["key"])
        .join(doc_keys, "key", "left")
        .select(
            "key.doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            "best.similarity",
            "best.first_word",
            F.col("best").isNull().alias("kept"),
            "key.text_hash",
        )
    )


def find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Find every document window that matches an item in ``benchmark`` (``item_id``, ``text``).

    Words are lowercased runs of letters, marks and digits. A document shorter than an item is
    treated as one window. Items shorter than a shingle never match. Returns ``doc_id``,
    ``text_hash``, ``item_id``, ``first_word`` (0-based), ``n_words``, ``distance``, ``similarity``.
    """
    items = checkpoint(_fingerprint_items(benchmark, settings))
    n_variants = sum(len(settings.flips(block)) for block in settings.blocks)
    n_rows = items.agg(F.sum(F.col("size") + n_variants)).first()[0] or 1
    n_shards = math.ceil(n_rows * INDEX_ROW_BYTES / INDEX_BYTES)
    corpus = select_texts(docs, "doc_id").select(
        "doc_id", text_hash(), _extract_words().alias("words")
    )
    shard_id = F.pmod(F.xxhash64("item_no"), F.lit(n_shards))
    return union_all(
        _find_broadcast_matches(corpus, items.filter(shard_id == n), settings)
        for n in range(n_shards)
    )


def _find_broadcast_matches(
    corpus: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Find matches for a set of items that is small enough to broadcast."""
    sizes = sorted(row.size for row in items.select("size").distinct().collect()) or [1]
    run = min(map(settings.sure_run, sizes))
    windows = _fingerprint_windows(
        _tiles(corpus, items, sizes[-1], run, settings), sizes, run, settings
    )
    candidates = join_within_radius(windows, items, settings)
    item_shingles = items.select("item_no", "item_id", "item_shingles", "repeats")
    window_shingles = F.slice("shingles", F.col("start") + 1, F.col("length"))
    pairs = candidates.join(F.broadcast(item_shingles), "item_no").withColumn(
        "window", window_shingles
    )

    def add_repeat_overlap(acc: Column, repeat: Column) -> Column:
        count_in_window = F.size("window") - F.size(
            F.array_remove("window", repeat["shingle"])
        )
        return acc + F.greatest(F.least(count_in_window, repeat["count"]) - 1, F.lit(0))

    distinct_overlap = F.size(F.array_intersect("window", "item_shingles")).cast("long")
    pairs_with_overlap = pairs.withColumn(
        "shared", F.aggregate("repeats", distinct_overlap, add_repeat_overlap)
    )
    similarity = F.col("shared") / (F.col("size") + F.col("length") - F.col("shared"))
    return pairs_with_overlap.select(
        *DOC_KEY_COLUMNS,
        "item_id",
        (F.col("offset") + F.col("start")).alias("first_word"),
        (F.col("length") + settings.shingle_words - 1).alias("n_words"),
        "distance",
        similarity.alias("similarity"),
    ).filter(F.col("similarity") >= settings.min_similarity)


def join_within_radius(
    windows: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Join windows to items of the same ``size`` within the Hamming radius, once per pair."""

    def extract_block(fingerprint: Column, block: range) -> Column:
        return F.shiftrightunsigned(fingerprint, block.start).bitwiseAND(
            2 ** len(block) - 1
        )

    def generate_variants(block: range) -> Column:
        block_value = extract_block(F.col("item_fingerprint"), block)
        return F.transform(
            F.lit(settings.flips(block)), lambda mask: block_value.bitwiseXOR(mask)
        )

    index_columns = ["item_no", "size", "item_fingerprint"]
    variants_by_block = F.posexplode(
        F.array(*map(generate_variants, settings.blocks))
    ).alias("block", "values")
    index = (
        items.select(*index_columns, variants_by_block)
        .withColumn("value", F.explode("values"))
        .drop("values")
    )
    block_values = F.array(
        *(extract_block(F.col("fingerprint"), block) for block in settings.blocks)
    )
    probes = windows.select("*", F.posexplode(block_values).alias("block", "value"))

    # A pair can match on several blocks; deduplicate by keeping only the first matching block.
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    block_matches = [
        F.bit_count(extract_block(diff_bits, b)) <= settings.block_radius
        for b in settings.blocks
    ]
    first_matching_block = F.coalesce(
        *(F.when(is_match, n) for n, is_match in enumerate(block_matches))
    )
    return (
        probes.join(F.broadcast(index), ["size", "block", "value"])
        .withColumn("distance", F.bit_count(diff_bits))
        .filter(
            (F.col("distance") <= settings.radius)
            & (F.col("block") == first_matching_block)
        )
    )


def _fingerprint_items(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Compute each item's shingle count, fingerprint, distinct shingles and repeated shingles."""
    items = benchmark.select(
        F.monotonically_increasing_id().alias("item_no"),
        "item_id",
        _extract_words().alias("words"),
    )
    shingles = _explode_positions(checkpoint(items), 1, settings).withColumn(
        "shingle", _shingle_hash(F.col("position"), settings)
    )
    shingle_counts = shingles.groupBy("item_no", "item_id", "shingle").count()
    size = F.sum("count")
    bit_counts = [
        F.sum(F.getbit("shingle", F.lit(bit)) * F.col("count")) for bit in range(64)
    ]
    bits = (
        F.shiftleft((2 * count > size).cast("long"), bit)
        for bit, count in enumerate(bit_counts)
    )
    repeated_shingle = F.when(F.col("count") > 1, F.struct("shingle", "count"))
    return shingle_counts.groupBy("item_no", "item_id").agg(
        size.cast("int").alias("size"),
        reduce(lambda acc, x: acc.bitwiseOR(x), bits).alias("item_fingerprint"),
        F.collect_list("shingle").alias("item_shingles"),
        F.collect_list(repeated_shingle).alias("repeats"),
    )


def _tiles(
    corpus: DataFrame,
    items: DataFrame,
    max_item_size: int,
    run: int,
    settings: MatchSettings,
) -> DataFrame:
    """Return the document segments (tiles) that may contain ``run`` consecutive benchmark shingles.

    A tile covers the windows that start in the ``max_item_size`` positions from its ``offset``, and
    holds the ``words`` for twice as many shingles. ``first_run`` and ``last_run`` are positions
    relative to the tile. Only tiles are shuffled, so a long document is spread across many tasks.
    """
    benchmark_shingles = F.broadcast(
        items.select(F.explode("item_shingles").alias("shingle")).distinct()
    )
    hits = _explode_positions(corpus, run, settings)
    for run_offset in sorted({0, run - 1}):
        join_condition = _shingle_hash(
            F.col("position") + run_offset, settings
        ) == F.col("shingle")
        hits = hits.join(benchmark_shingles, join_condition, "left_semi")
    tile_offset = F.col("position") - F.col("position") % max_item_size
    tile_hits = hits.withColumn(
        "offset",
        F.explode(
            F.array(F.greatest(tile_offset - max_item_size, F.lit(0)), tile_offset)
        ),
    )
    words = F.slice(
        "words", F.col("offset") + 1, 2 * max_item_size + settings.shingle_words - 2
    )
    relative_position = F.col("position") - F.col("offset")
    tiles = tile_hits.groupBy(*DOC_KEY_COLUMNS, "offset", words.alias("words")).agg(
        F.min(relative_position).alias("first_run"),
        F.max(relative_position).alias("last_run"),
    )
    # Tiles are small but compute-heavy, so prevent AQE from coalescing their partitions by size.
    n_partitions = int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiles.repartition(n_partitions, *DOC_KEY_COLUMNS, "offset")


def _fingerprint_windows(
    tiles: DataFrame, sizes: list[int], run: int, settings: MatchSettings
) -> DataFrame:
    """Add ``size``, ``start``, ``length`` and ``fingerprint`` for windows that can contain a run.

    SimHash bit counts are differences of prefix sums, so the cost per window is independent of its
    size. The 64 sums are packed into ``lane_bits`` longs of ``lane_bits``-bit counters: long ``k``
    counts bits ``k``, ``k + lane_bits`` and so on. Two spare bits per counter prevent overflow.
    """
    lane_bits = next(bits for bits in (8, 16, 32) if sizes[-1] < 2 ** (bits - 2))
    low_bit_mask = sum(1 << bit for bit in range(0, 64, lane_bits))

    def append_prefix_sum(prefix_sums: Column, shingle: Column) -> Column:
        previous_sums = F.element_at(prefix_sums, -1)
        next_sums = [
            previous_sums[k] + F.shiftrightunsigned(shingle, k).bitwiseAND(low_bit_mask)
            for k in range(lane_bits)
        ]
        return F.concat(prefix_sums, F.array(F.array(*next_sums)))

    positions = F.sequence(F.lit(0), F.size("words") - settings.shingle_words)
    initial_sums = F.array(F.array_repeat(F.lit(0).cast("long"), lane_bits))
    sized_tiles = (
        tiles.withColumn(
            "shingles",
            F.transform(positions, lambda position: _shingle_hash(position, settings)),
        )
        .withColumn(
            "sums", F.flatten(F.aggregate("shingles", initial_sums, append_prefix_sum))
        )
        .withColumn("size", F.explode(F.lit(sizes)))
    )
    n_shingles = F.size("shingles")
    size = F.col("size")
    sized_tiles = sized_tiles.withColumn(
        "length",
        F.when(F.col("offset") == 0, F.least(size, n_shingles)).otherwise(size),
    )
    start = F.col("start")
    length = F.col("length")
    prefix_sums = F.col("sums")
    min_start = F.greatest(F.col("first_run") + run - length, F.lit(0))
    max_start = F.least("last_run", F.lit(sizes[-1] - 1), n_shingles - length)
    starts = F.when(min_start <= max_start, F.sequence(min_start, max_start))

    # With this bias, a counter's second-highest bit is set if and only if its count is a majority.
    majority_bias = (2 ** (lane_bits - 2) - 1 - F.shiftright(length, 1)) * F.lit(
        low_bit_mask
    )
    packed_counts = [
        prefix_sums[(start + length) * lane_bits + k]
        - prefix_sums[start * lane_bits + k]
        for k in range(lane_bits)
    ]
    bits = (
        F.shiftleft(
            F.shiftrightunsigned(counts + majority_bias, lane_bits - 2).bitwiseAND(
                low_bit_mask
            ),
            k,
        )
        for k, counts in enumerate(packed_counts)
    )
    fingerprint = reduce(lambda acc, x: acc.bitwiseOR(x), bits)
    return sized_tiles.withColumn("start", F.explode(starts)).withColumn(
        "fingerprint", fingerprint
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingle_hash(position: Column, settings: MatchSettings) -> Column:
    """Hash the shingle that starts at ``position`` in ``words``."""
    return F.xxhash64(
        *(F.get("words", position + n) for n in range(settings.shingle_words))
    )


def _explode_positions(df: DataFrame, run: int, settings: MatchSettings) -> DataFrame:
    """Emit one row per ``position`` in ``words`` at which ``run`` consecutive shingles start."""
    last_position = F.size("words") - (settings.shingle_words + run - 1)
    return df.withColumn(
        "position",
        F.explode(F.when(last_position >= 0, F.sequence(F.lit(0), last_position))),
    )
