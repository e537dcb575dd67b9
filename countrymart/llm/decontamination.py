"""Detect exact and near-duplicate copies of benchmark items in training documents.

An item *leaks* into a document if any document window with the same word count as the item has a weighted
Jaccard similarity of at least ``threshold`` with it, computed over multisets of word shingles. Words are
lowercased runs of letters and digits. Shingles shared by many items, such as a prompt, are down-weighted.

1. Compute a 64-bit SimHash for every item-sized sliding window. Only benchmark shingles are used as
   features, and windows with too few of them to reach the threshold are skipped.
2. Look up all items of that size within the Hamming ``radius``, using a multi-index over fingerprint blocks
   (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
3. Verify each candidate by computing its exact similarity.

The implementation is pure Spark SQL. As long as the benchmark shingles can be broadcast, texts are scanned
once and only occurrences of those shingles (*hits*) are shuffled. Text spans are deduplicated by their
*pattern* of hits, so a passage found in a third of all documents costs little more than one in a few hundred.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_prepend,
    array_repeat,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from countrymart.functions.arrays import array_literal
from countrymart.llm.documents import (
    broadcast_or_salted_join,
    document_key,
    index_array,
    shingle_hash,
    wrap_rows_in_struct,
)
from countrymart.llm.simhash import FINGERPRINT_BITS, PackedVoteCounter
from countrymart.operators.joins import salted_join, repartition_if_small
from countrymart.operators.reshape import compute_once
from countrymart.sources.scratch import materialize, materialize_with_metrics

WORD = r"[\p{L}\p{M}\p{N}]+"

# Weight of a shingle found in at most one item. Each doubling of the item count subtracts 1, to a minimum of 1.
FULL_WEIGHT = 8

_SIZE = ["width", "length"]


@dataclass(frozen=True)
class LeakSearchConfig:
    """Similarity criteria and fingerprint search parameters for leak detection.

    Exact copies are always found. At a similarity of 0.8, the window and item fingerprints differ by about
    7 bits, and their distance exceeds the default ``radius`` in about 3 out of 1,000 cases.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 14
    blocks: int = 5

    @property
    def block_radius(self) -> int:
        """Per-block radius: fingerprints within ``radius`` differ by at most this many bits in some block."""
        return self.radius // self.blocks

    def block_bits(self) -> list[range]:
        return [
            range(
                FINGERPRINT_BITS * i // self.blocks,
                FINGERPRINT_BITS * (i + 1) // self.blocks,
            )
            for i in range(self.blocks)
        ]

    def flips(self, num_bits: int) -> list[int]:
        """Return all XOR masks that flip at most ``block_radius`` bits in a block of ``num_bits`` bits."""
        bit_combinations = (
            positions
            for count in range(self.block_radius + 1)
            for positions in combinations(range(num_bits), count)
        )
        return [sum(1 << bit for bit in positions) for positions in bit_combinations]

    def block_values(self, fingerprint: Column) -> list[Column]:
        return [
            shiftrightunsigned(fingerprint, bits.start).bitwiseAND((1 << len(bits)) - 1)
            for bits in self.block_bits()
        ]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the best window per document (``doc_id``, ``text``) and leaked item (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, ``similarity``, and the window's ``start_word`` (zero-based) and
    ``n_words``. Ties go to the earliest window. Items shorter than a shingle must appear in full. Texts that
    are null or have no words never match, duplicate rows count once, and null ids are preserved.
    """
    leaks = _match_benchmark_items(docs, benchmark, search)
    return leaks.select("key.doc_id", "item_id", "similarity", "start_word", "n_words")


def flag_documents(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return a ``contaminated`` flag and the ``leaks`` (see :func:`find_leaks`) for each row of ``docs``."""
    leak = struct("item_id", "similarity", "start_word", "n_words")
    leaks_by_doc = (
        _match_benchmark_items(docs, benchmark, search)
        .groupBy("key")
        .agg(sort_array(collect_list(leak)).alias("leaks"))
    )
    flagged = broadcast_or_salted_join(
        docs.select(document_key()), materialize(leaks_by_doc, "leaks"), ["key"], "left"
    )
    return flagged.select(
        "key.doc_id", isnotnull("leaks").alias("contaminated"), "leaks"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_leaks` detects a leak, leaving the rest unchanged."""
    contaminated_keys = materialize(
        _match_benchmark_items(docs, benchmark, search).select("key").distinct(),
        "contaminated",
    )
    return broadcast_or_salted_join(
        wrap_rows_in_struct(docs).select(document_key(), "row"),
        contaminated_keys,
        ["key"],
        "left_anti",
    ).select("row.*")


def hamming_join(
    probes: DataFrame, entries: DataFrame, on: list[str], search: LeakSearchConfig
) -> DataFrame:
    """Join probes to entries that match on the ``on`` columns and are within the Hamming radius.

    Both inputs need a 64-bit ``fingerprint``. For each block, an entry is indexed under every value within
    the block radius of its own, so a probe needs only one lookup per block. Each pair is emitted once, by
    its first matching block.
    """

    def explode_blocks(df: DataFrame) -> DataFrame:
        values = array(*search.block_values(col("fingerprint")))
        return df.select("*", posexplode(values).alias("block", "value"))

    flip_masks = array_literal(
        [search.flips(len(bits)) for bits in search.block_bits()],
        "array<array<bigint>>",
    )
    expanded_entries = explode_blocks(entries).withColumn(
        "flip", explode(get(flip_masks, "block"))
    )
    index = expanded_entries.withColumn(
        "value", col("value").bitwiseXOR(col("flip"))
    ).drop("flip")
    index = materialize(
        index.withColumnRenamed("fingerprint", "listed"), "hamming_index"
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("listed"))
    first_matching_block = coalesce(
        *(
            when(bit_count(bits) <= search.block_radius, i)
            for i, bits in enumerate(search.block_values(diff_bits))
        )
    )
    candidates = broadcast_or_salted_join(
        explode_blocks(probes), index, [*on, "block", "value"], "inner"
    )
    matches = candidates.filter(
        (bit_count(diff_bits) <= search.radius) & (col("block") == first_matching_block)
    )
    return matches.drop("block", "value", "listed")


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    size = struct(*_SIZE)
    items, (sizes,) = materialize_with_metrics(
        _item_shingles(benchmark, search), "items", collect_set(size)
    )
    sizes = sorted(map(tuple, sizes)) or [(search.shingle_words, 1)]
    benchmark_shingles = materialize(
        items.select("shingle", "weight").distinct(), "known_shingles"
    )
    hits = broadcast_or_salted_join(
        _document_shingles(docs, {width for width, _ in sizes}),
        benchmark_shingles,
        ["shingle"],
        "inner",
    )
    tiles = materialize(_group_hits_into_tiles(hits, sizes, search), "tiles")
    patterns = materialize(tiles.drop("key", "origin").distinct(), "patterns")
    matches = materialize(_best_windows(patterns, items, sizes, search), "matches")
    tile_matches = broadcast_or_salted_join(
        tiles.select("key", "origin", "pattern"), matches, ["pattern"], "inner"
    )
    windows = tile_matches.withColumn("start_word", col("origin") + col("start_word"))
    return _select_best_windows(windows, "key")


def _best_windows(
    patterns: DataFrame,
    items: DataFrame,
    sizes: list[tuple[int, int]],
    search: LeakSearchConfig,
) -> DataFrame:
    """Return the best matching window for each pattern and leaked item."""
    vote_counter = PackedVoteCounter.holding(2 * _tile_stride(sizes) * FULL_WEIGHT)
    weight = col("times") * col("weight")
    item_fingerprints = items.groupBy("item", *_SIZE).agg(
        vote_counter.fingerprint(
            [F.sum(vote) for vote in vote_counter.votes(col("shingle"), weight)]
        ).alias("fingerprint"),
        F.sum(weight).alias("item_weight"),
    )
    prefix_sums = _with_vote_prefix_sums(
        repartition_if_small(patterns, "pattern"), vote_counter
    )
    candidates = hamming_join(
        _fingerprint_windows(prefix_sums, sizes, vote_counter, search),
        item_fingerprints,
        _SIZE,
        search,
    )
    matches = _with_similarity(candidates, patterns, items).filter(
        col("similarity") >= search.threshold
    )
    window_cols = {
        "item_id": col("item.item_id"),
        "start_word": col("start"),
        "n_words": expr("length + width - 1"),
    }
    return _select_best_windows(matches.withColumns(window_cols), "pattern")


def _select_best_windows(windows: DataFrame, group_col: str) -> DataFrame:
    """Select the most similar window per ``group_col`` and item, breaking ties by earliest start."""
    ranking_key = struct(
        "similarity", (-col("start_word")).alias("earliness"), "start_word", "n_words"
    )
    best = windows.groupBy(group_col, "item_id").agg(F.max(ranking_key).alias("best"))
    return best.select(group_col, "item_id", "best.*").drop("earliness")


def _extract_words() -> Column:
    return regexp_extract_all(lower(coalesce("text", lit(""))), lit(WORD), 0)


def _explode_shingles(df: DataFrame, widths: set[int]) -> DataFrame:
    """Explode ``words`` into ``width``-word shingles, adding their position (``place``) and count (``length``)."""
    hashes_by_width = (
        when(col("width") == n, shingle_hash("words", col("place"), n))
        for n in sorted(widths)
    )
    # Make the hash non-nullable so that Spark does not recompute it for a join's null check.
    shingle = coalesce(*hashes_by_width, lit(0))
    with_length = df.withColumn("length", F.size("words") - col("width") + 1)
    return with_length.withColumn(
        "place", explode(index_array(col("length")))
    ).withColumn("shingle", shingle)


def _document_shingles(docs: DataFrame, widths: set[int]) -> DataFrame:
    tokenized = compute_once(
        docs.select(document_key(), "text"), {"words": _extract_words()}
    )
    with_width = tokenized.withColumn("width", explode(lit(sorted(widths))))
    shingles = _explode_shingles(with_width, widths)
    return shingles.select(
        "key", "width", col("length").alias("text_length"), "place", "shingle"
    )


def _item_shingles(benchmark: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Return each item's distinct shingles with their ``weight`` and frequency in the item (``times``)."""
    item_key = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
    tokenized = compute_once(
        benchmark.select(item_key, "text").distinct(), {"words": _extract_words()}
    )
    with_width = tokenized.withColumn(
        "width", least(F.size("words"), lit(search.shingle_words))
    ).filter("width > 0")
    shingles = _explode_shingles(with_width, set(range(1, search.shingle_words + 1)))
    shingle_counts = materialize(
        shingles.groupBy("item", *_SIZE, "shingle").agg(F.count("*").alias("times")),
        "item_shingles",
    )
    weight = greatest(FULL_WEIGHT + 1 - F.length(F.bin(F.count("*"))), lit(1))
    return salted_join(
        shingle_counts,
        shingle_counts.groupBy("shingle").agg(weight.alias("weight")),
        ["shingle"],
        "inner",
    )


def _tile_stride(sizes: list[tuple[int, int]]) -> int:
    """Return the stride between tiles, equal to the length of the longest item."""
    return max(length for _, length in sizes)


def _min_required_hits(length: Column, search: LeakSearchConfig) -> Column:
    """Return the minimum number of hits a window needs to reach the threshold.

    Non-benchmark shingles have full weight, so similarity is at most the fraction of shingles that are hits.
    """
    return greatest(ceil(length * search.threshold - 1e-9).cast("int"), lit(1))


def _group_hits_into_tiles(
    hits: DataFrame, sizes: list[tuple[int, int]], search: LeakSearchConfig
) -> DataFrame:
    """Group hits into overlapping tiles, limiting each row to twice the length of the longest item.

    A tile contains the ``hits`` of all windows starting in its first half, with positions relative to its
    ``origin``. ``room`` is the text length available to those windows. Tiles that differ only in key and
    origin share a ``pattern`` hash.
    """
    stride = _tile_stride(sizes)
    tile_origin = floor(col("place") / stride).cast("int") * stride
    tiled_hits = hits.withColumn(
        "origin", explode(array(tile_origin - stride, tile_origin))
    ).filter("origin >= 0")
    hit = struct((col("place") - col("origin")).alias("place"), "shingle", "weight")
    tiles = tiled_hits.groupBy("key", "width", "origin", "text_length").agg(
        collect_set(hit).alias("hits")
    )
    min_item_length = when(col("width") < search.shingle_words, 1).otherwise(
        min(
            (length for width, length in sizes if width == search.shingle_words),
            default=1,
        )
    )
    dense_tiles = tiles.filter(
        F.size("hits") >= _min_required_hits(min_item_length, search)
    ).withColumn("hits", sort_array("hits"))
    # A window with enough hits extends at most this far past them, so further text does not affect the pattern.
    max_padding = stride - _min_required_hits(lit(stride), search)
    available_length = least(
        col("text_length") - col("origin"), array_max("hits.place") + 1 + max_padding
    )
    candidate_tiles = dense_tiles.filter(
        array_min("hits.place") < stride + max_padding
    ).withColumns({"room": available_length, "is_short": col("text_length") < stride})
    pattern_cols = ["width", "room", "is_short", "hits"]
    digest = struct(
        xxhash64(*pattern_cols).alias("high"), F.hash(*pattern_cols).alias("low")
    )
    return candidate_tiles.select(
        "key", "origin", digest.alias("pattern"), *pattern_cols
    )


def _with_vote_prefix_sums(
    patterns: DataFrame, vote_counter: PackedVoteCounter
) -> DataFrame:
    """Replace each pattern's hits with their positions (``places``) and SimHash vote prefix sums (``votes``).

    ``votes[i]`` sums the first i hits, so the votes for any window take a single subtraction.
    """
    cumulative_window = (
        Window.partitionBy("pattern")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    votes = array(
        *(
            F.sum(vote).over(cumulative_window)
            for vote in vote_counter.votes(col("shingle"), col("weight"))
        )
    )
    group_cols = patterns.drop("hits").columns
    prefix_sums = patterns.select(*group_cols, inline("hits")).withColumn(
        "votes", votes
    )
    grouped = prefix_sums.groupBy(*group_cols).agg(
        sort_array(collect_list(struct("place", "votes"))).alias("hits")
    )
    zero_votes = array_repeat(lit(0).cast("bigint"), vote_counter.lane_bits)
    return grouped.select(
        *group_cols,
        col("hits.place").alias("places"),
        array_prepend("hits.votes", zero_votes).alias("votes"),
    )


def _fingerprint_windows(
    patterns: DataFrame,
    sizes: list[tuple[int, int]],
    vote_counter: PackedVoteCounter,
    search: LeakSearchConfig,
) -> DataFrame:
    """Return the ``start``, ``length`` and ``fingerprint`` of each item-sized window with enough hits."""
    lengths_by_width = [
        [length for width, length in sizes if width == n]
        for n in range(search.shingle_words + 1)
    ]
    length = col("length")
    first_hit_index = col("first")
    start = col("start")

    def get_position(hit_index: Column) -> Column:
        return get("places", hit_index)

    def backfill_hit_index(position: Column, hit_index: Column) -> Column:
        return array_repeat(
            hit_index, position - coalesce(get_position(hit_index - 1), lit(-1))
        )

    indexed = compute_once(
        patterns, {"hits_before": flatten(transform("places", backfill_hit_index))}
    )
    with_length = indexed.withColumn(
        "length",
        explode(get(array_literal(lengths_by_width, "array<array<int>>"), "width")),
    )
    min_hits = _min_required_hits(length, search)
    with_first_hit = with_length.withColumn(
        "first", explode(index_array(F.size("places") - min_hits + 1))
    )
    # Treat a text shorter than the item as a single window.
    last_start_in_text = greatest(col("room") - length, when(col("is_short"), 0))
    min_start = greatest(
        lit(0),
        get_position(first_hit_index - 1) + 1,
        get_position(first_hit_index + min_hits - 1) - length + 1,
    )
    max_start = least(
        lit(_tile_stride(sizes) - 1), get_position(first_hit_index), last_start_in_text
    )
    windows = with_first_hit.withColumn(
        "start", explode(when(min_start <= max_start, sequence(min_start, max_start)))
    )
    end_hit_index = coalesce(get("hits_before", start + length), F.size("places"))
    boundary_sums = compute_once(
        windows,
        {"before": get("votes", first_hit_index), "after": get("votes", end_hit_index)},
    )
    votes = [get("after", i) - get("before", i) for i in range(vote_counter.lane_bits)]
    fingerprinted = compute_once(
        boundary_sums, {"fingerprint": vote_counter.fingerprint(votes)}
    )
    return fingerprinted.select("pattern", "room", *_SIZE, "start", "fingerprint")


def _with_similarity(
    candidates: DataFrame, patterns: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute the weighted Jaccard ``similarity`` per window-item pair, truncating windows at the end of the text."""
    pair_cols = ["pattern", "item", "start", *_SIZE, "item_weight", "room"]
    # The join partitions by pattern, so the far more numerous exploded hits are aggregated without a shuffle.
    hits = candidates.join(
        patterns.select("pattern", "hits").hint("merge"), "pattern"
    ).select(*pair_cols, inline("hits"))
    window_hits = hits.filter(
        col("place").between(col("start"), col("start") + col("length") - 1)
    )
    shingle_counts = window_hits.groupBy(*pair_cols, "shingle", "weight").count()
    joined_counts = broadcast_or_salted_join(
        shingle_counts,
        items.select("item", "shingle", "times"),
        ["item", "shingle"],
        "left",
    )
    intersection_weight = F.sum(least("count", zeroifnull("times")) * col("weight"))
    non_benchmark_count = least("length", "room") - F.sum("count")
    window_weight = (
        F.sum(col("count") * col("weight")) + non_benchmark_count * FULL_WEIGHT
    )
    similarity = intersection_weight / (
        window_weight + col("item_weight") - intersection_weight
    )
    return joined_counts.groupBy(*pair_cols).agg(similarity.alias("similarity"))
