"""Self-join documents on the Jaccard similarity of their word shingles, with Bayesian pruning.

Two documents are *linked* if the similarity of their shingle sets meets the threshold. Texts are lowercased
and tokenized on ASCII whitespace. The method follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive
Hashing for Fast Similarity Search" (2012):

1. Deduplicate all documents with identical shingle sets into one *variant*.
2. Group variants that share a band of their MinHash signatures into an LSH bucket.
3. Within each bucket, compare signatures a few values at a time. Prune a pair once the posterior
   probability that it meets the threshold falls below the tolerance.
4. Fetch texts only for the remaining candidate pairs and verify their exact similarity.

Pairs are never materialized as rows. Large buckets are split into tiles of bounded size, and each tile returns
a link count and one connectivity-preserving edge per member. Very close near-duplicates in a large bucket skip
pairwise comparison: :mod:`~countrymart.llm.crowds` proves their links with one comparison each. Only more
distant members are compared against all others, and the tiles distribute that work across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from countrymart.llm import minhash
from countrymart.llm.batches import split_text_batches, rebatch_by_key
from countrymart.llm.crowds import find_cluster_cores, assign_candidate_clusters
from countrymart.llm.documents import (
    broadcast_or_salted_join,
    document_key,
    index_array,
    wrap_rows_in_struct,
)
from countrymart.llm.minhash import JaccardSearchConfig
from countrymart.operators.graphs import connected_components
from countrymart.operators.joins import salted_join
from countrymart.sources.scratch import materialize, materialize_with_metrics

_TILE = ["bucket", "low_block", "high_block"]
_TILE_SCHEMA = "bucket bigint, low_block int, high_block int"
_TILES_PER_BATCH = 500


def similarity_classes(
    docs: DataFrame, search: JaccardSearchConfig = JaccardSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each row of ``docs``.

    A class is a connected component of linked documents, identified by its smallest ``doc_id``. ``n_links``
    counts the other rows linked to the document, including copies and duplicate rows. A text shorter than a
    shingle is treated as one shingle, texts without words link only to identical texts, and null texts never
    link. Null ids sort last. Long texts are not truncated.
    """
    members, classes = _cluster_documents(docs, search, count_links=True)
    return salted_join(members, classes, ["digest"], "left").select(
        "key.doc_id",
        coalesce("root", "key").doc_id.alias("class_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, search: JaccardSearchConfig = JaccardSearchConfig()
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id``, unchanged, in each class from :func:`similarity_classes`."""
    members, classes = _cluster_documents(docs, search, count_links=False)
    is_canonical = (col("key") == col("root")).alias("stays")
    key_counts = (
        salted_join(members, classes, ["digest"], "inner")
        .groupBy("key", is_canonical)
        .count()
    )
    duplicate_keys, (num_duplicated_canonical_keys,) = materialize_with_metrics(
        key_counts.filter("NOT stays OR count > 1").drop("count"),
        "surplus",
        count_if("stays"),
    )
    keyed_docs = wrap_rows_in_struct(docs).select(document_key(), "row")
    deduplicated = broadcast_or_salted_join(
        keyed_docs, duplicate_keys, ["key"], "left_anti"
    )
    if num_duplicated_canonical_keys:
        deduplicated = deduplicated.union(
            broadcast_or_salted_join(
                keyed_docs, duplicate_keys.filter("stays"), ["key"], "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _cluster_documents(
    docs: DataFrame, search: JaccardSearchConfig, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Cluster documents into connected components of near-duplicates.

    Returns two DataFrames: each row's variant ``digest``, and each linked variant's component ``root``
    (plus ``n_links`` if ``count_links`` is set).
    """
    texts = docs.select(document_key(), "text")
    sketches = materialize(_compute_minhash_sketches(texts, search), "sketches")
    grouped = sketches.filter(isnotnull("digest")).groupBy(
        "digest", "shingles", "signature"
    )
    variants = grouped.agg(F.min("key").alias("key"), count("*").alias("copies"))
    variants = materialize(
        variants.withColumn("variant", monotonically_increasing_id()), "variants"
    )
    edges = _find_similarity_links(variants, texts, search, count_links)
    roots = connected_components(edges.select("key", "root")).withColumnRenamed(
        "node", "key"
    )
    degrees = edges.groupBy("key").agg(F.sum("links").alias("links"))
    classes = (
        variants.join(degrees, "key", "left")
        .join(roots, "key", "left")
        .select(
            "digest",
            coalesce("root", "key").alias("root"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
    )
    classes = classes.filter("n_links > 0")
    return sketches.select("key", "digest"), (
        classes if count_links else classes.drop("n_links")
    )


def _find_similarity_links(
    variants: DataFrame,
    texts: DataFrame,
    search: JaccardSearchConfig,
    count_links: bool,
) -> DataFrame:
    """Return each linked member's ``key``, link count (``links``) and local ``root``, per core or tile."""
    is_oversized = col("load") > search.block_shingles
    members, (num_oversized_bucket_rows,) = materialize_with_metrics(
        _build_lsh_buckets(variants, search), "members", count_if(is_oversized)
    )
    cores = variants.selectExpr(
        "variant", "key", "variant AS core", "key AS root", "copies AS links"
    ).limit(0)
    if num_oversized_bucket_rows:
        cluster_texts = _join_candidate_texts(
            materialize(
                assign_candidate_clusters(members.filter(is_oversized)), "crowds"
            ),
            variants,
            texts,
        )
        cores = find_cluster_cores(
            materialize(cluster_texts, "crowd_texts"), search, all_linked=count_links
        )
    candidates = materialize(
        _prune(
            _assign_tiles(members, variants, cores.select("variant", "core"), search),
            search,
        ),
        "hopeful",
    )
    verified = materialize(
        _verify_candidates(_join_candidate_texts(candidates, variants, texts), search),
        "verified",
    )
    return verified.unionByName(cores.select(verified.columns))


def _compute_minhash_sketches(
    texts: DataFrame, search: JaccardSearchConfig
) -> DataFrame:
    def compute_digest(shingles: np.ndarray, text: pa.Scalar) -> bytes | None:
        if len(shingles):
            return xxhash.xxh3_128_digest(shingles)
        return xxhash.xxh3_128_digest(text.as_py().encode()) if text.is_valid else None

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches, minhash.CHUNK_BYTES):
            shingle_sets = minhash.build_shingle_sets(
                chunk["text"], search.shingle_words
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "digest": pa.array(
                        map(compute_digest, shingle_sets, chunk["text"]), pa.binary()
                    ),
                    "shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "signature": [
                        row.tobytes()
                        for row in minhash.compute_signatures(
                            shingle_sets, search.values
                        )
                    ],
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        f"key {_key_type(texts)}, digest binary, shingles bigint, signature binary",
    )


def _key_type(df: DataFrame) -> str:
    return df.schema["key"].dataType.simpleString()


def _build_lsh_buckets(variants: DataFrame, search: JaccardSearchConfig) -> DataFrame:
    """Return members of non-singleton LSH buckets with their block-sizing ``weight`` and the bucket's total ``load``.

    Similar texts collide in many bands. Buckets with identical members are deduplicated to the first band,
    since the others add no new pairs.
    """
    band_bytes = search.band_values * minhash.SIGNATURE_DTYPE.itemsize
    band_signature = substring(
        "signature", col("band") * band_bytes + 1, lit(band_bytes)
    )
    min_weight = math.ceil(search.block_shingles / search.block_texts)
    weight = least(greatest("shingles", lit(min_weight)), lit(search.block_shingles))
    entries = (
        variants.filter("shingles > 0")
        .withColumn("band", explode(lit(list(range(search.bands)))))
        .select(
            "variant",
            weight.alias("weight"),
            "band",
            xxhash64("band", band_signature).alias("bucket"),
        )
    )
    buckets = (
        entries.groupBy("band", "bucket")
        .agg(count("*"), bit_xor(xxhash64("variant")), F.sum("weight"))
        .toDF("band", "bucket", "size", "members", "load")
        .filter("size > 1")
        .groupBy("members", "size", "load")
        .agg(F.min("band").alias("band"), min_by("bucket", "band").alias("bucket"))
    )
    buckets = materialize(buckets.select("bucket", "band", "load"), "buckets")
    return broadcast_or_salted_join(entries.drop("band"), buckets, ["bucket"], "inner")


def _assign_tiles(
    members: DataFrame,
    variants: DataFrame,
    cores: DataFrame,
    search: JaccardSearchConfig,
) -> DataFrame:
    """Assign bucket members to tiles, adding their ``block``, ``core`` and ``signature``.

    A core that covers its entire bucket or exceeds one block becomes the bucket's *inner* part. Inner blocks
    are numbered last and are paired only with outer blocks.
    """
    core_weights = (
        members.join(cores, "variant")
        .groupBy("bucket", "load", "core")
        .agg(F.sum("weight").alias("weight"))
    )
    large_cores = core_weights.filter(
        (col("weight") == col("load")) | (col("weight") > search.block_shingles)
    )
    inner_cores = materialize(
        large_cores.groupBy("bucket").agg(
            F.max(struct("weight", "core")).alias("inner")
        ),
        "inner_parts",
    )
    inner_load = zeroifnull("inner.weight")
    is_inner = col("core") == col("inner.core")
    variant_hash = F.hash("variant")
    num_inner_blocks, num_outer_blocks = (
        ceil(load / search.block_shingles).cast("int")
        for load in (inner_load, col("load") - inner_load)
    )
    block = when(
        is_inner, num_outer_blocks + pmod(variant_hash, num_inner_blocks)
    ).otherwise(pmod(variant_hash, num_outer_blocks))
    num_paired_blocks = when(is_inner, num_outer_blocks).otherwise(
        num_outer_blocks + num_inner_blocks
    )
    return (
        broadcast_or_salted_join(members, inner_cores, ["bucket"], "left")
        .filter(num_outer_blocks > 0)
        .join(
            variants.select("variant", "signature").join(cores, "variant", "left"),
            "variant",
        )
        .withColumn("block", block)
        .withColumn("other", explode(index_array(num_paired_blocks)))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .select(
            *_TILE,
            "band",
            "block",
            "variant",
            coalesce("core", "variant").alias("core"),
            "signature",
        )
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition(*_TILE).sortWithinPartitions(*_TILE, "variant")


def _prune(members: DataFrame, search: JaccardSearchConfig) -> DataFrame:
    """Prune unlikely pairs in each tile and return the members that remain in a candidate pair.

    Each member's ``partners`` column is a bitmask over the tile's remaining members.
    """
    pruning_schedule = search.looks()

    def prune_tile(tile: pa.RecordBatch) -> pa.RecordBatch | None:
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), minhash.SIGNATURE_DTYPE
        ).reshape(len(tile), -1)
        is_diagonal_tile = tile["low_block"][0] == tile["high_block"][0]
        sides = np.arange(len(tile)) if is_diagonal_tile else tile["block"].to_numpy()
        band = tile["band"][0].as_py()
        cores = tile["core"].to_numpy()
        candidate_mask = (sides[:, None] < sides) & (cores[:, None] != cores)
        pairs = minhash.filter_candidate_pairs(
            signatures, candidate_mask, band, search.band_values, pruning_schedule
        )
        if not len(pairs[0]):
            return None
        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[pairs] = True
        paired_indices = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
        masks = [
            row.tobytes()
            for row in np.packbits(
                adjacency[np.ix_(paired_indices, paired_indices)], axis=1
            )
        ]
        return (
            tile.select([*_TILE, "variant"])
            .take(paired_indices)
            .append_column("partners", pa.array(masks))
        )

    return _partition_by_tile(members).mapInArrow(
        _make_tile_mapper(prune_tile),
        f"{_TILE_SCHEMA}, variant bigint, partners binary",
    )


def _join_candidate_texts(
    candidates: DataFrame, variants: DataFrame, texts: DataFrame
) -> DataFrame:
    candidate_variants = variants.join(
        candidates.select("variant").distinct(), "variant"
    )
    candidate_keys = materialize(
        candidate_variants.select("key", "variant", "copies"), "wanted"
    )
    return candidates.join(
        broadcast_or_salted_join(
            texts, candidate_keys, ["key"], "inner"
        ).dropDuplicates(["variant"]),
        "variant",
    )


def _verify_candidates(members: DataFrame, search: JaccardSearchConfig) -> DataFrame:
    """Verify pairs by exact similarity and return each linked member's ``links`` count and ``root`` per tile."""

    def verify_tile(tile: pa.RecordBatch) -> pa.RecordBatch | None:
        masks = np.frombuffer(b"".join(tile["partners"].to_pylist()), np.uint8).reshape(
            len(tile), -1
        )
        left, right = np.nonzero(np.unpackbits(masks, axis=1))
        shingle_sets = minhash.build_shingle_sets(tile["text"], search.shingle_words)
        is_similar = (
            minhash.compute_exact_jaccard(shingle_sets, left, right) >= search.threshold
        )
        if not is_similar.any():
            return None
        left = left[is_similar]
        right = right[is_similar]
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        roots = tile["key"].take(
            minhash.label_connected_components(len(tile), left, right)
        )
        return pa.record_batch(
            {"key": tile["key"], "root": roots, "links": link_counts.astype(np.int64)}
        ).filter(link_counts > 0)

    key_type = _key_type(members)
    return _partition_by_tile(members).mapInArrow(
        _make_tile_mapper(verify_tile), f"key {key_type}, root {key_type}, links bigint"
    )


def _make_tile_mapper(process_tile):
    """Build a ``mapInArrow`` function that applies ``process_tile`` to each tile and emits large result batches."""

    def map_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for tile in rebatch_by_key(batches, _TILE)
            if (result := process_tile(tile)) is not None
        )
        return (
            pa.concat_batches(list(chunk))
            for chunk in batched(results, _TILES_PER_BATCH)
        )

    return map_tiles
