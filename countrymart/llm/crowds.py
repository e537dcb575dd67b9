"""Link large clusters of near-duplicates without pairwise comparisons.

Jaccard distance satisfies the triangle inequality, so two texts are linked if their distances to a common
shingle set sum to at most the distance threshold. Each member of a candidate cluster (``crowd``) is therefore
compared once, exactly, with the cluster's *centre*, and those close enough form its *core*. The choice of
clusters and centres affects only performance: every pair that is not within one core is still searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    row_number,
    struct,
    xxhash64,
)

from countrymart.llm import minhash
from countrymart.llm.batches import slice_by_text_bytes
from countrymart.llm.documents import broadcast_or_salted_join
from countrymart.llm.minhash import JaccardSearchConfig
from countrymart.sources.scratch import materialize

# Members sampled per cluster. The centre is the set of shingles found in a majority of the sample.
_CENTRE_SAMPLE_SIZE = 15

# Prevents floating-point rounding from admitting a text just beyond the distance threshold.
_EPSILON = 1e-9


def assign_candidate_clusters(bucket_members: DataFrame) -> DataFrame:
    """Assign each ``variant`` to a cluster (``crowd``), given the ``bucket`` and ``load`` of its large buckets.

    Each variant first selects its largest bucket. A near-duplicate may be missing from its group's largest
    bucket, so it is then assigned the most common selection among the members of its own selected bucket.
    """
    largest_buckets = bucket_members.groupBy("variant").agg(
        F.max(struct("load", "bucket")).bucket.alias("choice")
    )
    votes = (
        bucket_members.join(largest_buckets, "variant")
        .groupBy("bucket", "choice")
        .count()
    )
    bucket_clusters = (
        votes.groupBy("bucket")
        .agg(F.max(struct("count", "choice")).choice)
        .toDF("choice", "crowd")
    )
    return broadcast_or_salted_join(
        largest_buckets, materialize(bucket_clusters, "majority"), ["choice"], "inner"
    ).drop("choice")


def find_cluster_cores(
    clusters: DataFrame, config: JaccardSearchConfig, all_linked: bool
) -> DataFrame:
    """Find core members in a materialized table of ``crowd``, ``variant``, ``key``, ``copies`` and ``text``.

    Returns ``variant`` and ``key``, their per-core minimums as ``core`` and ``root``, and ``links``, the row count
    of the core's other variants. If ``all_linked`` is true, every pair of members is linked. Otherwise a core may
    have up to twice the radius, and all members are linked to the one nearest the centre.
    """
    distances = materialize(_with_centre_distance(clusters, config), "distances")
    max_distance = 1 - config.threshold - _EPSILON
    if all_linked:
        core_members = distances.filter(2 * col("distance") <= max_distance)
    else:
        min_distances = materialize(
            distances.groupBy("crowd").agg(F.min("distance").alias("nearest")),
            "nearest",
        )
        core_members = broadcast_or_salted_join(
            distances, min_distances, ["crowd"], "inner"
        ).filter(col("distance") + col("nearest") <= max_distance)
    cores = core_members.groupBy("crowd").agg(
        F.min("variant").alias("core"),
        F.min("key").alias("root"),
        F.sum("copies").alias("rows"),
    )
    return broadcast_or_salted_join(
        core_members, materialize(cores, "cores"), ["crowd"], "inner"
    ).select(
        "variant", "key", "core", "root", (col("rows") - col("copies")).alias("links")
    )


def _with_centre_distance(
    clusters: DataFrame, config: JaccardSearchConfig
) -> DataFrame:
    def build_shingles(texts: pa.Array) -> list[np.ndarray]:
        return minhash.build_shingle_sets(texts, config.shingle_words)

    @arrow_udf("binary")
    def compute_centre(samples: pa.Array) -> pa.Array:
        return pa.array(
            [
                minhash.majority(build_shingles(sample.values)).tobytes()
                for sample in samples
            ],
            pa.binary(),
        )

    @arrow_udf("double")
    def compute_distance(texts: pa.Array, centres: pa.Array) -> pa.Array:
        shingle_sets = (
            shingles
            for row_slice in slice_by_text_bytes(texts, minhash.CHUNK_BYTES)
            for shingles in build_shingles(texts[row_slice])
        )
        centre_sets = (np.frombuffer(centre.as_py(), np.uint64) for centre in centres)
        return pa.array(map(minhash.distance, shingle_sets, centre_sets), pa.float64())

    # Spark applies the per-cluster row limit within each task before the shuffle.
    sample_rank = row_number().over(
        Window.partitionBy("crowd").orderBy(xxhash64("key"))
    )
    sampled = clusters.withColumn("place", sample_rank).filter(
        col("place") <= _CENTRE_SAMPLE_SIZE
    )
    centres = materialize(
        sampled.groupBy("crowd").agg(
            compute_centre(collect_list("text")).alias("centre")
        ),
        "centres",
    )
    return broadcast_or_salted_join(clusters, centres, ["crowd"], "inner").select(
        "crowd",
        "variant",
        "key",
        "copies",
        compute_distance("text", "centre").alias("distance"),
    )
