"""Tests for packed SimHash vote counters against a per-bit reference implementation."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from countrymart.llm.simhash import FINGERPRINT_BITS, PackedVoteCounter
from countrymart.sources.constants import constant_table
from tests.support import collect_sorted_rows


def majority_bits(features):
    total_weight = sum(weight for _, weight in features)
    return sum(
        1 << bit
        for bit in range(FINGERPRINT_BITS)
        if 2 * sum(w for value, w in features if value >> bit & 1) > total_weight
    )


@pytest.mark.parametrize(
    ("most_weight", "lane_bits"),
    [(2**14 - 1, 16), (2**14, 32), (2**30 - 1, 32), (2**30, 64)],
)
def test_fingerprints_match_bitwise_majority_up_to_lane_capacity(
    spark, most_weight, lane_bits
):
    rng = random.Random(lane_bits)
    feature_bags = [
        [
            (rng.getrandbits(FINGERPRINT_BITS) - 2**63, rng.randint(1, 8))
            for _ in range(size)
        ]
        for size in range(1, 40)
    ]
    feature_bags += [
        [(-1, most_weight)],
        [(0, most_weight)],
        [(-1, most_weight // 2), (0, most_weight // 2)],
    ]
    rows = [
        (bag_id, *feature) for bag_id, bag in enumerate(feature_bags) for feature in bag
    ]
    vote_counter = PackedVoteCounter.holding(most_weight)
    vote_sums = [
        F.sum(vote) for vote in vote_counter.votes(col("feature"), col("weight"))
    ]
    grouped_features = constant_table(
        spark, rows, "bag int, feature bigint, weight int"
    ).groupBy("bag")
    fingerprints = collect_sorted_rows(
        grouped_features.agg(vote_counter.fingerprint(vote_sums).alias("fingerprint"))
    )
    assert vote_counter.lane_bits == lane_bits
    assert [value % 2**FINGERPRINT_BITS for _, value in fingerprints] == list(
        map(majority_bits, feature_bags)
    )
