"""Weighted 64-bit SimHash fingerprints in Spark SQL, built from vote counts that can be added and subtracted."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import shiftleft, shiftrightunsigned

FINGERPRINT_BITS = 64

# The top bits of each lane are reserved: one for the majority flag and one for the sign.
_SPARE_BITS = 2


@dataclass(frozen=True)
class PackedVoteCounter:
    """Packs the vote counts for several bits into one integer, each in a lane of ``lane_bits`` bits.

    Counter j covers bits j, j + ``lane_bits`` and so on, so 16-bit lanes need only 16 sums instead of 64.
    """

    lane_bits: int

    @classmethod
    def holding(cls, max_weight: int) -> PackedVoteCounter:
        """Choose the narrowest lanes that this total weight cannot overflow. Width does not affect fingerprints."""
        return cls(
            next(
                bits
                for bits in (16, 32, FINGERPRINT_BITS)
                if max_weight < 1 << (bits - _SPARE_BITS)
            )
        )

    def votes(self, feature: Column, weight: Column) -> list[Column]:
        """Return a hashed feature's contribution to each counter: +weight for set bits, -weight for unset bits."""
        return [
            (2 * self._bit_of_each_lane(feature, bit) - self._ones()) * weight
            for bit in range(self.lane_bits)
        ]

    def fingerprint(self, sums: Sequence[Column]) -> Column:
        """Build a fingerprint from summed :meth:`votes`, setting each bit that has over half of the total weight."""
        flag_bit = self.lane_bits - _SPARE_BITS
        # Bias every lane to be non-negative, so that only a strict majority carries into the flag bit.
        bias = ((1 << flag_bit) - 1) * self._ones()
        bits = (
            shiftleft(self._bit_of_each_lane(count + bias, flag_bit), bit)
            for bit, count in enumerate(sums)
        )
        return reduce(lambda acc, x: acc.bitwiseOR(x), bits)

    def _ones(self) -> int:
        return sum(1 << bit for bit in range(0, FINGERPRINT_BITS, self.lane_bits))

    def _bit_of_each_lane(self, packed: Column, bit: int) -> Column:
        return shiftrightunsigned(packed, bit).bitwiseAND(self._ones())
