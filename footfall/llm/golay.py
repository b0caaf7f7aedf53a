"""The binary Golay code: 4,096 codewords of 23 bits, with every 23-bit word within 3 bits of one.

The code is linear, so flipping a set of bits turns a word into a codeword if and only if that set
has the same syndrome as the word.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import create_literal_df

WORD_BITS = 23
CHECK_BITS = 11
COVERING_RADIUS = 3
# The generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR = 0b1010_1110_0011


def syndrome(word: Column) -> Column:
    bits = (
        F.shiftleft(F.bit_count(word.bitwiseAND(mask)) % 2, check_bit)
        for check_bit, mask in enumerate(_parity_masks())
    )
    return reduce(lambda left, right: left + right, bits)


def flips_by_syndrome(spark: SparkSession, radius: int) -> DataFrame:
    """Map all 2,048 syndromes to the XOR masks (`flips`) that yield codewords within `radius`."""
    flips = np.flatnonzero(
        np.bitwise_count(np.arange(1 << WORD_BITS, dtype=np.uint32)) <= radius
    )
    syndromes = sum(
        (np.bitwise_count(flips & mask) % 2).astype(int) << check_bit
        for check_bit, mask in enumerate(_parity_masks())
    )
    rows = ((value, flips[syndromes == value]) for value in range(1 << CHECK_BITS))
    return create_literal_df(spark, rows, "syndrome int, flips array<long>")


def _parity_masks() -> list[int]:
    """Return the parity-check mask for each bit of a word's remainder modulo the generator."""
    remainders = [1]
    while len(remainders) < WORD_BITS:
        shifted = remainders[-1] << 1
        remainders.append(shifted ^ _GENERATOR if shifted >> CHECK_BITS else shifted)
    return [
        sum(
            (remainder >> check_bit & 1) << bit
            for bit, remainder in enumerate(remainders)
        )
        for check_bit in range(CHECK_BITS)
    ]
