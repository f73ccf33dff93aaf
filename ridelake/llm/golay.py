"""Keys that nearby 23-bit words share, from the perfect binary Golay code.

Every 23-bit word lies within 3 bits of exactly one of the 4096 codewords.  The
keys of a word are the codewords within 4 bits of it: one, or six when the
nearest is 3 bits away.  Two words that differ in at most 2 bits have a word
between them that is at most 1 bit from either; its codeword is a key of both.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
LENGTH, CHECK_BITS = 23, 11
KEYS = 6


def _syndrome(word: int) -> int:
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


def error_patterns() -> np.ndarray:
    """For each syndrome, the error patterns of up to 4 bits that cause it (-1: no more)."""
    one = [_syndrome(1 << bit) for bit in range(LENGTH)]
    found: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(LENGTH), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= one[bit]
            found[syndrome].append(sum(1 << bit for bit in bits))
    return np.array([row + [-1] * (KEYS - len(row)) for row in found], dtype=np.int64)


def syndrome_tables() -> np.ndarray:
    """Syndromes of each byte value at the three byte positions of a word."""
    return np.array(
        [[_syndrome(value << shift & (1 << LENGTH) - 1) for value in range(256)] for shift in (0, 8, 16)]
    )


def codeword_keys(word: np.ndarray, patterns: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Row i: the indices (0-4095) of the codewords within 4 bits of word i, -1 where there are fewer than 6."""
    syndrome = tables[0][word & 255] ^ tables[1][word >> 8 & 255] ^ tables[2][word >> 16]
    errors = patterns[syndrome]
    return np.where(errors < 0, -1, (word[:, None] ^ errors) >> CHECK_BITS)
