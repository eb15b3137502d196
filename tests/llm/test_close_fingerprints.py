"""Close fingerprints against a comparison of all pairs, with crowded blocks made up for the test."""

from __future__ import annotations

import random

import pytest

from courtside.llm import simhash


@pytest.mark.parametrize("max_bits", [0, 2, 3])
def test_close_pairs_equal_all_pairs_compared(spark, max_bits):
    rng = random.Random(5)
    crowded = [rng.getrandbits(64)]
    while len(crowded) < 250:
        changed = rng.choice(crowded)
        for bit in rng.sample(range(24), rng.randint(1, 4)):
            changed ^= 1 << bit
        crowded.append(changed)
    prints = {0, 2 ** 64 - 1, 2 ** 63, *crowded, *(rng.getrandbits(64) for _ in range(50))}
    signed = sorted(p - 2 ** 64 if p >> 63 else p for p in prints)
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= max_bits}
    got = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "fp long"), max_bits)
    assert {tuple(r) for r in got.collect()} == want and (max_bits == 0 or len(want) > 100)
