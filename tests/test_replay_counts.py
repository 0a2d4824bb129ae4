"""Test serialization and accumulation of running pair counts across replay turns."""

from collections import Counter

import numpy as np
import pyarrow as pa

from screenpick.matrix.blocks import Block
from screenpick.operators import replay


def test_counts_serialize_compactly_and_accumulate_over_prior_turns():
    rng = np.random.default_rng(0)
    blocks = []
    expected = {}
    n_pairs = 0
    for stripe in range(2):
        totals = Counter()
        for turn in range(8):
            low, high = np.nonzero(rng.random((60, 300)) < 0.3)
            n_added, is_queried = (
                rng.integers(0, 3, len(low)),
                rng.random(len(low)) < 0.5,
            )
            block = Block.of(low - 9, high * 2**33, 2 * n_added + is_queried)
            blocks.append(
                pa.record_batch(
                    {
                        "turn": [turn],
                        "stripe": [stripe],
                        "block": [replay._compress_block(block)],
                    }
                )
            )
            expected[stripe, turn] = [
                totals[pair] for pair in (low * 300 + high)[is_queried]
            ]
            totals.update(dict(zip(low * 300 + high, n_added, strict=True)))
            n_pairs += len(low)
    counts = pa.concat_batches(list(replay._accumulate_prior_counts(iter(blocks))))
    actual = {
        (stripe.as_py(), turn.as_py()): replay._deserialize_table(block)[
            "n_before"
        ].to_pylist()
        for turn, stripe, block in zip(*counts.columns, strict=True)
    }
    assert actual == expected
    assert sum(batch.nbytes for batch in [*blocks, counts]) < 4 * n_pairs
