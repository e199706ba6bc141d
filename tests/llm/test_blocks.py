"""The exchange between blocks of documents and ranges of hash values."""

from __future__ import annotations

import numpy as np
import pytest

from recordflow.llm.blocks import segments


@pytest.mark.parametrize("ranges", [1, 2, 3, 1000, 10**7])
@pytest.mark.parametrize("count", [0, 1, 500])
def test_segments_hold_every_key_once_and_no_empty_range(ranges, count):
    keys = np.unique(np.random.default_rng(count).integers(0, 1 << 64, count, np.uint64, endpoint=False) if count else np.zeros(0, np.uint64))
    if count > 1:
        keys[0], keys[-1] = 0, (1 << 64) - 1
    rows = segments(7, ranges, keys, place=np.arange(len(keys))).to_pylist()
    assert len(rows) <= min(ranges, len(keys))
    assert all(row["keys"] and row["block"] == 7 and 0 <= row["part"] < ranges for row in rows)
    assert [k for row in rows for k in row["keys"]] == keys.view(np.int64).tolist()
    assert [p for row in rows for p in row["place"]] == list(range(len(keys)))
    width = -(-(1 << 64) // ranges)
    assert all(row["part"] == (k % (1 << 64)) // width for row in rows for k in row["keys"])
    assert len({row["part"] for row in rows}) == len(rows)
