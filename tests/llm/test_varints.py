"""Round-trip and size tests for delta + varint encoding of ID lists."""

from __future__ import annotations

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tickloom.llm import varints
from tickloom.llm.texts import sizes_to_offsets

LOWEST, HIGHEST = -(2**63), 2**63 - 1


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(LOWEST, HIGHEST), min_size=1), min_size=1))
@example([[LOWEST, HIGHEST, LOWEST, 0, 0], [-1], [HIGHEST, -1]])
def test_lists_decode_independently_of_order(id_lists):
    values = np.array(sum(id_lists, []), np.int64)
    encoded = varints.encode_deltas(values, sizes_to_offsets(list(map(len, id_lists))))
    assert varints.decode_deltas(encoded[::-1]).tolist() == sum(reversed(id_lists), [])


def test_small_deltas_encode_to_one_byte_each():
    ids = 10**15 + np.array([0, 0, 0, 5, 5, -20, 30] * 100)
    (encoded,) = varints.encode_deltas(ids, np.array([0, len(ids)])).to_pylist()
    assert len(encoded) == len(ids) + 7
