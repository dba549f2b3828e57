"""Tests for multi-key sorting and re-batching sorted Arrow data on key boundaries."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from vanehouse.llm.arrays import groups, argsort_by_keys, to_flat


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-3, 5)), st.lists(st.integers(0, 20)))
def test_groups_preserves_rows_and_never_splits_a_key(keys, split_points):
    columns = {"key": sorted(keys), "places": [[i] for i in range(len(keys))]}
    input_batch = pa.record_batch(
        columns, pa.schema({"key": pa.int64(), "places": pa.list_(pa.int64())})
    )
    offsets = [0, *sorted(min(point, len(keys)) for point in split_points), len(keys)]
    batches = list(
        groups((input_batch[start:end] for start, end in pairwise(offsets)), "key")
    )
    assert [i for batch in batches for i in to_flat(batch["places"])[0]] == [
        *range(len(keys))
    ]
    assert all(map(len, batches)) and sum(
        len(batch["key"].unique()) for batch in batches
    ) == len(set(keys))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(*[st.integers(-1, 1) | st.integers(-(2**63), 2**63 - 1)] * 3))
)
def test_argsort_by_keys_handles_full_int64_range(rows):
    order = argsort_by_keys(*np.array(rows, np.int64).reshape(-1, 3).T)
    assert [rows[i] for i in order] == sorted(rows)
