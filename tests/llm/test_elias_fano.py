import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dockledger.llm.elias_fano import pack, pack_counts, unpack, unpack_counts


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted)))
def test_sorted_lists_round_trip(lists):
    values = np.array(sum(lists, []), np.uint64)
    sizes = np.array(list(map(len, lists)), np.int64)
    decoded_values, decoded_sizes = unpack(pa.chunked_array([pack(values, sizes)]))
    assert (decoded_values.tolist(), decoded_sizes.tolist()) == (
        values.tolist(),
        sizes.tolist(),
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**40), min_size=1)))
def test_counts_round_trip(lists):
    counts = np.array(sum(lists, []), np.int64)
    sizes = np.array(list(map(len, lists)), np.int64)
    assert (
        unpack_counts(pa.chunked_array([pack_counts(counts, sizes)])).tolist()
        == counts.tolist()
    )
