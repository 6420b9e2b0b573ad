import numpy as np
import pyarrow as pa
import pytest

from reeltag.operators import kernels


@pytest.mark.parametrize("count", [3, 2**24 - 3, 2**24 + 1, 2**40 + 1])
def test_gradients_are_exact_for_large_counts(count):
    vectors = [
        [{"bucket": 7, "value": count}],
        [{"bucket": b, "value": 2} for b in (7, 9)],
    ]
    titles = {
        "vector": vectors,
        "genre_flags": [[1, 0], [1, 1]],
        "trains": [True, True],
    }
    block = kernels.pack_block(pa.record_batch(titles), np.array([7, 9]))
    gradient, _ = kernels.compute_gradient(
        [block] * 3, np.zeros((2, 2)), kernels.hinge, np.arange(2), int
    )
    assert gradient.tolist() == [[3 * (count + 2), 3 * (2 - count)], [6, 6]]
