import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from matchframe.llm.slice_hashes import hash_slices


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
@pytest.mark.parametrize("size", [0, 3, 90])
def test_slice_hashes_match_xxhash(seed, size):
    data = random.Random(size).randbytes(size)
    starts, ends = np.triu_indices(size + 1)
    expected = [
        xxh64_intdigest(data[start:end], seed) for start, end in zip(starts, ends)
    ]
    assert hash_slices(data, starts, ends, seed).tolist() == expected
