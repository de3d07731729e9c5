"""Split Arrow batches by size to bound the memory use of text-processing tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield all rows in chunks holding about ``chunk_bytes`` of ``column``, which must not contain nulls."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // chunk_bytes
        )
        for start, end in pairwise(
            [*np.unique(chunk_ids, return_index=True)[1], len(batch)]
        ):
            yield batch.slice(start, end - start)
