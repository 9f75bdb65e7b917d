"""Int8 vector quantization and candidate filtering for a cosine similarity threshold.

Quantization error is at most half a step per component, which bounds each vector's angular error.
Angles obey the triangle inequality, so quantized vectors can prune pairs without false negatives.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.ragged import Ragged, lengths_to_offsets

_MAX_QUANTIZED_VALUE = np.iinfo(np.int8).max
_ROWS_PER_BATCH = 128
_FLOAT_TOLERANCE = 1e-9


def round_vectors(vectors: pa.Array) -> pa.Array:
    """Quantize each vector's direction to int8 bytes. Vectors must not be null, empty or zero."""
    lengths = pc.list_value_length(vectors).to_numpy()
    original = Ragged(
        pc.list_flatten(vectors).to_numpy(False).astype(float),
        lengths_to_offsets(lengths),
    )
    max_abs = np.maximum.reduceat(
        np.abs(original.values), original.offsets[:-1]
    ).repeat(lengths)
    quantized = np.rint(original.values / max_abs * _MAX_QUANTIZED_VALUE)
    return original.holding(quantized.astype(np.int8)).to_binary()


def has_candidate_pair(
    quantized: pa.Array | pa.ChunkedArray, query_mask: np.ndarray, threshold: float
) -> np.ndarray:
    """Flag each vector that belongs to a pair whose cosine similarity may reach ``threshold``.

    Only pairs with at least one vector in ``query_mask`` are considered. The vectors must come
    from ``round_vectors`` and all have the same dimension.
    """
    matrix = Ragged.from_arrow(quantized, np.dtype(np.int8)).values.reshape(
        len(quantized), -1
    )
    norms = np.linalg.norm(matrix.astype(float), axis=1)
    unit_vectors = matrix / norms[:, None]
    angle_errors = np.arcsin(np.minimum(math.sqrt(matrix.shape[1]) / 2 / norms, 1))
    min_cosine = (
        np.cos(
            np.minimum(
                math.acos(threshold) + angle_errors + angle_errors.max(), math.pi
            )
        )
        - _FLOAT_TOLERANCE
    )
    has_candidate = np.zeros(len(unit_vectors), bool)
    for batch in np.array_split(
        np.flatnonzero(query_mask), query_mask.sum() // _ROWS_PER_BATCH + 1
    ):
        pair_mask = unit_vectors[batch] @ unit_vectors.T >= min_cosine[batch, None]
        pair_mask[np.arange(len(batch)), batch] = False
        has_candidate[batch] |= pair_mask.any(axis=1)
        has_candidate |= pair_mask.any(axis=0)
    return has_candidate
