"""Linear model training: bounded sampling of labelled texts, sparse features and L-BFGS."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
)

from ledgerloom.llm.ragged import Ragged
from ledgerloom.llm.tasks import apply_batched_udf, to_struct_array, sanitize_text
from ledgerloom.storage.scratch import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 6
_MAX_LINE_SEARCH_STEPS = 30
_TOLERANCE = 1e-5


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Sample up to ``max_rows`` full texts with their ``label``.

    The total size exceeds ``max_bytes`` by at most one text. Rows are selected by hash (the ``lot``
    column), so sampling is deterministic. Rows with a null id, text or label are dropped. Examples
    are deduplicated, and a text with conflicting labels appears once per label.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("long").alias("label")
    ).dropna()
    sample_hash = xxhash64("doc_id", "label")
    (count,) = valid_labels.agg(approx_count_distinct(sample_hash)).first()
    # Prefilter to labels likely to have the lowest hashes, to avoid sorting all of them.
    candidates = valid_labels.where(
        (sample_hash / 2.0**64 + 0.5) * count <= 2 * max_rows + 100
    )
    sampled_labels = candidates.distinct().orderBy(sample_hash).limit(max_rows)
    examples = materialize(
        documents.where(col("text").isNotNull())
        .select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            sanitize_text().alias("text"),
            "label",
            xxhash64("text", "label").alias("lot"),
        )
        .dropDuplicates(["lot"])
    )
    sizes = examples.select("lot", octet_length("text").alias("size"))
    bytes_before = F.sum("size").over(Window.orderBy("lot")) - col("size")
    flagged = (
        sizes.orderBy("lot")
        .limit(max_rows)
        .withColumn("fits", bytes_before < max_bytes)
    )
    (cutoff_hash,) = flagged.where("fits").agg(F.max("lot")).first()
    return examples.where(col("lot") <= lit(cutoff_hash))


@dataclass(frozen=True)
class SparseRows:
    """A CSR sparse matrix: per-row column indices in ``columns``, aligned with ``values``."""

    columns: Ragged
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one entry per column."""
        return self.columns.holding(
            weights.take(self.columns.values) * self.values
        ).sums(float)

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one entry per row."""
        products = row_weights.repeat(self.columns.lengths) * self.values
        return np.bincount(self.columns.values, products, n_columns)


def collect_examples(
    sample: DataFrame, featurize: Callable[[pa.Array], SparseRows]
) -> tuple[SparseRows, np.ndarray]:
    """Extract features on the executors, then collect the features and labels to the driver.

    ``sample`` is the output of ``sample_labelled_documents``.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        rows = featurize(texts)
        return to_struct_array(
            columns=rows.columns.holding(
                rows.columns.values.astype(np.int32)
            ).to_binary(),
            values=rows.columns.holding(rows.values.astype(np.float32)).to_binary(),
        )

    features = apply_batched_udf(
        extract_features, "text", "columns binary, values binary"
    ).alias("features")
    table = sample.select("lot", "label", features).toArrow().flatten().sort_by("lot")
    columns = Ragged.from_arrow(table["features.columns"], np.int32)
    values = Ragged.from_arrow(table["features.values"], np.float32).values
    return SparseRows(columns, values), table["label"].to_numpy()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Objective, params: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run L-BFGS starting from ``params``. ``objective`` returns the loss and its gradient."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            # An oversized step may overflow, in which case it fails the Armijo condition below.
            with np.errstate(all="ignore"):
                new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            return params
        params = params + step
        grad_delta = new_gradient - gradient
        if loss - new_loss <= _TOLERANCE * abs(loss):
            return params
        if step @ grad_delta > 0:
            history.append((step, grad_delta, step @ grad_delta))
        loss, gradient = new_loss, new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the approximate inverse Hessian using the two-loop recursion of Nocedal (1980)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    _, last_grad_delta, last_curvature = history[-1]
    direction *= last_curvature / (last_grad_delta @ last_grad_delta)
    for step, grad_delta, curvature in history:
        direction += (alphas.pop() - grad_delta @ direction / curvature) * step
    return direction
