"""Logistic regression on hashed features, fitted in few passes with preconditioned L-BFGS.

Each pass sends one gradient to the driver. With collinear features, such as a taxon and its genus,
plain L-BFGS needs hundreds of passes, and more as the dataset grows. An approximate Hessian built
from feature co-occurrence is therefore used as a preconditioner. It only affects the search
direction: the loss and gradient always use all examples, so the optimum is unchanged.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, lit

# Number of most frequent combinations per feature group included in the approximate Hessian.
MAX_COMBINATIONS = 2**15

# Number of recent iterations used for the search direction and the convergence check.
_LBFGS_HISTORY_SIZE = 20
_ROUNDING_TOLERANCE = 1e-13
_SOLVER_TOLERANCE = 1e-4


class _ApproximateHessian:
    """An approximation of the loss Hessian that treats feature groups as independent.

    `slot_curvature` is the unregularised diagonal, with the intercept last. `combinations` holds
    each group's selected slot combinations and their curvatures. Others affect only the diagonal.
    """

    def __init__(
        self,
        penalty: np.ndarray,
        slot_curvature: np.ndarray,
        combinations: Sequence[tuple[np.ndarray, np.ndarray]],
    ) -> None:
        is_linked = np.zeros(len(slot_curvature), bool)
        for slots, _ in combinations:
            is_linked[slots] = True
        compact_indices = np.cumsum(is_linked) - 1
        covered_curvature = sum(
            _sum_by_slot(slots, curvature, len(slot_curvature))
            for slots, curvature in combinations
        )
        self._diagonal = penalty + np.maximum(slot_curvature - covered_curvature, 0)
        self._means = np.append(slot_curvature[:-1] / slot_curvature[-1], 0)
        self._linked = np.flatnonzero(is_linked)
        self._common = [
            (compact_indices[slots], curvature) for slots, curvature in combinations
        ]

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve `H @ x = rhs` for x, using centring to decouple the intercept."""
        centred = rhs - self._means * rhs[-1]
        solution = centred / self._diagonal
        solution[self._linked] = self._conjugate_gradients(centred[self._linked])
        solution[-1] -= _dot(self._means, solution)
        return solution

    def _conjugate_gradients(self, residual: np.ndarray) -> np.ndarray:
        diagonal = self._diagonal[self._linked]
        size = len(residual)
        preconditioner = diagonal.copy()
        for slots, curvature in self._common:
            slot_curvature = _sum_by_slot(slots, curvature, size)
            preconditioner += slot_curvature * np.maximum(
                1 - slot_curvature / curvature.sum(), 0
            )
        solution = np.zeros(size)
        direction = residual / preconditioner
        initial_error = error = _dot(residual, direction)
        while error > _SOLVER_TOLERANCE * initial_error:
            hessian_product = diagonal * direction
            for slots, curvature in self._common:
                sums = direction[slots].sum(axis=0)
                hessian_product += _sum_by_slot(
                    slots,
                    curvature * (sums - _dot(curvature, sums) / curvature.sum()),
                    size,
                )
            step_size = error / _dot(direction, hessian_product)
            solution = solution + step_size * direction
            residual = residual - step_size * hessian_product
            scaled_residual = residual / preconditioner
            prev_error = error
            error = _dot(residual, scaled_residual)
            direction = scaled_residual + error / prev_error * direction
        return solution


def fit_logistic(
    examples: DataFrame,
    feature_groups: Sequence[list[str]],
    num_features: int,
    base_rate: float,
    prior_variance: float,
    tolerance: float,
) -> tuple[np.ndarray, float]:
    """Fit `num_features` weights with a Gaussian prior, and an unpenalised intercept, to `label`.

    Feature columns hold hash slots below `num_features`. `feature_groups` groups related columns.
    """
    num_params = num_features + 1
    penalty = np.append(np.full(num_features, 1 / prior_variance), 0)
    feature_cols = [name for group in feature_groups for name in group]
    df = examples.select("label", lit(num_features).alias("intercept"), *feature_cols)
    combinations = []
    id_offset = len(df.columns)
    for group in (group for group in feature_groups if len(group) > 1):
        top_combinations, id_col = (
            _collect_top_combinations(examples, group),
            f"_number_{len(combinations)}",
        )
        combinations.append(
            np.array(
                [column.to_numpy() for column in top_combinations.columns], np.intp
            )
        )
        indexed = top_combinations.append_column(
            id_col, pa.array(np.arange(len(top_combinations)) + 1)
        )
        lookup_df = broadcast(examples.sparkSession.createDataFrame(indexed))
        df = (
            df.join(lookup_df, group, "left")
            .select(*df.columns, id_col)
            .fillna(0, [id_col])
        )
    lengths = [slots.shape[1] + 1 for slots in combinations]
    blocks = _pack_batches(df).persist()

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray, _ApproximateHessian]:
        def compute_block_stats(block: np.ndarray) -> np.ndarray:
            [labels], slots, combination_ids = np.split(block, [1, id_offset])
            log_odds = weights[slots].sum(axis=0)
            softplus = np.logaddexp(0, log_odds)
            error = np.exp(log_odds - softplus) - labels
            curvature = np.exp(log_odds - 2 * softplus)
            by_slot = (
                _sum_by_slot(slots, values, num_params) for values in (error, curvature)
            )
            group_curvatures = (
                np.bincount(ids, curvature, length)
                for ids, length in zip(combination_ids, lengths)
            )
            return np.concatenate(
                [[(softplus - labels * log_odds).sum()], *by_slot, *group_curvatures]
            )

        *offsets, total_length = np.cumsum([1, num_params, num_params, *lengths])
        [loss], gradient, slot_curvature, *group_curvatures = np.split(
            _sum_over_blocks(blocks, compute_block_stats, total_length), offsets
        )
        group_terms = [
            (slots, curvature[1:])
            for slots, curvature in zip(combinations, group_curvatures)
        ]
        l2_gradient = penalty * weights
        return (
            loss + _dot(l2_gradient, weights) / 2,
            gradient + l2_gradient,
            _ApproximateHessian(penalty, slot_curvature, group_terms),
        )

    initial_weights = np.append(
        np.zeros(num_features), math.log(base_rate / (1 - base_rate))
    )
    try:
        fitted_weights = _minimise_lbfgs(objective, initial_weights, tolerance)
    finally:
        blocks.unpersist()
    return fitted_weights[:-1], float(fitted_weights[-1])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray, _ApproximateHessian]],
    weights: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run L-BFGS until the relative loss reduction over recent steps is at most `tolerance`."""
    loss, gradient, hessian = objective(weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = deque([math.inf, loss], maxlen=_LBFGS_HISTORY_SIZE)
    while losses[0] - loss > tolerance * loss:
        step = -_apply_inverse_hessian(gradient, history, hessian)
        while (expected_decrease := -_dot(gradient, step)) > _ROUNDING_TOLERANCE * loss:
            new_loss, new_gradient, hessian = objective(weights + step)
            if loss - new_loss >= 1e-4 * expected_decrease:
                break
            step /= 2
        else:
            break
        history.append((step, new_gradient - gradient))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        losses.append(loss)
    return weights


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque, hessian: _ApproximateHessian
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion using the history of steps and gradient differences."""
    vector, alphas = gradient.copy(), []
    for step, gradient_diff in reversed(history):
        alphas.append(_dot(step, vector) / _dot(step, gradient_diff))
        vector -= alphas[-1] * gradient_diff
    vector = hessian.solve(vector)
    for (step, gradient_diff), alpha in zip(history, reversed(alphas)):
        vector += (
            alpha - _dot(gradient_diff, vector) / _dot(step, gradient_diff)
        ) * step
    return vector


def _collect_top_combinations(
    examples: DataFrame, feature_cols: Sequence[str]
) -> pa.Table:
    counts = (
        examples.groupBy(*feature_cols).count().orderBy(desc("count"), *feature_cols)
    )
    return counts.limit(MAX_COMBINATIONS).drop("count").toArrow()


def _pack_batches(df: DataFrame) -> DataFrame:
    """Pack integer columns into one matrix per batch, which is much cheaper to reread than rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = np.array([column.to_numpy() for column in batch.columns], np.int32)
            yield pa.RecordBatch.from_pydict(
                {"size": [len(batch)], "matrix": [matrix.tobytes()]}
            )

    return df.mapInArrow(pack, "size long, matrix binary")


def _sum_over_blocks(
    blocks: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray], length: int
) -> np.ndarray:
    """Apply `block_fn` to each packed block and sum the resulting vectors on the executors."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(length)
        for batch in batches:
            for size, packed in zip(*batch.columns):
                matrix = np.frombuffer(packed.as_buffer(), np.int32).reshape(
                    -1, size.as_py()
                )
                sums += block_fn(matrix.astype(np.intp))
        indices = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict(
            {"place": indices.astype(np.int32), "sum": sums[indices]}
        )

    totals = (
        blocks.mapInArrow(sum_partition, "place int, sum double")
        .groupBy("place")
        .sum("sum")
    )
    indices, sums = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(indices, sums, length)


def _sum_by_slot(slots: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    """Sum values by slot, adding `values[i]` to each slot in `slots[:, i]`."""
    return np.bincount(slots.ravel(), np.tile(values, len(slots)), length)


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    # Avoid BLAS, which would use one thread per core for each of these many small dot products.
    return np.einsum("i,i", left, right)
