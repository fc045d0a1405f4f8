"""Fit many regularized logistic regressions in about ten shared passes over the training data.

One-hot inputs are collinear, so Spark ML's quasi-Newton solver needs from a hundred to a few thousand
passes per model. It is far cheaper to aggregate every model's gradient and Hessian in one Spark pass and
take proximal Newton steps (Lee, Sun and Saunders, 2014). The aggregates are sparse: executors only emit
pairs of inputs that co-occur, so the same method works for any number of categories.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from holdfast.models.datasets import LABEL, ROWS_PER_PACK, TrainingSet
from holdfast.models.preprocessing import SCALED_COLUMNS

# Approximate limit on the Hessian entries of models that share a pass. A single model may have ten times as many.
MAX_CELLS = 4_000_000
MAX_PASSES = 200
# A model has converged when another step would improve its objective by less than this fraction.
TOLERANCE = 1e-10
# Keeps the Newton step well defined when collinear inputs make the Hessian singular.
DAMPING = 1e-10
# Up to DENSE_INPUTS inputs present in at least DENSE_SHARE of rows form a dense block. Affects speed, not the optimum.
DENSE_INPUTS, DENSE_SHARE = 96, 1 / 64
# Maximum number of rows a task aggregates before emitting partial sums.
SUMMED_ROWS = 32_768
# Rows per chunk. All models process a chunk while it is still in the CPU cache.
CACHED_ROWS = 512


@dataclass(frozen=True)
class Objective:
    """c * class-weighted log loss + l1_ratio * |w| + (1 - l1_ratio) * |w|^2 / 2. The intercept is not penalized."""

    c: float
    l1_ratio: float
    weight_yes: float
    weight_no: float


@dataclass(frozen=True)
class _SparseSymmetricMatrix:
    """A sparse symmetric matrix, stored as its diagonal plus one triangle in coordinate (COO) format."""

    diagonal: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    cells: np.ndarray

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        lower = np.bincount(self.rows, self.cells * vector[self.columns], len(vector))
        upper = np.bincount(self.columns, self.cells * vector[self.rows], len(vector))
        return self.diagonal * vector + lower + upper

    def among(self, mask: np.ndarray) -> _SparseSymmetricMatrix:
        keep = mask[self.rows] & mask[self.columns]
        new_index = np.cumsum(mask) - 1
        return _SparseSymmetricMatrix(
            self.diagonal[mask],
            new_index[self.rows[keep]],
            new_index[self.columns[keep]],
            self.cells[keep],
        )

    def solve(self, target: np.ndarray, negligible: float) -> np.ndarray:
        """Solve `self @ x = target` by preconditioned conjugate gradients.

        The preconditioner uses a dense block for inputs with the largest diagonal entries, and the diagonal elsewhere.
        """
        in_block = np.isin(
            np.arange(len(target)), np.argsort(self.diagonal)[-DENSE_INPUTS:]
        )
        submatrix = self.among(in_block)
        block = np.diag(submatrix.diagonal)
        block[submatrix.rows, submatrix.columns] = block[
            submatrix.columns, submatrix.rows
        ] = submatrix.cells
        inv_cholesky = np.linalg.inv(np.linalg.cholesky(block))

        solution = np.zeros_like(target)
        direction = np.zeros_like(target)
        residual = target
        prev_rho = np.inf
        for _ in range(len(target) + DENSE_INPUTS):
            preconditioned = residual / self.diagonal
            preconditioned[in_block] = inv_cholesky.T @ (
                inv_cholesky @ residual[in_block]
            )
            if (rho := residual @ preconditioned) <= negligible:
                break
            direction = preconditioned + rho / prev_rho * direction
            prev_rho = rho
            matvec = self @ direction
            step_size = rho / (direction @ matvec)
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
        return solution


class _NewtonSolver:
    """Proximal Newton solver for one model. The intercept is the last element of each coefficient vector."""

    def __init__(self, objective: Objective, size: int):
        self.objective = objective
        self._best = self.proposal = np.zeros(size)
        self.done = False
        self._lowest = np.inf
        penalty_mask = np.append(np.ones(size - 1), 0.0)
        self._l1 = objective.l1_ratio * penalty_mask
        self._l2 = (1 - objective.l1_ratio) * penalty_mask

    def advance(
        self, loss: float, gradient: np.ndarray, hessian: _SparseSymmetricMatrix
    ) -> None:
        """Take a Newton step from the loss and derivatives at `proposal`, or backtrack if the objective increased."""
        weights, c = self.proposal, self.objective.c
        value = c * loss + self._l1 @ np.abs(weights) + self._l2 @ weights**2 / 2
        if value > self._lowest:
            self.proposal = (self._best + weights) / 2
            return
        self._best, self._lowest = weights, value
        smooth_gradient = c * gradient + self._l2 * weights
        diagonal = c * hessian.diagonal + self._l2 + DAMPING * c * hessian.diagonal[-1]
        damped_hessian = replace(hessian, diagonal=diagonal, cells=c * hessian.cells)
        self.proposal = _solve_lasso(
            damped_hessian,
            smooth_gradient,
            self._l1,
            weights,
            negligible=1e-4 * TOLERANCE * value,
        )
        predicted_decrease = smooth_gradient @ (weights - self.proposal) + self._l1 @ (
            np.abs(weights) - np.abs(self.proposal)
        )
        self.done = predicted_decrease <= TOLERANCE * value


def _solve_lasso(
    hessian: _SparseSymmetricMatrix,
    gradient: np.ndarray,
    l1: np.ndarray,
    start: np.ndarray,
    negligible: float,
) -> np.ndarray:
    """Minimize the quadratic approximation around `start` plus the L1 penalty, using an active-set method."""

    def evaluate_objective(weights: np.ndarray) -> float:
        return (weights - start) @ (
            gradient + hessian @ (weights - start) / 2
        ) + l1 @ np.abs(weights)

    weights = start
    for _ in range(20 * len(start)):
        active = (weights != 0) | (l1 == 0)
        step = np.zeros_like(weights)
        residual = -gradient - hessian @ (weights - start) - l1 * np.sign(weights)
        step[active] = hessian.among(active).solve(residual[active], 1e-6 * negligible)
        if (l1 * weights * (weights + step) < 0).any():
            weights = min(
                _iter_projected_steps(weights, step, l1), key=evaluate_objective
            )
            continue

        weights = weights + step
        neg_gradient = -gradient - hessian @ (weights - start)
        violation = np.where(
            active, 0.0, np.maximum(np.abs(neg_gradient) - l1 * (1 + 1e-6), 0)
        )
        # Equivalent inputs have the same KKT violation. Activating only one of them keeps the model sparse.
        entering = np.unique(violation.astype(np.float32), return_index=True)[1]
        step = np.zeros_like(weights)
        step[entering] = (np.sign(neg_gradient) * violation / hessian.diagonal)[
            entering
        ]
        if (gain := violation @ np.abs(step)) <= negligible:
            return weights
        weights = weights + gain / (step @ (hessian @ step)) * step
    raise RuntimeError("A step of the logistic regression did not converge")


def _iter_projected_steps(
    weights: np.ndarray, step: np.ndarray, l1: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield line search candidates from the first zero crossing on, clamping penalized weights that reach zero."""
    zero_crossings = np.divide(
        -weights, step, out=np.full(len(step), np.inf), where=l1 * weights * step < 0
    )
    for step_size in np.unique(
        np.maximum([0, 1 / 64, 1 / 16, 1 / 4, 1], zero_crossings.min())
    ):
        yield np.where(zero_crossings <= step_size, 0.0, weights + step_size * step)


def fit(training: TrainingSet, objectives: Sequence[Objective]) -> list[np.ndarray]:
    """Return each objective's optimal weights in slot order, followed by the intercept."""
    size = training.preprocessor.width + 1
    solvers = [_NewtonSolver(objective, size) for objective in objectives]
    models_per_pass = max(MAX_CELLS // (size * DENSE_INPUTS), 1)
    for _ in range(MAX_PASSES * len(solvers)):
        active_solvers = [solver for solver in solvers if not solver.done][
            :models_per_pass
        ]
        if not active_solvers:
            return [solver.proposal for solver in solvers]
        for solver, derivatives in zip(
            active_solvers, _loss_derivatives(training, active_solvers)
        ):
            solver.advance(*derivatives)
    raise RuntimeError("The logistic regression did not converge")


def _loss_derivatives(
    training: TrainingSet, solvers: Sequence[_NewtonSolver]
) -> list[tuple[float, np.ndarray, _SparseSymmetricMatrix]]:
    """Compute each solver's loss, gradient and Hessian in one pass over the training data.

    These don't depend on the penalty, so models with the same coefficients and class weights share a result.
    """
    points = [
        [*s.proposal, s.objective.weight_yes, s.objective.weight_no] for s in solvers
    ]
    models, model_indices = np.unique(points, axis=0, return_inverse=True)
    derivatives = list(
        _summed(training, models[:, :-2], models[:, -2:-1], models[:, -1:])
    )
    return [derivatives[index] for index in model_indices.ravel()]


def _summed(
    training: TrainingSet,
    models: np.ndarray,
    weight_yes: np.ndarray,
    weight_no: np.ndarray,
) -> Iterator[tuple[float, np.ndarray, _SparseSymmetricMatrix]]:
    """Aggregate each model's loss, gradient and Hessian over the training data.

    The sums are laid out as the lower triangle of the Hessian, with an extra row for the gradient and the loss.
    """
    # The nested functions are pickled by value, so executors don't need this package installed.
    size = training.preprocessor.width + 1
    max_dense_inputs = DENSE_INPUTS
    record_type = training.record_type

    def extract_entries(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's slot indices and their values."""
        active_slots = records["active_slots"]
        fixed_slots = np.tile(
            [*range(len(SCALED_COLUMNS)), size - 1], (len(records), 1)
        )
        values = [
            records["numbers"],
            np.ones((len(records), 1 + active_slots.shape[1])),
        ]
        return np.column_stack([fixed_slots, active_slots]), np.column_stack(values)

    def sum_records(records: np.ndarray) -> Iterator[pa.RecordBatch]:
        slots, values = extract_entries(records)
        counts = np.bincount(slots.ravel(), minlength=size)
        seen = np.flatnonzero(counts)
        candidates = np.flatnonzero(counts >= DENSE_SHARE * len(records))
        dense_slots = np.sort(
            candidates[np.argsort(counts[candidates])[-max_dense_inputs:]]
        )
        slot_to_column = np.full(size, len(dense_slots))
        slot_to_column[dense_slots] = np.arange(len(dense_slots))
        columns = slot_to_column.take(slots)
        lower = np.tril_indices(len(dense_slots))
        is_dense = columns < len(dense_slots)

        # Pair each rare entry with its row's dense entries, and with the row's rare entries up to and including itself.
        rare_row, rare_pos = np.divmod(np.flatnonzero(~is_dense), slots.shape[1])
        rare_slot = slots[rare_row, rare_pos]
        rare_value = values[rare_row, rare_pos]
        entry, other_pos = np.nonzero(
            is_dense[rare_row] | (np.arange(slots.shape[1]) <= rare_pos[:, None])
        )
        row = rare_row[entry]
        slot_i = rare_slot[entry]
        slot_j = slots[row, other_pos]
        products = rare_value[entry] * values[row, other_pos]
        pair_cells, pair_idx = np.unique(
            np.maximum(slot_i, slot_j) * (size + 1) + np.minimum(slot_i, slot_j),
            return_inverse=True,
        )
        last_row = size * (size + 1) + np.append(seen, size)
        cells = np.concatenate(
            [
                dense_slots[lower[0]] * (size + 1) + dense_slots[lower[1]],
                pair_cells,
                last_row,
            ]
        )

        rare_logits = np.array(
            [
                np.bincount(rare_row, model[rare_slot] * rare_value, len(records))
                for model in models
            ]
        )
        residuals, curvatures = np.empty((2, len(models), len(records)))
        losses = np.zeros(len(models))
        gradients = np.zeros_like(models)
        dense_coefs = models[:, dense_slots]
        blocks = np.zeros((len(models), len(dense_slots), len(dense_slots)))
        for chunk in (
            slice(i, i + CACHED_ROWS) for i in range(0, len(records), CACHED_ROWS)
        ):
            labels = records[LABEL][chunk]
            dense = np.zeros((len(labels), len(dense_slots) + 1))
            np.put_along_axis(dense, columns[chunk], values[chunk], axis=1)
            dense = dense[:, :-1].T.copy()
            logits = dense_coefs @ dense + rare_logits[:, chunk]
            weight = np.where(labels, weight_yes, weight_no)
            softplus = np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))
            prob = np.exp(logits - softplus)
            residuals[:, chunk], curvatures[:, chunk] = weight * (
                prob - labels
            ), weight * prob * (1 - prob)
            losses += (weight * (softplus - labels * logits)).sum(axis=1)
            gradients[:, dense_slots] += residuals[:, chunk] @ dense.T
            scaled = np.empty_like(dense)
            for block, sqrt_curvature in zip(blocks, np.sqrt(curvatures[:, chunk])):
                block += np.multiply(dense, sqrt_curvature, out=scaled) @ scaled.T

        for model, (block, curvature, residual) in enumerate(
            zip(blocks, curvatures, residuals)
        ):
            gradient = gradients[model] + np.bincount(
                rare_slot, residual[rare_row] * rare_value, size
            )
            parts = [
                block[lower],
                np.bincount(pair_idx, curvature[row] * products),
                gradient[seen],
                [losses[model]],
            ]
            yield pa.record_batch(
                {"cell": model * (size + 1) ** 2 + cells, "part": np.concatenate(parts)}
            )

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = SUMMED_ROWS // ROWS_PER_PACK
        for packs in (
            batch["pack"][i : i + step]
            for batch in batches
            for i in range(0, batch.num_rows, step)
        ):
            yield from sum_records(
                np.frombuffer(b"".join(packs.to_pylist()), record_type)
            )

    sums_df = (
        training.packed_rows.mapInArrow(sum_batches, "cell long, part double")
        .groupBy("cell")
        .sum("part")
    )
    cells, totals = (
        column.to_numpy()
        for column in sums_df.limit(10 * MAX_CELLS + 1).toArrow().sort_by("cell")
    )
    if len(cells) > 10 * MAX_CELLS:
        raise ValueError(
            f"More than {10 * MAX_CELLS} pairs of categories occur together; merge the rare ones"
        )
    offsets = np.searchsorted(cells, np.arange(1, len(models)) * (size + 1) ** 2)
    for model_cells, sums in zip(
        np.split(cells % (size + 1) ** 2, offsets), np.split(totals, offsets)
    ):
        rows, columns = np.divmod(model_cells, size + 1)
        gradient, diagonal = (
            np.bincount(columns[mask], sums[mask])[:size]
            for mask in (rows == size, rows == columns)
        )
        off_diag = (rows < size) & (rows != columns)
        yield sums[-1], gradient, _SparseSymmetricMatrix(
            diagonal, rows[off_diag], columns[off_diag], sums[off_diag]
        )
