"""Weighted Gram matrices of a linear design, the sufficient statistics for least squares.

Gram matrix rows and columns are ordered as dense features, one-hot indicators, the constant 1
and the label. Coefficient vectors use the same order, without the label.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.features.design import (
    DENSE_FEATURES,
    ENCODED_FEATURES,
    require_encodings,
)
from shelfcast.features.levels import POSITION_COLUMNS
from shelfcast.features.preprocessor import Preprocessor, TrainingSet, encoded_columns
from shelfcast.features.rows import NUMERIC_FEATURES
from shelfcast.functions.folds import Scopes
from shelfcast.functions.literals import sql_array
from shelfcast.functions.shrinkage import Smoothing
from shelfcast.models.blocks import Block, compress_blocks, from_compressed, from_rows
from shelfcast.session import ship_package
from shelfcast.settings import SORTABLE_ROWS
from shelfcast.workspace import cached, materialize_with_metrics

_SOLVER_STEPS = 100_000
_SOLVER_TOLERANCE = 1e-10
_HALF_TRIU_INDICES = np.triu_indices(len(POSITION_COLUMNS) // 2)
# Each task emits one matrix per scope, so repeated scans use few tasks.
_TASKS_PER_CORE = 2
# A variance below this fraction of the mean square is rounding error; the column is constant.
_NOISE_FLOOR = 1e-12

# Each task emits partial sums as (cell, total) pairs and passes held-out rows through unchanged.
_TASK_OUTPUT_SCHEMA = pa.schema(
    {
        "scope": pa.int32(),
        "cell": pa.int32(),
        "total": pa.float64(),
        "row_id": pa.int64(),
        "values": pa.list_(pa.float64()),
    }
)


class ConvergenceError(RuntimeError):
    """Raised when a solver reaches its iteration limit without converging."""


class Layout(NamedTuple):
    """A scope's indicator count and the dense feature offsets subtracted to preserve precision."""

    n_levels: int
    origin: np.ndarray

    @classmethod
    def of(cls, preprocessor: Preprocessor, scope: int) -> "Layout":
        origin = [0.0] * len(NUMERIC_FEATURES) + [preprocessor.mean_label(scope)] * len(
            ENCODED_FEATURES
        )
        return cls(preprocessor.n_levels(scope), np.array(origin))


class Reweighting(NamedTuple):
    """Row weights of 1 / (2 |residual|) under these coefficients, with a floor on |residual|."""

    coefficients: np.ndarray
    smallest_residual: float


class Moments(NamedTuple):
    """The Gram matrix and the reweighting's absolute residual, averaged over a scope's rows."""

    gram: np.ndarray
    absolute_residual: float


class Scaling(NamedTuple):
    """Dense feature standardisation. It is linear, so it can be applied after aggregation."""

    means: np.ndarray
    spreads: np.ndarray
    varies: np.ndarray

    @classmethod
    def of(cls, gram: np.ndarray) -> "Scaling":
        means = gram[-2, : len(DENSE_FEATURES)]
        mean_squares = np.diag(gram)[: len(DENSE_FEATURES)]
        variances = mean_squares - means**2
        has_variance = variances > _NOISE_FLOOR * np.maximum(mean_squares, _NOISE_FLOOR)
        return cls(means, np.sqrt(np.where(has_variance, variances, 1)), has_variance)

    def standardised(self, gram: np.ndarray) -> np.ndarray:
        factors = (self.varies / self.spreads)[:, None]
        gram = gram.copy()
        for view in (gram, gram.T):
            view[: len(DENSE_FEATURES)] = (
                view[: len(DENSE_FEATURES)] - np.outer(self.means, view[-2])
            ) * factors
        return gram

    def unscaled(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the equivalent coefficients for the features before standardisation."""
        dense = coefficients[: len(DENSE_FEATURES)] / self.spreads
        return np.r_[
            dense,
            coefficients[len(DENSE_FEATURES) : -1],
            coefficients[-1] - dense @ self.means,
        ]


class _BlockSource(NamedTuple):
    """Packed rows encoded with the given smoothings, and the reader that yields them as blocks."""

    table: DataFrame
    smoothings: Sequence[Smoothing]
    read: Callable[[Iterator[pa.RecordBatch]], Iterator[Block]] = from_rows


@dataclass(frozen=True)
class SummedSet(TrainingSet):
    """A training set with one Gram matrix per scope and smoothing, computed in a single scan."""

    sums: dict[tuple[int, Smoothing], Moments]
    kept_rows: DataFrame
    source: _BlockSource

    @classmethod
    def of(
        cls, training: TrainingSet, smoothings: Sequence[Smoothing], keep_held_out: bool
    ) -> "SummedSet":
        """Compute the Gram matrices. ``keep_held_out`` also materializes just the held-out rows."""
        return cls._scan(
            training, _packed(training, smoothings, keep_held_out), keep_held_out
        )

    @classmethod
    @contextmanager
    def with_blocks(
        cls, training: TrainingSet, smoothings: Sequence[Smoothing], keep_held_out: bool
    ) -> Iterator["SummedSet"]:
        """Like ``of``, but the context caches all rows as compressed blocks for ``reweighted``."""
        blocks_df = compress_blocks(_packed(training, smoothings, keep_held_out).table)
        # Cache on disk so the blocks don't compete for memory with the upstream joins.
        with cached(blocks_df, level=StorageLevel.DISK_ONLY):
            yield cls._scan(
                training,
                _BlockSource(blocks_df, smoothings, from_compressed),
                keep_held_out,
            )

    @classmethod
    def _scan(
        cls, training: TrainingSet, source: _BlockSource, keep_held_out: bool
    ) -> "SummedSet":
        layouts = {
            scope: Layout.of(training.preprocessor, scope) for scope in training.scopes
        }
        output = _compute_partial_sums(source, source.smoothings, layouts, {})
        if keep_held_out:
            partial_sums_df, held_out_df = _materialize_and_split(
                output, source.smoothings
            )
        else:
            partial_sums_df = output
            held_out_df = training.held_out_rows
        moments = _merge_partial_sums(partial_sums_df, source.smoothings, layouts)
        return cls(
            training.preprocessor,
            training.rows,
            training.scopes,
            moments,
            held_out_df,
            source,
        )

    @property
    def has_blocks(self) -> bool:
        return self.source.read is from_compressed

    @property
    def held_out_rows(self) -> DataFrame:
        return self.kept_rows

    def only(self, scopes: Scopes) -> "SummedSet":
        held_out_df = self.kept_rows.where(col("scope").isin(*scopes))
        return replace(
            self, rows=super().only(scopes).rows, scopes=scopes, kept_rows=held_out_df
        )

    def reweighted(
        self, smoothing: Smoothing, reweighting: dict[int, Reweighting]
    ) -> dict[int, Moments]:
        """Compute weighted moments for all scopes in ``reweighting`` in one additional scan."""
        layouts = {scope: Layout.of(self.preprocessor, scope) for scope in reweighting}
        n_partitions = _TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        source = self.source._replace(table=self.source.table.coalesce(n_partitions))
        partial_sums_df = _compute_partial_sums(
            source, [smoothing], layouts, reweighting
        )
        return {
            scope: moments
            for (scope, _), moments in _merge_partial_sums(
                partial_sums_df, [smoothing], layouts
            ).items()
        }


def _numeric_columns(smoothings: Sequence[Smoothing]) -> list[str]:
    encoded_cols = [
        name for smoothing in smoothings for name in encoded_columns(smoothing)
    ]
    return [*NUMERIC_FEATURES, *encoded_cols, "one", "y"]


def _packed(
    training: TrainingSet, smoothings: Sequence[Smoothing], with_held_out: bool
) -> _BlockSource:
    """Pack each prepared row's values into a single array column for aggregation."""
    ship_package(training.spark)
    prepared_df = training.rows if with_held_out else training.fitting_rows
    for smoothing in smoothings:
        require_encodings(prepared_df, smoothing)
    value_exprs = [
        *_numeric_columns(smoothings),
        *[f"coalesce({name}, -1)" for name in POSITION_COLUMNS],
    ]
    packed_df = prepared_df.withColumn("one", lit(1)).selectExpr(
        "scope",
        "fold = scope AS held_out",
        "row_id",
        f"{sql_array(value_exprs)} AS values",
    )
    return _BlockSource(packed_df, smoothings)


def _materialize_and_split(
    output: DataFrame, smoothings: Sequence[Smoothing]
) -> tuple[DataFrame, DataFrame]:
    """Materialize the task output and split it into partial sums and prepared held-out rows."""
    numeric_cols = _numeric_columns(smoothings)
    # The values compress much better as separate columns than as one array.
    output = output.selectExpr(
        "cell",
        "total",
        "row_id",
        "scope AS fold",
        "scope",
        *[f"values[{i}] AS {name}" for i, name in enumerate(numeric_cols)],
        *[
            f"nullif(int(values[{i}]), -1) AS {name}"
            for i, name in enumerate(POSITION_COLUMNS, len(numeric_cols))
        ],
    )
    materialized_df, (n_sums,) = materialize_with_metrics(
        output.drop("one"), count("cell"), repetitive=True
    )
    sums_df = materialized_df.where("cell IS NOT NULL")
    sums_df = (
        sums_df.coalesce(1)
        if n_sums <= SORTABLE_ROWS.of(output.sparkSession)
        else sums_df
    )
    return sums_df, materialized_df.where("cell IS NULL").drop("cell", "total")


def _compute_partial_sums(
    source: _BlockSource,
    smoothings: Sequence[Smoothing],
    layouts: dict[int, Layout],
    reweighting: dict[int, Reweighting],
) -> DataFrame:
    """Emit each partition's non-zero sums. Within a scope, cells are ordered by smoothing."""
    column_index = _numeric_columns(source.smoothings).index
    designs = [
        list(map(column_index, _numeric_columns([smoothing])))
        for smoothing in smoothings
    ]
    partition_fn = partial(
        _sum_partition,
        read=source.read,
        designs=designs,
        layouts=layouts,
        reweighting=reweighting,
    )
    return source.table.mapInArrow(partition_fn, from_arrow_schema(_TASK_OUTPUT_SCHEMA))


def _merge_partial_sums(
    partial_sums_df: DataFrame,
    smoothings: Sequence[Smoothing],
    layouts: dict[int, Layout],
) -> dict[tuple[int, Smoothing], Moments]:
    merged = partial_sums_df.groupBy("scope", "cell").agg(F.sum("total")).toArrow()
    scopes, cells, totals = (column.to_numpy() for column in merged.columns)
    moments = {}
    for scope, layout in layouts.items():
        dim = len(DENSE_FEATURES) + layout.n_levels + 2
        mask = scopes == scope
        scope_sums = np.bincount(
            cells[mask], totals[mask], len(smoothings) * (dim * dim + 2)
        )
        for smoothing, stats in zip(
            smoothings, np.split(scope_sums, len(smoothings)), strict=True
        ):
            stats /= stats[-1]
            upper = stats[:-2].reshape(dim, dim)
            moments[scope, smoothing] = Moments(upper + np.triu(upper, 1).T, stats[-2])
    return moments


def _sum_partition(
    batches: Iterator[pa.RecordBatch],
    read: Callable[[Iterator[pa.RecordBatch]], Iterator[Block]],
    designs: list[list[int]],
    layouts: dict[int, Layout],
    reweighting: dict[int, Reweighting],
) -> Iterator[pa.RecordBatch]:
    sums = {}
    for block in read(batches):
        for scope, layout in layouts.items():
            train_idx = np.flatnonzero((block.scopes == scope) & ~block.held_out)
            if len(train_idx):
                numeric, positions = block.numbers.take(
                    train_idx, axis=1
                ), block.hot.take(train_idx, axis=1)
                scope_reweighting = reweighting.get(scope)
                block_sums = [
                    compute_block_sums(
                        numeric[col_idx], positions, layout, scope_reweighting
                    )
                    for col_idx in designs
                ]
                sums[scope] = sums.get(scope, 0) + np.concatenate(block_sums)
        if not reweighting and block.held_out.any():
            values = np.vstack(
                [block.numbers[:, block.held_out], block.hot[:, block.held_out]]
            )
            rows = pa.FixedSizeListArray.from_arrays(values.T.ravel(), len(values))
            scopes = block.scopes[block.held_out]
            yield _build_output_batch(
                scope=scopes, row_id=block.held_out_ids, values=rows
            )
    for scope, scope_sums in sums.items():
        cells = np.flatnonzero(scope_sums).astype(np.int32)
        yield _build_output_batch(
            scope=np.full_like(cells, scope), cell=cells, total=scope_sums[cells]
        )


def _build_output_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["scope"]), field.type)
        for field in _TASK_OUTPUT_SCHEMA
    }
    return pa.record_batch(null_columns | columns).cast(_TASK_OUTPUT_SCHEMA)


def compute_block_sums(
    dense: np.ndarray,
    positions: np.ndarray,
    layout: Layout,
    reweighting: Reweighting | None,
) -> np.ndarray:
    """Return the flattened upper-triangular Gram matrix, then the |residual| sum and row count.

    Half of the indicators describe the item and half the outlet. Rows are pre-aggregated by each
    half's indicator pattern to reduce the number of scatter-adds into the matrix.
    """
    dim = len(DENSE_FEATURES) + layout.n_levels + 2
    dense_idx = np.r_[: len(DENSE_FEATURES), dim - 2, dim - 1]
    # Unset indicators map to a padding row and column, which are dropped at the end.
    one_hot_idx = np.where(positions < 0, dim, positions + len(DENSE_FEATURES)).astype(
        np.intp
    )
    dense = dense - np.append(layout.origin, [0, 0])[:, None]
    if not np.isfinite(dense).all():
        # Encodings are null if all rows share an inner fold; treat them as constant.
        np.nan_to_num(dense[: len(DENSE_FEATURES)], copy=False)

    weight = np.ones(dense.shape[1])
    residual = np.zeros(1)
    if reweighting:
        augmented_coefs = np.append(reweighting.coefficients, [-1, 0])
        residual = np.abs(
            augmented_coefs[dense_idx] @ dense
            + augmented_coefs.take(one_hot_idx).sum(axis=0)
        )
        weight = 0.5 / np.maximum(residual, reweighting.smallest_residual)
    weighted = dense * weight
    gram = np.zeros((dim + 1, dim + 1))

    def scatter_add(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> None:
        cells = rows * (dim + 1) + columns
        np.add.at(
            gram.ravel(), cells.ravel(), np.broadcast_to(values, cells.shape).ravel()
        )

    item_idx, outlet_idx = np.split(one_hot_idx, 2)
    for feature_idx in item_idx:
        scatter_add(feature_idx, outlet_idx, weight)
    for group_idx in (item_idx, outlet_idx):
        patterns, totals = _sum_by_pattern(group_idx, dim + 1, weighted)
        scatter_add(
            patterns[_HALF_TRIU_INDICES[0]], patterns[_HALF_TRIU_INDICES[1]], totals[-2]
        )
        scatter_add(dense_idx[:-2, None, None], patterns, totals[:-2, None])
        scatter_add(patterns, dense_idx[-2:, None, None], totals[-2:, None])
    gram[np.ix_(dense_idx, dense_idx)] = np.triu(weighted @ dense.T)
    return np.append(gram[:dim, :dim], [residual.sum(), len(weight)])


def _sum_by_pattern(
    indices: np.ndarray, base: int, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of ``indices`` and each row of ``values`` summed by them.

    All indices must be less than ``base``.
    """
    shape = (base,) * len(indices)
    encoded = pa.array(np.ravel_multi_index(indices, shape)).dictionary_encode()
    patterns = np.array(np.unravel_index(encoded.dictionary.to_numpy(), shape))
    pattern_ids = encoded.indices.to_numpy().astype(np.intp)
    return patterns, np.array([np.bincount(pattern_ids, row) for row in values])


def solve_lasso(
    gram: np.ndarray, penalty: float, start: np.ndarray | None = None
) -> np.ndarray:
    """Minimise half the mean weighted squared error plus ``penalty`` times the L1 norm.

    The unpenalised intercept is removed by centring. The rest is solved by FISTA (Beck and
    Teboulle, 2009) with adaptive restart (O'Donoghue and Candes, 2015).
    """
    means = gram[-2] / gram[-2, -2]
    centred = gram - np.outer(gram[-2], means)
    xtx, xty = centred[:-2, :-2], centred[:-2, -1]
    # A constant column's variance is only rounding error, so its weight stays at 0.
    variance = np.diag(xtx)
    variance = np.where(variance > 1e-12 * gram[-2, -2], variance, np.inf)
    max_eigenvalue = np.linalg.eigvalsh(xtx / np.sqrt(np.outer(variance, variance)))[-1]
    step = 1 / (max(max_eigenvalue, 1) * variance)

    weights = extrapolated = np.zeros_like(xty) if start is None else start[:-1]
    momentum_steps = 0
    for _ in range(_SOLVER_STEPS):
        updated = extrapolated + step * (xty - xtx @ extrapolated)
        updated = np.sign(updated) * np.maximum(np.abs(updated) - step * penalty, 0)
        if (
            np.abs(updated - extrapolated).max()
            <= _SOLVER_TOLERANCE * np.abs(updated).max()
        ):
            return np.append(updated, means[-1] - means[:-2] @ updated) + 0.0
        momentum_steps = (
            0
            if (extrapolated - updated) @ (updated - weights) > 0
            else momentum_steps + 1
        )
        weights, extrapolated = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - weights)
    raise ConvergenceError(f"the lasso was still moving after {_SOLVER_STEPS:,} steps")


def half_squared_error(gram: np.ndarray, coefficients: np.ndarray) -> float:
    augmented_coefs = np.append(coefficients, -1)
    return max(float(augmented_coefs @ gram @ augmented_coefs) / 2, 0.0)
