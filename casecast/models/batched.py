"""Running fits that need iteration, and so cannot be aggregates, on many series at once."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casecast.session import register_pickle_by_value

# Why a series has no fit that can be relied on.
INSUFFICIENT_POINTS = "insufficient_points"
NOT_CONVERGED = "not_converged"
IMPLAUSIBLE_YEARS = "implausible_years"

Solver = Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]


def solve_per_series(
    series: DataFrame, solver: Solver, results: str, min_points: int = 1
) -> DataFrame:
    """Apply a solver to packed series, and put the columns declared in ``results`` in the place of their points.

    The solver gets each field of the points of equally long series as a matrix with a row per series,
    so Python runs once per length in an Arrow batch, not once per series. NaN results become null, and so do all
    results of a series with fewer than ``min_points``.
    """
    kept = series.drop("points").schema
    added = StructType.fromDDL(results)
    kinds = {field.name: field.type for field in to_arrow_schema(added)}

    def solve_alike(alike: pa.RecordBatch, length: int) -> dict[str, pa.Array]:
        if length < min_points:
            return {name: pa.nulls(len(alike), kind) for name, kind in kinds.items()}
        points = alike["points"].flatten()
        solved = solver(
            *(np.array(field, float).reshape(-1, length) for field in points.flatten())
        )
        return {
            name: pa.array(solved[name], kind, from_pandas=True)
            for name, kind in kinds.items()
        }

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["points"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                alike = batch.filter(lengths == length)
                yield pa.record_batch(
                    {name: alike[name] for name in kept.names}
                    | solve_alike(alike, length)
                )

    register_pickle_by_value()
    return series.mapInArrow(solve, StructType(kept.fields + added.fields))


def weighted_least_squares(
    design: np.ndarray, target: np.ndarray, weights: np.ndarray, ridge=1e-12
) -> np.ndarray:
    """The coefficients of one regression per series; ``design`` has the axes series, point and regressor.

    ``ridge``, a number or one per series, inflates the diagonal, which keeps singular systems solvable.
    """
    weighted = (design * weights[..., None]).swapaxes(1, 2)
    gram = weighted @ design
    diagonal = np.einsum("sii->si", gram)
    diagonal += np.reshape(ridge, (-1, 1)) * diagonal + 1e-30
    return np.linalg.solve(gram, weighted @ target[..., None])[..., 0]
