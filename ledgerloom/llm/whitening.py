"""PCA whitening: rotate and scale embeddings so that their covariance is the identity matrix.

Values are quantized (rounded down) to an integer grid so that sums are exact. The fit is therefore
bitwise reproducible regardless of row order or partitioning, and subtracting a large mean causes no
loss of precision in the covariance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, forall, inline

from ledgerloom.llm.bit_slices import compute_moment_matrix
from ledgerloom.llm.texts import columns_except
from ledgerloom.llm.workers import prepare_workers

STEPS_PER_UNIT = 1024

# Bound on the magnitude of quantized values, so that the difference of any two fits in 64 bits.
_GRID_LIMIT = 2.0**62

# Sums can overflow any decimal type, so they are shuffled as high and low digits in this base.
_DIGIT = 10**25
_WHOLE = pa.decimal128(38, 0)

# Vectors are bit-sliced in blocks of this size, so even wide ones fill many words per bit plane.
BLOCK_BYTES = 16 << 20

_SAVED = pa.schema(
    {
        "count": pa.int64(),
        "sums": pa.list_(_WHOLE),
        "axes": pa.list_(pa.float64()),
        "variances": pa.list_(pa.float64()),
        "total_variance": pa.float64(),
        "steps_per_unit": pa.int64(),
    }
)


@dataclass(frozen=True, eq=False)
class Whitening:
    """A whitening model: the vector ``count``, exact quantized ``sums`` and principal axes.

    ``variances`` is in descending order. ``axes`` has one unit-length column per variance, signed
    so that its largest-magnitude entry is positive. ``total_variance`` includes discarded axes.
    """

    count: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    steps_per_unit: int

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory, so that it can be applied to new vectors later."""
        row = {**vars(self), "axes": self.axes.ravel()}
        spark.createDataFrame(pa.Table.from_pylist([row], _SAVED)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by ``save``. The round trip is lossless."""
        (row,) = spark.read.parquet(path).toArrow().to_pylist()
        sums = tuple(map(int, row["sums"]))
        variances = np.array(row["variances"])
        axes = np.reshape(row["axes"], (len(sums), len(variances)))
        return cls(**row | {"sums": sums, "axes": axes, "variances": variances})


@dataclass(frozen=True, eq=False)
class Scatter:
    """The exact moment matrix of a set of quantized vectors, a sufficient statistic for the fit.

    Addition and subtraction are exact. A model can therefore be updated incrementally by scanning
    only the inserted or deleted vectors, and still be bitwise identical to a full refit.
    """

    products: np.ndarray
    steps_per_unit: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        column: str = "embedding",
        steps_per_unit: int = STEPS_PER_UNIT,
    ) -> "Scatter":
        """Compute the scatter in one scan, skipping invalid vectors as ``fit_whitening`` does."""
        valid_df = _filter_valid_vectors(rows, column, steps_per_unit)
        return cls(_aggregate_moments(valid_df, column, steps_per_unit), steps_per_unit)

    def __add__(self, other: "Scatter") -> "Scatter":
        if self.steps_per_unit != other.steps_per_unit:
            raise ValueError("Scatters on different grids cannot be combined")
        smaller, larger = sorted([self.products, other.products], key=len)
        products = larger.copy()
        products[: len(smaller), : len(smaller)] += smaller
        return Scatter(products, self.steps_per_unit)

    def __sub__(self, other: "Scatter") -> "Scatter":
        difference = self + Scatter(-other.products, other.steps_per_unit)
        if difference.products.diagonal().min() < 0:
            raise ValueError("Only vectors that a scatter holds can be taken out of it")
        return difference

    def fit(self, n_components: int | None = None) -> Whitening:
        """Fit the top ``n_components`` principal axes, or all. Centring uses exact integers."""
        count = self.products[0, 0]
        sums = self.products[0, 1:]
        centred = count * self.products[1:, 1:] - np.outer(sums, sums)
        covariance = (centred / max(count, 1) ** 2).astype(float)
        variances, axes = np.linalg.eigh(covariance)
        tolerance = variances.max(initial=0) * len(variances) * np.finfo(float).eps
        selected = np.flatnonzero(variances > tolerance)[::-1][:n_components]
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[selected]]
        axes, total_variance = (
            np.ascontiguousarray(axes[:, selected] * signs),
            covariance.trace(),
        )
        return Whitening(
            count,
            tuple(sums),
            axes,
            variances[selected],
            total_variance,
            self.steps_per_unit,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the sums to a new directory as strings, since they can overflow numeric types."""
        table = pa.table(
            {
                "place": np.arange(len(self.products)),
                "products": self.products.astype(str).tolist(),
                "steps_per_unit": [self.steps_per_unit] * len(self.products),
            }
        )
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scatter":
        """Load a scatter written by ``save``, which stores one row per dimension plus one."""
        rows = sorted(spark.read.parquet(path).collect())
        products = np.array([list(map(int, row.products)) for row in rows], object)
        return cls(products, rows[0].steps_per_unit)


def fit_whitening(
    rows: DataFrame,
    n_components: int | None = None,
    column: str = "embedding",
    steps_per_unit: int = STEPS_PER_UNIT,
) -> Whitening:
    """Fit the top ``n_components`` principal axes, or all of them, in a single scan.

    A vector is skipped if it is null or has an element that is null, non-finite or too large to
    quantize to 64 bits. Shorter vectors are zero-padded, and duplicate rows are all counted.
    Zero-variance axes cannot be scaled and are dropped, so empty or constant input yields no axes.
    Axes with equal variance are returned in an arbitrary but deterministic order.

    Each task emits the upper triangle of its moment matrix, and only the total is collected.
    """
    return Scatter.of(rows, column, steps_per_unit).fit(n_components)


def whiten(rows: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add ``whitened`` (one coordinate per axis) and ``deviation`` columns, without a shuffle.

    ``deviation`` is the exact squared distance from the mean in quantized units, multiplied by
    ``model.count`` squared to make it an integer; it is null if it exceeds 38 digits. Rows that
    ``fit_whitening`` would skip are dropped, and elements beyond the fitted dimensions are ignored.
    Other columns pass through unless an output column has the same name.
    """

    @arrow_udf("whitened array<double>, deviation decimal(38,0)")
    def project(vectors: pa.Array) -> pa.Array:
        return _project(
            _quantize_vectors(vectors, model.steps_per_unit, len(model.sums)), model
        )

    prepare_workers(rows.sparkSession)
    return _filter_valid_vectors(rows, column, model.steps_per_unit).select(
        *columns_except(rows, ["whitened", "deviation"]), inline(array(project(column)))
    )


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute error between the covariance of ``whitened`` and the identity.

    On vectors that the model was not fitted on, this measures drift. Returns 0 for empty input.
    """
    prepare_workers(whitened.sparkSession)
    size = len(model.variances) + 1
    totals = (
        whitened.select("whitened")
        .mapInArrow(
            partial(_compute_partition_gram_matrix, size),
            "place bigint, product double",
        )
        .groupBy("place")
        .agg(F.sum("product").alias("product"))
        .toArrow()
    )
    gram = np.bincount(totals["place"], totals["product"], size * size).reshape(
        size, size
    )
    if not gram[0, 0]:
        return 0.0
    means = gram / gram[0, 0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(size - 1)).max(initial=0))


def _compute_partition_gram_matrix(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute ``W.T @ W``, where W is a column of ones followed by the centred coordinates."""
    gram = np.zeros((size, size))
    for batch in batches:
        coordinates = batch[0].flatten().to_numpy().reshape(batch.num_rows, size - 1)
        augmented = np.insert(coordinates, 0, 1, axis=1)
        gram += augmented.T @ augmented
    yield pa.record_batch({"place": np.arange(gram.size), "product": gram.ravel()})


def _filter_valid_vectors(
    rows: DataFrame, column: str, steps_per_unit: int
) -> DataFrame:
    def is_in_range(element: Column) -> Column:
        return F.abs(element.cast("double")) < _GRID_LIMIT / steps_per_unit

    return rows.filter(forall(column, is_in_range))


def _quantize_vectors(vectors: pa.Array, steps_per_unit: int, width: int) -> np.ndarray:
    """Quantize each vector to a row of ``width`` integers."""
    values = pc.list_slice(
        vectors, 0, max(width, 1), return_fixed_size_list=True
    ).flatten()
    matrix = values.fill_null(0).to_numpy().astype(float).reshape(-1, max(width, 1))
    return np.floor(matrix[:, :width] * steps_per_unit).astype(np.int64)


def _aggregate_moments(rows: DataFrame, column: str, steps_per_unit: int) -> np.ndarray:
    """Sum the ``compute_moment_matrix`` results across all partitions."""
    prepare_workers(rows.sparkSession)
    schema = "one bigint, other bigint, high decimal(38,0), low decimal(38,0)"
    entries = (
        rows.select(column)
        .mapInArrow(partial(_compute_partition_moments, steps_per_unit), schema)
        .groupBy("one", "other")
        .sum("high", "low")
        .toArrow()
    )
    size = 1 + (pc.max(entries["other"]).as_py() or 0)
    products = np.zeros((size, size), object)
    for batch in entries.to_batches():
        for i, j, high, low in zip(*batch.to_pydict().values()):
            products[i, j] = products[j, i] = int(high) * _DIGIT + int(low)
    return products


def _rebatch_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    pending: list[pa.Array] = []
    for batch in filter(len, batches):
        pending.append(batch[0])
        if sum(vectors.nbytes for vectors in pending) >= BLOCK_BYTES:
            yield pa.concat_arrays(pending)
            pending = []
    if pending:
        yield pa.concat_arrays(pending)


def _compute_partition_moments(
    steps_per_unit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros((1, 1), object)
    for vectors in _rebatch_vectors(batches):
        width = max(len(total) - 1, pc.max(pc.list_value_length(vectors)).as_py())
        products = compute_moment_matrix(
            _quantize_vectors(vectors, steps_per_unit, width)
        )
        products[: len(total), : len(total)] += total
        total = products
    row_indices, col_indices = np.triu_indices(len(total))
    sums = total[row_indices, col_indices]
    high = pa.array(sums // _DIGIT, _WHOLE)
    low = pa.array(sums % _DIGIT, _WHOLE)
    yield pa.record_batch(
        {"one": row_indices, "other": col_indices, "high": high, "low": low}
    )


def _project(quantized: np.ndarray, model: Whitening) -> pa.StructArray:
    """Whiten vectors, subtracting the mean's integer part first to limit rounding error."""
    count = max(model.count, 1)
    sums = np.array(model.sums, object)
    remainders = (sums % count).astype(np.int64)
    shifted = quantized - (sums // count).astype(np.int64)
    whitened = np.einsum(
        "rd,dc->rc", shifted - remainders / count, model.axes / np.sqrt(model.variances)
    )

    max_abs = int(np.abs(shifted).max(initial=0))
    if len(sums) * max_abs * max(max_abs, count) >= 1 << 63:
        shifted = shifted.astype(object)
    squares, products = (
        (shifted * factor).sum(axis=1).astype(object)
        for factor in (shifted, remainders)
    )
    deviations = count**2 * squares - 2 * count * products + sum((sums % count) ** 2)
    offsets = np.arange(len(quantized) + 1) * len(model.variances)
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(offsets, whitened.ravel()),
            pa.array(
                np.where(deviations < 10**_WHOLE.precision, deviations, None), _WHOLE
            ),
        ],
        ["whitened", "deviation"],
    )
