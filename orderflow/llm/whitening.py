"""Whiten vectors by their principal components, found by Golub-Kahan-Lanczos bidiagonalisation.

The vectors are put on an integer grid, so counts and sums are exact.  With
X for the matrix of the distinct vectors less their mean, the search
alternates between products Xv and X'u.  Both are taken in one pass over the
rows: a task multiplies its own rows by v, then their transpose by the result.
Each new direction is made orthogonal to all earlier ones.  A left vector u
is as long as the table, so it is never stored: it is X times a short vector,
and its products with the earlier ones follow from theirs.  What remains is a
small bidiagonal matrix, whose singular values and vectors give the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.storage import cut_lineage

#: Residual of a component, and smallest deviation that counts as one, both relative to the largest deviation.
TOLERANCE, NO_VARIANCE = 1e-14, 1e-9
#: Bytes of vectors that one task multiplies in a pass, about; there are many passes, so tasks shouldn't be tiny.
TASK_BYTES = 16 << 20
#: Grid values from this size on can't be summed exactly.
LARGEST = 2**40


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, width)


class Centred:
    """The distinct grid vectors ``x`` (packed 64-bit integers), seen from their exact mean."""

    def __init__(self, rows: DataFrame, width: int):
        self.n, self.width = rows.count(), width
        self.rows = rows.coalesce(max(1, -(-self.n * width * 8 // TASK_BYTES)))
        self.base = np.zeros(width, np.int64)
        self.rest = np.zeros(width)
        sums = self.summed(lambda x: x, width, exact=True)
        self.base = np.array([s // self.n for s in sums], np.int64)
        #: What the sums exceed the whole-numbered base by, times n.
        self.over = np.array([s % self.n for s in sums], np.int64)
        self.rest = self.over / self.n

    def summed(self, of: Callable[[np.ndarray], np.ndarray], slots: int, exact: bool = False) -> list:
        """The column sums of ``of(centred rows)``, a matrix with ``slots`` columns, over all rows."""
        base, rest, width = self.base, self.rest, self.width

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(slots, np.int64 if exact else float)
            for batch in batches:
                if batch.num_rows:
                    x = _matrix(batch.column(0), width) - base
                    total = total + of(x if exact else x - rest).sum(0)
            yield pa.RecordBatch.from_arrays([pa.array(range(slots), pa.int32()), pa.array(total)], ["slot", "part"])

        parts = self.rows.mapInArrow(partial, f"slot int, part {'long' if exact else 'double'}")
        total = F.sum(F.col("part").cast("decimal(38,0)") if exact else "part").alias("total")
        found = parts.groupBy("slot").agg(total).orderBy("slot").collect()
        return [int(r.total) if exact else r.total for r in found]

    def normal_product(self, v: np.ndarray) -> np.ndarray:
        """X'(Xv)."""
        return np.array(self.summed(lambda x: ((x @ v) @ x)[None, :], self.width))


def _orthogonal(v: np.ndarray, to: list[np.ndarray]) -> np.ndarray:
    """``v`` less its share in orthonormal vectors; the second time removes what rounding left."""
    if to:
        basis = np.array(to)
        for _ in range(2):
            v = v - (basis @ v) @ basis
    return v


def principal_components(x: Centred, components: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray, float]:
    """(unit components as rows, their variances, the total variance), largest variance first.

    The search ends when the wanted components have settled and all variance
    outside the searched space is less than the last of them has, so none can
    have been missed, however many variances are equal.  At the latest it ends
    with as many steps as the vectors are long.
    """
    total = float(np.sum(x.summed(lambda rows: rows * rows, x.width)))
    rng = np.random.default_rng(seed)
    right, short, images = [], [], []  # v; c with u = Xc; X'u
    diagonal, above = [], []
    if not total:
        return np.zeros((0, x.width)), np.zeros(0), 0.0
    floor = 1e-13 * np.sqrt(total)
    v = rng.normal(size=x.width)
    v /= np.linalg.norm(v)
    while True:
        right.append(v)
        c, image, alpha = v, np.zeros(x.width), 0.0
        for _ in range(3):
            # The product of an earlier u with Xc is that of its X'u with c.
            c = c - sum((own @ c) * s for own, s in zip(images, short, strict=True))
            image = x.normal_product(c)
            alpha = float(np.sqrt(max(0.0, c @ image)))
            if alpha <= floor or all(abs(s @ image) <= 1e-14 * alpha * np.sqrt(total) for s in short):
                break
        if alpha > floor:
            short.append(c / alpha)
            images.append(image / alpha)
            diagonal.append(alpha)
            ahead = _orthogonal(images[-1], right)
        else:
            # No variance is left in this direction.
            short.append(np.zeros(x.width))
            images.append(np.zeros(x.width))
            diagonal.append(0.0)
            ahead = np.zeros(x.width)
        beta = float(np.linalg.norm(ahead))
        k = len(right)
        small = np.diag(diagonal) + np.diag(above, 1)
        left, deviations, turned = np.linalg.svd(small)
        wanted = deviations[:components]
        outside = total - float((small * small).sum())
        settled = k >= components and (beta * np.abs(left[-1, :components]) <= TOLERANCE * deviations[0]).all()
        if k == x.width or (settled and outside <= wanted[-1] ** 2):
            break
        if beta <= floor:
            # The space found so far is closed: go on from a new direction.
            ahead, beta = _orthogonal(rng.normal(size=x.width), right), 0.0
        above.append(beta)
        v = _orthogonal(ahead / np.linalg.norm(ahead), right)
        v /= np.linalg.norm(v)
    kept = wanted > NO_VARIANCE * deviations[0]
    found = (turned[:components] @ np.array(right))[kept]
    return found, wanted[kept] ** 2 / x.n, total / x.n


def whiten(vectors: DataFrame, components: int = 16, grid: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) for every vector and component.

    Entries become whole numbers ``floor(grid * entry)``.  The ``n`` distinct
    vectors of these give the mean and the components, numbered from 1 by
    falling variance, so repeated rows carry no extra weight.  ``deviation`` is
    the exact squared distance from the mean, times n squared.  ``whitened`` is
    the vector's centred projection in units of the component's deviation,
    ``explained`` the component's share of all variance.  ``identity_error`` is
    the largest entry by which the whitened vectors' covariance differs from
    the identity.

    Vectors that are null or hold a null, an entry that isn't finite or one
    beyond 2**40 / ``grid`` are left out.  Vectors of each length are whitened
    among themselves.  Directions without variance are no components, so equal
    vectors, a single one or empty ones give no rows.
    """
    entries = F.transform(vector, lambda e: F.floor(e.cast("double") * grid))
    sound = F.forall(vector, lambda e: F.coalesce(F.abs(e.cast("double") * grid) < LARGEST, F.lit(False)))
    rows = vectors.filter(sound).select(F.col(key).cast("long").alias("id"), entries.cast("array<long>").alias("x"))
    schema = f"`{key}` long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.asarray(x, np.int64).tobytes() for x in batch.column(0).to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["x"])

    def whitened(width: int) -> DataFrame:
        own = rows.filter(F.size("x") == width)
        x = Centred(cut_lineage(own.select("x").distinct().mapInArrow(pack, "x binary")), width)
        axes, variances, total = principal_components(x, components)
        scaled, k = (axes / np.sqrt(variances)[:, None]).T, len(axes)
        spread = np.array(x.summed(lambda r: np.einsum("ri,rj->ij", r @ scaled, r @ scaled).reshape(1, -1), k * k)).reshape(k, k) / x.n
        error = float(np.abs(spread - np.eye(k)).max(initial=0))
        n, base, over, rest = x.n, x.base, x.over, x.rest
        beyond = sum(int(o) ** 2 for o in over)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                far = batch.column(1).flatten().to_numpy().reshape(-1, width) - base
                # The sum of (n * far - over) ** 2, in whole numbers of any size.
                squares, crossed = np.einsum("ij,ij->i", far, far).tolist(), (far @ over).tolist()
                deviation = [Decimal(n * n * a - 2 * n * b + beyond) for a, b in zip(squares, crossed, strict=True)]
                repeated = np.repeat(np.arange(len(far)), k)
                columns = [
                    batch.column(0).take(pa.array(repeated)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(far))), pa.array([n] * len(repeated), pa.int64()),
                    pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(repeated)), pa.array(((far - rest) @ scaled).ravel()),
                    pa.array(np.tile(variances / total, len(far)) if k else np.zeros(0)), pa.array([error] * len(repeated), pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

        return own.mapInArrow(project, schema)

    widths = [r.width for r in rows.select(F.size("x").alias("width")).distinct().orderBy("width").collect() if r.width]
    return reduce(DataFrame.union, map(whitened, widths)) if widths else vectors.sparkSession.createDataFrame([], schema)
