"""Whitening of embeddings: uncorrelated components of equal variance, strongest first.

Vectors are first put on a grid of ``GRID`` steps per unit, as whole numbers, so
that copies are told apart exactly and sums have no rounding.  Each distinct
vector counts once in the fit.

The components come from Golub-Kahan-Lanczos bidiagonalisation of the table X of
centred vectors.  Every step multiplies X with a short vector v, and the result u
with X again.  Since u is itself a product of X with a short vector, only short
vectors ever leave the tasks: one pass over the table gives Xv and its product
with X at once, and both families are made orthogonal to all earlier ones with
numbers at hand.  The small bidiagonal matrix that remains has the singular values
of X, and its singular vectors combine the steps' vectors into components.

NULL vectors and those with NULL or non-finite entries take no part, nor do
vectors of another length than most.  An empty table, or one without two different
vectors, has no components and so gives no rows.  Repeated rows each get theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import corpus_table, written

GRID = 64
#: Added to every grid number.
OFFSET = 1_000_000
COMPONENTS = 16
#: Vectors are kept in blocks of about so many bytes.
BLOCK_BYTES = 1 << 20
#: Variance below this share of the whole is rounding.
LEAST_SHARE = 1e-13


@dataclass
class Grid:
    """How vectors are stored: their length and the type of their whole numbers."""

    size: int
    kind: str

    def read(self, vectors: pa.Array) -> np.ndarray:
        """The grid numbers of a column of vectors, one row each, without the offset."""
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return np.floor(values * GRID).astype(self.kind).reshape(-1, self.size)

    def unpack(self, held: bytes) -> np.ndarray:
        return np.frombuffer(held, self.kind).reshape(-1, self.size)


@dataclass
class Whitening:
    """Count and sums of the distinct vectors, and the components' directions and variances."""

    grid: Grid
    count: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    def __post_init__(self) -> None:
        self.middle = np.array([round(s / self.count) for s in self.sums], np.int64)
        self.beyond = np.array([s - self.count * int(m) for s, m in zip(self.sums, self.middle)], np.int64)

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Grid numbers less their mean."""
        return (rows - self.middle) - self.beyond / self.count

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.directions / np.sqrt(self.variances)[:, None]).T

    def deviations(self, rows: np.ndarray) -> list[int]:
        """Per row, the exact squared distance from the mean, times the count squared."""
        apart = rows - self.middle
        squares, mixed = (apart * apart).sum(1).tolist(), (apart @ self.beyond).tolist()
        own = sum(int(b) ** 2 for b in self.beyond)
        return [self.count**2 * s - 2 * self.count * m + own for s, m in zip(squares, mixed)]


def _finite(vector: str) -> Column:
    return F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))


def _grid(vectors: DataFrame) -> Grid | None:
    """The grid for the most common length of the ``vector`` column; None without vectors."""
    sizes = vectors.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("rows"), F.max(F.array_max(F.transform("vector", F.abs))).alias("most")).where("size > 0")
    found = sizes.orderBy(F.desc("rows"), "size").first()
    return found and Grid(found["size"], "<i4" if found["most"] * GRID < 2**31 - 1 else "<i8")


def _distinct_blocks(vectors: DataFrame, grid: Grid) -> DataFrame:
    """Each distinct vector once, many to a row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(np.ndarray.tobytes, grid.read(batch["vector"])), pa.binary())], ["held"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for vector in batch["held"].to_pylist():
                held.append(vector)
                size += len(vector)
                if size >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], ["held"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], ["held"])

    return written(vectors.select("vector").mapInArrow(pack, "held binary").distinct().mapInArrow(join, "held binary"))


def _added_up(blocks: DataFrame, part: Callable[[bytes], np.ndarray | float], width: int) -> np.ndarray:
    """The sum over all blocks of the ``width`` numbers that ``part`` makes of each."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            for held in batch["held"].to_pylist():
                total += part(held)
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["total"])

    sums = blocks.mapInArrow(add, "total array<double>").agg(*(F.sum(F.col("total")[k]) for k in range(width))).first()
    return np.array([s or 0.0 for s in sums])


def _orthogonal(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - (others @ vector) @ others
    return vector


def bidiagonalise(multiply: Callable[[np.ndarray], np.ndarray], size: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (rows) and singular values of a tall matrix X, largest first.

    ``multiply`` gives XᵀXz for a vector z of ``size`` numbers.  Each left vector u is
    kept as the z with u = Xz and as its image Xᵀu, so u·Xz is the product of two short
    vectors.  With as many steps as ``size`` the result is complete.
    """
    random = np.random.default_rng(11)
    right, left, images = (np.empty((0, size)) for _ in range(3))
    inner, scale = np.zeros((steps, steps)), 0.0
    ahead, link = random.normal(size=size), 0.0
    ahead /= np.linalg.norm(ahead)
    for k in range(steps):
        right = np.vstack([right, ahead])
        if k:
            inner[k - 1, k] = link
        source = ahead - link * left[-1] if k else ahead
        image = multiply(source)
        for _ in range(2):
            shared = left @ image
            source, image = source - shared @ left, image - shared @ images
        length = np.sqrt(max(source @ image, 0.0))
        scale = max(scale, length)
        if length > 1e-10 * scale:
            inner[k, k] = length
            left, images = np.vstack([left, source / length]), np.vstack([images, image / length])
        else:
            left, images = np.vstack([left, np.zeros(size)]), np.vstack([images, np.zeros(size)])
        rest = _orthogonal(images[-1] - inner[k, k] * ahead, right)
        link = float(np.linalg.norm(rest))
        if link <= 1e-12 * scale:  # the steps so far span a space of their own: go on outside it
            rest, link = _orthogonal(random.normal(size=size), right), 0.0
        ahead = rest / max(np.linalg.norm(rest), 1e-300)
    _, values, mixed = np.linalg.svd(inner)
    return mixed @ right, values


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, steps: int | None = None) -> Whitening | None:
    """The strongest components of the distinct finite vectors in column ``vector``; None if there are none.

    Every step reads the distinct vectors once.  There are as many steps as a vector
    has entries, which finds equal variances too; for very long vectors, ``steps`` may
    ask for fewer.
    """
    grid = _grid(vectors)
    if grid is None:
        return None
    blocks = _distinct_blocks(vectors.where(F.size("vector") == grid.size), grid)

    def counted(held: bytes) -> np.ndarray:
        rows = grid.unpack(held)
        return np.append(rows.sum(0, np.int64), len(rows))

    sums = _added_up(blocks, counted, grid.size + 1)
    start = Whitening(grid, int(sums[-1]), [int(s) for s in sums[:-1]], np.empty((0, grid.size)), np.empty(0), 0.0)
    total = _added_up(blocks, lambda held: np.square(start.centred(grid.unpack(held))).sum(), 1)[0]
    if not total:
        return None

    def multiply(z: np.ndarray) -> np.ndarray:
        def part(held: bytes) -> np.ndarray:
            rows = start.centred(grid.unpack(held))
            return (rows @ z) @ rows

        return _added_up(blocks, part, grid.size)

    directions, values = bidiagonalise(multiply, grid.size, min(steps or grid.size, grid.size))
    variances, total = np.square(values) / start.count, total / start.count
    kept = np.flatnonzero(variances > LEAST_SHARE * total)[:components]
    found = Whitening(grid, start.count, start.sums, directions[kept], variances[kept], total)

    def squares(held: bytes) -> np.ndarray:
        rows = found.whitened(grid.unpack(held))
        return (rows.T @ rows).reshape(-1)

    covariance = _added_up(blocks, squares, len(kept) ** 2).reshape(len(kept), -1) / found.count
    found.identity_error = float(np.abs(covariance - np.eye(len(kept))).max())
    return found


def whiten(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
           components: int = COMPONENTS, steps: int | None = None) -> tuple[DataFrame, Whitening | None]:
    """Rows (vec_id, deviation, whitened) with one whitened number per component, and what was fitted.

    ``deviation`` is the exact squared distance from the mean on the grid, times the
    squared number of distinct vectors; one that no 64-bit number can hold is an error.
    """
    rows = vectors.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{embedding}`").alias("vector"))
    rows = rows.where(F.col("vector").isNotNull() & _finite("vector"))
    kind, model = rows.schema["vec_id"].dataType.simpleString(), fit_whitening(rows, components, steps)
    schema = f"vec_id {kind}, deviation long, whitened array<double>"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema), None

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = model.grid.read(batch["vector"]).astype(np.int64)
            places = pa.array(np.arange(len(own) + 1, dtype=np.int32) * len(model.variances))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(model.deviations(own), pa.int64()),
                 pa.ListArray.from_arrays(places, pa.array(model.whitened(own).reshape(-1)))],
                ["vec_id", "deviation", "whitened"])

    return rows.where(F.size("vector") == model.grid.size).mapInArrow(project, schema), model


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on its 16 strongest components, one row per component."""
    rows, model = whiten(corpus_table(spark, folder, "embeddings"))
    shares = (model.variances / model.total).tolist() if model else []
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count if model else 0).cast("long").alias("n"),
        "deviation", "whitened", F.element_at(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("place") + 1).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))
