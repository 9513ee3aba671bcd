"""Whiten embeddings along their principal components, found by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.llm.common import map_arrow
from costweave.session import stash

BLOCK_ROWS = 4096
LARGEST = 2 ** 62


@dataclass(frozen=True)
class Whitening:
    """A fit: exact sums of all ``n`` vectors, and unit components by falling variance.

    ``explained`` is each component's share of the total variance, and
    ``identity_error`` the largest absolute entry of the whitened vectors'
    covariance minus the identity.
    """

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums])

    @property
    def projection(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)


def grid_blocks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 64) -> DataFrame:
    """Put vectors on a grid of steps of 1/``scale`` and store them in blocks of a few thousand.

    Whole numbers make all sums exact, whatever their order. Vectors that are
    NULL or hold NULL or non-finite entries are left out, and so are vectors
    whose length is not the commonest one (the greatest of equally common ones).
    Entries beyond 2**62 steps count as 2**62.
    """
    values = F.col(vector_col).cast("array<double>")
    fine = F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), values.alias("values")).where(fine & (F.size(values) > 0))
    lengths = usable.groupBy(F.size("values").alias("length")).count().agg(F.max_by("length", F.struct("count", "length"))).first()
    length = lengths[0] or 0

    def rows(batch):
        if not len(batch):
            return
        flat = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
        steps = np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64)
        # Most grids fit small integers; each block uses the smallest type that holds it.
        for at in range(0, len(steps), BLOCK_ROWS):
            block = steps[at:at + BLOCK_ROWS]
            kind = next(t for t in ("i1", "i2", "i4", "i8") if np.iinfo(t).min <= block.min() and block.max() <= np.iinfo(t).max)
            yield {"ids": pa.array([batch.column(0)[at:at + BLOCK_ROWS].to_pylist()], pa.list_(pa.int64())),
                   "kind": [kind], "length": pa.array([length], pa.int32()), "steps": [block.astype(kind).tobytes()]}
    return stash(map_arrow(usable.where(F.size("values") == length), rows, "ids array<long>, kind string, length int, steps binary"),
                 "grid_blocks")


def _steps(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The vectors of each block of a batch, as whole numbers of grid steps."""
    for kind, length, data in zip(*(batch.column(name).to_pylist() for name in ("kind", "length", "steps")), strict=True):
        yield np.frombuffer(data, kind).reshape(-1, length)


def _summed(blocks: DataFrame, product: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all blocks of the vectors that ``product`` makes of their steps; Spark adds them up by position."""
    def rows(batch):
        if len(batch):
            yield {"part": [sum(map(product, _steps(batch)))]}
    parts = map_arrow(blocks.select("kind", "length", "steps"), rows, "part array<double>")
    totals = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("total"))
    return np.array([row.total for row in totals.orderBy("pos").collect()])


def _exact_sums(blocks: DataFrame) -> list[int]:
    """The sum of all vectors, without rounding."""
    def rows(batch):
        for steps in _steps(batch):
            exact = steps.astype(object) if steps.itemsize == 8 else steps.astype(np.int64)
            yield {"part": [[str(total) for total in exact.sum(axis=0)]]}
    parts = map_arrow(blocks.select("kind", "length", "steps"), rows, "part array<string>")
    totals = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    return [int(row.total) for row in totals.orderBy("pos").collect()]


def bidiagonalise(multiply: Callable[[np.ndarray], tuple[np.ndarray, float]], length: int, total: float, wanted: int,
                  seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` singular values of a tall matrix X and their right vectors, as columns.

    ``multiply(z)`` returns X'(Xz) and the squared length of Xz; ``total`` is
    the sum of X's squared entries. The long left vectors never leave Spark:
    each is X times a short vector, which is kept instead, and products with
    earlier ones follow from X'(Xz). Both sides are orthogonalised in full at
    every step, with another product where one was not enough. The steps end when the wanted values have converged and the part of
    X not yet covered is too small to hide another one of their size.
    """
    draw = np.random.default_rng(seed)
    right, left, images = np.zeros((length, 0)), np.zeros((length, 0)), np.zeros((length, 0))
    alphas, betas, tiny = [], [], 1e-11 * np.sqrt(total)
    v, beta = draw.standard_normal(length), 0.0
    v /= np.linalg.norm(v)
    while True:
        right = np.column_stack([right, v])
        short = v - beta * left[:, -1] if beta else v
        for _ in range(3):
            image, squared = multiply(short)
            along = left.T @ image
            if along @ along <= max(1e-24 * squared, tiny ** 2):
                break
            short = short - left @ along
        alpha = np.sqrt(squared) if squared > tiny ** 2 else 0.0
        left = np.column_stack([left, short / alpha if alpha else 0 * short])
        images = np.column_stack([images, image / alpha if alpha else 0 * image])
        alphas.append(alpha)
        v = images[:, -1] - alpha * right[:, -1]
        for _ in range(2):
            v = v - right @ (right.T @ v)
        beta = np.linalg.norm(v)
        u, values, q = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        uncovered = total - values @ values
        settled = np.all(beta * np.abs(u[-1, :wanted]) <= 1e-14 * values[0]) and uncovered <= values[:wanted][-1] ** 2
        if len(alphas) == length or len(alphas) >= wanted and settled:
            return values[:wanted], (right @ q.T)[:, :wanted]
        if beta <= tiny:  # X maps what is covered onto itself: go on from a new direction
            beta, v = 0.0, draw.standard_normal(length)
            for _ in range(2):
                v = v - right @ (right.T @ v)
        v = v / np.linalg.norm(v)
        betas.append(beta)


def fit(blocks: DataFrame, components: int = 32) -> Whitening | None:
    """Find the principal components of all vectors in ``grid_blocks``; None without vectors.

    Directions in which the vectors hardly vary (under 1e-10 of the largest
    variance) can't be whitened and are left out, so equal vectors have no components.
    """
    n = blocks.agg(F.sum(F.size("ids"))).first()[0]
    if not n:
        return None
    sums = _exact_sums(blocks)
    mean = np.array([total / n for total in sums])

    def multiply(z):
        def product(steps):
            centred = steps - mean
            u = centred @ z
            return np.append(u @ centred, u @ u)
        *image, squared = _summed(blocks, product)
        return np.array(image), squared

    total = _summed(blocks, lambda steps: np.array([np.square(steps - mean).sum()]))[0]
    if not total:
        return Whitening(n, sums, np.zeros(0), np.zeros((len(sums), 0)), np.zeros(0))
    values, found = bidiagonalise(multiply, len(sums), total, min(components, len(sums)))
    kept = values ** 2 > 1e-10 * values[0] ** 2
    values, found = values[kept], found[:, kept]
    result = Whitening(n, sums, values ** 2 / n, found / np.linalg.norm(found, axis=0), values ** 2 / total)
    projection, count = result.projection, len(values)

    def spread(steps):
        white = (steps - mean) @ projection
        return np.concatenate([(white.T @ white).ravel(), white.sum(axis=0)])
    sums_of_white = _summed(blocks, spread) / n
    covariance, centre = sums_of_white[:count ** 2].reshape(count, count), sums_of_white[count ** 2:]
    error = np.abs(covariance - np.outer(centre, centre) - np.eye(count)).max()
    return replace(result, identity_error=float(error))


def whiten(blocks: DataFrame, model: Whitening | None) -> DataFrame:
    """Every vector of ``grid_blocks``: ``id``, ``deviation`` and ``whitened``, its coordinates with unit variance.

    ``deviation`` is the exact sum of (n x - S)^2 over the dimensions, for
    steps x and sums S (the greatest long if it is above that).
    """
    def rows(batch):
        if model is None:
            return
        n, largest = model.n, np.iinfo(np.int64).max
        mean, projection = model.mean, model.projection
        for ids, steps in zip(batch.column("ids").to_pylist(), _steps(batch), strict=True):
            reach = n * int(np.abs(steps.astype(np.float64)).max()) + max(map(abs, model.sums))
            exact = steps.astype(np.int64 if len(model.sums) * reach ** 2 < largest else object)
            deviation = np.square(n * exact - np.array(model.sums, exact.dtype)).sum(axis=1)
            yield {"id": pa.array(ids, pa.int64()), "deviation": pa.array([min(int(d), largest) for d in deviation], pa.int64()),
                   "whitened": pa.array(list((steps - mean) @ projection), pa.list_(pa.float64()))}
    return map_arrow(blocks, rows, "id long, deviation long, whitened array<double>")
