"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The rows X of centred vectors are only ever multiplied: each step is one job
over all of them. What the driver holds has the size of a vector or, at most,
of the square of a vector's length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.sources.workspace import reliable_checkpoint

COMPONENTS = 32
#: Vectors in one block, the unit that tasks multiply.
BLOCK_ROWS = 4096
#: Residual below which a component has converged, and length below which a direction is spent, as shares of the largest singular value.
CONVERGED, SPENT = 1e-14, 1e-12
#: Whole numbers below this size are worked out exactly.
LARGEST = 1 << 62


def fixed_point(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``embedding`` in whole steps of 1/``scale``, rounded down.

    Sums of whole numbers are exact in any order, so reruns give the same
    means. Vectors that are null or hold null or non-finite entries go.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(c.cast("double")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long"))
    return vectors.where(finite).select("vec_id", steps.alias("embedding"))


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors of equal length without nulls, with their sums."""
    for batch in batches:
        vectors = batch.column("embedding")
        lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        entries = pc.list_flatten(vectors)
        missing = np.r_[0, np.cumsum(pc.is_null(entries).to_numpy(zero_copy_only=False))]
        numbers = np.clip(pc.fill_null(entries, 0).to_numpy(zero_copy_only=False), -(1 << 50), 1 << 50)
        ends = np.cumsum(lengths)
        whole = (lengths > 0) & (missing[ends] == missing[ends - lengths])
        for length in np.unique(lengths[whole]):
            rows = np.flatnonzero(whole & (lengths == length))
            for start in range(0, len(rows), BLOCK_ROWS):
                some = rows[start : start + BLOCK_ROWS]
                x = numbers[(ends - lengths)[some][:, None] + np.arange(length)]
                ids = batch.column("vec_id").take(pa.array(some))
                columns = [
                    pa.array([ids.to_pylist()], pa.list_(ids.type)),
                    pa.array([length], pa.int32()),
                    pa.array([x.astype("<i8").tobytes()], pa.binary()),
                    pa.array([[int(s) for s in x.sum(axis=0)]], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["ids", "length", "block", "sums"])


@dataclass(frozen=True)
class Centre:
    """The number of vectors and their sum in each dimension."""

    n: int
    sums: np.ndarray

    def less_mean(self, block: bytes) -> np.ndarray:
        """The block's vectors less the mean: the difference is taken in whole numbers where n times an entry fits them."""
        x = np.frombuffer(block, "<i8").reshape(-1, len(self.sums))
        if self.n * int(np.abs(x).max()) < LARGEST:
            return (self.n * x - self.sums) / self.n
        return x - self.sums / self.n

    def deviations(self, block: bytes) -> pa.Array:
        """n² times each vector's squared distance from the mean, or null where it doesn't fit."""
        fits = np.square(self.less_mean(block) * self.n).sum(axis=1) < LARGEST
        far = self.n * np.frombuffer(block, "<i8").reshape(-1, len(self.sums)) - self.sums
        return pa.array(np.square(far).sum(axis=1), mask=~fits)


@dataclass(frozen=True)
class Vectors:
    """All vectors in blocks, and their centre."""

    blocks: DataFrame
    centre: Centre

    def total(self, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum over all blocks of what ``of`` makes of the centred block: an array of the same length for each."""

        centre = self.centre

        def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            whole = 0.0
            for batch in batches:
                for block in batch.column("block"):
                    whole = whole + of(centre.less_mean(block.as_py()))
            if np.ndim(whole):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(whole))), pa.array(whole)], ["place", "value"])

        parts = self.blocks.select("block").mapInArrow(partial, "place long, value double")
        found = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
        return found.column("value").to_numpy()


def pack_vectors(vectors: DataFrame) -> Vectors | None:
    """``vectors`` (``vec_id``, ``embedding`` of whole numbers) in blocks, or None if there are none.

    The commonest length counts (of two as common, the longer); vectors of
    another length have no place in the same space and go.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    blocks = vectors.select("vec_id", F.col("embedding").cast("array<long>").alias("embedding")).mapInArrow(
        _packed, f"ids array<{kind}>, length int, block binary, sums array<long>"
    )
    blocks = reliable_checkpoint(blocks)
    found = blocks.groupBy("length").agg(F.sum(F.size("ids")).alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    if found is None:
        return None
    blocks = blocks.where(F.col("length") == found["length"])
    sums = blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum")).toArrow().sort_by("pos")
    return Vectors(blocks, Centre(found["n"], sums.column("sum").to_numpy()))


def _orthogonal(w: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``w`` without its parts along ``basis``; twice, as the first pass leaves rounding errors of its own size."""
    if basis:
        rows = np.array(basis)
        for _ in range(2):
            w = w - rows.T @ (rows @ w)
    return w


def principal_components(vectors: Vectors, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of the centred vectors X, falling, and their right singular vectors as columns.

    Step j multiplies out Xv and Xᵀu in one job. Left vectors have an entry
    for each row of X, so they are kept as the combinations c with u = Xc,
    and their products with X: full reorthogonalisation on both sides then
    needs no further job. The bidiagonal matrix of the factors has the
    singular values of X once the steps span its rows, or the wanted ones
    have converged. Equal singular values hide behind one another, so the
    steps then start anew from another direction, until such a start finds
    nothing larger than what is known.
    """
    d = len(vectors.centre.sums)
    random = np.random.default_rng(0)
    right: list[np.ndarray] = []
    combined: list[np.ndarray] = []
    products: list[np.ndarray] = []
    matrix = np.zeros((d, d))
    beta, first, scale = 0.0, 0, 0.0
    v = random.standard_normal(d)
    v /= np.linalg.norm(v)
    while True:
        j = len(right)
        right.append(v)
        g = v - beta * combined[-1] if beta else v

        def both(x: np.ndarray, g: np.ndarray = g) -> np.ndarray:
            p = x @ g
            return np.r_[x.T @ p, p @ p]

        *y, square = vectors.total(both)
        y = np.array(y)
        if combined:
            past = np.array(combined) @ y
            g, y, square = g - past @ np.array(combined), y - past @ np.array(products), square - past @ past
        alpha = max(square, 0.0) ** 0.5
        scale = max(scale, alpha, beta)
        if alpha <= SPENT * scale:
            alpha, g, y = 0.0, np.zeros(d), np.zeros(d)
        else:
            g, y = g / alpha, y / alpha
        combined.append(g)
        products.append(y)
        matrix[j, j] = alpha
        if len(right) == d:
            break
        w = _orthogonal(y - alpha * v, right)
        beta = float(np.linalg.norm(w))
        left, values, _ = np.linalg.svd(matrix[: j + 1, : j + 1])
        own_left, own, _ = np.linalg.svd(matrix[first : j + 1, first : j + 1])
        wanted = min(most, j + 1)
        settled = beta * max(np.abs(left[-1, :wanted]).max(), abs(own_left[-1, 0])) <= CONVERGED * scale
        if settled and j + 1 >= most and first and own[0] < values[most - 1]:
            break
        if beta <= SPENT * scale or (settled and j + 1 >= most):
            beta, first = 0.0, j + 1
            w = _orthogonal(random.standard_normal(d), right)
            v = w / np.linalg.norm(w)
        else:
            matrix[j, j + 1] = beta
            v = w / beta
    steps = len(right)
    _, values, turned = np.linalg.svd(matrix[:steps, :steps])
    real = values[:most] > SPENT * max(scale, 1e-300)
    return values[:most][real], (np.array(right).T @ turned.T)[:, :most][:, real]


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Each vector along the ``most`` strongest principal components, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of whole numbers
    (see :func:`fixed_point`). One row per vector and component: ``vec_id``,
    ``component`` from 1, ``n`` vectors in all, ``deviation``, n² times the
    vector's squared distance from the mean (exact; null beyond 63 bits),
    ``whitened``, ``explained``, the component's share of the variance, and
    ``identity_error``, how far the covariance of the whitened vectors is
    from the identity at most.

    Null vectors, those with null entries and those of an uncommon length go.
    Repeated rows count each. Components without variance are left out, so
    equal vectors, like an empty table, give no rows.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    columns = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    packed = pack_vectors(vectors)
    values, axes = principal_components(packed, most) if packed else (np.zeros(0), None)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], columns)
    centre, n, k = packed.centre, packed.centre.n, len(values)
    scaled = axes * (n**0.5 / values)
    moments = packed.total(lambda x: np.r_[np.square(x).sum(), (x @ scaled).sum(axis=0), ((x @ scaled).T @ (x @ scaled)).ravel()])
    means = moments[1 : k + 1] / n
    error = float(np.abs(moments[k + 1 :].reshape(k, k) / n - np.outer(means, means) - np.eye(k)).max())
    explained = values**2 / moments[0]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in zip(batch.column("ids"), batch.column("block")):
                ids, block = ids.values, block.as_py()
                owner = np.repeat(np.arange(len(ids)), k)
                out = [
                    ids.take(pa.array(owner)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(ids))),
                    pa.array(np.full(len(owner), n)),
                    centre.deviations(block).take(pa.array(owner)),
                    pa.array((centre.less_mean(block) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(ids))),
                    pa.array(np.full(len(owner), error)),
                ]
                yield pa.RecordBatch.from_arrays(out, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return packed.blocks.select("ids", "block").mapInArrow(rows, columns)
