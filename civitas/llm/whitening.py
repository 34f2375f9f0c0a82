"""Whitening of embeddings: projection on the leading principal components, each scaled to variance one.

Vectors are rounded to whole numbers, so the sums over all rows behind the covariance are exact and do
not depend on how Spark divides the rows. Only these sums, whose size depends on the vectors' length
alone, come to the driver. There the covariance matrix is brought to tridiagonal form by Householder
reflections; counts of sign changes (Sturm) enclose its largest eigenvalues by bisection, and inverse
iteration finds their vectors, made orthogonal again where eigenvalues lie close together. The
components are sent to all tasks, which project every row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.corpus import stored
from civitas.llm.vectors import complete_vectors, embeddings, matrix

COMPONENTS = 8
#: An entry c is used as the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Eigenvalues below this share of the largest one are rounding noise and give no component.
NOISE = 1e-12
#: Eigenvalues closer than this share of the matrix's norm form a cluster.
CLUSTER = 1e-3
ROUNDS_OF_ITERATION = 4


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the rounded vector ``x``."""
    # Spark may round vectors before it filters them, so infinite entries must not stop it here
    def rounded(c: Column) -> Column:
        scaled = F.floor(c.cast("double") * SCALE)
        return F.coalesce(F.try_add(scaled, F.lit(SHIFT)), scaled)

    return vectors.select("vec_id", F.transform("embedding", rounded).alias("x"))


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of whole numbers: in doubles where every partial sum stays exact, else in 64-bit integers."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[-1]
    return np.rint(a.astype(float) @ b.astype(float)).astype(np.int64) if largest < 2**53 else a @ b


def covariance(rows: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Covariance matrix of ``x`` with divisor ``n``, each entry rounded once.

    Rows are centred on the whole number next to the mean before they are multiplied; what the mean
    still differs from it is corrected exactly afterwards."""
    centre = np.array([round(s / n) for s in sums], np.int64)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(centre), len(centre)), np.int64)
        for batch in batches:
            if len(batch):
                y = matrix(batch["x"]) - centre
                total += exact_products(y.T, y)
        i, j = np.triu_indices(len(centre))
        yield pd.DataFrame({"i": i, "j": j, "product": total[i, j]})

    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    out = np.zeros((len(sums), len(sums)))
    for i, j, product in rows.select("x").mapInPandas(products, "i int, j int, product long").groupBy("i", "j").agg(F.sum("product")).collect():
        out[i, j] = out[j, i] = (n * product - rest[i] * rest[j]) / (n * n)
    return out


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and reflections of ``a``'s tridiagonal form."""
    a, reflections = a.copy(), []
    for k in range(len(a) - 2):
        v = np.zeros(len(a))
        v[k + 1:] = a[k + 1:, k]
        v[k + 1] += np.copysign(np.linalg.norm(v), v[k + 1])
        length = np.linalg.norm(v)
        v = v / length if length else v
        w = a @ v
        w -= (v @ w) * v
        a -= 2 * (np.outer(v, w) + np.outer(w, v))
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflections


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, largest first."""
    reach = np.abs(np.r_[off, 0]) + np.abs(np.r_[0, off])
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    tiny = np.finfo(float).tiny + np.finfo(float).eps ** 2 * max(np.abs(diagonal).max(), np.abs(off).max(initial=0))
    above = np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        larger, q = np.zeros(count, int), np.ones(count)
        for d, e in zip(diagonal, np.r_[0, off]):
            q = d - middle - e * e / q
            q = np.where(np.abs(q) < tiny, -tiny, q)
            larger += q > 0
        # the eigenvalue lies above the middle if more eigenvalues than those before it do
        low, high = np.where(larger > above, middle, low), np.where(larger > above, high, middle)


def principal_components(cov: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of ``cov``, falling, and their unit eigenvectors as columns.

    At most ``count``; fewer where the rows span fewer dimensions. The largest entry of a vector is
    positive."""
    diagonal, off, reflections = tridiagonal(cov)
    values = leading_eigenvalues(diagonal, off, min(count, len(cov)))
    values = values[values > NOISE * max(values[0], 0)]
    tri = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    norm, random = np.abs(tri).sum(axis=0).max(), np.random.default_rng(0)
    vectors, cluster = [], []
    for k, value in enumerate(values):
        cluster = [*cluster, k - 1] if k and values[k - 1] - value < CLUSTER * norm else []
        # a shift by a few roundings keeps the system solvable and equal eigenvalues apart
        shifted = tri - (value + (1 + len(cluster)) * 4 * np.finfo(float).eps * norm) * np.eye(len(tri))
        z = random.standard_normal(len(tri))
        for _ in range(ROUNDS_OF_ITERATION):
            z = np.linalg.solve(shifted, z / np.linalg.norm(z))
            for _ in range(2):
                for other in cluster:
                    z -= (vectors[other] @ z) * vectors[other]
        vectors.append(z / np.linalg.norm(z))
    found = np.array(vectors).reshape(len(values), len(cov)).T
    for v in reversed(reflections):
        found -= 2 * np.outer(v, v @ found)
    peak = np.take_along_axis(found, np.abs(found).argmax(axis=0)[None], 0) if len(values) else 1
    return values, found * np.sign(peak)


def whiten(df: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component: ``vec_id``, ``component`` (from 1), ``n``, ``deviation``,
    ``whitened``, ``explained`` (share of the total variance) and ``identity_error``.

    ``deviation`` is the exact squared distance from the mean times n squared. ``identity_error`` is
    measured on the result: the largest difference between its covariance and the identity matrix.
    Rows without id, and vectors that are null or have null or non-finite entries, take no part and
    are left out; repeated rows each count. Without vectors, or if all are equal, there are no rows.
    Entries must be small enough for sums over all rows to fit 64 bits; otherwise Spark reports an
    overflow."""
    rows = whole_numbers(complete_vectors(df))
    totals = rows.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("sum"), F.count("x").alias("n")).orderBy("i").collect()
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not totals:
        return df.sparkSession.createDataFrame([], schema)
    n, sums = totals[0]["n"], [r["sum"] for r in totals]
    cov = covariance(rows, n, sums)
    if not cov.any():
        return df.sparkSession.createDataFrame([], schema)
    values, vectors = principal_components(cov, count)
    centre = np.array([round(s / n) for s in sums], np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre)], np.int64)
    project = vectors / np.sqrt(values)

    def projected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                y = matrix(batch["x"]) - centre
                yield pd.DataFrame({"vec_id": batch["vec_id"], "squares": (y * y).sum(axis=1), "cross": y @ rest,
                                    "whitened": list((y - rest / n) @ project)})

    done = stored(rows.mapInPandas(projected, "vec_id long, squares long, cross long, whitened array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(values)) for j in range(i, len(values))]
    measured = done.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(measured, pairs))
    # sum of (n * x - S)^2, with n * x - S = n * y - rest
    whole = lambda number: F.lit(str(number)).cast("decimal(38,0)")
    deviation = whole(n * n) * F.col("squares") - whole(2 * n) * F.col("cross") + whole(sum(int(r) ** 2 for r in rest))
    explained = F.array(*[F.lit(float(v)) for v in values / np.trace(cov)])
    return (done.select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("k", "whitened"))
            .select("vec_id", (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("k")].alias("explained"), F.lit(float(error)).alias("identity_error")))


def whitening_job(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings on their eight leading components. A deviation beyond 64 bits is null here."""
    return whiten(embeddings(spark, base)).withColumn("deviation", F.col("deviation").try_cast("long"))
