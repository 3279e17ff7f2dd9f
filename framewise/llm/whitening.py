"""Whiten vectors along their principal components, found by exact arithmetic.

Spark adds up the scatter matrix of whole-numbered vectors without rounding. Its characteristic polynomial is worked out
modulo many primes, by reduction to Hessenberg form, and put together by the Chinese remainder theorem. All its roots are
real, so the signs of its coefficients about a point tell how many roots lie above it: bisection isolates the eigenvalues to
any precision, equal ones included. Inverse iteration with long whole numbers then gives each component.

So neighbouring eigenvalues, far origins and repeated dimensions cost no digits. The work beyond the sums depends on the
number of dimensions alone, and grows with about its fourth power: it suits vectors of up to a few hundred dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LIMBS = 6  # sums are added in parts of 32 bits, the last one signed
_ROOT_BITS = 120  # binary digits of the largest eigenvalue; the others have the same absolute precision
_BLOCK = 4096  # vectors taken at once


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _gram(rows: np.ndarray) -> np.ndarray:
    """``rows`` transposed times ``rows`` in whole numbers of any size."""
    if float(np.abs(rows).max(initial=0)) ** 2 * len(rows) < 2.0**53:  # floating point is then exact, and fast
        real = rows.astype(float)
        return (real.T @ real).astype(np.int64).astype(object)
    rows = rows.astype(object)
    return rows.T @ rows


def moments(vectors: DataFrame, width: int) -> np.ndarray:
    """The exact sums of products of (1, x1, x2, ...) with itself over all ``vector`` of ``vectors``."""
    places = np.triu_indices(width + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, origin = np.zeros((width + 1, width + 1), object), None
        for batch in batches:
            for i in range(0, batch.num_rows, _BLOCK):
                rows = _matrix(batch.column(0).slice(i, _BLOCK), width)
                origin = rows[0].copy() if origin is None else origin  # small differences make exact sums cheap
                near = np.abs(rows.astype(float) - origin).max() < 2.0**62
                rows = rows - origin if near else rows.astype(object) - origin
                total += _gram(np.concatenate([np.ones((len(rows), 1), rows.dtype), rows], axis=1))
        if origin is not None:
            move = np.eye(width + 1, dtype=object)
            move[0, 1:] = origin.astype(object)
            left = (move.T @ total @ move)[places]
            parts = [pa.array(np.arange(len(left), dtype=np.int32))]
            for _ in range(_LIMBS - 1):
                parts.append(pa.array((left & 0xFFFFFFFF).astype(np.int64)))
                left = left >> 32
            yield pa.RecordBatch.from_arrays([*parts, pa.array(left.astype(np.int64))], ["place", *names])

    names = [f"part{i}" for i in range(_LIMBS)]
    summed = vectors.select("vector").mapInArrow(run, "place int, " + ", ".join(f"{n} long" for n in names)).groupBy("place").agg(*[F.sum(n).alias(n) for n in names])
    out = np.zeros((width + 1, width + 1), object)
    for r in summed.collect():
        i, j = places[0][r["place"]], places[1][r["place"]]
        out[i, j] = out[j, i] = sum(r[n] << 32 * k for k, n in enumerate(names))
    return out


def _in_tasks(spark: SparkSession, items: list[int], work: Callable[[list[int]], list[list[int]]]) -> dict[int, list[int]]:
    """``work`` on parts of ``items`` in Spark tasks; whole numbers of any size travel as text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [int(x) for b in batches for x in b.column(0).to_pylist()]
        if own:
            yield pa.RecordBatch.from_arrays([pa.array([str(x) for x in own]), pa.array([[str(v) for v in r] for r in work(own)])], ["item", "result"])

    parts = min(len(items), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(str(x),) for x in items], "item string").repartition(parts)
    return {int(r["item"]): [int(v) for v in r["result"]] for r in rows.mapInArrow(run, "item string, result array<string>").collect()}


def primes_below(limit: int, bits: float) -> list[int]:
    """The largest primes below ``limit`` (at most 2**31), as many as make a product of ``bits`` binary digits."""
    def prime(n: int) -> bool:  # these bases decide every number below 3.2e9
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        return all(pow(a, odd, n) == 1 or any(pow(a, odd << i, n) == n - 1 for i in range(twos)) for a in (2, 3, 5, 7))

    found, n = [], limit - 1 - limit % 2
    while sum(map(math.log2, found)) <= bits:
        if prime(n):
            found.append(n)
        n -= 2
    return found


def polynomials_modulo(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Characteristic polynomial of a matrix of whole numbers modulo each prime, the highest power first."""
    size, p = len(matrix), np.array(primes, np.int64)[:, None]
    a = np.stack([(matrix % q).astype(np.int64) for q in primes])
    every = np.arange(len(primes))

    def inverse(x: np.ndarray) -> np.ndarray:
        return np.array([pow(int(v), -1, q) if v else 0 for v, q in zip(x, primes)], np.int64)[:, None]

    for k in range(1, size - 1):  # similar matrices, with zeros below the first subdiagonal
        pivot = k + (a[:, k:, k - 1] != 0).argmax(axis=1)
        a[every, k], a[every, pivot] = a[every, pivot], a[every, k].copy()
        a[every, :, k], a[every, :, pivot] = a[every, :, pivot], a[every, :, k].copy()
        u = a[:, k + 1:, k - 1] * inverse(a[:, k, k - 1]) % p
        a[:, k + 1:] = (a[:, k + 1:] - u[:, :, None] * a[:, k, None] % p[:, None]) % p[:, None]
        a[:, :, k] = (a[:, :, k] + (a[:, :, k + 1:] * u[:, None] % p[:, None]).sum(axis=2)) % p
    out = np.zeros((size + 1, len(primes), size + 1), np.int64)  # of the leading k rows and columns, the lowest power first
    out[0, :, 0] = 1
    for k in range(1, size + 1):
        out[k, :, 1:] = out[k - 1, :, :-1]
        below = np.ones_like(p)
        for i in range(k - 1, -1, -1):
            out[k] = (out[k] - a[:, i, k - 1, None] * below % p * out[i]) % p
            below = below * a[:, i, i - 1, None] % p
    return out[size, :, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients for a symmetric matrix without negative eigenvalues, the highest power first."""
    size, trace = len(matrix), int(np.trace(matrix))
    # With a given sum, products of eigenvalues are largest if all are equal.
    bits = max(math.log2(math.comb(size, k)) + k * math.log2(max(trace, 1) / size + 1) for k in range(size + 1)) + 2
    primes = primes_below(2**31, bits)
    parts = _in_tasks(spark, primes, lambda own: polynomials_modulo(matrix, own).tolist())
    product = math.prod(primes)
    shares = [(q, product // q * pow(product // q, -1, q)) for q in primes]
    out = [sum(parts[q][k] * share for q, share in shares) % product for k in range(size + 1)]
    return [v - product if 2 * v > product else v for v in out]


def largest_roots(polynomial: list[int], most: int) -> list[tuple[int, int]]:
    """Whole numbers just below the ``most`` largest positive roots, and how often each occurs, falling. All roots must be real."""
    size = len(polynomial) - 1

    def above(point: int) -> int:
        """How many roots are larger: the sign changes of the coefficients about the point, as all roots are real."""
        c = list(polynomial)
        for end in range(size, 0, -1):
            for i in range(1, end + 1):
                c[i] += point * c[i - 1]
        signs = [v > 0 for v in c if v]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value(point: int) -> int:
        out = 0
        for c in polynomial:
            out = out * point + c
        return out

    top = 1 << max(-polynomial[1] if size else 0, 1).bit_length()  # the sum of the roots bounds each
    found: list[tuple[int, int]] = []
    open_ = [(0, top, above(0), 0)]
    while open_ and sum(n for _, n in found) < most:
        low, high, over_low, over_high = open_.pop()
        inside = over_low - over_high
        if not inside:
            continue
        if inside == 1:  # its sign changes at the root alone
            sign = value(high) > 0 if value(high) else over_high % 2 == 0
            while high - low > 1:
                middle = (low + high) // 2
                v = value(middle)
                low, high = (low, middle) if v == 0 or (v > 0) == sign else (middle, high)
        if high - low == 1:
            found.append((low, inside))
            continue
        middle = (low + high) // 2
        n = above(middle)
        open_ += [(low, middle, over_low, n), (middle, high, n, over_high)]
    return found


def null_space(matrix: np.ndarray, value: int, count: int, bits: int) -> np.ndarray:
    """``count`` orthonormal rows that ``matrix`` only stretches by about ``value``, by inverse iteration with ``bits`` more digits."""
    size = len(matrix)
    a = np.array(matrix, object) << bits
    a[np.arange(size), np.arange(size)] -= value << bits
    rng = np.random.default_rng(size + count)
    right = rng.integers(-(2**30), 2**30, (size, count)).astype(object)
    order = []  # elimination steps: pivot row and factors of the rows below
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factors = np.array([(x << bits) // a[k, k] for x in a[k + 1:, k]], object)
        if len(factors):
            a[k + 1:, k:] -= factors[:, None] * a[k, k:] >> bits
        order.append((pivot, factors))
    for _ in range(3):
        x = right << 2 * bits
        for k, (pivot, factors) in enumerate(order):
            x[[k, pivot]] = x[[pivot, k]]
            if len(factors):
                x[k + 1:] -= factors[:, None] * x[k] >> bits
        for k in range(size - 1, -1, -1):
            x[k] = ((x[k] << bits) - (a[k, k + 1:] @ x[k + 1:] if k < size - 1 else 0)) // a[k, k]
        real = _scaled(x)
        for _ in range(2):
            for i in range(count):
                real[:, i] -= real[:, :i] @ (real[:, :i].T @ real[:, i])
                real[:, i] /= np.sqrt(real[:, i] @ real[:, i])
        right = np.array([[int(v * 2.0**60) for v in r] for r in real], object)
    return real.T


def _scaled(x: np.ndarray) -> np.ndarray:
    """Columns of large whole numbers as floating point, each with a largest entry of about one."""
    shift = [max(max(abs(v).bit_length() for v in column) - 62, 0) for column in x.T]
    return np.array([[float(v >> s) / 2.0**62 for v, s in zip(r, shift)] for r in x])


@dataclass
class Whitening:
    """``components`` are unit rows by falling eigenvalue; ``values`` are eigenvalues of ``n`` squared times the covariance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    explained: np.ndarray


def fit(vectors: DataFrame, most: int = 32) -> Whitening:
    """The ``most`` largest principal components of ``vector``, an array of whole numbers, over all rows.

    Null vectors are left out, shorter ones count as filled up with zeros. Directions in which the vectors do not differ are no components, so there are
    fewer for few or equal vectors, and none for an empty table.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("vector is not null")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    sums = moments(vectors, width)
    n = int(sums[0, 0])
    scatter = n * sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
    trace = int(np.trace(scatter)) if width else 0
    if not trace:
        return Whitening(n, sums[0, 1:], np.zeros((0, width)), np.zeros(0), np.zeros(0))
    polynomial = characteristic_polynomial(spark, scatter)
    shift = max(_ROOT_BITS - trace.bit_length(), 0)  # roots of the matrix times two to this power
    roots = largest_roots([c << shift * k for k, c in enumerate(polynomial)], most)
    times = dict(roots)
    scaled = np.array([[int(v) << shift for v in r] for r in scatter], object)
    found = _in_tasks(spark, list(times), lambda own: [[int(v * 2.0**62) for v in null_space(scaled, value, times[value], 64).ravel()] for value in own])
    components = np.concatenate([np.array(found[value], float).reshape(-1, width) / 2.0**62 for value, _ in roots])[:most]
    values = [value / 2**shift for value, count in roots for _ in range(count)][:most]
    return Whitening(n, sums[0, 1:], components, np.array(values), np.array([v / trace for v in values]))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``id, deviation, whitened``: every vector's coordinates, centred and with unit variance, along the components.

    ``deviation`` is the exact squared distance from the mean times n squared, or null beyond 38 digits. Null vectors are left out.
    """
    width, n = len(model.sums), model.n
    origin = np.array([s // n if n else 0 for s in model.sums], object)
    rest = np.array([s - n * o for s, o in zip(model.sums, origin)], object)
    weights = (model.components / np.sqrt(model.values)[:, None]).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, _BLOCK):
                rows = _matrix(batch.column(1).slice(i, _BLOCK), width)
                far = float(np.abs(rows.astype(float) - origin.astype(float)).max(initial=0) + 2) * n
                kind = np.int64 if far**2 * max(width, 1) < 2.0**62 else object  # whole numbers of any size where 64 bits may not do
                apart = n * (rows.astype(kind) - origin.astype(kind)) - rest.astype(kind)
                squares = pa.array((apart**2).sum(axis=1).astype(np.int64)).cast(pa.decimal128(38, 0)) if kind is np.int64 else \
                    pa.array([int(v) if v < 10**38 else None for v in (apart**2).sum(axis=1)], pa.decimal128(38, 0))
                out = apart.astype(float) @ weights
                ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * out.shape[1])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, _BLOCK), squares, pa.ListArray.from_arrays(ends, pa.array(out.ravel()))],
                                                 ["id", "deviation", "whitened"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.where("vector is not null").select("id", "vector").mapInArrow(run, f"id {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity; 0 without rows or components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            rows = np.concatenate([np.ones((len(rows), 1)), rows], axis=1)
            total = rows.T @ rows if total is None else total + rows.T @ rows
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["place", "total"])

    parts = whitened.select("whitened").mapInArrow(run, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    if len(parts) <= 1:
        return 0.0
    total = np.array([r["total"] for r in parts]).reshape(math.isqrt(len(parts)), -1)
    mean = total[0, 1:] / total[0, 0]
    return float(np.abs(total[1:, 1:] / total[0, 0] - np.outer(mean, mean) - np.eye(len(mean))).max())
