"""Whitening of embeddings along exactly determined principal components.

Entries become whole numbers, so the scatter of all vectors is a matrix of whole
numbers that Spark adds up without rounding.  Its characteristic polynomial is found
modulo many primes, one task for some of them each, by reduction to Hessenberg form,
and put together by the Chinese remainder theorem.  All its roots are real, and then
Descartes' rule counts the roots above any point exactly, which isolates each
eigenvalue to any precision wanted.  Inverse iteration in long fixed-point numbers
gives the null space of the shifted matrix: the components.

What reaches the driver is bounded by the square of the vectors' length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlab.plans.storage import stored
from sessionlab.runtime import run_dir

SCALE = 1024
MOST = 2.0 ** 52  # larger entries count as this large
LIMB = 18  # bits; products of two, summed over a block, are exact in double precision
BLOCK = 1 << 16
COMPONENTS = 8
PRECISION = 80  # bits of an eigenvalue below its leading one
PRIMES_A_TASK = 16


def whole(vectors: np.ndarray) -> np.ndarray:
    """``floor(1024 c)`` of every entry; a common offset would change no result."""
    with np.errstate(over="ignore"):
        return np.clip(np.floor(vectors * SCALE), -MOST, MOST).astype(np.int64)


def _limbs(x: np.ndarray) -> list[np.ndarray]:
    """Parts of ``LIMB`` bits, lowest first; the last one carries the sign."""
    parts = []
    while np.abs(x).max(initial=0) >= 1 << LIMB:
        parts.append(x & ((1 << LIMB) - 1))
        x = x >> LIMB
    return [*parts, x]


def _of_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Rows and matrix of the vectors of each length."""
    lengths = batch["vector"].value_lengths().to_numpy()
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield length, rows, np.asarray(batch["vector"].take(pa.array(rows)).flatten(), float).reshape(len(rows), length)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of all entries and a leading one, by length and power of two."""
    sums: dict[tuple[int, int], np.ndarray] = {}
    held = 0

    def flush() -> pa.RecordBatch:
        keys, values = list(sums), [s.ravel() for s in sums.values()]
        out = pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.int32()),
                                          pa.array(values, pa.list_(pa.int64()))], ["length", "bits", "sums"])
        sums.clear()
        return out

    for batch in batches:
        for length, rows, vectors in _of_length(batch):
            for at in range(0, len(rows), BLOCK):
                x = whole(vectors[at:at + BLOCK])
                parts = [part.astype(float) for part in _limbs(np.hstack([np.ones((len(x), 1), np.int64), x]))]
                for i, a in enumerate(parts):
                    for j, b in enumerate(parts):
                        key = (length, (i + j) * LIMB)
                        sums[key] = sums.get(key, 0) + (a.T @ b).astype(np.int64)
        held += batch.num_rows
        if held > BLOCK << 8:
            yield flush()
            held = 0
    yield flush()


def _primes(count: int) -> list[int]:
    """The largest primes below 2^31, so that products of remainders fit 64 bits."""
    found, n = [], (1 << 31) - 1
    while len(found) < count:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # These bases decide primality of every number of this size.
        if all(pow(a, odd, n) == 1 or any(pow(a, odd << k, n) == n - 1 for k in range(twos)) for a in (2, 3, 5, 7)):
            found.append(n)
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(xI - matrix) modulo the prime ``p``, constant term first."""
    h, d = np.array(matrix % p, np.int64), len(matrix)
    for m in range(1, d - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        if below[0]:
            i = m + below[0]
            h[[m, i]] = h[[i, m]]
            h[:, [m, i]] = h[:, [i, m]]
        times = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - times[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * times % p).sum(axis=1)) % p
    poly = np.zeros((d + 1, d + 1), np.int64)
    poly[0, 0] = 1
    for k in range(1, d + 1):
        factors, product = np.empty(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            factors[i] = h[i, k - 1] * product % p
            product = product * int(h[i, i - 1]) % p
        poly[k, 1:] = poly[k - 1, :-1]
        poly[k] = (poly[k] - (factors[:, None] * poly[:k] % p).sum(axis=0)) % p
    return poly[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients for a positive semidefinite matrix of whole numbers, constant term first."""
    d, trace = len(matrix), int(np.trace(matrix))
    bits = d * math.log2(1 + trace / d) + 2 if d else 1  # no coefficient exceeds (1 + trace/d)^d
    primes = _primes(math.ceil(bits / 30.9) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [polynomial_modulo(matrix, p) for p in batch["p"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["p"], pa.array(rest, pa.list_(pa.int64()))], ["p", "rest"])

    dealt = spark.createDataFrame([(p,) for p in primes], "p long").repartition(math.ceil(len(primes) / PRIMES_A_TASK))
    rests = dealt.mapInArrow(run, "p long, rest array<long>").collect()
    modulus = math.prod(primes)
    total = np.zeros(d + 1, object)
    for row in rests:
        others = modulus // row["p"]
        total = total + np.array(row["rest"], object) * (others * pow(others, -1, row["p"]))
    return [int(c) - modulus if c > modulus // 2 else int(c) for c in total % modulus]


def _roots_above(poly: list[int], point: int) -> int:
    """Number of roots greater than ``point``, all roots being real: sign changes after moving ``point`` to zero."""
    c = list(poly)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += point * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(poly: list[int], count: int, precision: int = PRECISION) -> list[tuple[int, int, int]]:
    """The largest positive roots as ``(value, shift, times)``: value / 2^shift, falling, with multiplicity.

    Every root is bracketed by exact counts until it stands alone and ``precision``
    bits are known; roots closer than that count as one.
    """
    found, roots, top = 0, [], 1
    while _roots_above(poly, top):
        top *= 2
    positive = _roots_above(poly, 0)
    while found < min(count, positive):
        low, high, shift, scaled = 0, top, 0, poly  # the root is above low and not above high
        while not low or (high - low) << precision > low:
            if high - low == 1:
                low, high, shift = low * 2, high * 2, shift + 1
                scaled = [c << shift * (len(poly) - 1 - i) for i, c in enumerate(poly)]
            middle = (low + high) // 2
            if _roots_above(scaled, middle) > found:
                low = middle
            else:
                high = middle
        times = _roots_above(scaled, low) - found
        roots.append((low + high, shift + 1, times))
        found += times
    return roots


def null_vectors(matrix: np.ndarray, value: int, shift: int, times: int) -> list[np.ndarray]:
    """Orthogonal unit vectors v with ``matrix`` v = value / 2^shift v, by inverse iteration."""
    d = len(matrix)
    bits = 4 * PRECISION + int(value).bit_length()
    one = 1 << bits
    a = np.array([[int(v) << bits for v in row] for row in matrix], object)
    a[np.diag_indices(d)] -= (value << bits) >> shift
    # Elimination with row exchanges; multipliers stay below the diagonal.
    order = np.arange(d)
    for k in range(d):
        pivot = k + max(range(d - k), key=lambda i: abs(a[k + i, k]))
        if pivot != k:
            a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        if a[k, k] == 0:
            a[k, k] = 1
        if k + 1 < d:
            a[k + 1:, k] = (a[k + 1:, k] << bits) // a[k, k]
            a[k + 1:, k + 1:] -= (a[k + 1:, k, None] * a[k, k + 1:]) >> bits

    def solve(b: np.ndarray) -> np.ndarray:
        x = b[order]
        for i in range(1, d):
            x[i] -= (a[i, :i] @ x[:i]) >> bits
        for i in range(d - 1, -1, -1):
            x[i] = ((x[i] - ((a[i, i + 1:] @ x[i + 1:] if i + 1 < d else 0) >> bits)) << bits) // a[i, i]
        return x

    def unit(x: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
        for other in others:
            x = x - (other * ((x @ other) >> bits) >> bits)
        return (x << bits) // max(math.isqrt(int(x @ x)), 1)

    found: list[np.ndarray] = []
    rng = np.random.default_rng(d)
    for _ in range(times):
        x = np.array([int(v) * (one >> 32) for v in rng.integers(-(1 << 31), 1 << 31, d)], object)
        x = unit(x, found)
        for _ in range(3):
            x = unit(solve(x), found)
        found.append(x)
    return [(x / one).astype(float) for x in found]


@dataclass
class Components:
    """Principal components of vectors of one length."""

    n: int
    sums: np.ndarray  # of whole entries
    vectors: np.ndarray  # one unit column per component
    roots: np.ndarray  # eigenvalues of the scatter, n^2 times the variances
    explained: np.ndarray


def fit(spark: SparkSession, scatter: np.ndarray, count: int = COMPONENTS) -> Components:
    """Components with positive variance, the largest first; ``scatter`` holds count, sums and products."""
    n, sums = int(scatter[0, 0]), scatter[0, 1:]
    matrix = n * scatter[1:, 1:] - np.outer(sums, sums)
    vectors, values = [], []
    if len(sums) and np.trace(matrix):
        for value, shift, times in largest_roots(characteristic_polynomial(spark, matrix), count):
            vectors += null_vectors(matrix, value, shift, times)
            values += [value / (1 << shift)] * times
    roots = np.array(values[:count], float)
    return Components(n, sums, np.array(vectors[:count], float).reshape(len(roots), len(sums)).T, roots,
                      roots / float(np.trace(matrix)) if len(roots) else roots)


def whiten(embeddings: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Coordinates of every usable vector (``vec_id, embedding``) along the largest ``count`` components.

    One row per vector and component: ``vec_id, component`` (from 1), ``n`` (vectors
    fitted), ``deviation`` (squared distance from the mean times n^2, exact; null from
    39 digits on), ``whitened`` (coordinate with variance 1), ``explained`` (share of the
    variance) and ``identity_error``, the largest difference between the covariances of
    the result and those wanted.  Null vectors and vectors with a null, NaN or infinite
    entry have no rows.  Vectors of different lengths are fitted apart.  Only components
    with some variance exist, so equal vectors alone, or a single one, give no rows.
    """
    spark = embeddings.sparkSession
    folder = run_dir(spark, "whitening")
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = embeddings.where(usable).select("vec_id", vector.alias("vector"))
    cells = (rows.select("vector").mapInArrow(_scatter, "length int, bits int, sums array<long>")
             .select("length", "bits", F.posexplode("sums").alias("cell", "part"))
             .groupBy("length", "bits", "cell").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect())
    scatters: dict[int, np.ndarray] = {}
    for c in cells:
        length = c["length"]
        scatter = scatters.setdefault(length, np.zeros((length + 1) ** 2, object))
        scatter[c["cell"]] += int(c["total"]) << c["bits"]
    models = {length: fit(spark, s.reshape(length + 1, length + 1), count) for length, s in scatters.items()}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, found, vectors in _of_length(batch):
                model = models[length]
                x = whole(vectors)
                reach = int(np.abs(x).max(initial=0)) * model.n + max(map(abs, model.sums), default=0)
                small = reach * reach * max(length, 1) < 1 << 63
                apart = x.astype(np.int64 if small else object) * model.n - model.sums.astype(np.int64 if small else object)
                squares = (apart * apart).sum(axis=1)
                exact = pa.array([str(s) if s < 10 ** 38 else None for s in squares.tolist()], pa.string())
                along = apart.astype(float) @ model.vectors / np.sqrt(model.roots)
                yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(found)), pa.array([length] * len(found), pa.int32()), exact,
                                                  pa.array(list(along), pa.list_(pa.float64()))], ["vec_id", "length", "deviation", "along"])

    ids = embeddings.schema["vec_id"].dataType.simpleString()
    placed = stored(rows.mapInArrow(project, f"vec_id {ids}, length int, deviation string, along array<double>"), f"{folder}/placed")
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    spread = placed.groupBy("length").agg(*[F.covar_pop(F.get("along", F.lit(i)), F.get("along", F.lit(j))).alias(f"c{i}_{j}") for i, j in pairs])
    errors = {r["length"]: max((abs(r[f"c{i}_{j}"] - (i == j)) for i, j in pairs if r[f"c{i}_{j}"] is not None), default=0.0) for r in spread.collect()}
    facts = spark.createDataFrame([(length, i + 1, m.n, float(m.explained[i]), float(errors[length]))
                                   for length, m in models.items() for i in range(len(m.roots))],
                                  "length int, component int, n long, explained double, identity_error double")
    return placed.select("*", F.posexplode("along").alias("place", "whitened")).withColumn("component", (F.col("place") + 1).cast("int")).join(
        facts, ["length", "component"]).select("vec_id", "component", "n", F.col("deviation").cast("decimal(38,0)").alias("deviation"),
                                              "whitened", "explained", "identity_error")
