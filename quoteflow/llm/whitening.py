"""Whiten embeddings: uncorrelated components of unit variance, fitted over all vectors at once.

Components are rounded to a fixed grid, so that copies and vectors that hardly differ become one
distinct vector with a count.  Sums, the covariance and the projection work on distinct vectors,
weighted by their counts, and the results are joined back to every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import checkpointed

#: A component c becomes the integer floor(STEPS * c) + OFFSET, held within LIMIT.
STEPS, OFFSET, LIMIT = 1024, 100_000, 2**30


def on_grid(vectors: pa.Array) -> pa.Array:
    """Each vector's components as packed 32-bit integers; null if it is null or has a null or non-finite one."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    ends = np.r_[0, np.cumsum(vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))].astype(np.int64)
    usable = np.isfinite(flat)
    odd = np.diff(np.r_[0, np.cumsum(~usable)][ends]) > 0
    odd |= vectors.is_null().to_numpy(zero_copy_only=False)
    grid = np.floor(np.where(usable, flat, 0) * STEPS) + OFFSET
    raw = grid.clip(-LIMIT, LIMIT).astype("<i4").tobytes()
    return pa.array([None if o else raw[4 * a: 4 * b] for o, a, b in zip(odd.tolist(), ends[:-1].tolist(), ends[1:].tolist())], pa.binary())


def _by_width(work: Callable[[int, np.ndarray, pa.RecordBatch], Iterator[pa.RecordBatch]]) -> Callable:
    """A mapInArrow function that hands `work` the vectors of one width at a time, as a matrix, with their rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths).tolist():
                rows = batch.filter(pa.array(widths == width))
                x = np.frombuffer(b"".join(rows.column("x").to_pylist()), "<i4").reshape(-1, width)
                yield from work(width, x, rows)

    return run


def _sums(distinct: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Per width: the weight of all vectors and their exact sum in each dimension."""
    def work(width: int, x: np.ndarray, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        weight = rows.column("weight").to_numpy()
        totals = [int(weight.sum()), *(weight @ x.astype(np.int64)).tolist()]
        yield pa.RecordBatch.from_pydict({"width": pa.array([width] * (width + 1), pa.int32()),
                                          "i": pa.array(range(width + 1), pa.int32()), "total": totals})

    parts = distinct.mapInArrow(_by_width(work), "width int, i int, total bigint")
    found: dict[int, dict[int, int]] = {}
    for r in parts.groupBy("width", "i").agg(F.sum("total").alias("total")).collect():  # a row per dimension
        found.setdefault(r["width"], {})[r["i"]] = r["total"]
    return {w: (t[0], np.array([t[i + 1] for i in range(w)], dtype=np.int64)) for w, t in found.items()}


def _covariances(distinct: DataFrame, sums: dict[int, tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """Per width: the weighted covariance, summed from products of centred blocks."""
    def work(width: int, x: np.ndarray, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n, total = sums[width]
        centred = x - total / n
        product = centred.T @ (centred * rows.column("weight").to_numpy()[:, None])
        yield pa.RecordBatch.from_pydict({"width": pa.array([width] * width, pa.int32()), "i": pa.array(range(width), pa.int32()),
                                          "row": pa.array(product.tolist(), pa.list_(pa.float64()))})

    parts = distinct.mapInArrow(_by_width(work), "width int, i int, row array<double>")
    rows = parts.groupBy("width", "i").agg(Summarizer.sum(array_to_vector("row")).alias("row"))
    found = {w: np.zeros((w, w)) for w in sums}
    for r in rows.select("width", "i", vector_to_array("row").alias("row")).collect():  # a row per dimension
        found[r["width"]][r["i"]] = r["row"]
    return {w: (v + v.T) / 2 / sums[w][0] for w, v in found.items()}


def deviations(x: np.ndarray, n: int, total: np.ndarray) -> list[int]:
    """The exact sum of (n*x - total)**2 of each row, of any size."""
    near = np.rint(total / n).astype(np.int64)
    x, rest = x - near, total - n * near  # n*x - total is n*x - rest now, with small numbers
    big = float(np.abs(x).max(initial=1)) * max(float(np.abs(x).max(initial=1)), float(np.abs(rest).max(initial=1))) * len(near)
    if big >= 2**62:
        x, rest = x.astype(object), rest.astype(object)
    squares, mixed = (x * x).sum(axis=1).tolist(), (x @ rest).tolist()
    last = sum(int(r) ** 2 for r in rest.tolist())
    return [n * n * a - 2 * n * b + last for a, b in zip(squares, mixed)]


def _identity_errors(done: DataFrame, components: int) -> dict[int, float]:
    """Per width: how far the weighted covariance of the whitened values is from the identity, at most."""
    value = [F.nanvl(F.get("values", F.lit(i)), F.lit(None)) for i in range(components)]
    means = done.groupBy("width").agg(*[(F.sum(y * F.col("weight")) / F.sum("weight")).alias(f"m{i}") for i, y in enumerate(value)])
    centred = [y - F.col(f"m{i}") for i, y in enumerate(value)]
    errors = [F.abs(F.sum(centred[i] * centred[j] * F.col("weight")) / F.sum("weight") - F.lit(float(i == j)))
              for i in range(components) for j in range(i + 1)]
    worst = F.array_max(F.array(*errors)).alias("worst")
    rows = done.join(F.broadcast(means), "width").groupBy("width").agg(worst).collect()  # a row per width
    return {r["width"]: r["worst"] for r in rows}


def _join_back(rows: DataFrame, done: DataFrame, share: int = 1000) -> DataFrame:
    """Rows (vec_id, key) with the result of their distinct vector.

    A vector that more than one row in `share` holds is copied, and its rows are dealt to the copies, so
    that no task gets more than that of one vector.  There are fewer than `share` such vectors.
    """
    total = done.agg(F.sum("copies")).first()[0] or 0
    parts = F.least(F.ceil(F.col("copies") * share / F.lit(max(total, 1))), "copies")
    hot = done.where((F.col("copies") > 1) & (F.col("copies") * share > total)).select("key", parts.alias("_parts"))
    rows = rows.join(F.broadcast(hot), "key", "left").withColumn("_part", F.pmod(F.xxhash64("vec_id"), F.coalesce("_parts", F.lit(1))))
    done = done.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return rows.join(done, ["key", "_part"])


def whiten(vectors: DataFrame, components: int = 8, weigh_copies: bool = True) -> DataFrame:
    """Per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    `vectors` has vec_id and embedding; other columns are ignored.  Vectors that are null or hold a null
    or non-finite component, and empty ones, are left out; repeated rows are vectors of their own.  The fit weighs each
    distinct vector by its copies, or by one.  `n` is the weight of all, `deviation` the exact squared
    distance from the mean times n squared (null beyond 38 digits), `explained` the component's share
    of the variance, and `identity_error` the greatest difference between the covariance of the
    whitened values and the identity.

    A component without variance has null whitened values.  Vectors of different lengths are fitted
    apart.  Components of a vector beyond a million count as about a million.
    """
    packed = vectors.select("vec_id", F.arrow_udf(on_grid, "binary")("embedding").alias("x")).where(F.octet_length("x") > 0).withColumn("key", F.sha2("x", 256))
    distinct = packed.groupBy("key").agg(F.first("x").alias("x"), F.count("*").alias("copies"))
    distinct = checkpointed(distinct.select("key", "x", (F.octet_length("x") / 4).cast("int").alias("width"), "copies",
                                            (F.col("copies") if weigh_copies else F.lit(1).cast("long")).alias("weight")))
    sums = _sums(distinct)
    axes = {}
    for width, v in _covariances(distinct, sums).items():
        e, u = np.linalg.eigh(v)
        e, u = e[::-1][:components], u[:, ::-1][:, :components]
        axes[width] = np.where(e > 1e-9 * max(np.trace(v), 1e-300), e, np.nan), u, e / np.trace(v) if np.trace(v) > 0 else e * np.nan

    def work(width: int, x: np.ndarray, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n, total = sums[width]
        e, u, _ = axes[width]
        values = (x - total / n) @ u / np.sqrt(e)
        found = [d if d < 10**38 else None for d in deviations(x, n, total)]
        yield pa.RecordBatch.from_pydict({
            "key": rows.column("key"), "width": rows.column("width"), "copies": rows.column("copies"), "weight": rows.column("weight"),
            "deviation": pa.array(found, pa.decimal128(38, 0)), "values": pa.array(values.tolist(), pa.list_(pa.float64()))})

    done = checkpointed(distinct.mapInArrow(
        _by_width(work), "key string, width int, copies bigint, weight bigint, deviation decimal(38,0), values array<double>"))
    errors = _identity_errors(done, components)
    if not sums:
        done, sums, errors, axes = done.limit(0), {0: (0, None)}, {}, {0: (None, None, np.empty(0))}

    def per_width(values: dict, kind: str) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for w, v in values.items() for x in (w, v)]), F.col("width")).cast(kind)

    found = _join_back(packed.select("vec_id", "key"), done).select("vec_id", "width", "deviation", F.posexplode("values").alias("_i", "_value"))
    share = per_width({w: [float(x) for x in a[2]] for w, a in axes.items()}, "array<double>")
    return found.select(
        "vec_id", (F.col("_i") + 1).alias("component"), per_width({w: s[0] for w, s in sums.items()}, "bigint").alias("n"), "deviation",
        F.nanvl("_value", F.lit(None)).alias("whitened"), F.nanvl(F.get(share, F.col("_i")), F.lit(None)).alias("explained"),
        per_width(errors or {0: None}, "double").alias("identity_error"))
