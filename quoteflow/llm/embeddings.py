"""Near-duplicate embeddings: exact cosine links found by products of int8 tiles.

Unit vectors are rounded to eight bits a component.  The norm of what rounding leaves bounds the
error of every product, so only pairs whose product plus bound reaches the threshold are computed
again in double precision: no link is lost and none is made up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components, local_roots
from .shared import checkpointed

_RESULT = "vec_id bigint, links bigint, root bigint"


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per unit vector: int8 components, their scale, the norm of the rounded vector and of the error."""
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    rounded = small * scale[:, None]
    return small, scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(unit - rounded, axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of int8 rows; single precision holds sums of up to 1,024 such terms."""
    total = np.zeros((len(a), len(b)))
    for k in range(0, a.shape[1], 1024):
        total += a[:, k: k + 1024].astype(np.float32) @ b[:, k: k + 1024].astype(np.float32).T
    return total


def tile_links(left: np.ndarray, right: np.ndarray, threshold: float, same: bool):
    """Yield (i, j) index arrays of rows with cosine >= threshold; with `same`, each pair i < j once."""
    norms = [np.linalg.norm(x, axis=1) for x in (left, right)]
    units = [x / n[:, None] for x, n in zip((left, right), norms)]
    (qa, sa, na, ea), (qb, sb, nb, eb) = map(quantise, units)
    for k in range(0, len(left), 256):
        s = slice(k, k + 256)
        bound = ea[s, None] * (nb + eb) + na[s, None] * eb + 1e-9
        i, j = np.nonzero(_products(qa[s], qb) * sa[s, None] * sb + bound >= threshold)
        i += k
        if same:
            i, j = i[i < j], j[i < j]
        for m in range(0, len(i), 1 << 16):
            p, q = i[m: m + (1 << 16)], j[m: m + (1 << 16)]
            exact = np.einsum("ij,ij->i", left[p], right[q]) / (norms[0][p] * norms[1][q])
            yield p[exact >= threshold], q[exact >= threshold]


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, tile_rows: int = 2048) -> DataFrame:
    """Per vector: vec_id, n_links, component_id, kept (it is the smallest id of its component).

    `vectors` has vec_id, which is unique, embedding and label; other columns are ignored.  Only
    vectors of one label and length are compared.  Those that are null or all zero, have a null label
    or hold a null or non-finite component link with nothing.  Equal vectors are compared once.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd
              & F.exists("embedding", lambda x: x != 0))
    vectors = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = vectors.where("usable").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    classes = checkpointed(classes.withColumn("width", F.size("embedding")))
    tiles = classes.groupBy("label", "width").agg(F.ceil(F.count("*") / F.lit(tile_rows)).cast("int").alias("tiles"))
    placed = classes.join(tiles, ["label", "width"]).withColumn("tile", F.pmod(F.xxhash64("rep"), F.col("tiles")).cast("int"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "label", "width", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"),
        "tile", "rep", "copies", "embedding")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        one = rows["first"].iat[0] == rows["second"].iat[0]
        rows = rows.sort_values(["tile", "rep"], ignore_index=True)
        data = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
        ids, copies = rows["rep"].to_numpy(), rows["copies"].to_numpy()
        cut = 0 if one else int((rows["tile"] == rows["first"]).sum())
        links, roots = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for i, j in tile_links(data if one else data[:cut], data[cut:], threshold, one) if len(data) > cut else ():
            j = j + cut
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            roots = local_roots(len(rows), i, j, roots)
        found = pd.DataFrame({"vec_id": ids, "links": links, "root": ids[roots]})
        return found[links > 0]

    found = checkpointed(dealt.groupBy("label", "width", "first", "second").applyInPandas(compare, _RESULT))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    classes = classes.join(counts, classes["rep"] == counts["vec_id"], "left").drop("vec_id").join(
        joined, F.col("rep") == joined["node"], "left")
    classes = classes.select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                             F.coalesce("component", "rep").alias("component_id"))
    linked = vectors.where("usable").join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where("not usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                               F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
