"""Near-duplicate vectors by cosine, with int8 tile products and exact error bounds.

Vectors of one label are dealt to tiles as int8 values, and a tile compares all of them in one matrix
product. A unit vector u is s*q + e with int8 values q, a scale s and a
rest e of known length r, so the product of two unit vectors lies within r + r' + 3*r*r'
of s*s'*(q.q'). Pairs clear of the threshold by that bound are decided; only the vectors of
the others are sent in full, to compute those pairs in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.simhash import star_roots
from quarry.llm.staging import in_tiles, staged, whole_groups

BLOCK_ROWS = 1024
# Room for the rounding of double precision in the bounds themselves.
ROUNDING = 1e-9
TILE = ["label", "tile_x", "tile_y"]
LINKS = "node long, fingerprint long, label long, tile_x int, tile_y int, own_block int, n_links long, root long, unsure boolean"


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(unit vectors, int8 values, scales, lengths of the rest) of the rows."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1) / 127
    values = np.rint(unit / scale[:, None]).astype(np.int8)
    return unit, values, scale, np.linalg.norm(unit - scale[:, None] * values, axis=1)


def decided_pairs(values: np.ndarray, scale: np.ndarray, rest: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Matrices of the pairs of rows whose cosine surely is at least ``threshold``, and of those that may or may not be."""
    # Sums of int8 products up to 2^24 are exact in single precision, where products are fast.
    exact = np.float32 if values.shape[1] * 127 * 127 < 1 << 24 else np.float64
    wide = values.astype(exact)
    near = (wide @ wide.T) * scale[:, None] * scale[None, :]
    bound = rest[:, None] + rest[None, :] + 3 * np.outer(rest, rest) + ROUNDING
    linked = near - bound >= threshold
    return linked, ~linked & (near + bound >= threshold)


def computed_pairs(unit: np.ndarray, unsure: np.ndarray, threshold: float) -> np.ndarray:
    """Matrix of those ``unsure`` pairs of unit vectors whose product is at least ``threshold``."""
    linked = np.zeros_like(unsure)
    a, b = np.nonzero(unsure)
    for at in range(0, len(a), 100_000):
        left, right = a[at : at + 100_000], b[at : at + 100_000]
        linked[left, right] = np.einsum("ij,ij->i", unit[left], unit[right]) >= threshold
    return linked


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the int8 values, scale and length of the rest of each vector."""
    for batch in batches:
        sizes = batch["vector"].value_lengths().to_numpy()
        codes, scales, rests = np.empty(len(sizes), object), np.zeros(len(sizes)), np.zeros(len(sizes))
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            vectors = batch["vector"].take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)
            _, values, scales[rows], rests[rows] = quantised(vectors)
            for row, code in zip(rows.tolist(), values):
                codes[row] = code.tobytes()
        columns = [*batch.columns, pa.array(codes, pa.binary()), pa.array(scales), pa.array(rests)]
        yield pa.record_batch(columns, names=[*batch.schema.names, "codes", "scale", "rest"])


def _compare_tiles(threshold: float, in_full: bool):
    """Per vector of a tile: the other vectors linked to it there, copies counted, and a link to follow.

    Codes decide most pairs. Vectors of the others are ``unsure``: they come again with their full
    values, and then only those pairs are decided.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, TILE):
            for start, end in zip(starts, [*starts[1:], rows.num_rows]):
                tile = rows.slice(int(start), int(end - start))
                node, copies, own, scale, rest = (tile[c].to_numpy() for c in ("node", "copies", "own_block", "scale", "rest"))
                values = np.frombuffer(b"".join(tile["codes"].to_pylist()), np.int8).reshape(len(node), -1)
                linked, unsure = decided_pairs(values, scale, rest, threshold)
                apart = ~np.eye(len(node), dtype=bool)
                if tile["tile_x"][0].as_py() != tile["tile_y"][0].as_py():
                    apart &= own[:, None] != own[None, :]
                unsure &= apart
                if in_full:
                    vectors = tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
                    linked, unsure = computed_pairs(quantised(vectors)[0], unsure, threshold), np.zeros_like(unsure)
                a, b = np.nonzero(linked & apart)
                n_links = np.bincount(a, copies[b], len(node)).astype(np.int64)
                again = unsure.any(axis=1)
                found = np.flatnonzero((n_links > 0) | again)
                made = {"n_links": pa.array(n_links[found]), "root": pa.array(star_roots(a, b, node)[found]), "unsure": pa.array(again[found])}
                kept = tile.select(["node", "fingerprint", *TILE, "own_block"]).take(pa.array(found)).combine_chunks()
                yield from pa.table({c: kept[c] for c in kept.column_names} | made).to_batches()

    return run


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """(id, n_links, component) of every row: its links and the smallest id they reach.

    Vectors are linked when their labels are equal and their cosine is at least
    ``threshold``. Rows with a null label, or a vector that is null, empty, zero or has null
    or non-finite parts, link with nothing. Vectors of another length are never linked.
    Equal vectors are compared once and counted as often as they occur. Rows without an id link
    with nothing, other columns are ignored, and an empty table gives an empty one.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.when(usable & F.col(label_column).isNotNull(), F.xxhash64(F.col(label_column), F.size(vector))).alias("label"),
        vector.alias("vector"),
    )
    rows = staged(rows.withColumn("vector", F.when(F.col("label").isNotNull(), F.col("vector"))), "vectors")
    comparable = rows.where("label IS NOT NULL AND id IS NOT NULL")
    distinct = comparable.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.xxhash64("vector").alias("fingerprint"))
    coded = "label long, vector array<double>, node long, copies long, fingerprint long, codes binary, scale double, rest double"
    distinct = staged(distinct.mapInArrow(_with_codes, coded), "distinct-vectors")
    sizes = distinct.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    tiles = in_tiles(distinct.drop("vector").join(sizes, "label"), ["label"], "node", "n", BLOCK_ROWS)
    by_codes = staged(tiles.drop("n").mapInArrow(_compare_tiles(threshold, False), LINKS), "vector-links")
    unsure = by_codes.where("unsure").select("node", "fingerprint", *TILE, "own_block").join(distinct.drop("label"), ["node", "fingerprint"])
    in_full = unsure.repartition(*TILE).sortWithinPartitions(*TILE).mapInArrow(_compare_tiles(threshold, True), LINKS)
    found = by_codes.unionByName(staged(in_full, "computed-links")).where("n_links > 0")
    counts = found.groupBy("node").agg(F.sum("n_links").alias("linked"))
    components = connected_components(found, "node", "root")
    nodes = (
        distinct.join(counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "label", "vector",
            (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    return rows.join(nodes, ["label", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")
    )
