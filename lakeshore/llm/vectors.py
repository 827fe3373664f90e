"""Near-duplicate embeddings by int8 tile products with exact error bounds.

Vectors are dealt into blocks, and every pair of blocks is one tile, computed
as one matrix product of the vectors rounded to int8.  The length of each
vector's rounding error is known, so each product comes with an interval that
surely holds the true cosine.  Only pairs whose interval contains the threshold
are computed again in double precision; no pair is missed and none is guessed.

A tile returns a link count per vector and one link per vector to the first of
its group in its block, never the pairs themselves, so a group of copies that fills
a third of the table adds no more rows than any other vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.components import connected_components
from lakeshore.session import materialize, prepare, run_folder

THRESHOLD = 0.9
BLOCK_ROWS = 2048
#: Rounding of double precision sums, far above what they can reach.
SLACK = 1e-9


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id",
                           embedding: str = "embedding", threshold: float = THRESHOLD,
                           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return one row per vector: ``vec_id``, ``n_links`` (other vectors with a
    cosine of at least ``threshold``), ``component_id`` (the smallest ``vec_id``
    reachable over links, itself included) and ``kept`` (whether that is its own).

    Vectors that are NULL, zero, or hold NULL or non-finite components link with
    nothing, and neither do vectors of different length.  Rows that repeat are
    vectors of their own, linked to each other.  Other columns are ignored.
    """
    values = F.col(embedding).cast("array<double>")
    usable = (F.size(values) > 0) & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(
        values, lambda x: x != 0)
    rows = materialize(vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(vec_id).alias("vec_id"),
        F.when(usable, F.col(embedding)).alias("v")), "vectors")
    used = rows.where("v IS NOT NULL")
    blocks = max(1, math.ceil(used.count() / block_rows))
    packed = run_folder(vectors.sparkSession, "blocks")
    (used.groupBy(F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"),
                  F.size("v").alias("width"))
     .agg(F.collect_list(F.struct("row", "v")).alias("rows"))
     .select("block", "width", "rows.row", F.flatten("rows.v").alias("v")).write.parquet(packed))
    found = compared(vectors.sparkSession, packed, threshold)
    counts = found.groupBy("row").agg(F.sum("n").alias("n")).where("n > 0")
    groups = connected_components(
        found.where("row <> first").select(F.col("row").alias("a"), F.col("first").alias("b")))
    named = rows.join(groups, rows.row == groups.node, "left").join(counts, "row", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), "component", "row")
    smallest = (named.where("component IS NOT NULL").groupBy("component")
                .agg(F.min("vec_id").alias("smallest")))
    return named.join(smallest, "component", "left").select(
        "vec_id", "n_links", F.coalesce("smallest", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def compared(spark: SparkSession, packed: str, threshold: float) -> DataFrame:
    """The links of all tiles of the blocks stored at ``packed``: ``row``, ``n`` and
    ``first``, summed up per pair of rows."""
    # Rows are whole tiles here, so they go to Python one at a time; other jobs of the
    # session keep their batches.
    tiles = prepare(spark.newSession())
    tiles.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    tiles.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield compare_blocks(batch.slice(i, 1), threshold)

    path = run_folder(spark, "tiles")
    (tiles_of(tiles.read.parquet(packed))
     .mapInArrow(compare, "row bigint, n bigint, first bigint")
     .groupBy("row", "first").agg(F.sum("n").alias("n")).write.parquet(path))
    return spark.read.parquet(path)


def tiles_of(blocks: DataFrame) -> DataFrame:
    """Every two blocks side by side.  Each task reads the blocks of its tiles from where
    they are stored; a shuffle would write each block once for every other one."""
    a, b = (blocks.select([F.col(c).alias(f"{c}_{side}") for c in blocks.columns]) for side in "ab")
    return a.hint("shuffle_replicate_nl").join(
        b, F.expr("width_a = width_b AND block_a <= block_b"))


def compare_blocks(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Links between the vectors of two packed blocks, or within one block."""
    (rows_a, a), (rows_b, b) = unpack(tile, "a"), unpack(tile, "b")
    linked = links(a, b, threshold)
    same = tile["block_a"][0] == tile["block_b"][0]
    if same:
        np.fill_diagonal(linked, True)  # so that a row and its column are one vector
    first_a, first_b, joints = groups(linked, rows_a, rows_b)
    found = [(rows_a, linked.sum(1) - same, first_a)]
    if not same:
        found += [(rows_b, linked.sum(0), first_b)]
    row, n, first = (np.concatenate([f[i] for f in found]) for i in range(3))
    some = n > 0
    if not same:  # without a count, as the links themselves are counted above
        row, n, first = (np.concatenate(p) for p in (
            (row[some], joints[:, 1]), (n[some], np.zeros(len(joints))), (first[some], joints[:, 0])))
        some = slice(None)
    return pa.RecordBatch.from_arrays(
        [pa.array(x[some].astype(np.int64)) for x in (row, n, first)], ["row", "n", "first"])


def unpack(tile: pa.RecordBatch, side: str) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and vectors of a packed block.  Each vector is scaled by a power of
    two, which changes no digit, so that its squares neither overflow nor vanish."""
    rows = tile[f"row_{side}"].flatten().to_numpy(zero_copy_only=False)
    v = tile[f"v_{side}"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    v = v.reshape(len(rows), -1)
    return rows, np.ldexp(v, -np.frexp(np.abs(v).max(1, keepdims=True))[1])


def quantise(v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 vectors, the scale of each, and the length of what rounding lost."""
    scale = np.abs(v).max(1, keepdims=True) / 127
    q = np.rint(v / scale)
    return q.astype(np.int8), scale[:, 0], np.sqrt(((v - q * scale) ** 2).sum(1))


def links(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs have a cosine of at least the threshold, as a boolean matrix."""
    squares_a, squares_b = (a * a).sum(1), (b * b).sum(1)
    qa, scale_a, lost_a = quantise(a / np.sqrt(squares_a)[:, None])
    qb, scale_b, lost_b = quantise(b / np.sqrt(squares_b)[:, None])
    # Products of int8 are whole numbers, exact in floats up to 2 ** 24; wider
    # vectors need doubles.  The scales follow in double precision.
    whole = np.float32 if a.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    rough = (qa.astype(whole) @ qb.astype(whole).T).astype(np.float64)
    rough *= scale_a[:, None]
    rough *= scale_b
    # |ab - a'b'| = |(a - a')b' + a(b - b')| <= lost_a * |b'| + lost_b
    widest = float(lost_b.max())
    linked = rough >= threshold
    rough -= threshold
    i, j = np.nonzero(np.abs(rough) <= (lost_a * (1 + widest) + widest + SLACK)[:, None])
    for start in range(0, len(i), 100_000):
        x, y = i[start:start + 100_000], j[start:start + 100_000]
        doubt = np.abs(rough[x, y]) <= lost_a[x] * (1 + lost_b[y]) + lost_b[y] + SLACK
        x, y = x[doubt], y[doubt]
        linked[x, y] = np.einsum("ij,ij->i", a[x], b[y]) / np.sqrt(
            squares_a[x] * squares_b[y]) >= threshold
    return linked


def groups(linked: np.ndarray, rows_a: np.ndarray,
           rows_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every row and column, the first of its group on its own side, so that it is
    mostly the same in all tiles of a block, and the two firsts of each group."""
    first_a, first_b, joints = rows_a.copy(), rows_b.copy(), []
    to_do = linked.any(1)
    for seed in np.flatnonzero(to_do):
        if not to_do[seed]:
            continue
        frontier, seen = np.array([seed]), np.zeros(linked.shape[1], bool)
        while len(frontier):
            first_a[frontier], to_do[frontier] = rows_a[seed], False
            reached = linked[frontier].any(0) & ~seen
            seen |= reached
            frontier = np.flatnonzero(linked[:, reached].any(1) & to_do)
        first_b[seen] = rows_b[seen.argmax()]
        joints.append((rows_a[seed], rows_b[seen.argmax()]))
    return first_a, first_b, np.array(joints, np.int64).reshape(-1, 2)
