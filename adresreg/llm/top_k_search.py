"""Exact search for the highest inner products in a bit-sliced index.

Vectors are quantised to integers.  The index cuts them into blocks, and for
every component and bit of a block it keeps one bitmap over the block's rows.
A query adds the slices, as often as its own component says, with bitmap
arithmetic: full adders turn three bitmaps of one weight into a sum and a
carry.  The result is every row's score, again as bit slices, from which the
best rows are selected from the highest slice down; rows that tie at the
boundary are taken in order of vec_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresreg.llm.tables import read_table
from adresreg.session import new_run_dir, qualified

SCALE = 64
BLOCK_ROWS = 32_768     # rows whose slices are added at once
QUERIES_PER_TASK = 256
RESULT = "query_id long, rank int, vec_id long, score long"


def quantised(vectors: DataFrame) -> DataFrame:
    """(vec_id, q): components as floor(64 x).  Vectors that are null or hold
    a null or non-finite component, and those without vec_id, are left out; of
    rows that repeat a vec_id the smallest vector counts."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
            .filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("q"))
            .groupBy("vec_id").agg(F.min("q").alias("q")))


def slice_block(rows: np.ndarray, low: int, bits: int) -> np.ndarray:
    """Bitmaps [component, bit, word] of ``rows`` - ``low``."""
    padded = np.zeros((-(-len(rows) // 64) * 64, rows.shape[1]), np.int64)
    padded[:len(rows)] = rows - low
    planes = (padded.T[:, None, :] >> np.arange(bits)[None, :, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little").view("<u8")


def add_slices(slices: np.ndarray, inverse: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
    """Bit slices, lowest first, of every row's sum of |q_d| times x_d where
    q_d > 0 and of |q_d| times 2**bits - 1 - x_d where q_d < 0."""
    bits = slices.shape[1]
    columns: list[list[np.ndarray]] = [[] for _ in range(64)]
    for d in np.flatnonzero(query):
        source, weight = (slices if query[d] > 0 else inverse)[d], abs(int(query[d]))
        for w in range(weight.bit_length()):
            if weight >> w & 1:
                for b in range(bits):
                    columns[w + b].append(source[b])
    total = []
    for weight, column in enumerate(columns):
        while len(column) > 2:
            a, b, c = column.pop(), column.pop(), column.pop()
            half = a ^ b
            column.append(half ^ c)
            columns[weight + 1].append((a & b) | (half & c))
        if len(column) == 2:
            a, b = column
            columns[weight + 1].append(a & b)
            column[:] = [a ^ b]
        total.append(column[0] if column else None)
    while total and total[-1] is None:
        total.pop()
    return [np.zeros(slices.shape[2], np.uint64) if t is None else t for t in total]


def select_top(total: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest sums among ``rows`` (a bitmap); of equal
    sums at the boundary, the first positions."""
    def places(bitmap):
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))

    sure, open_rows = np.zeros_like(rows), rows
    for plane in reversed(total):
        high = open_rows & plane
        n = int(np.bitwise_count(sure | high).sum())
        if n <= k:
            sure, open_rows = sure | high, open_rows & ~plane
        else:
            open_rows = high
    chosen = places(sure)
    return np.concatenate([chosen, places(open_rows)[:k - len(chosen)]])


def _search(index: str, low: int, bits: int, width: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [(i, q) for b in batches for i, q in zip(b.column(0).to_pylist(), b.column(1).to_pylist())]
        if not asked:
            return
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(asked)
        store, path = fs.FileSystem.from_uri(index)
        files = [f.path for f in store.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet")]
        for block in (b for f in files for b in pq.ParquetFile(store.open_input_file(f)).iter_batches(batch_size=1)):
            ids = np.frombuffer(block.column("ids")[0].as_py(), "<i8")
            slices = np.frombuffer(block.column("slices")[0].as_py(), "<u8").reshape(width, bits, -1)
            inverse = ~slices
            everyone = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view("<u8")
            for n, (query_id, q) in enumerate(asked):
                query = np.array(q + [0] * (width - len(q)), np.int64)
                rows = everyone.copy()
                own = np.searchsorted(ids, query_id)
                if own < len(ids) and ids[own] == query_id:
                    rows[own >> 6] &= ~np.uint64(1 << (int(own) & 63))
                total = add_slices(slices, inverse, query)
                found = select_top(total, rows, k)
                # Undo the shift by ``low`` and the inversion.
                shift = int(query.sum()) * low + int(query[query < 0].sum()) * ((1 << bits) - 1)
                score = np.full(len(found), shift, np.int64)
                for weight, plane in enumerate(total):
                    score += ((plane[found >> 6] >> (found & 63).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << weight
                score, found = np.concatenate([best[n][0], score]), np.concatenate([best[n][1], ids[found]])
                order = np.lexsort((found, -score))[:k]
                best[n] = score[order], found[order]
        for (query_id, _), (score, found) in zip(asked, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), query_id)), pa.array(np.arange(1, len(found) + 1, dtype=np.int32)),
                 pa.array(found), pa.array(score)], names=["query_id", "rank", "vec_id", "score"])

    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each of ``queries``, the ``k``
    other vectors with the highest inner products, ties by smaller vec_id.

    Both tables hold (vec_id, q) as ``quantised`` returns them.  A shorter
    vector counts as if filled up with zeros.
    """
    spark = vectors.sparkSession
    size = vectors.agg(F.count("*").alias("rows"), F.max(F.size("q")).alias("width"),
                       F.min(F.array_min("q")).alias("low"), F.max(F.array_max("q")).alias("high")).first()
    if not size.rows or not size.width:
        return spark.createDataFrame([], RESULT)
    low, high = min(0, size.low), max(0, size.high)
    bits, width = max(1, (high - low).bit_length()), size.width
    if 2 * bits + width.bit_length() > 62:
        raise ValueError("components are too large for 64-bit scores")

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        rows = np.zeros((block.num_rows, width), np.int64)
        for n, q in enumerate(block["q"].to_pylist()):
            rows[n, :len(q)] = q
        return pa.table({"ids": [block["vec_id"].to_numpy().astype("<i8").tobytes()],
                         "slices": [slice_block(rows, low, bits).tobytes()]})

    index = new_run_dir(spark, "slices")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(-(-size.rows // BLOCK_ROWS)))
    (vectors.withColumn("block", block).groupBy("block").applyInArrow(build, "ids binary, slices binary")
     .write.parquet(index))
    tasks = max(1, -(-queries.count() // QUERIES_PER_TASK))
    return (queries.select("vec_id", "q").repartition(tasks, "vec_id")
            .mapInArrow(_search(qualified(spark, index), low, bits, width, k), RESULT))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest products of every embedding whose id is divisible by 20."""
    vectors = quantised(read_table(spark, folder, "embeddings"))
    return top_products(vectors, vectors.filter("vec_id % 20 = 0"))
