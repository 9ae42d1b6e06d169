"""Exact top-k search by inner product with vector-approximation files.

Vectors are stored in blocks of small approximations: for every component, its
cell among 256 equal ones between the block's smallest and largest value. Each
query scans the cells, which bound every score from above and below. Only vectors
that can still be among the best are then read exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.llm.common import read, written
from geopulse.operators.topk import top_k_per_group

CELLS = 256
BLOCK = "dims int, ids binary, vectors binary, cells binary, low binary, width binary"
FIELDS = ["dims", "ids", "vectors", "cells", "low", "width"]


def approximate(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Blocks of at most ``rows`` vectors of one length, with their cells."""
    held: dict[int, tuple[list, list]] = {}

    def block(dims: int) -> pa.RecordBatch:
        ids, parts = held.pop(dims)
        vectors = np.concatenate(parts).reshape(-1, dims)
        low = vectors.min(0)
        width = np.maximum(-(-(vectors.max(0) - low + 1) // CELLS), 1)
        cells = ((vectors - low) // width).astype(np.uint8)
        values = [dims, np.concatenate(ids).tobytes(), vectors.tobytes(), cells.tobytes(), low.tobytes(),
                  width.tobytes()]
        return pa.record_batch([pa.array([v], pa.int32() if i == 0 else pa.binary())
                                for i, v in enumerate(values)], names=FIELDS)

    for batch in batches:
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            ids = part.column(0).to_numpy(zero_copy_only=False)
            lengths = np.diff(part.column(1).offsets.to_numpy())
            flat = part.column(1).flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(lengths, lengths)
            for dims in np.unique(lengths[lengths > 0]).tolist():
                own = held.setdefault(dims, ([], []))
                own[0].append(ids[lengths == dims])
                own[1].append(flat[owner == dims])
                if sum(map(len, own[0])) >= rows:
                    yield block(dims)
    for dims in list(held):
        yield block(dims)


def bounds_in_block(row: dict, most: int) -> tuple[np.ndarray, ...]:
    """Query, vector, lowest and highest possible score of the pairs that may be among a query's ``most`` best."""
    dims = row["dims"]
    queries = np.frombuffer(row["queries"], np.int64).reshape(-1, dims)
    cells = np.frombuffer(row["cells"], np.uint8).reshape(-1, dims)
    width = np.frombuffer(row["width"], np.int64).astype(float)
    low = np.frombuffer(row["low"], np.int64) + cells * width
    high = low + (width - 1)
    up, down = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
    least, best = up @ low.T + down @ high.T, up @ high.T + down @ low.T
    held = best >= np.partition(least, -most, axis=1)[:, -most, None] if most < len(cells) else np.ones(best.shape, bool)
    query, vector = np.nonzero(held)
    return (np.frombuffer(row["query_ids"], np.int64)[query], np.frombuffer(row["ids"], np.int64)[vector],
            least[held], best[held])


def scan_blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield pa.record_batch([pa.array(c) for c in bounds_in_block(row, most)],
                                  names=["query", "vector", "least", "best"])


def top_k(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
          k: int = 5, scale: int = 256, rows: int = 4096, query_rows: int = 1024) -> DataFrame:
    """The ``k`` highest inner products of every query with the other vectors.

    A component x counts as ``floor(scale * x)``. Returns ``query_id, rank,
    vec_id, score``; equal scores rank by smaller id. Rows whose vector is
    null, empty, or holds a null or non-finite component take no part, nor do
    rows without an id. Repeated rows are vectors of their own; a query meets
    none with its own id. Vectors of different lengths are not compared. Scaled
    components must stay below 2**24 for exact sums.
    """
    odd = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.filter(F.col(id_col).isNotNull() & (F.size(vector_col) > 0)).filter(~odd)
    scaled = usable.select(F.col(id_col).cast("long").alias("id"), F.transform(
        vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"), is_query.alias("q"))
    # Of equal vectors no query can need more than the first k besides its own.
    first = top_k_per_group(scaled.select("id", "v"), ["v"], [F.col("id")], k + 1)
    distinct = written(first.groupBy("v").agg(F.collect_list("id").alias("ids"))
                       .withColumn("vector", F.monotonically_increasing_id()), "distinct-vectors")
    queries = written(scaled.filter("q").select("id", "v").withColumn("query", F.monotonically_increasing_id()), "queries")
    blocks = written(distinct.select("vector", "v").mapInArrow(partial(approximate, rows=rows), BLOCK).drop("vectors")
                     .withColumn("block", F.monotonically_increasing_id()), "cells")
    query_blocks = written(
        queries.select("query", "v").repartition(max(1, -(-queries.count() // query_rows)))
        .mapInArrow(partial(approximate, rows=query_rows), BLOCK)
        .select("dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                F.monotonically_increasing_id().alias("query_block")), "query-blocks")
    # Every pair of blocks is one row under a key of its own, dealt evenly.
    pairs = (blocks.select("dims", "block").join(query_blocks.select("dims", "query_block"), "dims")
             .select("block", "query_block"))
    each = pairs.join(query_blocks.drop("dims"), "query_block").join(blocks, "block").repartition("block", "query_block")
    bounds = each.mapInArrow(partial(scan_blocks, most=k + 1), "query bigint, vector bigint, least double, best double")
    falling = (Window.partitionBy("query").orderBy(F.desc("least"))
               .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    able = (bounds.withColumn("cut", F.nth_value("least", k + 1).over(falling))
            .filter(F.col("cut").isNull() | (F.col("best") >= F.col("cut"))).select("query", "vector"))
    score = F.aggregate(F.zip_with("v", "w", lambda a, b: a * b), F.lit(0).cast("long"), lambda total, x: total + x)
    found = (able.join(distinct, "vector").join(queries.select("query", F.col("id").alias("query_id"), F.col("v").alias("w")), "query")
             .select("query", "query_id", score.alias("score"), F.explode("ids").alias("vec_id"))
             .filter(F.col("vec_id") != F.col("query_id")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    return top_k(read(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)
