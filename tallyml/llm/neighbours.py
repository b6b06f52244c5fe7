"""Approximate nearest neighbours by multi-index hashing.

Learned rotations turn each vector into a binary code.  The code is cut into substrings of a
byte, and each substring has an index of its own.  If two codes differ in at most ``r`` of their
bits, some substring differs in at most ``r / substrings`` (the pigeonhole principle): probing
each index for its near values finds every code within the radius.  The codes found are then
ranked by their true distance.

The rotations and the radius are fitted on a bounded sample; every vector is indexed.  Vectors
lie in blocks of bounded size, each with its own indexes; every query visits every block and
brings back its best few, so neither copies of one vector nor dense regions pile up anywhere.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyml.llm.common import column, written

SAMPLE_ROWS = 8000
ROTATIONS = 4             # each gives as many bits as the vectors have dimensions
RADIUS_QUANTILE = 0.98    # share of true neighbours that the radius must hold on the sample
BLOCK_ROWS = 8192
QUERY_ROWS = 8192


class Codes(NamedTuple):
    """A fitted hash: ``sign((x - mean) @ planes)``, and the search radius in bits."""

    mean: np.ndarray
    planes: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.planes > 0, axis=1)


def _rotation(data: np.ndarray, seed: int, rounds: int = 20) -> np.ndarray:
    """A rotation that brings the data close to the corners of the cube, from a random start."""
    size = data.shape[1]
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(data @ turn > 0, 1.0, -1.0).T @ data)
        turn = (left @ right).T
    return turn


def fit_codes(sample: np.ndarray, neighbours: int) -> Codes:
    mean = sample.mean(axis=0)
    planes = np.hstack([_rotation(sample - mean, seed) for seed in range(ROTATIONS)])
    codes = Codes(mean, planes, 0)
    bits, asked = codes.encode(sample), np.arange(0, len(sample), max(1, len(sample) // 200))
    differing = []
    for i in asked:
        distances = ((sample - sample[i]) ** 2).sum(axis=1)
        distances[i] = np.inf
        near = np.argsort(distances, kind="stable")[:min(neighbours, len(sample) - 1)]
        differing += np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1, dtype=int).tolist()
    return codes._replace(radius=int(np.quantile(differing, RADIUS_QUANTILE)) if differing else 0)


class BlockIndex:
    """One index per substring over the codes of a block: a bitmap of rows for each near value."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        rows, tables = codes.shape
        values = np.arange(256)
        self.near = []
        for table in range(tables):
            hits = np.packbits(codes[:, table] == values[:, None], axis=1)
            for _ in range(min(8, radius // tables)):
                hits = np.bitwise_or.reduce([hits, *(hits[values ^ (1 << bit)] for bit in range(8))])
            self.near.append(hits)

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits."""
        found = np.bitwise_or.reduce([hits[value] for hits, value in zip(self.near, code)])
        rows = np.flatnonzero(np.unpackbits(found, count=len(self.codes)))
        differing = np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=int)
        return rows[differing <= self.radius]


def _search_block(codes: Codes, neighbours: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            ids, data = vectors["id"].to_numpy(), np.stack(vectors["vector"]).astype("float64")
            asked = np.stack(queries["vector"]).astype("float64")
            index = BlockIndex(codes.encode(data), codes.radius)
            for query, vector, code in zip(queries["id"].tolist(), asked, codes.encode(asked)):
                rows = index.within_radius(code)
                rows = rows[ids[rows] != query]
                if len(rows) < neighbours:  # a remote query: look at the whole block
                    rows = np.flatnonzero(ids != query)
                distances = np.sqrt(((data[rows] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[rows], distances))[:neighbours]
                found += [(query, int(ids[rows[i]]), float(distances[i])) for i in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]) \
            .astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
    return search


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(``id``, ``vector``) without null, zero and non-finite vectors and null ids.

    Vectors of another length than most cannot be compared and are left out too.
    """
    vector = column(vector_col)
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = table.where(column(id_col).isNotNull() & vector.isNotNull() & sound
                       & F.exists(vector, lambda x: x != 0)) \
        .select(column(id_col).cast("long").alias("id"), vector.alias("vector"))
    lengths = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (lengths["n"] if lengths else 0))


def nearest(table: DataFrame, id_col: str, vector_col: str, is_query, neighbours: int = 10) -> DataFrame:
    """The ``neighbours`` nearest vectors found for each row where ``is_query`` (of ``id``) holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance in
    double precision; ties go to the smaller id.  A query is never its own neighbour; with fewer
    other vectors than asked for, all are returned.
    """
    vectors = written(usable_vectors(table, id_col, vector_col), "vectors")
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()
    if not sample:
        return vectors.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"),
                              F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    codes = fit_codes(np.array([r["vector"] for r in sample], "float64"), neighbours)
    queries = vectors.where(is_query)
    blocks = -(-vectors.count() // BLOCK_ROWS)
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    group = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups))
    # the queries go to every block; only more queries than one block holds repeat the vectors
    data = vectors.withColumn("block", block).withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = queries.withColumn("group", group.cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = data.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInPandas(
        _search_block(codes, neighbours), "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= neighbours) \
        .select("query_id", "rank", "vec_id", "score")
