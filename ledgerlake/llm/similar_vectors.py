"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random (three rounds of random signs and a fast Hadamard transform)
and hashed to the nearest of the 2 * d signed axes; several such hashes make a bucket of one
table.  Each vector also enters the buckets it nearly fell into, where one hash takes the
second-nearest axis.  Vectors that share a bucket are compared exactly, and those with a
cosine of at least the threshold are linked.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.llm.components import connected_components
from ledgerlake.sources.tables import read_table
from ledgerlake.workspace import new_run_dir

MIN_COSINE = 0.9
#: Tables at least; more are used where these would find less than ``RECALL`` of the pairs at
#: the threshold.
TABLES = 10
RECALL = 0.99
#: Vectors of a bucket that are compared at once; larger buckets are cut into blocks.
BLOCK = 1024
#: About so many entries of small buckets, at most, are compared in one go.
GROUP_ROWS = 8192

HASHED_SCHEMA = "vec_id long, copies long, vector array<double>, keys array<long>"


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows of ``x`` (a power of two long) after one sign flip and Hadamard transform for
    each row of ``signs``."""
    for flip in signs:
        x = x * flip
        half = 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(x.shape)
            half *= 2
    return x


def nearest_axes(x: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and second-nearest signed axis of each row of ``x``, once rotated."""
    y = rotate(x, signs)
    top = np.argpartition(-np.abs(y), 1, axis=1)[:, :2]
    value = np.take_along_axis(y, top, 1)
    swap = np.abs(value[:, 1]) > np.abs(value[:, 0])
    axis = 2 * top + (value < 0)
    return np.where(swap, axis[:, 1], axis[:, 0]), np.where(swap, axis[:, 0], axis[:, 1])


def tables_for(d: int, hashes: int, threshold: float) -> int:
    """Tables that find ``RECALL`` of the pairs at the threshold, from how often one hash of
    made-up pairs of ``d`` numbers agrees.

    A table finds a pair if all its hashes agree, or all but one that nearly does.
    """
    size = 1 << max(1, (d - 1).bit_length())
    rng = np.random.default_rng(13)
    a, b = rng.normal(size=(2, 4096, d))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    b = threshold * a + math.sqrt(max(0.0, 1 - threshold**2)) * b
    signs = rng.choice([-1.0, 1.0], (3, size))
    (a1, a2), (b1, b2) = (nearest_axes(np.pad(x, ((0, 0), (0, size - d))), signs) for x in (a, b))
    same = float(np.mean(a1 == b1))
    nearly = float(np.mean((a1 != b1) & ((a1 == b2) | (a2 == b1) | (a2 == b2))))
    found = same**hashes + hashes * same ** (hashes - 1) * nearly
    if not 0 < found < 1:
        return TABLES
    return max(TABLES, math.ceil(math.log(1 - RECALL) / math.log1p(-found)))


def bucket_keys(x: np.ndarray, hashes: int, tables: int = TABLES) -> np.ndarray:
    """For each row, its bucket in every table and the ``hashes`` buckets next to each."""
    n, d = x.shape
    size = 1 << max(1, (d - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, size - d)))
    rng = np.random.default_rng(11)
    keys = []
    for table in range(tables):
        nearest, second = np.empty((2, n, hashes), np.uint64)
        for k in range(hashes):
            nearest[:, k], second[:, k] = nearest_axes(x, rng.choice([-1.0, 1.0], (3, size)))
        for other in range(-1, hashes):
            key = np.full(n, (table << 20) + d, np.uint64)
            for k in range(hashes):
                key = words.mixed(key + (second if k == other else nearest)[:, k] + np.uint64(1))
            keys.append(key)
    return np.stack(keys, 1)


def compare(ids: np.ndarray, copies: np.ndarray, block: np.ndarray, x: np.ndarray, keys: np.ndarray, here: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links inside the bucket ``here``: each vector's number of linked vectors, copies
    counted, and the smallest vector it is connected with here.

    A pair that shares several buckets is counted in the one with the smallest key.  Where
    two blocks of a bucket meet, only pairs across them count.
    """
    linked = x @ x.T >= threshold
    np.fill_diagonal(linked, False)
    if block.min() != block.max():
        linked &= block[:, None] != block[None, :]
    if not linked.any():
        return np.zeros(len(ids), np.int64), ids
    member, place = np.nonzero(keys < here)
    shared = keys[member, place]
    order = np.argsort(shared, kind="stable")
    for group in np.split(member[order], np.flatnonzero(np.diff(shared[order])) + 1):
        if len(group) > 1:
            linked[np.ix_(group, group)] = False
    least = ids
    while True:
        lower = np.minimum(least, np.where(linked, least[None, :], np.iinfo(np.int64).max).min(1))
        if (lower == least).all():
            return linked @ copies, least
        least = lower


def compare_buckets(table: pa.Table, threshold: float) -> pa.Table:
    """``compare`` each bucket, or each two blocks of a large one, of those in ``table``."""
    table = table.sort_by([(c, "ascending") for c in ("key", "i", "j", "vec_id")]).combine_chunks()
    key, i, j, block, ids, copies = (table.column(c).to_numpy() for c in ("key", "i", "j", "block", "vec_id", "copies"))
    x, keys = (table.column(c).chunk(0) for c in ("vector", "keys"))
    starts = x.offsets.to_numpy()
    x, keys = x.values.to_numpy(), keys.flatten().to_numpy().reshape(len(key), -1)
    edges = np.flatnonzero((np.diff(key) != 0) | (np.diff(i) != 0) | (np.diff(j) != 0)) + 1
    degree, least = np.zeros(len(key), np.int64), ids.copy()
    for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(key)], strict=True):
        vectors = x[starts[a] : starts[b]].reshape(b - a, -1)
        degree[a:b], least[a:b] = compare(ids[a:b], copies[a:b], block[a:b], vectors, keys[a:b], key[a], threshold)
    found = np.flatnonzero(degree)
    return pa.table({"vec_id": ids[found], "degree": degree[found], "least": least[found]})


def similar_vectors(vectors: DataFrame, work: str, threshold: float = MIN_COSINE) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``n_links`` is the number of other vectors found with a cosine of at least ``threshold``
    (in double precision), ``component_id`` the smallest ``vec_id`` reachable by links, and
    ``kept`` is true for that vector.  No pair below the threshold is linked; hashing misses
    about 1% of the pairs just above it at most, whatever the number of vectors.

    Reads ``vec_id``, which must be unique and not null, and ``embedding``, an array of
    numbers.  Vectors that are null, empty, zero or hold a null or non-finite number are
    linked with nothing, and vectors of different lengths never are.  Equal vectors are
    hashed once and counted as often as they occur.  An empty table gives an empty result.
    ``work`` is a new folder for the hashed vectors.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
    valid = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf)) & F.exists(
        "embedding", lambda v: v != 0
    )
    usable = vectors.where(F.coalesce(valid, F.lit(False)))
    same = F.sha2(F.to_json(F.struct("embedding")), 256)
    distinct = usable.groupBy(same.alias("same")).agg(
        F.count("*").alias("copies"), F.min(F.struct("vec_id", "embedding")).alias("first")
    )
    # Enough hashes that unrelated vectors rarely meet in a bucket.
    size = usable.agg(F.count("*"), F.max(F.size("embedding"))).first()
    hashes = max(1, math.ceil(math.log(size[0] + 1) / math.log(2 * (size[1] or 1) + 1)))
    tables = tables_for(size[1] or 1, hashes, threshold)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            length = np.diff(column.offsets.to_numpy())
            for d in np.unique(length):
                some = batch.filter(pa.array(length == d))
                x = some.column("vector").flatten().to_numpy().reshape(-1, d)
                x = x / np.abs(x).max(1, keepdims=True)  # no overflow or underflow in the norm
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                keys = bucket_keys(x, hashes, tables).view(np.int64)
                lists = [
                    pa.ListArray.from_arrays(pa.array(np.arange(len(a) + 1, dtype=np.int32) * a.shape[1]), pa.array(a.ravel()))
                    for a in (x, keys)
                ]
                yield pa.RecordBatch.from_arrays(
                    [some.column("vec_id"), some.column("copies"), *lists], ["vec_id", "copies", "vector", "keys"]
                )

    first = distinct.select("first.vec_id", "copies", F.col("first.embedding").alias("vector"))
    first.mapInArrow(rows, HASHED_SCHEMA).write.parquet(work)
    hashed = spark.read.schema(HASHED_SCHEMA).parquet(work)

    keyed = hashed.select("vec_id", F.explode(F.array_distinct("keys")).alias("key"))
    buckets = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    placed = keyed.join(buckets, "key").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Small buckets are compared many at a time; each two blocks of a large one on their own.
    small = math.ceil(size[0] * tables * (hashes + 1) / GROUP_ROWS) or 1
    alone = F.col("blocks") > 1
    units = placed.join(hashed, "vec_id").select(
        F.when(alone, F.col("key")).otherwise(F.pmod(F.xxhash64("key"), F.lit(small))).alias("unit"),
        "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", *hashed.columns
    )

    def links(unit: pa.Table) -> pa.Table:
        return compare_buckets(unit, threshold)

    found = units.groupBy("unit", "i", "j").applyInArrow(links, "vec_id long, degree long, least long").checkpoint()
    degree = found.groupBy("vec_id").agg(F.sum("degree").alias("degree"))
    component = connected_components(found.select("vec_id", "least"))
    result = (
        distinct.select("same", "copies", F.col("first.vec_id").alias("vec_id"))
        .join(degree, "vec_id", "left")
        .join(component, F.col("vec_id") == F.col("node"), "left")
        .select(
            "same",
            (F.coalesce("degree", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    marked = vectors.select("vec_id", F.when(F.coalesce(valid, F.lit(False)), same).alias("same"))
    return marked.join(result, "same", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of similar vectors in the whole ``embeddings`` table."""
    return similar_vectors(read_table(spark, tables, "embeddings"), new_run_dir(spark, "similar-vectors"))
