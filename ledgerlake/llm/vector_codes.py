"""Short codes for vectors: a product quantiser learnt and applied in whole numbers.

A vector is cut into parts of equal length, and each part is replaced by the number of the
nearest entry in a codebook for its position.  Parts are compared with all entries at once on
a trie of the distinct parts in lexicographic order: a node stands for the first components
that some parts share, and holds the distances of these components to all entries.  Its
children add one component each, so what parts have in common is computed once.  A leaf knows
its nearest entry, and how many parts it stands for.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.tables import read_table
from ledgerlake.workspace import new_run_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Larger components would not leave room for sums of squares in 64 bits.
LARGEST = 65_536

#: Leaves whose distances are held at a time.
LEAVES = 4096
#: Components worked on at once.
SLICE_NUMBERS = 1 << 20


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest row of ``entries`` (the first of equals) for each row of ``parts``, which are
    distinct and in lexicographic order, and the squared distance.

    The trie is walked depth first, a stretch of neighbouring leaves at a time.
    """
    nearest, least = np.zeros((2, len(parts)), np.int64)
    differs = np.ones(parts.shape, bool)  # from the row before, up to this component
    differs[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    for begin in range(0, len(parts), LEAVES):
        rows, new = parts[begin : begin + LEAVES], differs[begin : begin + LEAVES].copy()
        new[0] = True
        distance = np.zeros((1, len(entries)), np.int64)
        node = np.zeros(len(rows), np.int64)  # of each row, at the depth reached
        for depth in range(rows.shape[1]):
            first = np.flatnonzero(new[:, depth])
            distance = distance[node[first]] + (rows[first, depth, None] - entries[:, depth]) ** 2
            node = np.cumsum(new[:, depth]) - 1
        best = distance.argmin(1)
        nearest[begin : begin + LEAVES] = best[node]
        least[begin : begin + LEAVES] = distance[np.arange(len(best)), best][node]
    return nearest, least


def distinct_rows(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, and the place of each row among them."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(1)
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


def cut(vectors: np.ndarray) -> np.ndarray:
    """The vectors in whole numbers, as (vector, position, component).  A last part that is
    shorter is filled up with zeros."""
    n, length = vectors.shape
    width = -(-length // PARTS)
    x = np.floor(SCALE * vectors).astype(np.int64)
    return np.pad(x, ((0, 0), (0, PARTS * width - length))).reshape(n, PARTS, width)


def cut_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches, each with its vectors cut."""
    for batch in batches:
        step = max(1, SLICE_NUMBERS // len(batch.column("vector")[0])) if batch.num_rows else 1
        for start in range(0, batch.num_rows, step):
            some = batch.slice(start, step)
            yield some, cut(some.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(some.num_rows, -1))


def improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """``codebooks`` (position, entry, component) with each entry moved to the mean, rounded
    down, of the parts it is nearest to.  An entry without parts stays."""
    _, n_entries, width = codebooks.shape

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Component ``width`` counts the parts.
        total = np.zeros((PARTS, n_entries, width + 1), np.int64)
        for _, x in cut_slices(batches):
            for position in range(PARTS):
                parts, place = distinct_rows(x[:, position])
                count = np.bincount(place)
                nearest, _ = nearest_entries(parts, codebooks[position])
                np.add.at(total[position], nearest, np.column_stack([parts, np.ones_like(count)]) * count[:, None])
        used = np.flatnonzero(np.broadcast_to(total[:, :, -1:] > 0, total.shape))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["at", "total"])

    sums = vectors.select("vector").mapInArrow(rows, "at long, total long").groupBy("at").agg(F.sum("total").alias("total"))
    total = np.zeros(PARTS * n_entries * (width + 1), np.int64)
    for at, value in sums.collect():  # as many rows as the codebooks have components, at most
        total[at] = value
    total = total.reshape(PARTS, n_entries, width + 1)
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), codebooks)


def encoded(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, the code and the summed squared distance of each vector."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, x in cut_slices(batches):
            codes, error = np.zeros((len(x), PARTS), np.uint8), np.zeros(len(x), np.int64)
            for position in range(PARTS):
                parts, place = distinct_rows(x[:, position])
                nearest, distance = nearest_entries(parts, codebooks[position])
                codes[:, position] = nearest[place]
                error += distance[place]
            text = codes.tobytes().hex()
            texts = [text[i : i + 2 * PARTS] for i in range(0, len(text), 2 * PARTS)]
            yield pa.RecordBatch.from_arrays(
                [some.column("vec_id"), some.column("label"), pa.array(texts, pa.string()), pa.array(error)],
                ["vec_id", "label", "code", "error"],
            )

    schema = T.StructType(vectors.select("vec_id", "label").schema.fields).add("code", "string").add("error", "long")
    return vectors.select("vec_id", "label", "vector").mapInArrow(rows, schema)


def digest_of(codebooks: np.ndarray) -> str:
    """The SHA-256 of all components in order, as decimal text joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of the rows that can be coded."""
    vectors = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        "label",
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    in_range = F.forall("vector", lambda v: F.coalesce(F.abs(v) < LARGEST, F.lit(False)))
    found = vectors.where(F.coalesce(in_range & (F.size("vector") > 0), F.lit(False)))
    lengths = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size("vector") == (lengths["length"] if lengths else 0))


def compress(vectors: DataFrame, work: str, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """One row per vector: ``vec_id, label, code, error, label_error, codebooks_sha256``.

    ``code`` has two hex digits for each of the ``PARTS`` parts, ``error`` is the squared
    distance to what the code stands for, and ``label_error`` its sum over vectors with the same
    label, those without a label together.  The codebooks start from the ``entries`` (256 at
    most) vectors with the smallest ids and are improved ``rounds`` times over all vectors.

    Reads ``vec_id``, ``embedding`` and ``label``.  Vectors are left out if they are null or
    empty, hold a null, a non-finite number or one of ``LARGEST`` or more, or have another
    length than most.  Vectors whose length ``PARTS`` doesn't divide are filled up with zeros.
    Repeated rows each count and get a row.  An empty table gives an empty result.  ``work`` is
    a new folder for the codes.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors)
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    codebooks = cut(np.array([r.vector for r in first] or np.zeros((0, 1)))).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        codebooks = improved(usable, codebooks)

    codes = encoded(usable, codebooks)
    codes.write.parquet(work)
    codes = spark.read.schema(codes.schema).parquet(work)
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    found = codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
    return found.withColumn("codebooks_sha256", F.lit(digest_of(codebooks)))


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes for the whole ``embeddings`` table."""
    return compress(read_table(spark, tables, "embeddings"), new_run_dir(spark, "vector-codes")).drop("label")
