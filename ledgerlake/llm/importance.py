"""Draw the documents that look most like a target collection.

Words and pairs of words are hashed into a fixed number of buckets and counted over all
documents and over the target.  A bucket's gain tells how much more often the target uses it;
a document's weight is the mean gain of its features.  Random noise on the weights turns the
highest scores into a sample without replacement in which likely target texts prevail.

The sample is cut off at a score rather than sorted out of the whole: jobs that only count
rows narrow the cutoff down, and only the rows drawn are then sorted.
"""

import hashlib
import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.sources.tables import read_table
from ledgerlake.workspace import new_run_dir

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 25
SEED = 7

#: Values a counting job tries at once: each job narrows the cutoff as four halvings would.
PROBES = 15
#: Drawn rows that one task sorts.
SORTED_ROWS = 1_000_000
#: Stands for a missing ``doc_id`` in the order of rows.
LAST_ID = (1 << 63) - 1

IS_WORD = np.zeros(256, bool)
IS_WORD[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
IS_WORD[0x80:] = True

SCORED_SCHEMA = "row long, doc_id long, n_words long, n_features long, weight long, score long"


def crc_shifts(most: int) -> np.ndarray:
    """For up to ``most`` bytes appended to a text, what each of the four bytes of its CRC-32
    adds to the new one: the CRC of a joined text follows from those of its parts."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    shifts = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(most):
        shifts.append((shifts[-1] >> np.uint32(8)) ^ table[shifts[-1] & np.uint32(255)])
    return np.stack(shifts)


#: Words longer than this are rare and hashed one by one.
LONG_WORD = 40
SHIFTS = crc_shifts(LONG_WORD + 1)


def feature_buckets(text: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all words and all pairs of neighbouring words of the texts, and the number
    of words of each text.  The pairs' buckets follow the words', text by text."""
    data, offsets = words.text_bytes(text)
    data = words.lower_ascii(data)
    starts, ends, owner = words.spans_of(IS_WORD[data], offsets)
    counts = np.bincount(owner, minlength=len(text))
    codes, strings = words.dictionary_of(data, starts, ends)
    strings = strings.to_pylist()
    alone = np.fromiter(map(zlib.crc32, strings), np.uint32, len(strings))
    after = np.fromiter((zlib.crc32(b" " + s) for s in strings), np.uint32, len(strings))
    length = np.fromiter(map(len, strings), np.int64, len(strings))

    at = np.flatnonzero(owner[1:] == owner[:-1])
    first, second = codes[at], codes[at + 1]
    left, shift = alone[first], np.minimum(length[second], LONG_WORD) + 1
    pair = after[second]
    for byte in range(4):
        pair = pair ^ SHIFTS[shift, byte, (left >> np.uint32(8 * byte)) & np.uint32(255)]
    for i in np.flatnonzero(length[second] > LONG_WORD).tolist():
        pair[i] = zlib.crc32(b" " + strings[second[i]], int(left[i]))
    return alone[codes] % np.uint32(buckets), pair % np.uint32(buckets), counts


def bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in words.slices(batches):
            single, pair, _ = feature_buckets(batch.column("text"), buckets)
            total += np.bincount(single, minlength=buckets) + np.bincount(pair, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(rows, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():  # a row for each bucket at most
        counts[bucket] = n
    return counts


def gains_of(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much likelier it is in the target, rounded down."""
    n, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (all_source + n) / ((s + 1) * (all_target + n)))) for s, t in zip(source.tolist(), target.tolist(), strict=True)],
        np.int64,
    )


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``SCORED_SCHEMA`` for ``docs`` with ``row``, ``doc_id`` and ``text``."""

    def noise(doc_id: int | None) -> int:
        drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            single, pair, n_words = feature_buckets(batch.column("text"), len(gains))
            n_pairs = np.maximum(n_words - 1, 0)
            total = words.per_text(gains[single], np.concatenate([[0], np.cumsum(n_words)]))
            total += words.per_text(gains[pair], np.concatenate([[0], np.cumsum(n_pairs)]))
            weight = total // np.maximum(n_words + n_pairs, 1)
            score = weight + np.array([noise(i) for i in batch.column("doc_id").to_pylist()], np.int64)
            found = (n_words, n_words + n_pairs, weight, score)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), *(pa.array(a.astype(np.int64)) for a in found)],
                ["row", "doc_id", "n_words", "n_features", "weight", "score"],
            )

    return docs.mapInArrow(rows, SCORED_SCHEMA)


def value_reaching(rows: DataFrame, key: Column, wanted: int) -> tuple[int, int, int]:
    """The smallest value that at least ``wanted`` rows don't exceed, the number of rows below
    it and the number up to it.  Every job counts the rows up to several values."""
    low, high, upto = rows.agg(F.min(key), F.max(key), F.count("*")).first()
    below = 0
    while low < high:
        tried = sorted({low + (high - low) * i // (PROBES + 1) for i in range(1, PROBES + 1)} | {low})
        counts = rows.agg(*[F.count_if(key <= F.lit(value).cast("long")) for value in tried]).first()
        for value, count in zip(tried, counts, strict=True):
            if count >= wanted:
                high, upto = value, count
                break
            low, below = value + 1, count
    return low, below, upto


def first_rows(rows: DataFrame, keys: Sequence[Column], wanted: int) -> Column:
    """A condition that exactly the first ``wanted`` of ``rows`` meet, in the order of ``keys``,
    which hold whole numbers and together tell all rows apart."""
    if wanted <= 0:
        return F.lit(False)
    chosen, tied = F.lit(False), F.lit(True)
    for key in keys:
        value, below, upto = value_reaching(rows.where(tied), key, wanted)
        value = F.lit(value).cast("long")
        if upto == wanted:
            return chosen | (tied & (key <= value))
        chosen, tied = chosen | (tied & (key < value)), tied & (key == value)
        wanted -= below
    raise ValueError("the keys don't tell all rows apart")


def ranked(rows: DataFrame, keys: Sequence[Column], n_rows: int, work: str) -> DataFrame:
    """``rows`` with ``rank``, 1, 2, 3 and so on in the order of ``keys``.

    Each task sorts one range of the keys; the ranges' sizes tell where its ranks begin.
    """
    spark = rows.sparkSession
    ranges = max(-(-n_rows // SORTED_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = rows.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
    # These ids count the rows of a task, from the task's number times 2**33.
    dealt.withColumn("at", F.monotonically_increasing_id()).write.parquet(work)
    dealt = spark.read.parquet(work).withColumns({"range": F.shiftright("at", 33), "at": F.col("at").bitwiseAND((1 << 33) - 1)})
    sizes = sorted(tuple(r) for r in dealt.groupBy("range").count().collect())  # a row for each task
    before = accumulate((n for _, n in sizes), initial=0)
    begins = spark.createDataFrame([(r, b) for (r, _), b in zip(sizes, before, strict=False)], "range long, begin long")
    return dealt.join(F.broadcast(begins), "range").withColumn("rank", F.col("begin") + F.col("at") + 1).drop("range", "at", "begin")


def resample(docs: DataFrame, target: DataFrame, work: str, percent: int = PERCENT, min_words: int = MIN_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_features, weight, score, rank``.

    Draws ``percent`` of a hundred of the documents of ``docs`` with at least ``min_words``
    words, those with the highest scores, and ranks them; ``rank`` is null for all others.
    ``seed`` fixes the noise.  Both tables need a ``text``, and ``docs`` a ``doc_id``.  A
    null text has no features and the weight 0.  Ties go to the smaller id, then rows without
    an id follow; rows that are equal in both are told apart by where they stand.  Repeated
    rows are documents of their own.  An empty table gives an empty result, and an empty
    target leaves all gains to how rare a bucket is.  ``work`` is a new folder for the scores.
    """
    spark = docs.sparkSession
    gains = gains_of(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Scored once, so that all counts and the draw see the same rows.
    score_documents(numbered, gains, seed).write.parquet(f"{work}/scores")
    scores = spark.read.schema(SCORED_SCHEMA).parquet(f"{work}/scores")

    eligible = F.col("n_words") >= min_words
    keys = [-F.col("score"), F.coalesce("doc_id", F.lit(LAST_ID)), F.col("row")]
    wanted = scores.where(eligible).count() * percent // 100
    drawn = eligible & first_rows(scores.where(eligible), keys, wanted)
    with_rank = ranked(scores.where(drawn), keys, wanted, f"{work}/drawn")
    return with_rank.unionByName(scores.where(~drawn).withColumn("rank", F.lit(None).cast("long"))).drop("row")


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a quarter of the ``documents`` table, those that look most like ``benchmark``."""
    docs, target = read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    return resample(docs, target, new_run_dir(spark, "importance")).drop("n_words")
