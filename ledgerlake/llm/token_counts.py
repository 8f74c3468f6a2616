"""Token counts with a cache keyed by content and tokenizer.

The cache is a Parquet table of (tokenizer digest, content digest, token count).  Documents
are joined to it by the digest of their text; only texts it lacks are encoded, each distinct
text once, and their counts are appended.  A second run over the same texts encodes nothing,
and a changed tokenizer file has a digest of its own, so old counts are never mistaken for
new ones.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.llm.pieces import SLICE_BYTES, library_encoder, vocabulary_path
from ledgerlake.sources.tables import read_if_exists, read_table
from ledgerlake.workspace import new_run_dir

TOKEN_LIMIT = 1024

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def file_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def encode_misses(missing: DataFrame, tokenizer_path: str, tokenizer: str) -> DataFrame:
    """Count the tokens of ``missing`` (digest, text), one row each."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_path)
        for batch in words.slices(batches, limit=SLICE_BYTES):
            _, offsets = encoder(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([tokenizer] * batch.num_rows), batch.column("digest"), pa.array(np.diff(offsets))],
                ["tokenizer", "digest", "n_tokens"],
            )

    return missing.mapInArrow(rows, CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``cache`` is the folder of the cache table, made when missing; counts of texts not in it
    are appended.  Reads ``doc_id`` and ``text`` only.  A null text counts as empty, with 0
    bytes and tokens.  Repeated rows give a row each; an empty table gives an empty result.
    ``tokenizer_path`` must be readable on the executors.
    """
    spark = docs.sparkSession
    tokenizer = file_digest(tokenizer_path)
    content = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    content = content.withColumn("digest", F.unhex(F.sha2("text", 256)))

    missing = content.select("digest", "text")
    cached = read_if_exists(spark, cache, CACHE_SCHEMA)
    if cached is not None:
        missing = missing.join(cached.where(F.col("tokenizer") == tokenizer), "digest", "left_anti")
    # A first() per digest is combined before the shuffle: a text with a large share of the
    # rows is sent once by each task.
    missing = missing.groupBy("digest").agg(F.first("text").alias("text"))
    encode_misses(missing, tokenizer_path, tokenizer).write.mode("append").parquet(cache)

    # Two runs at once may both have appended a text's count; they are equal.
    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == tokenizer)
    counts = counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return (
        content.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
        .join(counts, "digest")
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )


def document_token_counts(
    spark: SparkSession, tables: str, tokenizer_path: str | None = None, cache: str | None = None
) -> DataFrame:
    """Token counts of the whole ``documents`` table, by default with the 50k byte-level
    vocabulary of TOKENIZER_DIR and a cache of this run's own."""
    return count_tokens(
        read_table(spark, tables, "documents"),
        tokenizer_path or vocabulary_path("byte_bpe_50k.json"),
        cache or new_run_dir(spark, "token-counts"),
    )
