"""Pack tokenised documents into training sequences of a fixed length.

Every document is cut into full sequences and a rest.  The pieces are dealt at random to
groups of a bounded size, and each group is packed on its own by first-fit decreasing: the
longest piece first, each into the first sequence that still has room.  A tournament tree
over the sequences' free room, whose inner nodes hold the larger of their children, finds
that sequence in a logarithmic number of steps.
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.llm.pieces import library_encoder, vocabulary_path
from ledgerlake.sources.tables import read_table
from ledgerlake.workspace import new_run_dir

SEQUENCE_TOKENS = 2048
#: The token that ends every document.
END_ID = 1
#: Pieces packed together: enough for small gaps to find small pieces.
GROUP_PIECES = 4096

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"


def cut_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per piece of at most ``SEQUENCE_TOKENS`` tokens, with the CRC-32 of its ids."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, size = library_encoder(tokenizer_path), SEQUENCE_TOKENS
        for batch in words.slices(batches):
            ids, offsets = encoder(batch.column("text"))
            ids = np.insert(ids, offsets[1:], END_ID).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            tokens = np.diff(offsets)
            pieces = -(-tokens // size)
            owner = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
            length = np.minimum(size, tokens[owner] - start)
            at = offsets[owner] + start
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(owner)),
                    *map(pa.array, (start, length, np.array(sums, np.int64), tokens[owner])),
                ],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(rows, PIECE_SCHEMA)


def first_fit(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """The sequence and the offset in it of each of ``lengths``, which must not increase."""
    leaves = 1
    while leaves < len(lengths):
        leaves *= 2
    room = [size] * (2 * leaves)  # node k has the children 2k and 2k + 1; leaves are sequences
    sequence, offset = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        sequence.append(node - leaves)
        offset.append(size - room[node])
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return sequence, offset


def pack_group(pieces: pa.Table) -> pa.Table:
    """Pack one group; its sequences are numbered from its group number times 2**24."""
    pieces = pieces.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
    sequence, offset = first_fit(pieces.column("length").to_pylist(), SEQUENCE_TOKENS)
    first = pieces.column("group")[0].as_py() << 24
    packed = pieces.drop_columns(["group"])
    packed = packed.append_column("sequence_id", pa.array(np.array(sequence, np.int64) + first))
    return packed.append_column("offset", pa.array(offset, pa.int64()))


def pack_documents(docs: DataFrame, tokenizer_path: str, work: str) -> DataFrame:
    """One row per piece: where its ids stand in its document and in its sequence.

    Reads ``doc_id`` and ``text`` only.  A null or empty text is a document of its end token
    alone.  Repeated rows are packed as documents of their own; an empty table gives an empty
    result.  ``work`` is a new folder for the pieces, which are cut once and then counted and
    packed.  ``tokenizer_path`` must be readable on the executors.
    """
    cut_documents(docs, tokenizer_path).write.parquet(work)
    pieces = docs.sparkSession.read.schema(PIECE_SCHEMA).parquet(work)
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(pack_group, PACKED_SCHEMA)


def packed_documents(spark: SparkSession, tables: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table, by default with the 49k word vocabulary of
    TOKENIZER_DIR."""
    return pack_documents(
        read_table(spark, tables, "documents"),
        tokenizer_path or vocabulary_path("word_bpe_49k.json"),
        new_run_dir(spark, "packing"),
    )
