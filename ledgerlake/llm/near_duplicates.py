"""Near-duplicate documents by MinHash.

1. *Sketch*: each text becomes its set of word shingles and, for ``BANDS`` bands, a key made
   of ``ROWS`` minima under universal hash functions.  Texts with equal sets are copies and
   are represented by one of them from here on.
2. *Collide*: representatives that share a band's key are gathered into families, connected
   components of the collisions, so all texts that can be linked are in one family.
3. *Verify*: the full sets of a family are compared, in blocks of a bounded size if it is
   large, and texts whose similarity reaches the threshold are linked.
4. *Group*: connected components of the verified links are the groups of near-duplicates.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.llm.components import connected_components
from ledgerlake.sources.tables import read_table
from ledgerlake.workspace import new_run_dir

#: 26 bands of 6 find a pair with similarity 0.85 but for 4 in a million, with 0.8 but for
#: 4 in ten thousand.
BANDS = 26
ROWS = 6

#: Bytes of text worked on at once, which take some 40 times as much memory.
SLICE_BYTES = 1 << 20

#: Shingles of a family that are compared at once; larger families are cut into blocks.
BLOCK_SHINGLES = 1 << 20

SKETCH_SCHEMA = "row long, doc_id long, copies_key string, n_shingles long, bands array<long>"


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: a key equal for equal shingle sets, the set's size and its band keys.

    Documents without words have a null key and no bands.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(7)
        multiply = rng.integers(0, 2**32, BANDS * ROWS, np.uint32) | np.uint32(1)
        add = rng.integers(0, 2**32, BANDS * ROWS, np.uint32)
        for batch in words.slices(batches, limit=SLICE_BYTES):
            sets, offsets = words.shingle_sets(batch.column("text"), shingle_words)
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            keys = np.zeros((BANDS, len(full)), np.uint64)
            if len(full):
                short = (sets >> np.uint64(32)).astype(np.uint32)
                for k in range(BANDS * ROWS):
                    least = np.minimum.reduceat(short * multiply[k] + add[k], offsets[full])
                    keys[k // ROWS] = words.mixed(keys[k // ROWS] + least + np.uint64(k + 1))
            # Two independent sums of hashes tell sets apart; equal sets have equal sums.
            sums = [np.add.reduceat(f, offsets[full]) for f in (sets, words.mixed(sets))] if len(full) else [[], []]
            copies = np.full(len(sizes), None, object)
            copies[full] = [f"{a:016x}{b:016x}" for a, b in zip(*sums, strict=True)]
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.T.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(copies, pa.string()), pa.array(sizes), bands],
                ["row", "doc_id", "copies_key", "n_shingles", "bands"],
            )

    return docs.select("row", "doc_id", "text").mapInArrow(rows, SKETCH_SCHEMA)


def families(representatives: DataFrame) -> DataFrame:
    """``row`` and ``family`` of the representatives that share a band key with another."""
    keyed = representatives.select("row", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    collisions = keyed.join(shared.where("first < last").select("key", "first"), "key").where("row > first")
    member = connected_components(collisions.select("row", "first"))
    roots = member.select(F.col("component").alias("node"), "component").distinct()
    return member.union(roots).select(F.col("node").alias("row"), F.col("component").alias("family"))


def link_similar(members: pa.Table, percent: int) -> pa.Table:
    """Links that connect exactly the texts of one unit that similar pairs connect.

    A breadth-first search: each text found is compared, by its full set, with all texts
    not found yet; those similar to it are linked to it and searched from in turn.
    """
    ids = members.column("row").to_numpy()
    sets = members.column("shingles").combine_chunks()
    if isinstance(sets, pa.ChunkedArray):
        sets = sets.chunk(0)
    sizes = np.diff(sets.offsets.to_numpy())
    numbers = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    marked = np.zeros(numbers.max(initial=0) + 1, bool)
    sets = np.split(numbers, np.cumsum(sizes)[:-1])
    rest = np.argsort(ids, kind="stable")
    links = []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        flat = np.concatenate([sets[i] for i in rest]) if len(rest) else None
        while queue and len(rest):
            now = queue.pop()
            marked[sets[now]] = True
            starts = np.cumsum(sizes[rest]) - sizes[rest]
            common = np.add.reduceat(marked[flat], starts, dtype=np.int64)
            marked[sets[now]] = False
            similar = 100 * common >= percent * (sizes[now] + sizes[rest] - common)
            if similar.any():
                queue.extend(rest[similar])
                links.extend((ids[i], ids[now]) for i in rest[similar])
                flat = flat[np.repeat(~similar, sizes[rest])]
                rest = rest[~similar]
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def links_within(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between similar rows of each family, as many as connect those alike.

    ``sets`` has ``row, family, shingles``, the number of ``blocks`` of the row's family, and its
    ``block``.
    """
    # Blocks i and j meet in unit (i, j); a family of one block is the unit (0, 0).
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("block"))
    )
    units = sets.withColumn("other", F.explode(others)).select(
        "family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "row", "shingles"
    )

    def link(unit: pa.Table) -> pa.Table:
        return link_similar(unit, percent)

    return units.groupBy("family", "i", "j").applyInArrow(link, "a long, b long")


def verified_links(docs: DataFrame, family: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between similar representatives, as many as connect their groups.

    ``family`` has ``row, family, n_shingles``.  A family is cut into as many blocks as
    its shingles need; every two blocks are a unit of their own, so a unit's memory is
    bounded and a large family is worked on by many tasks.
    """
    weight = family.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    member = family.join(weight, "family").withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int"))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, limit=SLICE_BYTES):
            sets, offsets = words.shingle_sets(batch.column("text"), shingle_words)
            shingles = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(sets.view(np.int64)))
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, shingles], [*kept.schema.names, "shingles"])

    texts = docs.select("row", "text").join(member.select("row", "family", "blocks", "block"), "row")
    sets = texts.select("row", "family", "blocks", "block", "text").mapInArrow(
        rows, "row long, family long, blocks int, block int, shingles array<long>"
    )
    return links_within(sets, percent)


def number_rows(docs: DataFrame, work: str) -> DataFrame:
    """Every row of ``docs`` as ``doc``, with a number of its own, ``row``.

    They are written to ``work`` and read from there, since rows numbered again may get
    other numbers.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"))
    numbered.write.parquet(work)
    return docs.sparkSession.read.schema(numbered.schema).parquet(work)


def group_rows(rows: DataFrame, work: str, shingle_words: int, percent: int) -> DataFrame:
    """``near_duplicates`` of numbered rows, with their ``row``."""
    docs = rows.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), F.col("doc.text").alias("text"))
    sketch(docs, shingle_words).write.parquet(work)
    sketches = rows.sparkSession.read.schema(SKETCH_SCHEMA).parquet(work)
    # The row that stands for its copies: the smallest id, and null only if all are.
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    copies = sketches.where("copies_key is not null").groupBy("copies_key")
    first = copies.agg(F.min(order).alias("first"))
    representatives = copies.agg(F.min_by(F.struct("row", "n_shingles", "bands"), order).alias("r")).select("r.*")

    family = families(representatives)
    family = family.join(sketches.select("row", "n_shingles"), "row")
    component = connected_components(verified_links(docs, family, shingle_words, percent)).checkpoint()

    # Components go by row number; of their members the one with the smallest id is kept.
    linked = component.union(component.select(F.col("component").alias("node"), "component").distinct())
    linked = linked.join(first, F.col("node") == F.col("first.row"))
    kept = linked.groupBy("component").agg(F.min("first").alias("kept"))
    linked = linked.join(kept, "component").select("copies_key", "kept")
    grouped = first.join(linked, "copies_key", "left").select("copies_key", F.coalesce("kept", "first").alias("first"))
    found = sketches.select("row", "doc_id", "copies_key", "n_shingles").join(grouped, "copies_key", "left")
    return found.select(
        "row",
        "doc_id",
        "n_shingles",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
    )


def near_duplicates(docs: DataFrame, work: str, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``shingle_words``-word shingles (A-Z
    lower-cased) have a Jaccard similarity of at least ``percent`` / 100.
    ``component_id`` is the smallest ``doc_id`` reachable through links, and ``kept`` is
    true for that document.

    Reads ``doc_id`` and ``text``.  Every row is a document of its own: rows that repeat an
    id are linked only if their texts are alike, and one row of each group is kept.  One
    without an id is kept only if its group has no id at all; the group's is then null.
    Documents that are null, empty or without words have no shingles and are linked with
    nothing; shorter ones have their whole word sequence as their only shingle.  An empty
    table gives an empty result.  ``work`` is a new folder for the numbered rows and their
    sketches, which are made once.
    """
    rows = number_rows(docs.select("doc_id", "text"), f"{work}/rows")
    return group_rows(rows, f"{work}/sketches", shingle_words, percent).drop("row")


def drop_near_duplicates(docs: DataFrame, work: str) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest
    ``doc_id``, and all columns.  Rows without an id and repeated ids are treated as in
    ``near_duplicates``."""
    rows = number_rows(docs, f"{work}/rows")
    kept = group_rows(rows, f"{work}/sketches", 5, 80).where("kept").select("row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicates in the whole ``documents`` table, by shingles of three words
    and a similarity of at least 0.85."""
    return near_duplicates(read_table(spark, tables, "documents"), new_run_dir(spark, "near-duplicates"), 3, 85)
