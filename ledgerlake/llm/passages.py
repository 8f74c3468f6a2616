"""Passages repeated across documents, by MinHash banding of short paragraphs.

A text is cut into paragraphs where its own words say so: after the end of a sentence or line if
there is one nearby, else before the word whose hash is the smallest around.  So a passage is
cut in the same places wherever it stands, also in the middle of another sentence.

1. Equal paragraphs are represented by one of them.
2. Each representative gets MinHash keys, the smallest hashes of its word shingles, and those that
   share a key with others are candidates to be near copies of them.  There are as many keys as it
   takes for any two near copies to share one.
3. Candidates are verified by the exact Jaccard similarity of their shingle sets.
4. Connected components of the links are groups of copies.  The first paragraph of a group,
   by document id and place, stays; the others are removed where they add up to a passage.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.near_duplicates import links_within
from ledgerlake.sources.tables import read_table
from ledgerlake.workspace import new_run_dir

#: Two cuts are more than this many words apart, about twice as many on average.
REACH = 5
#: Copied paragraphs next to each other are removed from this many words on; below it they
#: are common phrases.
MIN_PASSAGE = 20
SHINGLE_WORDS = 5
#: The least similarity of near copies, in percent.
MIN_PERCENT = 80
#: Paragraphs of a bucket that are compared at once; larger buckets are cut into blocks.
BLOCK_PARAGRAPHS = 1 << 12
#: A list of at most this many copied paragraphs (about 200 MB) is broadcast to the documents; a
#: larger one is joined by shuffling them.
BROADCAST_PARAGRAPHS = 4_000_000
#: Bytes of text worked on at once, which take some 40 times as much memory.
SLICE_BYTES = 1 << 20

#: A paragraph's spot has a hash of its whole text above this many bits, and its place there in
#: them.  With the document's id it tells all paragraphs apart, also where texts share an id.
PLACE_BITS = 28
#: Stands for a missing ``doc_id``: such documents come last.
LAST_ID = (1 << 63) - 1

KEYS_SCHEMA = "doc_id long, text_key long, place int, exact long, keys array<long>"


@dataclass
class Paragraphs:
    """The paragraphs of a slice of documents."""

    owner: np.ndarray  # the document's row
    place: np.ndarray  # counts the paragraphs of its document
    start: np.ndarray  # byte offsets in the slice
    end: np.ndarray
    n_words: np.ndarray
    exact: np.ndarray  # a hash of its words
    shingles: np.ndarray  # shingle hashes of all paragraphs, end to end
    first_shingle: np.ndarray


def cuts(weight: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether a paragraph begins at each word: at the first of every text, and where ``weight``
    is smaller than at the ``REACH`` words before and no larger than at those after."""
    n = len(weight)
    spaced = np.full(n + REACH * (owner[-1] + 2), np.iinfo(np.uint64).max)
    at = np.arange(n) + REACH * (owner + 1)  # texts don't reach each other
    spaced[at] = weight
    least = spaced[: len(spaced) - REACH + 1].copy()  # of REACH words from each on
    for k in range(1, REACH):
        np.minimum(least, spaced[k : k + len(least)], out=least)
    found = (weight < least[at - REACH]) & (weight <= least[at + 1])
    found[0] = True
    found[1:] |= owner[1:] != owner[:-1]
    return found


def paragraphs_of(text: pa.Array) -> Paragraphs:
    data, offsets = words.text_bytes(text)
    data = words.lower_ascii(data)
    starts, ends, owner = words.spans_of(~words.IS_SPACE[data], offsets)
    n = len(starts)
    if not n:
        none = np.zeros(0, np.int64)
        return Paragraphs(none, none, none, none, none, *[np.zeros(0, np.uint64)] * 2, none)
    codes, strings = words.dictionary_of(data, starts, ends)
    hashed = words.hashes_of(strings)[codes]
    opens = np.isin(data[ends - 1], list(b".!?"))
    newline = np.flatnonzero(data == 10)
    opens[:-1] |= np.searchsorted(newline, starts[1:]) > np.searchsorted(newline, ends[:-1])
    opens = np.concatenate([[True], opens[:-1]])  # the word after the end of a sentence or line
    begin = np.flatnonzero(cuts((hashed >> np.uint64(1)) | (~opens).astype(np.uint64) << np.uint64(63), owner))
    stop = np.append(begin[1:], n)
    paragraph_owner = owner[begin]
    place = np.arange(len(begin)) - np.searchsorted(paragraph_owner, paragraph_owner, side="left")

    turn = (np.arange(n) - np.repeat(begin, stop - begin)).astype(np.uint64)
    exact = np.add.reduceat(words.mixed(hashed + words.mixed(turn)), begin)
    # A paragraph of fewer words than a shingle has one that reaches beyond it, or ends the text.
    hashed = np.append(hashed, np.zeros(SHINGLE_WORDS - 1, np.uint64))
    rolled = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled = words.mixed(rolled + hashed[k : k + n])
    sizes = np.maximum(stop - begin - SHINGLE_WORDS + 1, 1)
    firsts = np.cumsum(sizes) - sizes
    shingles = rolled[np.repeat(begin - firsts, sizes) + np.arange(sizes.sum())]
    return Paragraphs(paragraph_owner, place, starts[begin], ends[stop - 1], stop - begin, exact, shingles, firsts)


def id_of(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(LAST_ID))


def text_key(text: Column) -> Column:
    """A number that tells texts with the same ``doc_id`` apart."""
    return F.shiftrightunsigned(F.xxhash64(text), PLACE_BITS)


def minhash_keys(found: Paragraphs) -> tuple[np.ndarray, np.ndarray]:
    """The MinHash keys of all paragraphs end to end, and the offset where each one's start (and the end).

    Of n shingles, near copies have at least ``MIN_PERCENT`` in common.  So the smallest hash that two
    of them share has at most the other shingles before it in either, and is a key of both.
    """
    n = len(found.owner)
    owner = np.repeat(np.arange(n), np.diff(np.append(found.first_shingle, len(found.shingles))))
    hashed = words.mixed(found.shingles)
    hashed = hashed[np.lexsort((hashed, owner))]
    new = np.ones(len(hashed), bool)
    new[1:] = (hashed[1:] != hashed[:-1]) | (owner[1:] != owner[:-1])
    hashed, owner = hashed[new], owner[new]
    sizes = np.bincount(owner, minlength=n)
    n_keys = (100 - MIN_PERCENT) * sizes // 100 + 1
    turn = np.arange(len(hashed)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return hashed[turn < n_keys[owner]], np.concatenate([[0], np.cumsum(n_keys)])


def paragraph_keys(docs: DataFrame) -> DataFrame:
    """Where every paragraph stands, the hash of its words and its MinHash ``keys``."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, limit=SLICE_BYTES):
            found = paragraphs_of(batch.column("text"))
            keys, offsets = minhash_keys(found)
            owner = pa.array(found.owner)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(owner),
                    batch.column("text_key").take(owner),
                    pa.array(found.place.astype(np.int32)),
                    pa.array(found.exact.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(keys.view(np.int64))),
                ],
                ["doc_id", "text_key", "place", "exact", "keys"],
            )

    return docs.select("doc_id", "text_key", "text").mapInArrow(rows, KEYS_SCHEMA)


def with_places(docs: DataFrame, paragraphs: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with ``places``, the place, hash and nearness of their ``paragraphs``.

    A list known to be small is broadcast, so that texts stay where they are.
    """
    by_doc = paragraphs.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("place", "exact", "near")).alias("places"))
    if paragraphs.count() <= BROADCAST_PARAGRAPHS:
        by_doc = F.broadcast(by_doc)
    return docs.join(by_doc, ["doc_id", "text_key"], how)


def marked(found: Paragraphs, places: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Whether each paragraph is in its document's ``places``, with the same words, and whether it
    is a near copy there."""
    if isinstance(places, pa.ChunkedArray):
        places = places.combine_chunks()
    wanted = places.flatten()
    row = np.repeat(np.arange(len(places)), pc.fill_null(pc.list_value_length(places), 0).to_numpy())
    first = np.searchsorted(found.owner, np.arange(len(places) + 1))
    at = first[row] + wanted.field("place").to_numpy()
    inside = np.flatnonzero(at < first[row + 1])
    inside = inside[found.exact[at[inside]] == wanted.field("exact").to_numpy().view(np.uint64)[inside]]
    listed, near = np.zeros((2, len(found.owner)), bool)
    listed[at[inside]] = True
    near[at[inside]] = wanted.field("near").to_numpy(zero_copy_only=False)[inside]
    return listed, near


def shingles_of(texts: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """``exact`` and the distinct ``shingles`` of the given paragraphs."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, limit=SLICE_BYTES):
            found = paragraphs_of(batch.column("text"))
            at = np.flatnonzero(marked(found, batch.column("places"))[0]).tolist()
            ends = np.append(found.first_shingle[1:], len(found.shingles))
            sets = [np.unique(found.shingles[found.first_shingle[i] : ends[i]]).view(np.int64) for i in at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.exact[at].view(np.int64)), pa.array(sets, pa.list_(pa.int64()))], ["exact", "shingles"]
            )

    return with_places(texts, paragraphs, "inner").select("text", "places").mapInArrow(rows, "exact long, shingles array<long>")


def near_copies(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all paragraphs of a bucket that similar ones connect.

    ``members`` has each bucket's ``key``, its paragraphs (``exact``), and the ``low`` and ``high`` ends
    of these.  All are compared with both ends, which settles buckets of up to three; the others of
    a larger one are compared with each other.
    """
    near = members.select("exact", F.explode(F.array("low", "high")).alias("other")).where("exact != other")
    near = near.select(F.least("exact", "other").alias("a"), F.greatest("exact", "other").alias("b")).distinct()
    common = F.size(F.array_intersect("a_set", "b_set"))
    links = near.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
    links = links.where(100 * common >= MIN_PERCENT * (F.size("a_set") + F.size("b_set") - common)).select("a", "b")

    others = members.where("exact != low and exact != high").select("key", "exact")
    blocks = F.ceil(F.count("*") / BLOCK_PARAGRAPHS).cast("int").alias("blocks")
    several = others.groupBy("key").agg(F.count("*").alias("n"), blocks).where("n > 1").drop("n")
    others = others.join(several, "key").withColumn("block", F.pmod(F.xxhash64("exact"), "blocks").cast("int"))
    others = others.join(sets, "exact").select(F.col("exact").alias("row"), F.col("key").alias("family"), "blocks", "block", "shingles")
    return links.union(links_within(others, MIN_PERCENT))


def copied_paragraphs(texts: DataFrame, work: str) -> DataFrame:
    """``doc_id``, ``text_key``, ``place`` and ``exact`` of every paragraph that is a copy of an
    earlier one by document id and place, and whether it is only a near copy."""
    paragraph_keys(texts).write.parquet(f"{work}/keys")
    keyed = texts.sparkSession.read.schema(KEYS_SCHEMA).parquet(f"{work}/keys")
    spot = F.shiftleft("text_key", PLACE_BITS).bitwiseOR(F.col("place").cast("long"))
    keyed = keyed.select("exact", "doc_id", spot.alias("spot"), "keys")

    # Paragraphs go by the hash of their words from here on.
    band = keyed.select("exact", F.explode("keys").alias("key"))
    bucket = band.groupBy("key").agg(F.min("exact").alias("low"), F.max("exact").alias("high")).where("low < high")
    members = band.join(bucket, "key").select("key", "exact", "low", "high").distinct().checkpoint()
    first = F.min(F.struct("doc_id", "spot"))
    where = keyed.join(members.select("exact").distinct(), "exact").groupBy("exact").agg(first.alias("first"))
    sets = shingles_of(texts, where.select("exact", F.lit(False).alias("near"), *located("first")).checkpoint()).checkpoint()
    links = near_copies(members, sets)

    component = connected_components(links)
    component = component.union(component.select("component", "component").distinct())
    groups = keyed.groupBy("exact").agg(first.alias("first"), F.count("*").alias("n"))
    groups = groups.join(component, F.col("exact") == F.col("node"), "left").where("n > 1 or node is not null")
    groups = groups.withColumn("component", F.coalesce("component", "exact")).select("exact", "component", "first").checkpoint()
    original = groups.groupBy("component").agg(F.min(F.struct("first", "exact")).alias("o"))
    near_copy = (F.col("exact") != F.col("o.exact")).alias("near")
    copies = keyed.drop("keys").join(groups.join(original, "component").select("exact", near_copy, "o.first"), "exact")
    copies = copies.withColumn("at", F.struct("doc_id", "spot")).where("at != first")
    return copies.select("exact", "near", *located("at"))


def located(at: str) -> list[Column]:
    """``doc_id``, ``text_key`` and ``place`` of the struct ``at``."""
    spot = F.col(at).getField("spot")
    place = spot.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    return [F.col(at).getField("doc_id").alias("doc_id"), F.shiftrightunsigned(spot, PLACE_BITS).alias("text_key"), place.alias("place")]


def cut_passages(text: pa.Array, places: pa.Array) -> tuple[list[str | None], np.ndarray]:
    """The texts without passages made of the paragraphs at ``places``, and the number of
    words removed.  A near copy goes only between two exact ones: at a passage's edge it holds
    words of the text's own."""
    found = paragraphs_of(text)
    copied, near = marked(found, places)
    copied &= ~near
    data, offsets = words.text_bytes(text)
    texts, removed = text.to_pylist(), np.zeros(len(text), np.int64)
    first = np.searchsorted(found.owner, np.arange(len(text) + 1))
    for row in np.unique(found.owner[copied]).tolist():
        a, b = first[row], first[row + 1]
        # A changed word costs its paragraph, but does not keep those around it from adding up.
        is_copy = copied[a:b].copy()
        joined = is_copy.copy()
        joined[1:-1] |= is_copy[:-2] & is_copy[2:]
        is_copy |= joined & near[a:b]
        passage = np.cumsum(np.diff(joined, prepend=False))
        is_copy = is_copy & (np.bincount(passage, found.n_words[a:b] * is_copy)[passage] >= MIN_PASSAGE)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], is_copy, [0]]))) + a
        kept, done = [], offsets[row]
        for i, j in zip(edges[::2], edges[1::2], strict=True):
            kept.append(data[done : found.start[i]].tobytes().strip())
            done = found.end[j - 1]
            removed[row] += found.n_words[i:j].sum()
        if removed[row]:
            kept.append(data[done : offsets[row + 1]].tobytes().strip())
            texts[row] = b" ".join(filter(None, kept)).decode()
    return texts, removed


def remove_passages(docs: DataFrame, work: str) -> DataFrame:
    """``docs`` without repeated passages, and with the column ``n_words_removed``, which
    replaces one of that name.

    Reads ``doc_id`` and ``text``; all other columns stay as they are.  Every document keeps its
    row, if need be with an empty text.  Null and empty texts and those without repeated
    passages are unchanged.  Different texts with one ``doc_id`` are documents of their own;
    rows that are equal in both are one document and keep the same text.  Documents without an
    id come last.  An empty table gives an empty result.  ``work`` is a new folder for the
    paragraphs' keys.
    """
    columns = [c for c in docs.columns if c != "n_words_removed"]
    # All other columns travel in one, whatever their names.
    other = F.struct(*columns).dropFields("text").alias("row")
    keyed = docs.select(id_of(F.col("doc_id")).alias("doc_id"), text_key(F.col("text")).alias("text_key"), "text", other)
    copies = copied_paragraphs(keyed.where("text is not null"), work).checkpoint()
    packed = with_places(keyed, copies, "left").select("text", "places", "row")

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, limit=SLICE_BYTES):
            text, removed = cut_passages(batch.column("text"), batch.column("places"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(text, pa.string()), pa.array(removed), batch.column("row")], ["text", "n_words_removed", "row"]
            )

    schema = packed.select("text", F.lit(0).cast("long").alias("n_words_removed"), "row").schema
    found = packed.mapInArrow(rows, schema)
    return found.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns], "n_words_removed")


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of the ``documents`` table without repeated passages."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return remove_passages(docs, new_run_dir(spark, "passages"))
