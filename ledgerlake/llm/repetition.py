"""Quality rules on repetition inside a text, from a suffix array of its words.

Every text gets the suffix array of its word sequence with the longest common prefix (LCP)
of neighbouring suffixes.  A run of neighbours whose LCPs are all at least ``v`` is an LCP
interval: a substring of ``v`` words that all of them start with and that no longer
substring replaces, i.e. a maximal repeat.  A suffix's longest repeat is the larger of its
two neighbouring LCPs, so the union of those spans is what all maximal repeats cover.

A text is rejected when repeats of at least ``MIN_REPEAT`` words cover more than
``MAX_COVERED`` of its words, or when one repeat is longer than ``MAX_LONGEST`` of them, or
when it has fewer than ``MIN_WORDS`` words.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import words
from ledgerlake.sources.tables import read_table

MIN_WORDS = 20
#: Shorter repeats are ordinary language.
MIN_REPEAT = 8
MAX_COVERED = 0.30
MAX_LONGEST = 0.20

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "longest_repeat long, base_failed boolean, kept boolean"
)


def suffix_ranks(
    codes: np.ndarray, owner: np.ndarray, stop: np.ndarray, apart: bool = True
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Order the suffixes of all texts by prefix doubling.

    ``codes`` numbers the words, ``owner`` the text of each and ``stop`` its text's end.
    Returns each suffix's place in the order, and for widths 1, 2, 4, ... the ranks by the
    first ``width`` words: equal ranks mean equal words, in the same text if ``apart``.  Only suffixes
    that still share their rank are sorted again, so texts without repeats cost little
    more than one sort.  Takes memory for one array per doubling, i.e. about
    log2(longest repeat) of them.
    """
    n = len(codes)
    everyone = np.arange(n)
    key = owner * (codes.max(initial=0) + 1) + codes if apart else codes
    texts = owner.max(initial=0) + 1  # each text ends with a mark of its own
    order = np.argsort(key)
    new = np.ones(n, bool)
    new[1:] = key[order][1:] != key[order][:-1]
    head = np.maximum.accumulate(np.where(new, everyone, 0))
    rank = np.empty(n, np.int64)
    rank[order] = head
    levels = {1: rank.astype(np.int32 if n < 2**31 else np.int64)}
    shared = ~new | ~np.append(new[1:], True)
    active, width = order[shared], 1
    while len(active):
        after = active + width
        second = np.where(after < stop[active], rank[np.minimum(after, n - 1)] + texts, owner[active])
        old = rank[active]
        by = np.argsort(old * (n + texts) + second)
        active, old, second = active[by], old[by], second[by]
        place = np.arange(len(active))
        opens = np.ones(len(active), bool)
        opens[1:] = old[1:] != old[:-1]
        new = opens.copy()
        new[1:] |= second[1:] != second[:-1]
        first_of_old = np.maximum.accumulate(np.where(opens, place, 0))
        first_of_new = np.maximum.accumulate(np.where(new, place, 0))
        rank[active] = old + first_of_new - first_of_old
        width *= 2
        levels[width] = rank.astype(levels[1].dtype)
        active = active[~new | ~np.append(new[1:], True)]
    return rank, levels


def repeats(codes: np.ndarray, owner: np.ndarray, stop: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word position, the length of the longest maximal repeat of at least ``least``
    words that starts there (0: none), and whether such a repeat covers the position."""
    n = len(codes)
    longest = np.zeros(n, np.int64)
    if not n:
        return longest, np.zeros(0, bool)
    rank, levels = suffix_ranks(codes, owner, stop)
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    before, here = suffixes[:-1], suffixes[1:]
    floor = max((w for w in levels if w <= least), default=1)
    alike = levels[floor][before] == levels[floor][here]  # only these can share ``least`` words
    before, here = before[alike], here[alike]
    common = np.zeros(len(here), np.int64)
    for width in sorted(levels, reverse=True):
        a, b = before + common, here + common
        inside = (a < n) & (b < n)
        common += width * (inside & (levels[width][np.minimum(a, n - 1)] == levels[width][np.minimum(b, n - 1)]))
    long = common >= least
    np.maximum.at(longest, before[long], common[long])
    np.maximum.at(longest, here[long], common[long])
    edges = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(longest)
    edges[at] += 1
    np.subtract.at(edges, at + longest[at], 1)
    return longest, np.cumsum(edges[:-1]) > 0


def measure(text: pa.Array) -> dict[str, np.ndarray]:
    """The repetition and structure figures of each text, and the verdicts."""
    count = len(text)
    data, offsets = words.text_bytes(text)
    solid = ~words.IS_SPACE[data]
    starts, ends, owner = words.spans_of(solid, offsets)
    codes, _ = words.dictionary_of(data, starts, ends)
    n_words = np.bincount(owner, minlength=count).astype(np.int64)
    last = np.cumsum(n_words)
    longest, covered = repeats(codes, owner, last[owner], MIN_REPEAT)
    n_covered = np.bincount(owner[covered], minlength=count).astype(np.int64)
    n_longest = np.zeros(count, np.int64)
    np.maximum.at(n_longest, owner, longest)

    line_start, line_end, line_owner = words.spans_of(data != 10, offsets)
    solid_before = np.concatenate([[0], np.cumsum(solid)])
    worded = solid_before[line_end] > solid_before[line_start]
    line_start, line_end, line_owner = line_start[worded], line_end[worded], line_owner[worded]
    lines, strings = words.dictionary_of(data, line_start, line_end)
    distinct = np.unique(line_owner * (len(strings) + 1) + lines) // (len(strings) + 1)
    n_dup = np.bincount(line_owner, minlength=count) - np.bincount(distinct, minlength=count)

    failed = (n_words < MIN_WORDS) | (100 * n_covered > 30 * n_words)
    return {
        "n_words": n_words,
        "word_chars": words.per_text(solid & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": words.per_text(IS_SYMBOL[data], offsets),
        "n_dup_lines": n_dup.astype(np.int64),
        "n_repeat_words": n_covered,
        "longest_repeat": n_longest,
        "base_failed": failed,
        "kept": ~failed & (n_covered <= MAX_COVERED * n_words) & (n_longest <= MAX_LONGEST * n_words),
    }


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row per document: its figures, ``base_failed`` and ``kept``.

    Reads ``doc_id`` and ``text``; other columns are ignored, whatever their names.  A null
    or empty text has no words and fails.  A null ``doc_id`` stays null.  Repeated rows
    give a row each.  An empty table gives an empty result.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            found = measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(rows, SCHEMA)


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns; others are removed."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            yield batch.filter(pa.array(measure(batch.column("text"))["kept"]))

    return docs.mapInArrow(rows, docs.schema)


def document_repetition(spark: SparkSession, tables: str) -> DataFrame:
    """The repetition report of the whole ``documents`` table."""
    return repetition_report(read_table(spark, tables, "documents"))
