"""Operators on single texts, against brute force, the tokenizer libraries and round trips."""

import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlake.llm import bpe, packing, pieces, repetition, token_counts, words

FOLDER = os.environ["TOKENIZER_DIR"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up fragments that meet at awkward places: odd white space, marks and special tokens.
FRAGMENTS = ["a", "aa", "the", "ing", "é", "ß", " ", "  ", "\n", "\t", " ", "　", "\x1c", "\x85", "'s", "1", "23",
             "#", "...", ", ", "x,y", "<|endoftext|>", "日本", "😀", "İ", "Σ", "word ", " word"]
texts = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
ODD = [None, "", " ", "a", "a" * 3000, "\n\n", "é " * 60, "one two three four five six seven eight\n" * 5]
DOCS = "doc_id long, text string, n_words string"  # a column that clashes with a result's


def repeated_words(text):
    found = WORD.findall(text or "")
    windows = {}
    for i in range(len(found) - 7):
        windows.setdefault(tuple(found[i : i + 8]), []).append(i)
    return len({k for at in windows.values() if len(at) > 1 for i in at for k in range(i, i + 8)})


def test_a_large_batch_is_measured_in_little_memory():
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]
    text = pa.array([" ".join(rng.choices(vocabulary, k=1000)) for _ in range(1000)])  # 6 MB
    tracemalloc.start()
    try:
        for batch in words.slices([pa.record_batch([text], ["text"])]):
            repetition.measure(batch.column("text"))
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(["a ", "b ", "cé\n", "d\t"]), max_size=60).map("".join), min_size=1, max_size=4))
def test_repeats_equal_brute_force(some):
    found = repetition.measure(pa.array(some))
    assert found["n_repeat_words"].tolist() == [repeated_words(t) for t in some]
    assert found["n_words"].tolist() == [len(WORD.findall(t)) for t in some]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(texts)
def test_encodings_equal_the_libraries(text):
    tree, encoder = bpe.tree_encoder(f"{FOLDER}/byte_bpe_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=tree.ranks, special_tokens={})
    expected = own.encode_ordinary(text)
    assert tree.encode(text) == expected == encoder(pa.array([text]))[0].tolist()
    assert tree.decode(expected) == text.encode()
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        ids = pieces.library_encoder(f"{FOLDER}/{name}")(pa.array([text]))[0].tolist()
        assert ids == library(name).encode(text, add_special_tokens=False).ids


@lru_cache
def library(name):
    return Tokenizer.from_file(f"{FOLDER}/{name}")


def test_reports_cover_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(1, "", "x")], DOCS)
    report = repetition.repetition_report(docs).collect()
    assert len(report) == len(ODD) + 1 and not any(r["kept"] for r in report)
    encoded = {r["doc_id"]: r for r in bpe.encode_and_decode(docs, f"{FOLDER}/byte_bpe_50k.tiktoken").collect()}
    assert all(encoded[i]["decoded_sha256"] == hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(ODD))
    assert repetition.repetition_report(docs.limit(0)).count() == 0
    assert repetition.drop_repetitive(docs).schema == docs.schema


def test_counts_come_from_the_cache_on_the_second_run(spark, scratch):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD, "a"])], DOCS)
    path, cache = f"{FOLDER}/byte_bpe_50k.json", f"{scratch}/cache"
    expected = {i: len(library("byte_bpe_50k.json").encode(t or "").ids) for i, t in enumerate([*ODD, "a"])}
    for _ in range(2):
        assert {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, path, cache).collect()} == expected
        assert spark.read.parquet(cache).count() == len({t or "" for t in ODD})  # each distinct text once


def test_sequences_hold_every_token_once(spark, scratch):
    rng = random.Random(3)
    long = [" ".join(rng.choice(["word", "token", "é", "x,"]) for _ in range(n)) for n in (5000, 40, 300, 2046, 2047, 2048)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD, *long])], DOCS)
    path = f"{FOLDER}/word_bpe_49k.json"
    rows = packing.pack_documents(docs, path, f"{scratch}/pieces").collect()
    used, by_doc = {}, {}
    for r in rows:
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        by_doc.setdefault(r["doc_id"], []).append(r)
    for spans in used.values():
        ends = np.cumsum([length for _, length in sorted(spans)])
        assert [at for at, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS
    for i, text in enumerate([*ODD, *long]):
        ids = np.array([*library("word_bpe_49k.json").encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        parts = sorted(by_doc[i], key=lambda r: r["start"])
        assert sum(r["length"] for r in parts) == len(ids) == parts[0]["doc_tokens"]
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]]) for r in parts)


PAGE = """<html><head><title>T</title><script>var a = "</article>";</script></head><body><nav>Home</nav><div class="ad">Buy</div>
<article><h1>A&amp;B</h1><p>One <b>bo</b>ld<br>two<p>three</p><div id=comments>me too</div></article><footer>(c)</footer>"""
