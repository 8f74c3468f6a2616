"""Text quality by a factorisation machine.

A text becomes a sparse vector of hashed words and of binned statistics of its structure.
The score is a linear part plus all pairwise interactions of the features, whose weights are
products of low-rank factors.  By the identity

    sum over i < j of <v_i, v_j> x_i x_j  =  1/2 sum over f of (sum_i v_if x_i)^2 - sum_i (v_if x_i)^2

scoring takes time linear in the number of features.  The model is fitted on labelled texts,
a bounded sample of them, and scores every text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.sources.tables import read_table

#: Words are hashed to so many features.
WORD_FEATURES = 4096
#: Upper bounds of the bins of each statistic, a share between 0 and 1 (or scaled to it).
BINS = np.array([0.0, 0.003, 0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8, 0.95])
FACTORS = 8
#: About so many labelled texts, chosen by a hash of their id, are used to fit the model.
FIT_SAMPLE = 8_000
EPOCHS = 8
#: Texts with at least this score count as good.
GOOD_SCORE = 0.3


def text_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts end to end, and the offset of each text."""
    count = len(text)
    data, offsets = words.text_bytes(text)
    size = np.maximum(np.diff(offsets), 1)
    solid = ~words.IS_SPACE[data]
    starts, ends, owner = words.spans_of(solid, offsets)
    codes, exact = words.dictionary_of(data, starts, ends)
    lower, strings = words.dictionary_of(words.lower_ascii(data), starts, ends)
    bucket = (words.hashes_of(strings) % np.uint64(WORD_FEATURES)).astype(np.int64)[lower] if len(lower) else lower
    n_words = np.maximum(np.bincount(owner, minlength=count), 1)

    upper = (data >= 65) & (data <= 90)
    letter = upper | ((data >= 97) & (data <= 122)) | (data >= 0x80)
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    distinct = np.unique(owner * (len(exact) + 1) + codes) // (len(exact) + 1)

    def share(mask: np.ndarray) -> np.ndarray:
        return words.per_text(mask, offsets) / size

    statistics = [
        share(letter),
        words.per_text(upper, offsets) / np.maximum(words.per_text(letter, offsets), 1),
        share((data >= 48) & (data <= 57)),
        share(data == 33),
        share(data == 124),
        share(np.isin(data, list(b"#*$%&<>=_~^@\\{}[]"))),
        share(np.isin(data, list(b".,;:?"))),
        share(~solid),
        share(data == 10) * 10,
        np.bincount(owner[again], minlength=count) / n_words,
        np.bincount(distinct, minlength=count) / n_words,
        np.log2(n_words) / 20,
        np.diff(offsets) / n_words / 20,
    ]
    binned = np.stack([np.searchsorted(BINS, s, side="left") + k * (len(BINS) + 1) for k, s in enumerate(statistics)], 1)

    cells, times = np.unique(owner * WORD_FEATURES + bucket, return_counts=True)
    value = np.log1p(times)
    cell_owner = cells // WORD_FEATURES
    norm = np.sqrt(np.bincount(cell_owner, value**2, minlength=count))
    number = np.concatenate([cells % WORD_FEATURES, binned.ravel() + WORD_FEATURES])
    value = np.concatenate([value / norm[cell_owner], np.ones(binned.size)])
    row = np.concatenate([cell_owner, np.repeat(np.arange(count), len(statistics))])
    order = np.argsort(row, kind="stable")
    return number[order], value[order], np.concatenate([[0], np.cumsum(np.bincount(row, minlength=count))])


N_FEATURES = WORD_FEATURES + 13 * (len(BINS) + 1)


@dataclass
class FactorisationMachine:
    """The weights of one model: a constant, one weight and one row of factors per feature."""

    constant: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, number: np.ndarray, value: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of each text, and the factor sums they were made of."""
        scaled = self.factors[number] * value[:, None]
        sums = np.add.reduceat(scaled, offsets[:-1])
        squares = np.add.reduceat(scaled**2, offsets[:-1])
        linear = np.add.reduceat(self.weights[number] * value, offsets[:-1])
        return self.constant + linear + 0.5 * (sums**2 - squares).sum(1), sums

    def scores(self, text: pa.Array) -> np.ndarray:
        """The probability of a good text for each text (null and empty ones too)."""
        if not len(text):
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.margins(*text_features(text))[0], -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> FactorisationMachine:
    """Fit by stochastic gradient descent with AdaGrad step sizes on the logistic loss.

    ``rows`` holds feature numbers, values and the label (0 or 1) of each text.  Without rows
    every score is one half.
    """
    rng = np.random.default_rng(5)
    model = FactorisationMachine(0.0, np.zeros(N_FEATURES), rng.normal(0, 0.02, (N_FEATURES, FACTORS)))
    seen_w, seen_v, seen_c = np.full(N_FEATURES, 1e-3), np.full((N_FEATURES, FACTORS), 1e-3), 1e-3
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for k in range(0, len(rows), 64):
            some = [rows[i] for i in order[k : k + 64]]
            number, value = (np.concatenate([r[c] for r in some]) for c in (0, 1))
            sizes = np.array([len(r[0]) for r in some])
            margin, sums = model.margins(number, value, np.concatenate([[0], np.cumsum(sizes)]))
            miss = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - np.array([r[2] for r in some])) / len(some)
            each = np.repeat(miss, sizes) * value
            step_w = np.bincount(number, each, minlength=N_FEATURES) + 1e-6 * model.weights
            by_factor = each[:, None] * (np.repeat(sums, sizes, 0) - model.factors[number] * value[:, None])
            step_v = np.stack([np.bincount(number, by_factor[:, f], minlength=N_FEATURES) for f in range(FACTORS)], 1)
            step_v += 1e-6 * model.factors
            seen_w += step_w**2
            seen_v += step_v**2
            seen_c += miss.sum() ** 2
            model.weights -= 0.1 * step_w / np.sqrt(seen_w)
            model.factors -= 0.02 * step_v / np.sqrt(seen_v)
            model.constant -= 0.1 * miss.sum() / np.sqrt(seen_c)
    return model


def held_out() -> Column:
    """A fifth of the documents, by their id, is never used to fit."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = FIT_SAMPLE) -> FactorisationMachine:
    """Fit on about ``sample`` of the labelled documents that are not held out.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1: good;
    rows with a null are ignored).  Only the sample's features, at most a few thousand numbers
    a text, reach the driver.
    """
    known = labels.select("doc_id", "quality").where("doc_id is not null and quality is not null").where(~held_out())
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            number, value, offsets = text_features(batch.column("text"))
            at = pa.array(offsets.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("quality"),
                    pa.ListArray.from_arrays(at, pa.array(number.astype(np.int32))),
                    pa.ListArray.from_arrays(at, pa.array(value.astype(np.float32))),
                ],
                ["doc_id", "quality", "number", "value"],
            )

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("quality").cast("int"))
    table = texts.mapInArrow(rows, "doc_id long, quality int, number array<int>, value array<float>").toArrow()
    table = table.sort_by([("doc_id", "ascending")])  # the same model whatever order the rows come in
    columns = [table.column(c) for c in ("number", "value", "quality")]
    return fit([(n.values.to_numpy(), v.values.to_numpy().astype(float), int(q.as_py() > 0)) for n, v, q in zip(*columns, strict=True)])


def quality_scores(docs: DataFrame, model: FactorisationMachine, good: float = GOOD_SCORE) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    ``score`` lies between 0 and 1, higher for better texts; ``predicted`` is 1 from ``good``
    on.  Only the text is scored.  A null text is scored as an empty one.  Repeated rows give
    a row each; an empty table gives an empty result.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            scores = model.scores(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(scores), pa.array((scores >= good).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "text")
    return texts.mapInArrow(rows, "doc_id long, held_out boolean, score double, predicted int")


def drop_low_quality(docs: DataFrame, model: FactorisationMachine, good: float = GOOD_SCORE) -> DataFrame:
    """The documents whose score reaches ``good``, with all their columns."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            yield batch.filter(pa.array(model.scores(batch.column("text")) >= good))

    return docs.mapInArrow(rows, docs.schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learnt from ``labels.quality``."""
    docs = read_table(spark, tables, "documents")
    return quality_scores(docs, fit_on_labels(docs, read_table(spark, tables, "labels")))
