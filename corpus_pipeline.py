"""From raw documents to packed training sequences.

The stages run in order, and each works on all that the stage before it kept:

1. ``quality rules`` drops documents that are very short or mostly repeat themselves;
2. ``quality classifier`` drops documents that a model of the quality labels rates low;
3. ``near duplicates`` keeps one document of each group of near-duplicates;
4. ``repeated passages`` keeps one copy of each passage that several documents share;
5. ``packing`` tokenises the documents and packs them into sequences of 2048 tokens.

Every stage is a function of (spark, documents, folder of tables).  All but the last return
the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import near_duplicates, packing, passages, pieces, quality, repetition
from ledgerlake.sources.tables import read_table
from ledgerlake.workspace import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return repetition.drop_repetitive(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Learns from the labelled documents of the raw table, which hold every kind of defect."""
    model = quality.fit_on_labels(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return quality.drop_low_quality(docs, model)


def near_duplicate_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents are near-duplicates when their five-word shingles are at least 80% alike."""
    return near_duplicates.drop_near_duplicates(docs, new_run_dir(spark, "pipeline-near-duplicates"))


def repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The shortened texts, with ``n_chars`` brought up to date."""
    cut = passages.remove_passages(docs, new_run_dir(spark, "pipeline-passages")).select(docs.columns)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    vocabulary = pieces.vocabulary_path("word_bpe_49k.json")
    return packing.pack_documents(docs, vocabulary, new_run_dir(spark, "pipeline-packing"))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicate_documents),
    ("repeated passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces.

    Each stage's documents are written once, in a new folder of the session's shared
    checkpoint folder, and read again by the next.
    """
    work = new_run_dir(spark, "corpus")
    docs = read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{work}/stage-{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
