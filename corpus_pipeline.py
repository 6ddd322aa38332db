"""Clean a document collection for language-model training, stage by stage.

Each stage takes the documents that the one before it kept. ``run`` writes every stage's result as
Parquet into a new folder on shared storage and reads it again, so a lost executor costs no more than
the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.llm import bpe, decontamination, line_dedup, minhash_dedup, toxicity
from leadspark.session import fresh_output_dir

TOXIC_SCORE = 0.7
REPEATED_IN_DOCUMENTS = 10
#: Lines of so many words are passages: they stay in one document only.
PASSAGE_WORDS = 51
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
EDIT_PERCENT = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely toxic, judged by a classifier trained on the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = toxicity.score_toxicity(docs, toxicity.learning_rows(docs, labels, learn=F.lit(True)))
    return scored.where(F.col("score") < TOXIC_SCORE).select(*docs.columns)


def _without_lines(docs: DataFrame, **which) -> DataFrame:
    """Leave the repeated lines only where they occur first; drop documents emptied by that."""
    kept = line_dedup.drop_repeated_lines(docs, keep_first=True, **which)
    changed = F.col("n_dropped") > 0
    return (
        kept.where(~changed | (F.trim("text") != ""))
        .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
        .select(*docs.columns)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines found in many documents only where they occur first; drop documents emptied by that."""
    return _without_lines(docs, least_documents=REPEATED_IN_DOCUMENTS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and each passage once.

    Passages that different documents share go after the copies: taken out before, they would leave
    fragments of copies that no longer resemble their originals.
    """
    grouped = minhash_dedup.near_duplicates(docs, shingle_words=SHINGLE_WORDS, percent=SIMILAR_PERCENT)
    copies = grouped.where("not kept").select("doc_id").checkpoint()
    return _without_lines(docs, least_documents=2, least_words=PASSAGE_WORDS, left_out=copies)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with a few edits."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), edit_percent=EDIT_PERCENT)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids and the text that they decode to."""
    return bpe.encode_and_decode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
