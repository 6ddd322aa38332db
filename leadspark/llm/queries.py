"""The text, embedding and conversation jobs over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.llm import (
    bpe,
    chat_format,
    decontamination,
    embedding_dedup,
    fingerprints,
    hard_negatives,
    language_id,
    line_dedup,
    minhash_dedup,
    secret_scan,
    sharding,
    toxicity,
    whitening,
)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are near copies, by two-word shingles, and which one of each group to keep."""
    return minhash_dedup.near_duplicates(table(spark, base_dir, "documents"), shingle_words=2, percent=80)


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of each document once lines found in ten documents or more are gone."""
    kept = line_dedup.drop_repeated_lines(table(spark, base_dir, "documents"), least_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents, and digests that prove ids and decoded texts."""
    coded = bpe.encode_and_decode(table(spark, base_dir, "documents").select("doc_id", "text"))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in random order over 16 shards whose row counts differ by one at most."""
    sharded = sharding.shuffle_into_shards(table(spark, base_dir, "documents").select("doc_id", "text"), shards=16)
    return sharded.select(
        "doc_id",
        sharding.text_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format all conversations for training and read their turns and learned text back."""
    formatted = chat_format.format_conversations(chat_format.thread_replies(conversations))
    turns, learned = F.col("turns"), F.col("learned")
    return (
        formatted.withColumn("turns", chat_format.read_turns(F.col("formatted")))
        .withColumn("learned", chat_format.learned_text(F.col("formatted"), F.col("loss_spans")))
        .select(
            "conv_id",
            F.size(turns).cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform(turns, lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
            F.length(learned).cast("long").alias("loss_chars"),
            F.sha2(learned, 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which embeddings of a label nearly coincide, and which one of each group to keep."""
    return embedding_dedup.near_duplicate_vectors(table(spark, base_dir, "embeddings"), least_cosine=0.93)


def _id_remainder(column: str, parts: int):
    """A stable split of ids into ``parts`` folds."""
    return F.crc32(F.col(column).cast("string")) % parts


def languages_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document; a quarter of them is never learned from."""
    return language_id.identify_languages(table(spark, base_dir, "documents"), learn=_id_remainder("doc_id", 4) != 2)


def secrets_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in each document: counts and places by kind."""
    found = secret_scan.find_secrets(table(spark, base_dir, "documents"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(secrets):
        return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    known = F.filter("secrets", lambda x: x["kind"] != "inferred")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def toxicity_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic; a third of the labels is never learned from."""
    docs = table(spark, base_dir, "documents")
    learned = toxicity.learning_rows(docs, table(spark, base_dir, "labels"), learn=_id_remainder("doc_id", 3) != 1)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), learned)
    return scored.select("doc_id", (_id_remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_items_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, with up to five edits per hundred characters."""
    return decontamination.find_benchmark_items(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"), edit_percent=5)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings in the four directions of most variance, one row for each, with proof of the fit.

    ``deviation`` is the exact squared distance from the mean, times the squared number of fitted
    vectors; it is null where it needs more than 64 bits.
    """
    vectors = table(spark, base_dir, "embeddings")
    fitted = whitening.fit_whitening(vectors, components=4)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], schema)
    off = F.zip_with("steps", F.lit(list(fitted.sums)), lambda x, total: (x * fitted.count - total).cast("decimal(19,0)"))
    deviation = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda total, x: (total + x * x).cast("decimal(38,0)"))
    return (
        whitening.whiten_vectors(vectors, fitted)
        .select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(fitted.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(F.lit(fitted.explained.tolist()), F.col("at")).alias("explained"),
            F.lit(fitted.identity_error).alias("identity_error"),
        )
    )


def hard_negatives_of_embeddings(embeddings: DataFrame) -> DataFrame:
    """For every hundredth embedding, the rows of other labels that nearly pass for one of its own."""
    return hard_negatives.mine_hard_negatives(embeddings, is_anchor=F.col("vec_id") % 100 == 0)


def fingerprints_of_edits(texts: DataFrame) -> DataFrame:
    """Fingerprints of documents and of their edited texts, and how alike both and the next documents are.

    ``texts`` holds ``doc_id``, ``text``, ``edited_text`` and ``next_text``. A fingerprint is written as its
    signatures in hexadecimal, in order.
    """

    def written(signatures: str):
        return F.array_join(F.transform(signatures, F.hex), " ")

    marks = texts.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
        *(fingerprints.fingerprint(F.col(x)).alias(name) for x, name in (("text", "own"), ("edited_text", "edited"), ("next_text", "next"))),
    )
    return marks.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        written("own").alias("fingerprint"),
        written("edited").alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
