"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before it kept, is written as Parquet, and is read
again by the next. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from driftline.llm import exact, jobs, mixing, packing, rules, similar
from driftline.session import job_folder

#: Near copies share at least this percentage of their 5-word shingles.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that fail the fixed or the corpus-adaptive quality rules."""
    return rules.judge(docs).where("kept").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of each group of near copies.

    Documents are told apart by id and text, as some may share an id or have none.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest"))
    groups = similar.similar_groups(docs.select(key.alias("key"), "text"), "key", size=NEAR_WORDS, percent=NEAR_PERCENT)
    copies = groups.where("doc_id <> component_id").select(
        F.col("doc_id.doc_id").alias("copy"), F.col("doc_id.digest").alias("copy_digest")).distinct()
    same = docs["doc_id"].eqNullSafe(copies["copy"]) & (F.xxhash64(docs["text"]) == copies["copy_digest"])
    return docs.join(copies, same, "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources have their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every token piece of the mix, with its token ids, in a training sequence.

    Only row keys and lengths are packed; the ids join the places by key. Repeated documents
    and those without an id have rows, and so keys, of their own.
    """
    pieces = jobs.token_pieces(docs).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    places = packing.pack(pieces.select(F.col("row").alias("doc_id"), "piece", "length"))
    return pieces.join(places.select(F.col("doc_id").alias("row"), "sequence_id", "offset"), "row").drop("row")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    folder = job_folder(spark, "corpus")
    docs = jobs.documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
