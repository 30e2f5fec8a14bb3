"""Jobs over the ``documents`` table of a data folder, one function per result table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from driftline.llm import (credentials, divergence, exact, language, licences, mixing, packing, pieces, quality, repeats,
                           rules, similar, whitening)
from driftline.llm.frames import bucket

#: Score from which a document counts as good.
GOOD = 0.3


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether fixed and corpus-adaptive rules keep it."""
    judged = rules.judge(documents(spark, data_dir).select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", *rules.MEASURES, "base_failed", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 35-word passages that occur elsewhere."""
    cut = repeats.remove_repeats(documents(spark, data_dir).select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span.end - span.start)
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it and the hash of its text without white space."""
    docs = documents(spark, data_dir).select("doc_id", "text", F.sha2(exact.squeezed(), 256).alias("text_sha256"))
    marked = exact.mark_copies(docs, keep=["doc_id", "text_sha256"])
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources with weights 1, 2, 3 takes."""
    plan = mixing.plan_mix(documents(spark, data_dir))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_pieces(docs: DataFrame) -> DataFrame:
    """The token pieces of documents by the vocabulary in TOKENIZER_DIR."""
    return packing.tokenize(docs, os.environ["TOKENIZER_DIR"])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token piece of every document lies in training sequences of 1,024 tokens."""
    pieces = token_pieces(documents(spark, data_dir))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def licence_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licences it states and where, for deciding what may be used."""
    found = documents(spark, data_dir).select("doc_id", "source", licences.licences().alias("found"))
    return found.select("doc_id", "source", F.array_distinct("found.licence").alias("licences"),
                        F.size("found").alias("n_statements"), F.col("found").alias("statements"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials: counts by kind, all spans as text, and how many
    of them hold live-looking values or values that many owners have copied."""
    found = credentials.find_secrets(documents(spark, data_dir))
    listed = lambda kinds: F.array_join(F.transform(
        F.filter("secrets", lambda s: s["kind"].isin(*kinds)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in credentials.FIXED]
    return found.select("doc_id", *counts, F.sha2(listed(credentials.FIXED), 256).alias("base_sha256"),
                        listed(credentials.KINDS).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
                        F.size(F.filter("secrets", lambda s: ~s["live"])).cast("long").alias("n_copied"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with a quarter of the labels held out for testing."""
    docs = documents(spark, data_dir)
    held_out = bucket("doc_id", 4) == 2
    found = language.predict_language(language.learn_profiles(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, with a fifth of the labels held out for testing."""
    docs, held_out = documents(spark, data_dir), bucket("doc_id", 5) == 0
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(~held_out)
    vectors = quality.learn_vectors(docs)
    score = quality.quality(quality.learn_network(docs, labels, vectors), vectors)
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= GOOD, 1).otherwise(0))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document: at least 85% of all 4-word shingles shared."""
    return similar.similar_groups(documents(spark, data_dir))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pieces of the vocabulary in TOKENIZER_DIR every document has, with hashes of its ids and of the text they give back."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    found = documents(spark, data_dir).select("doc_id", pieces.round_trip(model).alias("found"))
    listed = F.array_join(F.col("found.ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2("found.text", 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the sources of every language are, and the words that mark each source."""
    return divergence.audit_sources(documents(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding in up to 16 uncorrelated coordinates of equal spread, a row each."""
    rows = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    points = rows.select("vec_id", whitening.on_grid().alias("point")).where("point IS NOT NULL")
    fit = whitening.fit_whitening(points.select("point"))
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None:
        return spark.createDataFrame([], schema)
    found = points.select("vec_id", whitening.whitened(fit).alias("found"))
    listed = found.select("vec_id", F.col("found.spread").alias("deviation"), F.posexplode("found.whitened").alias("place", "whitened"))
    return listed.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                         F.element_at(F.lit(fit.explained.tolist()), F.col("place") + 1).alias("explained"),
                         F.lit(fit.identity_error).alias("identity_error"))
