"""Exact duplicates, found by progressive refinement.

Documents are grouped by length, then by a hash of their first characters, and only
those that still share a group have their whole content hashed. White space is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from driftline.llm.frames import broadcast_if_small, unboxed, unused
from driftline.llm.words import SEPARATORS

#: Characters in the prefix hash.
PREFIX = 64
#: Groups that may still hold copies are broadcast up to this many; each row holds two numbers.
BROADCAST_GROUPS = 100_000


def squeezed(text: str | Column = "text") -> Column:
    """The text without white space (space and characters 9 to 13); null becomes empty."""
    plain = F.coalesce(text, F.lit(""))
    for character in SEPARATORS:
        plain = F.replace(plain, F.lit(character), F.lit(""))
    return plain


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``keep_id``, ``group_size`` and ``kept`` to every document.

    Texts are equal when they are identical without white space; null counts as empty.
    Of equal texts the one with the most characters stays, then the smallest ``doc_id``
    (null last). Rows that repeat a kept document's ``doc_id`` and text are all marked
    ``kept``. Columns of the input with the names of appended ones are replaced. ``keep``
    names the input columns to return (all by default); texts are shuffled only if it has them.
    """
    plain = squeezed(text)
    length, prefix = F.length(plain), F.xxhash64(F.substring(plain, 1, PREFIX))
    lengths = docs.groupBy(length.alias("length")).count().where("count > 1").drop("count").checkpoint()
    alike = (docs.select(length.alias("length"), prefix.alias("prefix"))
             .join(broadcast_if_small(lengths, BROADCAST_GROUPS), "length", "left_semi")
             .groupBy("length", "prefix").count().where("count > 1")
             .select(F.col("length").alias("same_length"), F.col("prefix").alias("same_prefix")).checkpoint())
    # A broadcast join leaves texts in place, so only those that share a group are hashed after
    # it. Any other join would shuffle the texts; then all are hashed before it.
    few = alike.count() <= BROADCAST_GROUPS
    rows = docs.select(F.struct(*(docs.columns if keep is None else keep)).alias("row"), F.col(doc_id).alias("id"), length.alias("length"),
                       prefix.alias("prefix"), F.length(F.coalesce(text, F.lit(""))).alias("chars"),
                       (F.col(text) if few else F.sha2(plain, 256)).alias("content"))
    rows = rows.join(F.broadcast(alike) if few else alike,
                     (F.col("length") == F.col("same_length")) & (F.col("prefix") == F.col("same_prefix")), "left")
    # Documents without a partner join on their own id, so that they spread over all tasks.
    content = F.when(F.col("same_length").isNotNull(), F.sha2(squeezed("content"), 256) if few else F.col("content"))
    rows = rows.select("row", "id", F.coalesce(content, F.col("id").cast("string"), F.lit("")).alias("content"),
                       F.col("same_length").isNotNull().alias("alike"), "chars")
    # min_by ignores null keys, so a null id is given the last place by its flag.
    groups = (rows.where("alike").groupBy("content").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct(-F.col("chars"), F.col("id").isNull(), F.col("id").alias("id"))).alias("best"))
        .where("group_size > 1").withColumnRenamed("content", "shared")).checkpoint()
    # Groups are written first: small ones are broadcast, and else Spark can split the rows of a hot text.
    rows = rows.join(broadcast_if_small(groups, BROADCAST_GROUPS), (F.col("content") == F.col("shared")) & F.col("alike"), "left")
    keep_id = F.when(F.col("shared").isNull(), F.col("id")).otherwise(F.col("best.id"))
    return unboxed(rows, keep_id=keep_id, group_size=F.coalesce("group_size", F.lit(1).cast("long")),
                   kept=keep_id.eqNullSafe(F.col("id")))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that ``mark_copies`` keeps, each text once, with their own columns.

    Different texts all stay, also when they share a ``doc_id`` or have none.
    """
    keys = docs.select(F.col(doc_id).alias("gone"), F.col(text).alias("text"), F.xxhash64(squeezed(text)).alias("gone_digest"))
    gone = mark_copies(keys, "gone", keep=["gone", "gone_digest"]).where(~F.col("kept")).select("gone", "gone_digest")
    digest, = unused(docs, "digest")
    rows = docs.withColumn(digest, F.xxhash64(squeezed(text)))
    rows = rows.join(gone, rows[doc_id].eqNullSafe(gone["gone"]) & (rows[digest] == gone["gone_digest"]), "left_anti")
    return rows.dropDuplicates([doc_id, digest]).drop(digest)
