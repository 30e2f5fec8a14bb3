"""Mixing of sources to target weights by pivotal dependent rounding.

Each document should be copied ``target / source size`` times. The whole part is taken
as it is. The fractional parts are settled in pairs: words of the mix move at random
from one document to the other until one of them is taken or left, and the other meets
the next. Every move keeps the words expected from the pair, so each source ends within
one document of its target, while each document keeps its own expected copies.

Pairs meet first within chunks of a source. What each chunk leaves unsettled, at most
one document, goes to the next level of a reduction tree. One chunk of every source, the
only one of a small source, waits for the last level: its documents make up for the words
that settling the last one puts the source off its target.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from driftline.llm.frames import broadcast_if_small, unused
from driftline.llm.words import WORD

#: Weights of the sources in order, repeated as often as needed.
WEIGHTS = (1, 2, 3)
#: A source is repeated at most this many times.
MOST_REPEATS = 3
#: Documents settled in one chunk, on average.
CHUNK = 20_000
#: Tables of sources are broadcast up to this many rows.
BROADCAST_SOURCES = 50_000
#: Documents this close to a whole number of copies count as settled.
_EXACT = 1e-9


def n_words(text: str | Column = "text") -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
            most_repeats: float = MOST_REPEATS) -> dict[str | None, float]:
    """The words wanted from each source.

    Sources in code point order, null last, take ``weights`` in turn and share the total
    size by weight. No target exceeds ``most_repeats`` times its source; the excess is
    shared among the others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, found = float(sum(sizes.values())), list(order), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] > most_repeats * sizes[s]]
        if not full:
            return found | {s: share * weight[s] for s in open_}
        for s in full:
            found[s] = float(most_repeats * sizes[s])
            left -= found[s]
        open_ = [s for s in open_ if s not in found]
    return found


def _settle(sizes: np.ndarray, parts: np.ndarray, draws: np.ndarray, last: bool) -> tuple[np.ndarray, int]:
    """Pivotal rounding of ``parts`` in the given order.

    Returns the settled parts and the place of the one left unsettled, or -1. With
    ``last`` that one is settled alone, by its own probability, and the words it is then
    off by are made up by changing the decision on others, the largest that fit first.
    """
    parts = parts.tolist()
    free = [_EXACT < part < 1 - _EXACT for part in parts]
    holder = -1
    for i, (size, draw) in enumerate(zip(sizes.tolist(), draws.tolist())):
        if not _EXACT < parts[i] < 1 - _EXACT:
            parts[i] = float(round(parts[i]))
            continue
        if holder < 0:
            holder = i
            continue
        a, b, wide = parts[holder], parts[i], float(sizes[holder])
        # Words that can move to the holder, and from it, before one of the two is settled.
        gain, loss = min((1 - a) * wide, b * size), min(a * wide, (1 - b) * size)
        moved = gain if draw * (gain + loss) < loss else -loss
        parts[holder], parts[i] = a + moved / wide, b - moved / size
        open_ = [k for k in (holder, i) if _EXACT < parts[k] < 1 - _EXACT]
        for k in (holder, i):
            if k not in open_:
                parts[k] = float(round(parts[k]))
        holder = open_[0] if open_ else -1
    if last and holder >= 0:
        taken = float(draws[holder] < parts[holder])
        over = (taken - parts[holder]) * sizes[holder]
        parts[holder], free[holder] = taken, False
        for i, size in enumerate(sizes.tolist()):
            if free[i] and size < 2 * abs(over) and parts[i] == (over > 0):
                parts[i] = 1 - parts[i]
                over += size if parts[i] else -size
        holder = -1
    return np.array(parts), holder


def _settled(rows: DataFrame, last: bool) -> DataFrame:
    """Settle the documents of each ``source`` and ``chunk``, the largest first: small ones come last and even out the rest."""
    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("draw", "ascending"), ("id", "ascending")])
        parts, holder = _settle(*[table.column(c).to_numpy() for c in ("size", "part", "draw")], last)
        for name, values in (("part", parts), ("unsettled", np.arange(len(parts)) == holder)):
            table = table.set_column(table.column_names.index(name), name, pa.array(values))
        return table

    return rows.groupBy("source", "chunk").applyInArrow(settle, rows.schema).checkpoint()


def plan_mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
             weights: tuple[float, ...] = WEIGHTS, most_repeats: float = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``id``, ``size``, ``source_size``, ``target``, ``copies``.

    Sizes are in words. A document without words is copied the whole number of times that
    its source is repeated. The plan depends only on the rows and ``seed``, so reruns
    agree. The driver holds one small row per source.
    """
    spark = docs.sparkSession
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) / F.lit(float(1 << 53))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(source).cast("string").alias("of"), n_words(text).alias("size"),
                       draw.alias("draw")).checkpoint()
    summary = rows.groupBy("of").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")).collect()
    wanted = targets({r["of"]: r["size"] for r in summary}, weights, most_repeats)
    sources = spark.createDataFrame(
        [(r["of"], r["size"], wanted[r["of"]], -(-r["docs"] // CHUNK)) for r in summary],
        "source string, source_size long, target double, chunks long")
    rows = rows.join(broadcast_if_small(sources, BROADCAST_SOURCES), F.col("of").eqNullSafe(F.col("source")))
    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A ratio that is whole but for rounding errors leaves no part to settle.
    whole = F.floor(repeats + _EXACT)
    rows = rows.select("id", "source", "size", "source_size", "target", whole.alias("whole"),
                       F.when(F.col("size") > 0, F.greatest(repeats - whole, F.lit(0.0))).otherwise(0.0).alias("part"), "draw",
                       F.pmod(F.xxhash64(F.lit(seed + 1), "id"), "chunks").alias("chunk"), F.lit(True).alias("unsettled"))
    chunks = max((-(-r["docs"] // CHUNK) for r in summary), default=1)
    last, rows, done = rows.where("chunk = 0"), rows.where("chunk > 0"), []
    while chunks > 1:
        rows = _settled(rows, last=False)
        done.append(rows.where(~F.col("unsettled")))
        chunks = -(-chunks // CHUNK)
        rows = rows.where("unsettled").withColumn("chunk", F.pmod("chunk", F.lit(chunks)))
    settled = _settled(last.union(rows) if done else last, last=True)
    for level in done:
        settled = settled.union(level)
    copies = F.col("whole") + F.round("part").cast("long")
    return settled.select("id", "size", "source_size", "target", copies.alias("copies"))


def mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The mixed corpus: every document as often as ``plan_mix`` takes it, with its own columns.

    Rows that share a ``doc_id`` are copied equally often.
    """
    plan = plan_mix(docs, doc_id, source, text, **options)
    plan = plan.groupBy("id").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    of, copies, each = unused(docs, "of", "copies", "each")
    plan = plan.toDF(of, copies)
    return (docs.join(plan, docs[doc_id].eqNullSafe(plan[of])).withColumn(each, F.explode(F.sequence(F.lit(1), copies)))
            .select(docs.columns))
