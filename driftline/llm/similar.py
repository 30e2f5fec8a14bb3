"""Documents that share most of their word n-grams: an exact Jaccard join into groups.

Each text is a set of n-gram hashes, ordered so that n-grams common in the corpus come
last. Two sets that are similar enough share an n-gram among the first few of both, so
an index of those finds every pair. Relations between sets save most of the work:

- Equal sets are one set with several documents.
- Index lists are skipped by position: where an n-gram stands in a set bounds what the
  set can share with any other that has nothing in common before it.
- A set's links follow from those of a very similar one. Every set of a list is first
  compared with the most typical one of the list only. Sets linked by that have the same
  group, and only those left outside are compared with the others of their lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from driftline.llm.components import components
from driftline.llm.frames import broadcast_if_small
from driftline.llm.words import Stretches, hashes, utf8

#: Words of an n-gram, and the percentage of shared n-grams that links two documents.
NGRAM, PERCENT = 4, 85
#: Most common n-grams that are put last. The rest still join rightly, in longer lists.
COMMON = 1 << 17
#: Compared sets and grouped sets are looked up by broadcast up to this many; each row holds a few numbers.
BROADCAST_IDS = 100_000
#: Fewest 64-bit numbers in a set's parity map. Larger sets have maps of at least a bit for each n-gram.
LEAST_MAP = 8
#: Lists of a set that its rows in later lists remember. More would save few meetings and make these rows longer.
FIRST_LISTS = 8


def ngram_set(text: bytes | None, size: int = NGRAM) -> np.ndarray:
    """The distinct n-grams of the words of a text with A-Z in lower case, as sorted hashes.

    A text of fewer words has its whole sequence as one n-gram; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    found = Stretches(hashes(words))
    return np.unique(found.windows(size) if len(words) >= size else found.between(np.array([0]), np.array([len(words)])))


def _set_id(grams: np.ndarray) -> int:
    return int(Stretches(grams).between(np.array([0]), np.array([len(grams)])).view(np.int64)[0])


def _parity(grams: np.ndarray) -> np.ndarray:
    """For each remainder of the hashes modulo the map's bits, a power of two, whether an odd number of them has it."""
    bits = 64 * max(LEAST_MAP, 1 << (len(grams) // 64).bit_length())
    odd = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def _unlike(one: np.ndarray, other: np.ndarray) -> int:
    """The least number of n-grams that are in only one of two sets, by their parity maps.

    N-grams of both sets cancel out. The larger map is folded to the size of the smaller.
    """
    width = min(len(one), len(other))
    fold = lambda parity: np.bitwise_xor.reduce(parity.reshape(-1, width))
    return int(np.bitwise_count((fold(one) ^ fold(other)).view(np.uint64)).sum())


def _prefix(grams: np.ndarray, common: np.ndarray, rank: np.ndarray, percent: int) -> np.ndarray:
    """The n-grams of which similar sets share at least one: rare ones by hash, then common ones by rank."""
    length = len(grams) - -(-percent * len(grams) // 100) + 1
    places = np.minimum(np.searchsorted(common, grams), max(len(common) - 1, 0))
    is_common = common[places] == grams if len(common) else np.zeros(len(grams), bool)
    rare = grams[~is_common][:length]
    if len(rare) == length:
        return rare
    last = places[is_common]
    return np.concatenate([rare, common[last[np.argsort(rank[last])]]])[:length]


def _overlap_possible(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets can still be similar when the n-gram they meet at is the first they share."""
    left = F.least(a["n"] - a["place"], b["n"] - b["place"])
    return (100 + percent) * left >= percent * (a["n"] + b["n"])


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = NGRAM,
                   percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link when 100 * shared n-grams >= ``percent`` * all n-grams of both. The
    component is the smallest ``doc_id`` that links reach, null only if none of them has
    one. Documents without words link with nothing. Rows that repeat a ``doc_id`` count as
    separate documents with the same id.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("digest"))
    described = _described(texts, size).checkpoint()
    common, rank = _most_common(described.where("counted").select(F.col("set").alias("gram"), "n"))
    members = described.where("not counted").drop("counted")
    # A set is known by its smallest document, one without an id only if it has no other.
    sets = members.where("n > 0").groupBy("set", "n").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("least")).select(
        "set", "n", F.col("least.doc_id").alias("id"), "least.digest").checkpoint()

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {}
            for value in utf8(batch.column(0)):
                if len(grams := ngram_set(value, size)):
                    rows.setdefault(_set_id(grams), (len(grams), _prefix(grams, common, rank, percent)))
            if rows:
                counts = [len(prefix) for _, prefix in rows.values()]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([p for _, p in rows.values()]).view(np.int64)),
                    pa.array(np.repeat(np.array(list(rows), np.int64), counts)),
                    pa.array(np.repeat(np.array([n for n, _ in rows.values()], np.int32), counts)),
                    pa.array(np.concatenate([np.arange(c, dtype=np.int32) for c in counts]))], ["gram", "set", "n", "place"])

    index = texts.select("text").mapInArrow(indexed, "gram long, set long, n int, place int")
    # Most n-grams lead to one set only; those lists go before anything else is done. What a
    # join looks up is written first, which lets Spark split the rows of a hot key.
    shared = index.groupBy("gram").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low < high").select("gram")
    lists = index.join(shared.checkpoint(), "gram").distinct().checkpoint()
    typical = lists.groupBy("gram").agg(
        F.min(F.struct("place", "set", "n")).alias("typical"), F.count(F.lit(1)).alias("length")).checkpoint()
    lists = lists.join(typical, "gram")
    first = (lists.where((F.col("set") != F.col("typical.set")) & _overlap_possible(F.struct("n", "place"), F.col("typical"), percent))
             .select(*_ordered(F.col("set"), F.col("typical.set"))).distinct().checkpoint())
    links = _verified(first, members, sets, texts, size, percent).checkpoint()
    groups = components(links).toDF("set", "group").checkpoint()

    # In a list of two sets, both have been compared.
    groups = broadcast_if_small(groups, BROADCAST_IDS)
    placed = lists.where("length > 2").join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))
    heads = groups.toDF("typical_set", "typical_group")
    placed = placed.join(heads, F.col("typical.set") == heads["typical_set"], "left").select(
        "gram", "set", "n", "place", "group", (F.col("group") != F.coalesce("typical_group", "typical.set")).alias("outside"))
    rest = _meetings(placed, percent).distinct().join(first, ["a", "b"], "left_anti")
    links = links.union(_verified(rest, members, sets, texts, size, percent))
    joined = components(links).toDF("set", "group").checkpoint()
    names = joined.join(sets, "set").groupBy("group").agg(F.min("id").alias("component")).checkpoint()
    joined = joined.join(broadcast_if_small(names, BROADCAST_IDS), "group")
    known = sets.join(joined, "set", "left").select("set", F.coalesce("component", "id").alias("component")).checkpoint()
    return members.join(known, "set", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def _meetings(placed: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of sets in different groups that meet in a list, at least one of them ``outside`` there.

    Sets that are almost similar enough share very many lists. Each row knows the first few
    lists of its set, and a pair that shares one of those does not meet again in later lists.
    """
    by_place = Window.partitionBy("set").orderBy("place")
    earlier = F.collect_list(F.when(F.col("number") <= FIRST_LISTS, F.col("gram"))).over(
        by_place.rowsBetween(Window.unboundedPreceding, -1))
    placed = placed.withColumn("number", F.row_number().over(by_place)).withColumn("earlier", earlier).select(
        "gram", F.struct("set", "n", "place", "group", "earlier").alias("s"), "outside").checkpoint()
    outside = placed.where("outside").select("gram", F.col("s").alias("o"))
    s, o = F.col("s"), F.col("o")
    return outside.join(placed, "gram").where(
        (s["group"] != o["group"]) & (~F.col("outside") | (s["set"] < o["set"])) & _overlap_possible(s, o, percent)
        & ~F.arrays_overlap(s["earlier"], o["earlier"])).select(*_ordered(o["set"], s["set"]))


def _described(texts: DataFrame, size: int) -> DataFrame:
    """The size ``n``, id and parity map of every document's set, and, ``counted``, n-grams with their counts ``n``.

    N-grams are counted where they occur in several distinct sets of one batch of texts.
    Common ones do so in many batches.
    """
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(value, size) for value in utf8(batch.column(1))]
            ids = np.array([_set_id(s) for s in sets], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids),
                                              pa.array(np.zeros(len(sets), bool)), batch.column(2),
                                              pa.array([_parity(s) for s in sets], maps)], names)
            grams, counts = np.unique(np.concatenate([*dict(zip(ids.tolist(), sets)).values(), np.zeros(0, np.uint64)]),
                                      return_counts=True)
            often = counts > 2
            yield pa.RecordBatch.from_arrays([pa.nulls(often.sum(), batch.column(0).type), pa.array(counts[often]),
                                              pa.array(grams[often].view(np.int64)), pa.array(np.ones(often.sum(), bool)),
                                              pa.nulls(often.sum(), pa.int64()), pa.nulls(often.sum(), maps)], names)

    names, maps = ["doc_id", "n", "set", "counted", "digest", "parity"], pa.list_(pa.int64())
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(described, f"doc_id {kind}, n long, set long, counted boolean, digest long, parity array<long>")


def _most_common(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The COMMON most common n-grams in order of hash, with their ranks by frequency.

    The order only has to be the same for all texts, so an n-gram that was not counted
    costs time and never a link.
    """
    rows = counts.groupBy("gram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(COMMON).collect()
    grams = np.array([r["gram"] for r in rows], np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], (len(grams) - np.arange(len(grams)))[order]


def _ordered(one: Column, other: Column) -> tuple[Column, Column]:
    return F.least(one, other).alias("a"), F.greatest(one, other).alias("b")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select("a").union(pairs.select("b")).distinct().toDF("set")


def _verified(pairs: DataFrame, members: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of sets that are similar, judged on the whole sets.

    Parity maps first rule out most pairs that are not, so that few texts are moved.
    """
    pairs = pairs.checkpoint()
    compared = broadcast_if_small(_ends(pairs).checkpoint(), BROADCAST_IDS)
    maps = members.join(compared, "set", "left_semi").select("set", F.struct("n", "parity").alias("map")).dropDuplicates(["set"]).checkpoint()

    def possible(left: pa.Array, right: pa.Array) -> pa.Array:
        both = zip(left.field("n").to_pylist(), left.field("parity"), right.field("n").to_pylist(), right.field("parity"))
        return pa.array([(100 + percent) * _unlike(a.values.to_numpy(), b.values.to_numpy()) <= (100 - percent) * (n + m)
                         for n, a, m, b in both], pa.bool_())

    pairs = (pairs.join(maps.toDF("a", "a_map"), "a").join(maps.toDF("b", "b_map"), "b")
             .withColumn("possible", F.arrow_udf(possible, "boolean")("a_map", "b_map")).where("possible").select("a", "b").checkpoint())
    needed = _ends(pairs).join(sets, "set").select("set", F.col("id").alias("of"), F.col("digest").alias("of_digest")).checkpoint()
    # Documents may share an id, so the text is found by its hash too.
    read = texts.join(broadcast_if_small(needed, BROADCAST_IDS), F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("of_digest")))
    read = read.select("set", "text").dropDuplicates(["set"]).checkpoint()

    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        answers = []
        for a, b in zip(utf8(left), utf8(right)):
            both = np.concatenate([ngram_set(a, size), ngram_set(b, size)])
            either = len(np.unique(both))
            answers.append(100 * (len(both) - either) >= percent * either)
        return pa.array(answers, pa.bool_())

    compare = F.arrow_udf(similar, "boolean").asNondeterministic()
    return (pairs.join(read.toDF("a", "left"), "a").join(read.toDF("b", "right"), "b")
            .withColumn("similar", compare("left", "right")).where("similar").select("a", "b"))
