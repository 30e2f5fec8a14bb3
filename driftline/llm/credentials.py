"""Secret scan that tells live-looking credentials from widely copied examples.

Every text is searched for credentials. Candidates are counted over the whole corpus by
the distinct repositories and owners that hold them: a value that many owners share is
an example from some manual, one that a single owner holds looks live. Assignments and
values with a fixed form are always reported; opaque tokens only when they look live.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

#: Kinds that are always reported: pattern, group that holds the value, least characters of the value.
FIXED = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
#: Kinds that are reported only when few owners hold the value.
OPAQUE = {
    "issued": (r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{16,}", 0, 20),
    "opaque": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])"
               r"[A-Za-z0-9+/_=-]{24,}", 0, 24),
}
KINDS = (*FIXED, *OPAQUE)
#: A value held by more owners than this is an example.
MOST_OWNERS = 2
#: Behind every place in a text.
_FAR = 2**31 - 1


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value of an array combined with all before it, in n log n steps.

    Every pass combines each value with the one twice as far back as in the pass before.
    Appending to a list in ``aggregate`` would copy the list for every value.
    """
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(values))
    return F.aggregate(steps, values, lambda sofar, step: F.transform(
        sofar, lambda value, i: F.when(i < step, value).otherwise(combine(F.get(sofar, i - step), value))))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of a kind, as structs of start, rank, end (code points) and value.

    Spark gives the matches and the text between them, but no places; places are the
    running sum of both lengths.
    """
    pattern, group, least = (FIXED | OPAQUE)[kind]
    rank = KINDS.index(kind)
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,value:string>>)")

    def placed(whole: Column) -> Column:
        value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
        # The text behind the last match has no match of its own.
        before = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole))
        lengths = F.zip_with(before, whole, lambda b, w: F.length(b) + F.length(w))
        ends = _with(lengths, lambda n: _running(n, lambda a, b: a + b))
        spans = F.zip_with(F.arrays_zip(whole.alias("whole"), value.alias("value")), ends, lambda m, end: F.struct(
            (end - F.length(m["whole"])).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), m["value"].alias("value")))
        # Most texts have no match, and need no more than the one search for it.
        return F.when(F.size(whole) > 0, F.filter(spans, lambda s: F.length(s["value"]) >= least)).otherwise(none)

    return _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _clear_of(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of the ``others``.

    In order of start, an earlier span overlaps one if the greatest end so far lies behind its
    start, and a later span does if the least start from there on lies before its end.
    """
    tagged = lambda rows, ours: F.transform(rows, lambda s: F.struct(s["start"].alias("start"), F.lit(ours).alias("ours"), s.alias("span")))

    def kept(all_: Column) -> Column:
        ends = F.transform(all_, lambda s: F.when(s["ours"], F.lit(0)).otherwise(s["span"]["end"]))
        starts = F.reverse(F.transform(all_, lambda s: F.when(s["ours"], F.lit(_FAR)).otherwise(s["start"])))
        before = _with(ends, lambda n: _running(n, F.greatest))
        behind = F.reverse(_with(starts, lambda n: _running(n, F.least)))
        return _with(F.struct(before.alias("before"), behind.alias("behind")), lambda reach: F.filter(all_, lambda s, i: s["ours"] & (
            F.get(reach["before"], i) <= s["start"]) & (F.get(reach["behind"], i) >= s["span"]["end"])))

    ordered = F.array_sort(F.concat(tagged(spans, True), tagged(others, False)))
    return F.transform(_with(ordered, kept), lambda s: s["span"])


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", repository: str = "source",
                 owner: str | None = None) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, structs of kind, start, end, repositories, owners, live.

    Places are code points, end exclusive, in order of start, then of kind as in KINDS.
    ``repositories`` and ``owners`` count who holds the same value anywhere in the corpus
    (null names count as one); ``live`` tells whether at most MOST_OWNERS owners do. Opaque
    kinds are left out when they are not live or overlap a span of a fixed kind. Without
    an ``owner`` column, each repository is its own owner. Null and empty texts have no
    secrets; repeated rows each have their own. Only hashes of values are stored.
    """
    content = F.coalesce(text, F.lit(""))
    fixed, opaque = (F.concat(*[_spans(content, kind) for kind in kinds]) for kinds in (FIXED, OPAQUE))
    name = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    texts = docs.select(F.col(doc_id).alias("doc_id"), name(repository).alias("repository"),
                        name(owner or repository).alias("owner"), fixed.alias("fixed"), opaque.alias("opaque"))
    clear = F.when(F.size("opaque") > 0, _clear_of(F.col("opaque"), F.col("fixed"))).otherwise(F.col("opaque"))
    hashed = lambda s: F.struct(s["start"], s["rank"], s["end"], F.sha2(s["value"], 256).alias("value"))
    texts = texts.select("doc_id", "repository", "owner", F.transform(F.concat("fixed", clear), hashed).alias("spans")).checkpoint()
    # Row numbers of a checkpoint never change, so they tell repeated rows apart.
    texts = texts.withColumn("row", F.monotonically_increasing_id())
    spans = texts.select("row", "repository", "owner", F.explode("spans").alias("span"))
    holders = (spans.groupBy("span.value", "repository", "owner").agg(F.lit(1).alias("one"))
               .groupBy("value").agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")).checkpoint())
    kinds = F.array(*map(F.lit, KINDS))
    judged = (spans.join(holders, F.col("span.value") == F.col("value"))
              .withColumn("live", F.col("owners") <= MOST_OWNERS)
              .where(F.col("live") | (F.col("span.rank") < len(FIXED)))
              .groupBy("row").agg(F.sort_array(F.collect_list(
                  F.struct("span.start", "span.rank", "span.end", "repositories", "owners", "live"))).alias("found")))
    secret = lambda s: F.struct(F.get(kinds, s["rank"]).alias("kind"), *[
        s[c].alias(c) for c in ("start", "end", "repositories", "owners", "live")])
    found = F.transform(F.coalesce("found", F.array()), secret)
    return texts.join(judged, "row", "left").select("doc_id", found.alias("secrets"))
