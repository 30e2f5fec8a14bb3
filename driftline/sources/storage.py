"""Writing and maintaining Parquet tables.

Three layouts are used:

* A *plain* partitioned folder, for sinks whose partitions are replaced in place by
  dynamic partition overwrite (``write_partitions``): a replayed micro-batch or a
  re-run backfill rewrites exactly the partitions it covers.
* A *date table with generations* (``write_generations``/``append_generation``/
  ``read_dated``): each date partition holds generations (``<date column>=D/gen=G``)
  and a manifest log (``_manifest/NNNNNN.json``) names the live ones. A stream adds a
  generation with each micro-batch. Rewriting a date (compaction, trimming at a
  retention cutoff) puts a new generation in place of those it read, and keeps what
  a stream has added meanwhile. A new manifest appears in one step, so readers see the
  old or the new state of each date, never both or neither. Files of superseded
  generations are left for running readers; ``superseded_paths`` lists them for an
  operator to remove.
* A *versioned* small table (``versions``/``read_current``/``write_version``): each
  rewrite lands in a new version folder, visible once Spark commits it.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{6})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet folder read with a known schema (partition columns included); an
    empty or missing folder reads as no rows instead of failing schema inference."""
    if not has_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds any partition or data file yet."""
    return any(not name.startswith(("_", ".")) for name in list_children(spark, path))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under a folder, from file-system metadata."""
    fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def put_in_order(spark: SparkSession, folder: str, column: str) -> None:
    """Give the files of a folder partitioned by a whole number ascending modification times.

    File streams read files in that order. Needs a file system that can set these times.
    """
    fs, pattern = _fs(spark, f"{folder}/{column}=*/*.parquet")
    paths = [m.getPath() for m in fs.globStatus(pattern) or []]
    first = 1_000_000_000_000
    for place, path in enumerate(sorted(paths, key=lambda p: int(p.getParent().getName().split("=", 1)[1]))):
        fs.setTimes(path, first + 1000 * place, -1)


# --- versioned tables ---------------------------------------------------------------


def _version_numbers(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all version folders, committed or not, newest first."""
    found = [_VERSION.match(name) for name in list_children(spark, root)]
    return sorted((int(m.group(1)) for m in found if m), reverse=True)


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions of a versioned table, oldest first."""
    return sorted(v for v in _version_numbers(spark, root) if exists(spark, f"{version_path(root, v)}/_SUCCESS"))


def version_path(root: str, version: int) -> str:
    return f"{root}/v{version:06d}"


def current_path(spark: SparkSession, root: str) -> str | None:
    """The newest committed version, found by checking folders from the newest down."""
    for version in _version_numbers(spark, root):
        path = version_path(root, version)
        if exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of a versioned table."""
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(path)


def write_version(rows: DataFrame, root: str, partition_by: str | None = None) -> str:
    """Write ``rows`` as the next version; it becomes current when the write commits."""
    spark = rows.sparkSession
    found = _version_numbers(spark, root)
    target = version_path(root, (found[0] + 1) if found else 1)
    writer = rows.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)
    return target


# --- date tables with generations -------------------------------------------------

MANIFEST = "_manifest"
GENERATION = "gen"


def _manifest_versions(spark: SparkSession, root: str) -> list[int]:
    names = list_children(spark, f"{root}/{MANIFEST}")
    return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())


def read_manifest(spark: SparkSession, root: str) -> dict | None:
    """The newest manifest: ``{"partition": column, "generations": {date: [token, ...]}, "version": n}``."""
    found = _manifest_versions(spark, root)
    if not found:
        return None
    fs, hpath = _fs(spark, f"{root}/{MANIFEST}/{found[-1]:06d}.json")
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = "".join(iter(reader.readLine, None))
    finally:
        stream.close()
    manifest = json.loads(text)
    manifest["version"] = found[-1]
    return manifest


def _publish(spark: SparkSession, root: str, version: int, manifest: dict) -> bool:
    """Create a manifest version under its final name once it is complete; False if another writer has taken it."""
    fs, target = _fs(spark, f"{root}/{MANIFEST}/{version:06d}.json")
    _, draft = _fs(spark, f"{root}/{MANIFEST}/.{version:06d}-{uuid.uuid4().hex[:12]}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(json.dumps(manifest).encode("utf-8")))
    finally:
        out.close()
    if not fs.exists(target) and fs.rename(draft, target):
        return True
    fs.delete(draft, False)
    return False


def _change_generations(spark: SparkSession, root: str, date_column: str, schema: str, added: dict[str, str],
                        removed: dict[str, list[str]]) -> None:
    """Publish a manifest with some generations added and others removed, based on the newest one."""
    while True:
        manifest = read_manifest(spark, root) or {"version": 0, "generations": {}}
        generations = {d: [g for g in tokens if g not in removed.get(d, [])] for d, tokens in manifest["generations"].items()}
        for d, token in added.items():
            generations.setdefault(d, []).append(token)
        live = {d: tokens for d, tokens in sorted(generations.items()) if tokens}
        if _publish(spark, root, manifest["version"] + 1, {"partition": date_column, "schema": schema, "generations": live}):
            return


def dated_paths(root: str, manifest: dict) -> list[str]:
    column = manifest["partition"]
    return [f"{root}/{column}={d}/{GENERATION}={g}" for d, tokens in sorted(manifest["generations"].items()) for g in tokens]


def read_dated(spark: SparkSession, root: str, dates=None, manifest: dict | None = None) -> DataFrame:
    """The live rows of a date table (optionally only some dates, read by path).

    ``manifest`` reads the state that an earlier ``read_manifest`` gave.
    """
    manifest = manifest or read_manifest(spark, root)
    if manifest is None:
        raise FileNotFoundError(f"no manifest under {root}")
    if dates is not None:
        wanted = {str(d) for d in dates}
        manifest = {**manifest, "generations": {d: g for d, g in manifest["generations"].items() if d in wanted}}
    paths = dated_paths(root, manifest)
    schema = StructType.fromJson(json.loads(manifest["schema"]))
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", root).parquet(*paths).select(schema.fieldNames())


def read_dated_or_empty(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The live rows of a date table; no rows of ``schema`` before its first write."""
    manifest = read_manifest(spark, root)
    return read_dated(spark, root, manifest=manifest) if manifest else spark.createDataFrame([], schema)


def live_dates(spark: SparkSession, root: str) -> list[str]:
    manifest = read_manifest(spark, root)
    return sorted(manifest["generations"]) if manifest else []


def dated_files(spark: SparkSession, root: str, manifest: dict | None) -> dict[str, list[int]]:
    """The sizes in bytes of the live data files of each date."""
    found: dict[str, list[int]] = {}
    for path in dated_paths(root, manifest) if manifest else []:
        fs, folder = _fs(spark, path)
        sizes = [f.getLen() for f in fs.listStatus(folder) if f.getPath().getName().endswith(".parquet")]
        found.setdefault(path.split("/")[-2].split("=", 1)[1], []).extend(sizes)
    return found


def superseded_paths(spark: SparkSession, root: str) -> list[str]:
    """Generation folders that the newest manifest does not name.

    They serve readers that started before it, or belong to a write that is under way or has
    failed. Nothing here removes them.
    """
    manifest = read_manifest(spark, root)
    live = {path.removeprefix(f"{root}/") for path in dated_paths(root, manifest)} if manifest else set()
    fs, pattern = _fs(spark, f"{root}/*=*/{GENERATION}=*")
    found = [f"{m.getPath().getParent().getName()}/{m.getPath().getName()}" for m in fs.globStatus(pattern) or []]
    return [f"{root}/{path}" for path in sorted(found) if path not in live]


def _write_generation(rows: DataFrame, root: str, date_column: str) -> dict[str, str]:
    """Write rows under a fresh token; the dates that they hold, each with the token.

    Files of a failed attempt never mix with a live generation. The dates written are
    found with one glob.
    """
    token = f"g{uuid.uuid4().hex[:16]}"
    rows.withColumn(GENERATION, F.lit(token)).write.mode("append").partitionBy(date_column, GENERATION).parquet(root)
    fs, pattern = _fs(rows.sparkSession, f"{root}/{date_column}=*/{GENERATION}={token}")
    return {m.getPath().getParent().getName().split("=", 1)[1]: token for m in fs.globStatus(pattern) or []}


def append_generation(rows: DataFrame, root: str, date_column: str) -> None:
    """Add rows to a date table, beside what it holds. They appear all at once."""
    added = _write_generation(rows, root, date_column)
    _change_generations(rows.sparkSession, root, date_column, _column_order(rows, date_column), added, {})


def write_generations(rows: DataFrame, root: str, date_column: str, drop_dates=(), replace_dates=(),
                      read: dict | None = None) -> None:
    """Write rows in place of the dates they hold, drop ``drop_dates`` from the
    table, and publish both in one new manifest. Existing files are never changed.
    A date in ``replace_dates`` for which ``rows`` hold nothing is dropped too.

    Pass the manifest that ``rows`` were read from as ``read``: generations that a stream
    has added since then stay.
    """
    spark = rows.sparkSession
    before = (read or read_manifest(spark, root) or {"generations": {}})["generations"]
    added = _write_generation(rows, root, date_column)
    gone = {*added, *map(str, drop_dates), *map(str, replace_dates)}
    _change_generations(spark, root, date_column, _column_order(rows, date_column), added,
                        {d: before[d] for d in gone if d in before})


def _column_order(rows: DataFrame, date_column: str) -> str:
    """The schema of ``rows`` as a table partitioned by the date column reads back."""
    return rows.select(*[c for c in rows.columns if c != date_column], date_column).schema.json()


# --- layout -------------------------------------------------------------------------


def clustered(rows: DataFrame, date_column: str, key: str, time_column: str, partitions: int | None = None) -> DataFrame:
    """Range-partition rows by (date, key, time) and sort each task's rows by date, key and
    newest time first, so every written file holds a sorted run of one date.

    Range partitioning splits a large date (or a hot key) over several tasks and
    files instead of sending a whole date to one task.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(n, F.col(date_column), F.col(key), F.col(time_column).desc()).sortWithinPartitions(
        F.col(date_column), F.col(key), F.col(time_column).desc()
    )


def write_partitions(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``rows`` (dynamic partition overwrite)."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
