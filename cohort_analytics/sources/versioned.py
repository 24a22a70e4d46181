"""Stored tables that are replaced whole without readers seeing a mix.

A stored table is a folder of numbered versions, ``version=<n>``.  A writer
puts a complete new version in a fresh folder; Spark's commit protocol marks
it with ``_SUCCESS`` only when every task has finished.  Readers take the
highest committed version, so a reader sees the old rows or the new rows,
never a mix, and a writer that stops part-way leaves the previous version in
place.  Rerunning a write with the same version number replaces that version,
which makes replays (for example of a streaming micro-batch) idempotent.

Old versions are kept: the library never deletes them, and retention is
left to the storage's own policies.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "version="


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path``, the path on it, and the JVM view."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:020d}"


def committed_versions(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> list[int]:
    """Version numbers below ``root`` whose write completed, ascending.

    ``marker`` is the file, relative to a version folder, written last.
    """
    fs, hroot, jvm = hadoop_path(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)
            if fs.exists(done):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> int | None:
    versions = committed_versions(spark, root, marker)
    return versions[-1] if versions else None


def next_version(spark: SparkSession, root: str) -> int:
    """A version number above every version folder below ``root``, finished
    or not, so a new write never lands on existing files."""
    fs, hroot, _ = hadoop_path(spark, root)
    if not fs.exists(hroot):
        return 0
    numbers = [int(st.getPath().getName()[len(_PREFIX):]) for st in fs.listStatus(hroot)
               if st.isDirectory() and st.getPath().getName().startswith(_PREFIX)]
    return max(numbers) + 1 if numbers else 0


def write_version(df: DataFrame, root: str, version: int | None = None, fmt: str = "parquet",
                  options: dict | None = None, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as a new complete version of the table at ``root``.

    Without ``version`` a fresh number is used and nothing existing is
    touched.  An explicit ``version`` rewrites that version (a replayed
    micro-batch writing the same rows again).  Returns the version written.
    """
    writer = df.write.format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if version is None:
        version = next_version(df.sparkSession, root)
        writer.mode("errorifexists").save(version_path(root, version))
    else:
        writer.mode("overwrite").save(version_path(root, version))
    return version


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The latest committed version, or ``None`` (or an empty frame of
    ``schema``) when the table has none."""
    latest = latest_version(spark, root)
    if latest is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    return read_version(spark, root, latest)


SET_MARKER = "_tables/_SUCCESS"


def write_table_set(frames: dict[str, DataFrame], root: str,
                    partition_by: dict[str, list[str]] | None = None) -> int:
    """Write several tables as one new version: ``version=<n>/<name>``.

    ``partition_by`` names partition columns per table, so filters on them
    prune files.  A small index of the members and their schemas is written
    last; its commit marks the whole set complete, so readers never
    pair tables of different loads.
    """
    spark = next(iter(frames.values())).sparkSession
    version = next_version(spark, root)
    base = version_path(root, version)
    for name, df in frames.items():
        keys = (partition_by or {}).get(name)
        # Regrouped by partition value, so each has few files, however many
        # tasks held its rows; large ones are still written by many tasks.
        writer = (df.hint("rebalance", *keys) if keys else df).write.mode("errorifexists")
        if keys:
            writer = writer.partitionBy(*keys)
        writer.parquet(f"{base}/{name}")
    index = [(n, df.schema.json()) for n, df in frames.items()]
    spark.createDataFrame(index, "table_name string, schema string").coalesce(1) \
        .write.mode("errorifexists").parquet(f"{base}/_tables")
    return version


def read_table_set(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame] | None:
    """The tables of the set ``version``, by default of the latest complete one, or ``None``."""
    if version is None:
        version = latest_version(spark, root, SET_MARKER)
    if version is None:
        return None
    base = version_path(root, version)
    out = {}
    for row in spark.read.parquet(f"{base}/_tables").collect():
        # The stored schema keeps column order and types, partition columns
        # included (their values are not re-inferred from folder names).
        schema = StructType.fromJson(json.loads(row.schema))
        out[row.table_name] = (spark.read.schema(schema).parquet(f"{base}/{row.table_name}")
                               .select(*schema.fieldNames()))
    return out
