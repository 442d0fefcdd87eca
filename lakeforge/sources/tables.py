"""Scanning and publishing tables.

A published table is a folder of immutable versions plus a commit log::

    <path>/_versions/<version>/part-*      data files of one version
    <path>/_commits/<version>              empty marker, written last

Writers write a complete new version and only then add its commit marker, so
a run that fails part-way leaves the previous version as the current one and
readers never see a half-written table.  Readers take the newest committed
version.  Old versions are left in place for the storage's retention policy.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from lakeforge.session import new_run_id


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table ``<root>/<name>.parquet`` (any Hadoop URI)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_merged(spark: SparkSession, *paths: str) -> DataFrame:
    """Parquet files of different columns as one table; a column that a file lacks is NULL there.

    Spark reads the files' schemas in parallel.  Columns of one name but different types are an error.
    """
    return spark.read.option("mergeSchema", True).parquet(*paths)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def _committed_versions(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, f"{path.rstrip('/')}/_commits")
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def current_version(spark: SparkSession, path: str) -> str | None:
    """Newest committed version of a published table, or None."""
    versions = _committed_versions(spark, path)
    return versions[-1] if versions else None


def publish(df: DataFrame, path: str, fmt: str = "parquet", version: str | None = None,
            partition_by: tuple[str, ...] = (), options: dict[str, str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``path`` and commit it.

    Returns the committed version id.  If the write fails no marker is
    written and the previous version stays current.
    """
    spark = df.sparkSession
    version = version or new_run_id()
    target = f"{path.rstrip('/')}/_versions/{version}"
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    fs, marker = _fs(spark, f"{path.rstrip('/')}/_commits/{version}")
    fs.create(marker, False).close()
    return version


def version_path(path: str, version: str) -> str:
    return f"{path.rstrip('/')}/_versions/{version}"


def read_published(spark: SparkSession, path: str, fmt: str = "parquet",
                   schema: str | None = None, version: str | None = None) -> DataFrame:
    """Scan the current (or a given) committed version of a published table."""
    version = version or current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version of table {path}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version_path(path, version))


def snapshot_fingerprint(spark: SparkSession, root: str, names: tuple[str, ...], salt: str) -> str:
    """Short digest of the input tables' files (path, size, modification time) and ``salt``.

    Outputs derived from a snapshot (a trained model, a stream's sink and
    checkpoint) are keyed by it, so a rerun on unchanged inputs reuses them.
    """
    jvm = spark.sparkContext._jvm
    parts = [salt]
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for st in fs.listStatus(path):
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("|".join(sorted(parts)).encode()).hexdigest()[:20]
