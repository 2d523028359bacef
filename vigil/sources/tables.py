"""Reading input tables and publishing summary tables."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from vigil.sources.store import path_exists, remove_own_folder, subfolders


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and column choices reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_messages(
    spark: SparkSession, data_dir: str | None, name: str = "scored_messages", fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Full scan of the appended message store (every written version).

    Parquet in ``data_dir`` by default; any other connector through ``fmt``
    and ``options`` (for a Cassandra table, its keyspace and table names).
    """
    if fmt == "parquet":
        return read_table(spark, data_dir, name)
    return spark.read.format(fmt).options(**(options or {})).load()


#: How many versions of a published table stay, so that running readers can finish.
KEPT_VERSIONS = 3

_WRITTEN: dict[str, list[str]] = {}


def _write_version(df: DataFrame, path: str) -> str:
    version = f"{path.rstrip('/')}/version-{time.time_ns():020d}"
    df.write.parquet(version)
    return version


def _keep_last_versions(spark: SparkSession, path: str, version: str) -> None:
    own = _WRITTEN.setdefault(path.rstrip("/"), [])
    own.append(version)
    while len(own) > KEPT_VERSIONS:
        remove_own_folder(spark, own.pop(0))


def publish_table(df: DataFrame, path: str | None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Replace a published table whole and return it as read back.

    A Parquet table is a folder of versions. The new one is written beside the
    others and counts once it is complete, so readers never see half a table
    (:func:`read_published`). Of the versions that this run has written, the
    last ``KEPT_VERSIONS`` stay.
    For a keyed store such as Cassandra pass ``fmt`` and ``options``
    (including its truncate confirmation); ``path`` is then unused.
    """
    spark = df.sparkSession
    if fmt == "parquet":
        version = _write_version(df, path)
        _keep_last_versions(spark, path, version)
        return spark.read.schema(df.schema).parquet(version)
    df.write.format(fmt).options(**(options or {})).mode("overwrite").save()
    return spark.read.format(fmt).options(**(options or {})).load()


def publish_without(spark: SparkSession, path: str, gone: DataFrame, on: list[str]) -> None:
    """Republish a table without the rows of ``gone``, and remove the versions that this run wrote before.

    Nothing happens if no table is published at ``path``. Who still reads an earlier version must start again.
    """
    if not any(name.startswith("version-") for name in subfolders(spark, path)):
        return
    publish_table(read_published(spark, path).join(gone, on, "left_anti"), path)
    own = _WRITTEN[path.rstrip("/")]
    while len(own) > 1:
        remove_own_folder(spark, own.pop(0))


def read_published(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The last complete version of a published Parquet table."""
    root = path.rstrip("/")
    for name in sorted(subfolders(spark, root), reverse=True):
        if name.startswith("version-") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            reader = spark.read.schema(schema) if schema else spark.read
            return reader.parquet(f"{root}/{name}")
    raise FileNotFoundError(f"no published table at {path}")


def _published_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """The version of each table that belongs to the published state; none before the first one."""
    if not subfolders(spark, f"{root}/state"):
        return {}
    return {row["table_name"]: row["version"] for row in read_published(spark, f"{root}/state", "table_name STRING, version STRING").collect()}


def publish_tables(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Replace several published tables below ``root`` at once, and return them as read back.

    New versions are written beside the old ones, as concurrent jobs. Then one small table that names
    the version of every table is published; readers go by it (:func:`read_published_tables`),
    so they see all of the new tables or none, and a publish that breaks off shows
    nowhere. Tables that aren't given stay as they are. One publisher may write below a root at a time.
    """
    root, spark = root.rstrip("/"), next(iter(tables.values())).sparkSession
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        versions = dict(zip(tables, pool.map(lambda name: _write_version(tables[name], f"{root}/{name}"), tables)))
    state = _published_versions(spark, root) | versions
    publish_table(spark.createDataFrame(sorted(state.items()), "table_name STRING, version STRING").coalesce(1), f"{root}/state")
    for name, version in versions.items():
        _keep_last_versions(spark, f"{root}/{name}", version)
    return {name: spark.read.schema(tables[name].schema).parquet(version) for name, version in versions.items()}


def read_published_tables(spark: SparkSession, root: str, schemas: dict[str, str]) -> dict[str, DataFrame]:
    """The tables that ``schemas`` names, all from one published state."""
    versions = _published_versions(spark, root.rstrip("/"))
    missing = sorted(set(schemas) - set(versions))
    if missing:
        raise FileNotFoundError(f"not published at {root}: {', '.join(missing)}")
    return {name: spark.read.schema(schema).parquet(versions[name]) for name, schema in schemas.items()}
