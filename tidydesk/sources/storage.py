"""Table sinks and readers over the session catalog.

Each write goes to a new folder under the session's warehouse. Only when all of its files are there
does the catalog name move to them, so a failed write leaves the table as it was, and a query that
still reads the files of before can finish.

Several names move together. Before the first one moves, a switch record with the old and the new
folder of each name is stored. On a failure the old names come back. After a crash the record is
still there, and the next run finishes that switch before it starts its own. One run at a time may
write to a namespace.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidydesk.sources import files

log = logging.getLogger("tidydesk.storage")

# Folders that this run wrote, and those that each table stood for, oldest first. A table's older
# folders are removed once this many newer ones have replaced them, if this run wrote them.
_written: set[str] = set()
_replaced: dict[tuple[str, str], list[str]] = {}
KEPT_FOLDERS = 2
VIEW = "VIEW "


class TableInUse(RuntimeError):
    """Raised when a name belongs to a table that holds its own files, which replacing it would delete."""


def qualified(name: str, namespace: str | None) -> str:
    return f"`{namespace}`.`{name}`" if namespace else f"`{name}`"


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def write_files(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    bloom_filter_columns: Sequence[str] = (),
) -> str:
    """Write ``df`` as Parquet to a new folder of the warehouse and return the folder.

    ``partition_by`` lays out directories per value (for filters), ``sort_by`` orders rows inside
    each file so Parquet min/max statistics skip row groups, and ``bloom_filter_columns`` adds
    Parquet Bloom filters for point lookups.
    """
    path = f"{_warehouse(df.sparkSession)}/files/{name}-{uuid.uuid4().hex}"
    data = df.sortWithinPartitions(*partition_by, *sort_by) if (partition_by or sort_by) else df
    writer = data.write.partitionBy(*partition_by) if partition_by else data.write
    for c in bloom_filter_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)
    _written.add(path)
    return path


def table_place(spark: SparkSession, name: str, namespace: str | None) -> str | None:
    """What a name stands for: a table's folder, or ``VIEW`` and a view's text; None without either."""
    target = qualified(name, namespace)
    kind = _kind(spark, target)
    if not kind:
        return None
    facts = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {target}").collect()}
    return f"{VIEW}{facts['View Text']}" if kind == "VIEW" else facts["Location"]


def _kind(spark: SparkSession, target: str) -> str | None:
    """EXTERNAL, MANAGED or VIEW; None without such a table."""
    return spark.catalog.getTable(target).tableType if spark.catalog.tableExists(target) else None


def _drop_name(spark: SparkSession, target: str) -> None:
    """Drop a view, or a table whose files stay."""
    kind = _kind(spark, target)
    if kind:
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {target}")


def point_table(spark: SparkSession, name: str, namespace: str | None, path: str) -> None:
    """Make the catalog table ``name`` stand for the files in ``path``."""
    target = qualified(name, namespace)
    schema = spark.read.parquet(path).schema
    partitioned = bool(files.matching(spark, f"{path}/*=*"))
    same = _kind(spark, target) == "EXTERNAL" and spark.table(target).schema == schema
    if same and not partitioned and not any(c.isPartition for c in spark.catalog.listColumns(target)):
        spark.sql(f"ALTER TABLE {target} SET LOCATION '{path}'")
    else:
        _drop_name(spark, target)
        spark.catalog.createTable(target, path=path, source="parquet")
        if partitioned:
            spark.catalog.recoverPartitions(target)
    spark.catalog.refreshTable(target)


def _switches(spark: SparkSession, namespace: str | None) -> str:
    return f"{_warehouse(spark)}/switches/{namespace or spark.catalog.currentDatabase()}"


def finish_switches(spark: SparkSession, namespace: str | None) -> int:
    """Finish switches that a crashed run left half done; returns how many.

    A record is written only after all files are there and have passed their checks, so the names
    go on to the new folders; if one of these is gone since, all names go back to the old ones.
    A record that was cut off itself is ignored: no name had moved yet.
    """
    folder = _switches(spark, namespace)
    done = {path.removesuffix(".done") for path in files.matching(spark, f"{folder}/*.done")}
    left = [path for path in files.matching(spark, f"{folder}/*.json") if path.removesuffix(".json") not in done]
    for path in left:
        try:
            record = json.loads(files.read_text(spark, path))
        except ValueError:
            record = {"old": {}, "new": {}}
        complete = all(place.startswith(VIEW) or files.matching(spark, place) for place in record["new"].values())
        _point_all(spark, record["new" if complete else "old"], namespace)
        files.write_text(spark, path.removesuffix(".json") + ".done", "")
        log.warning("finished the switch of %s that an earlier run left", sorted(record["new"]))
    return len(left)


def _point_all(spark: SparkSession, places: dict[str, str | None], namespace: str | None) -> None:
    """Point each name to its folder or make its view; a name without a place is dropped."""
    for name, path in places.items():
        if path and path.startswith(VIEW):
            _drop_name(spark, target := qualified(name, namespace))
            spark.sql(f"CREATE VIEW {target} AS {path.removeprefix(VIEW)}")
        elif path:
            point_table(spark, name, namespace, path)
        else:
            _drop_name(spark, qualified(name, namespace))


def move_names(spark: SparkSession, places: dict[str, str], namespace: str | None = None) -> None:
    """Make each name of ``places`` stand for its new folder, or ``VIEW`` and a query: all of them or, on a failure, none."""
    if namespace:
        ensure_namespace(spark, namespace)
    finish_switches(spark, namespace)
    for name in places:
        if _kind(spark, target := qualified(name, namespace)) == "MANAGED":
            raise TableInUse(f"{target} holds its own files; drop or rename it first")
    old = {name: table_place(spark, name, namespace) for name in places}
    record = f"{_switches(spark, namespace)}/{uuid.uuid4().hex}.json"
    files.write_text(spark, record, json.dumps({"old": old, "new": places}))
    try:
        _point_all(spark, places, namespace)
    except BaseException:
        _point_all(spark, old, namespace)
        files.remove(spark, record)
        raise
    files.remove(spark, record)
    for name, path in old.items():
        _free_folders(spark, (_switches(spark, namespace), name), path)


def _free_folders(spark: SparkSession, table: tuple[str, str], replaced: str | None) -> None:
    """Remove a table's folders that were replaced long ago, if this run wrote them."""
    history = _replaced.setdefault(table, [])
    history += [path for path in _written if replaced and replaced.endswith(path.removeprefix("file:"))]
    while len(history) > KEPT_FOLDERS:
        path = history.pop(0)
        files.remove(spark, path)
        _written.discard(path)


def write_tables(tables: dict[str, DataFrame], namespace: str | None = None) -> None:
    """Save several tables, replacing those of their names: all of them or, on a failure, none."""
    spark = next(iter(tables.values())).sparkSession
    move_names(spark, {name: write_files(df, name) for name, df in tables.items()}, namespace)


def write_table(df: DataFrame, name: str, namespace: str | None = None) -> DataFrame:
    """Save ``df`` as a catalog table, replacing one of that name, and return the table as read back."""
    write_tables({name: df}, namespace)
    return read_table(df.sparkSession, name, namespace)


def read_table(spark: SparkSession, name: str, namespace: str | None = None) -> DataFrame:
    """Full scan of a stored table (filters and projections are pushed into the scan)."""
    return spark.table(qualified(name, namespace))


def work_folder(spark: SparkSession) -> str:
    """The shared folder for steps in between: ``spark.checkpoint.dir``, else the context's checkpoint folder,
    else, on one machine, a folder of the warehouse."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return (folder or f"{_warehouse(spark)}/work").rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet into the shared work folder and read it back.

    Spark then knows the size of the result and picks joins by it, and later branches prune columns
    and push filters into the files.
    """
    target = f"{work_folder(df.sparkSession)}/tidydesk-{uuid.uuid4().hex}"
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def for_every_task(stored: DataFrame, rows: int) -> DataFrame:
    """A stored table to be joined to tickets: sent whole to every task if it has at most ``rows`` rows.

    Spark's own limit is so low that a table of some megabytes makes it shuffle all tickets instead.
    """
    return F.broadcast(stored) if stored.count() <= rows else stored
