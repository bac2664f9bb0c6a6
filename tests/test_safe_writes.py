"""Publishing when something goes wrong: leftover folders, failed writes, names that cannot move, crashes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidydesk.operators import quality
from tidydesk.plans import refresh
from tidydesk.schemas import CUSTOMER_COLUMNS
from tidydesk.sources import storage
from tidydesk.sources.storage import read_table, write_table

MODEL_TABLES = ("customers", "complaints", "rejects")


def test_write_ignores_a_leftover_folder_and_changes_schema(spark):
    warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    os.makedirs(os.path.join(warehouse, "leftover"))
    assert write_table(spark.range(3), "leftover").count() == 3
    old = read_table(spark, "leftover")
    assert write_table(spark.range(5), "leftover").count() == 5
    assert old.count() == 3
    assert write_table(spark.range(2).withColumn("x", F.lit("a")), "leftover").columns == ["id", "x"]


def _model(spark, n: int, key: str = "customerId"):
    customers = spark.range(n).select(*[F.col("id").cast("string").alias(c) for c in CUSTOMER_COLUMNS])
    complaints = customers.withColumn("logDate", F.lit(dt.date(2025, 1, 1)))
    return customers, complaints, spark.range(n)


def test_failed_publish_keeps_the_previous_model(spark):
    refresh.publish_tables(spark, *_model(spark, 4), "safe_model")
    customers, complaints, rejects = _model(spark, 9)
    failing = rejects.select(F.raise_error(F.lit("disk full")).cast("long").alias("id"))
    with pytest.raises(Exception, match="disk full"):
        refresh.publish_tables(spark, customers, complaints, failing, "safe_model")
    with pytest.raises(quality.ConstraintViolation):
        refresh.publish_tables(spark, customers.unionByName(customers), complaints, rejects, "safe_model")
    assert [read_table(spark, t, "safe_model").count() for t in MODEL_TABLES] == [4, 4, 4]


@pytest.mark.parametrize("broken", MODEL_TABLES)
def test_failure_while_names_move_keeps_the_previous_model(spark, monkeypatch, broken):
    namespace = f"switch_{broken}"
    refresh.publish_tables(spark, *_model(spark, 4), namespace)
    move = storage.point_table

    def fail_once(spark_, name, namespace_, path):
        if name == broken:
            monkeypatch.setattr(storage, "point_table", move)
            raise OSError("catalog is down")
        move(spark_, name, namespace_, path)

    monkeypatch.setattr(storage, "point_table", fail_once)
    with pytest.raises(OSError, match="catalog is down"):
        refresh.publish_tables(spark, *_model(spark, 9), namespace)
    assert [read_table(spark, t, namespace).count() for t in MODEL_TABLES] == [4, 4, 4]
    assert storage.finish_switches(spark, namespace) == 0


def test_first_publish_that_fails_leaves_no_table(spark, monkeypatch):
    move = storage.point_table

    def fail_once(spark_, name, namespace_, path):
        if name == "rejects":
            monkeypatch.setattr(storage, "point_table", move)
            raise OSError("catalog is down")
        move(spark_, name, namespace_, path)

    monkeypatch.setattr(storage, "point_table", fail_once)
    with pytest.raises(OSError):
        refresh.publish_tables(spark, *_model(spark, 2), "switch_first")
    assert not spark.sql("SHOW TABLES IN switch_first").collect()


def test_next_run_finishes_a_switch_after_a_crash(spark, monkeypatch):
    refresh.publish_tables(spark, *_model(spark, 4), "crashed_model")
    move = storage.point_table

    def crash(spark_, name, namespace_, path):
        if name != "customers":
            raise SystemExit("the machine is gone")
        move(spark_, name, namespace_, path)

    # When the process dies, the old names do not come back and the record stays.
    monkeypatch.setattr(storage, "point_table", crash)
    monkeypatch.setattr(storage.files, "remove", lambda *_: None)
    with pytest.raises(SystemExit):
        refresh.publish_tables(spark, *_model(spark, 9), "crashed_model")
    monkeypatch.undo()
    assert storage.finish_switches(spark, "crashed_model") == 1
    assert [read_table(spark, t, "crashed_model").count() for t in MODEL_TABLES] == [9, 9, 9]
    assert storage.finish_switches(spark, "crashed_model") == 0


def test_repeated_writes_free_their_old_folders(spark):
    warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    for n in range(6):
        assert write_table(spark.range(n), "often_written").count() == n
    left = [name for name in os.listdir(os.path.join(warehouse, "files")) if name.startswith("often_written-")]
    assert len(left) == 1 + storage.KEPT_FOLDERS


def test_a_table_with_files_of_its_own_is_not_replaced(spark):
    spark.range(3).write.saveAsTable("kept_by_its_owner")
    with pytest.raises(storage.TableInUse):
        write_table(spark.range(2).withColumn("x", F.lit("a")), "kept_by_its_owner")
    assert read_table(spark, "kept_by_its_owner").count() == 3


def test_equal_rows_without_id_get_ids_of_their_own(spark):
    row = {c: "x" for c in CUSTOMER_COLUMNS} | {"customerId": None}
    table = spark.createDataFrame([tuple(row.values())] * 3, ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS))
    ids = [r["customerId"] for r in quality.constrain_customers(table).collect()]
    assert len(set(ids)) == 3 and None not in ids
