"""Tests for atomic, exactly-once writes through the JDBC sink."""

import pytest
from py4j.protocol import Py4JJavaError

from tests.building import collect_sorted
from wakeline.sinks.jdbc import Database, configured_database
from wakeline.storage import tables


@pytest.fixture
def database(spark):
    with configured_database(spark) as temp_database:
        yield temp_database


def list_table_names(spark, database):
    subquery = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') listing"
    return [name for (name,) in collect_sorted(database.read(spark, subquery))]


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    original_copy, retries = Database._copy, []

    def copy_with_one_retry(self, table, rows, tasks):
        original_copy(self, table, rows, tasks)
        if not retries and not rows.isEmpty():
            retries.append(original_copy(self, table, rows.filter("id = 0"), tasks))

    monkeypatch.setattr(Database, "_copy", copy_with_one_retry)
    df = spark.range(40).selectExpr("nullif(id DIV 2, 7) AS id")
    database.append({"numbers": df})

    assert retries
    assert collect_sorted(
        database.read(spark, "numbers", split_by="id")
    ) == collect_sorted(df)
    assert list_table_names(spark, database) == ["NUMBERS"]


def test_constraint_violation_rolls_back_all_tables(spark, database):
    database._execute(spark, ['CREATE TABLE positives ("id" BIGINT CHECK ("id" > 0))'])
    with pytest.raises(Py4JJavaError, match="check constraint"):
        database.append({"numbers": spark.range(3), "positives": spark.range(3)})
    assert database.read(spark, "numbers").isEmpty()
    assert list_table_names(spark, database) == ["NUMBERS", "POSITIVES"]
