"""Check that results stay correct when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import asc, col, when

from tallyband.operators import balance, join, number_rows
from tallyband.sinks import workbooks
from tallyband.sinks.publishing import Publisher
from tests.compare import assert_rows

ROWS = 3_000

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def unreliable(spark):
    """Return a DataFrame whose tasks each fail once after emitting all rows. A third of the rows share a hot key."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test")

    skewed_df = spark.range(0, ROWS, 1, 4).withColumn(
        "k", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    return skewed_df.mapInArrow(fail_first_attempt, skewed_df.schema)


def test_row_numbers_have_no_gaps_or_duplicates(unreliable):
    assert_rows(
        number_rows(unreliable.select("id"), [asc("id")]),
        [(n + 1, n) for n in range(ROWS)],
    )


def test_salted_join_returns_each_row_exactly_once(spark, unreliable, monkeypatch):
    monkeypatch.setattr(balance, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(balance, "HOT_KEY_MIN_ROWS", 0)
    assert_rows(
        join(unreliable, spark.range(ROWS).toDF("k"), "k").select("id"),
        [(n,) for n in range(ROWS)],
    )


def test_publish_writes_each_row_exactly_once(spark, unreliable, tmp_path):
    publisher = Publisher(spark, tmp_path)
    publisher.publish(unreliable)
    assert_rows(publisher.read_latest().select("id"), [(n,) for n in range(ROWS)])


def test_retried_workbook_write_is_idempotent(spark, tmp_path, monkeypatch):
    original_write_file = workbooks.write_file

    def write_then_fail_first_attempt(*args):
        original_write_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test")

    monkeypatch.setattr(workbooks, "write_file", write_then_fail_first_attempt)
    workbooks.write_workbooks(
        spark.range(ROWS), str(tmp_path), [asc("id")], records_per_book=500
    )
    records = workbooks.read_workbooks(spark, str(tmp_path), [("id", "bigint")])
    assert_rows(records, [(n // 500 + 1, n % 500 + 2, n) for n in range(ROWS)])
