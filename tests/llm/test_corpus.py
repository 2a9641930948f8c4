import pytest

from rangeledger.llm.corpus import staged, write_order_id
from tests.support import rows_of

pytestmark = pytest.mark.concurrent


@pytest.mark.parametrize("file_rows", [0, 7])
def test_write_order_id_is_independent_of_file_read_order(spark, file_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", file_rows)
    # Spark reads the largest files first, so pad the rows to make the last files the largest.
    df = staged(
        session.range(0, 60, numPartitions=3).selectExpr(
            "id", "sequence(0, id * id) AS padding"
        )
    )
    order_ids, ids = zip(*rows_of(df.select(write_order_id(df).alias("place"), "id")))
    assert list(ids) == list(range(60)) and len(set(order_ids)) == 60


def test_write_order_id_follows_row_order_without_input_files(spark):
    df = spark.range(0, 10, numPartitions=3)
    assert [
        row_id
        for _, row_id in rows_of(df.select(write_order_id(df).alias("place"), "id"))
    ] == list(range(10))
