import pytest
from pyspark.sql import functions as F

from lendscope.sources.tables import read_stored, replace_table, table_state


def test_failed_write_leaves_the_table(spark, tmp_path):
    path = str(tmp_path / "numbers")
    with pytest.raises(FileNotFoundError):
        read_stored(spark, path)
    replace_table(spark.range(10), path)
    # Some tasks write their rows before another one fails.
    failing = spark.range(0, 100, 1, 8).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(Exception, match="stop"):
        replace_table(failing, path)
    assert read_stored(spark, path).count() == 10


def test_table_replaced_by_what_was_read_from_it(spark, tmp_path):
    path = str(tmp_path / "numbers")
    replace_table(spark.range(10), path)
    for _ in range(2):
        replace_table(read_stored(spark, path).where("id > 2"), path)
    assert read_stored(spark, path).count() == 7
    assert replace_table(spark.range(0), path).count() == read_stored(spark, path).count() == 0


def test_plain_files_are_read_too(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "plain"))
    assert read_stored(spark, str(tmp_path / "plain")).count() == 3


def test_state_changes_with_the_files(spark, tmp_path):
    path = str(tmp_path / "plain")
    spark.range(3).write.parquet(path)
    before = table_state(spark.read.parquet(path))
    assert before == table_state(spark.read.parquet(path))
    spark.range(3).write.mode("append").parquet(path)
    assert before != table_state(spark.read.parquet(path))
