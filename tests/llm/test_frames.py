import pytest
from pyspark.sql import functions as F

from riskloom.llm.frames import replicate_rows


@pytest.mark.parametrize("copies", [1, 1024, 1025, 3000])
def test_replicate_rows_assigns_unique_indices_with_literal_count(spark, copies):
    df = spark.range(2).toDF("identity").withColumn("copies", F.lit(copies))
    expected = [
        (row_id, copy_index) for row_id in range(2) for copy_index in range(copies)
    ]
    assert sorted(replicate_rows(df).collect()) == expected
