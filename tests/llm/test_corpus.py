import pytest
from pyspark.sql import functions as F

from civiclake.llm.corpus import prefilter_by_hash, sample_training_rows


@pytest.mark.parametrize("count", [0, 30, 50_000])
def test_sample_returns_lowest_hash_rows_despite_null_ids(spark, count):
    df = spark.range(count).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id")
    assert (
        sample_training_rows(df, 100, "doc_id").collect()
        == df.orderBy(F.xxhash64("doc_id")).limit(100).collect()
    )


def test_prefilter_output_size_is_bounded(spark):
    for count in (10_000, 1_000_000):
        assert 100 <= prefilter_by_hash(spark.range(count), 100, "id").count() <= 400
