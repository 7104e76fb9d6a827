"""Check that results are unchanged when recomputed after executor loss."""

import pytest

from docshelf.operators.catalog import price_list
from docshelf.plans import embeddings, schemaless, search
from docshelf.sources.parquet import read_input


def lose_shuffle_files(spark):
    """Simulate executor loss by unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def unsaved_price_list(spark, data_dir):
    return price_list(read_input(spark, data_dir, "catalog_docs"))


@pytest.mark.parametrize(
    "job",
    [
        unsaved_price_list,
        schemaless.lookup_all_conditions,
        search.in_stock_substitutes,
        embeddings.product_variant_groups,
    ],
    ids=lambda job: job.__name__,
)
def test_result_is_unchanged_after_executor_loss(spark, odd_dir, job):
    result_df = job(spark, odd_dir)
    expected = sorted(map(repr, result_df.collect()))
    lose_shuffle_files(spark)
    assert not spark._jsc.getPersistentRDDs()
    assert sorted(map(repr, result_df.collect())) == expected
