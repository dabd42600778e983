"""Each stage of the corpus pipeline on a table without rows."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_take_a_table_without_rows(spark, small_dir, name, stage):
    none = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    found = stage(spark, none, small_dir)
    assert found.count() == 0
    assert name == "packing" or found.dtypes == none.dtypes
