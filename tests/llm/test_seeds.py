import pytest
from pyspark.sql.functions import col, lit, struct, xxhash64

from tests.llm.corpus import make_edge_case_documents
from tests.rows import count_rows_per_partition
from tieout.llm import seeds
from tieout.llm.seeds import with_unique_seeds


def make_seeded_rows(docs):
    return docs.select(xxhash64("doc_id").alias("seed"), struct("*").alias("row"))


def test_only_duplicate_seeds_are_reassigned(spark):
    df = make_seeded_rows(make_edge_case_documents(spark))
    before = df.select("seed", "row.doc_id").collect()
    after = with_unique_seeds(df).select("seed", "row.doc_id").collect()
    assert len({seed for seed, _ in after}) == len(after) == len(before)
    assert [doc_id for _, doc_id in set(after) - set(before)] == [100, 100, 100]


def test_duplicate_rows_are_reseeded_deterministically_without_partition_skew(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(seeds, "RUN_BITS", 4)
    df = make_seeded_rows(spark.range(0, 3000, 1, 1).select(lit(7).alias("doc_id")))
    reseeded_df = with_unique_seeds(df)
    distinct_rows = set(reseeded_df.collect())
    assert (
        len(distinct_rows) == 3000 and max(count_rows_per_partition(reseeded_df)) < 1100
    )
    assert set(with_unique_seeds(df.repartition(5)).collect()) == distinct_rows


@pytest.mark.slow
def test_seeds_remain_unique_when_task_outputs_are_lost(
    spark, as_if_large, lost_outputs
):
    df = make_seeded_rows(
        spark.range(6000).select((col("id") % 3).alias("doc_id")).repartition(5)
    )
    rows = with_unique_seeds(df).collect()
    assert lost_outputs and len(set(rows)) == len(rows) == 6000
