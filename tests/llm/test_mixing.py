import math
from collections import Counter
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from tests.llm.corpus import make_edge_case_documents
from tests.rows import make_dataframe, count_rows_per_partition
from tieout.llm import queries
from tieout.llm.mixing import mix_sources, compute_sampling_rates


@pytest.fixture
def docs(spark):
    """Return nine-byte documents: 70% web, 20% books and 10% with a null source."""
    source = when(col("id") % 10 < 7, "web").when(col("id") % 10 < 9, "books")
    df = spark.range(20_000).select("id", lit("some text"), source)
    return df.toDF("doc_id", "text", "source")


def make_rates(spark, **rates_by_source):
    return make_dataframe(
        spark, "source string, rate double", list(rates_by_source.items())
    )


def collect_rates_by_source(*args, **kwargs):
    return dict(
        compute_sampling_rates(*args, **kwargs).select("source", "rate").collect()
    )


def test_sampling_rates_rescale_sources_to_target_proportions(docs):
    weights = {"web": 1, None: 3, "absent": 9}
    assert collect_rates_by_source(docs, weights, epochs=2) == pytest.approx(
        {"web": 5 / 7, "books": 0, None: 15}
    )
    assert collect_rates_by_source(docs, temperature=1) == pytest.approx(
        {"web": 1, "books": 1, None: 1}
    )
    assert set(collect_rates_by_source(docs, {}).values()) == {0}
    with pytest.raises(ValueError):
        compute_sampling_rates(docs, {"web": -1})


def test_mix_matches_target_weights_and_is_uniformly_shuffled(docs):
    mixed_df = mix_sources(
        docs, compute_sampling_rates(docs, {"web": 2, "books": 5, None: 3})
    )
    rows = mixed_df.select("row.source", "shuffle_key").collect()
    shuffle_keys = [key for _, key in rows]
    assert shuffle_keys == sorted(shuffle_keys) and len(rows) == pytest.approx(
        20_000, rel=0.03
    )
    for subset in (rows, rows[:3000], rows[-3000:]):
        proportions = {
            source: count / len(subset)
            for source, count in Counter(row[0] for row in subset).items()
        }
        assert proportions == pytest.approx(
            {"web": 0.2, "books": 0.5, None: 0.3}, abs=0.03
        )
    assert max(count_rows_per_partition(mixed_df)) < 0.27 * len(rows)


def test_copy_counts_follow_poisson_distribution(spark, docs):
    rows = (
        mix_sources(docs, make_rates(spark, web=1.5))
        .select("row.doc_id", "copy")
        .collect()
    )
    copy_counts = Counter(doc_id for doc_id, _ in rows)
    assert set(rows) == {
        (doc_id, copy) for doc_id, count in copy_counts.items() for copy in range(count)
    }
    observed = Counter(copy_counts.values()) | Counter({0: 14_000 - len(copy_counts)})
    for count in range(9):
        expected = 14_000 * math.exp(-1.5) * 1.5**count / math.factorial(count)
        assert abs(observed[count] - expected) < 4 * math.sqrt(expected) + 1


def test_poisson_sampling_is_numerically_stable_at_high_rates(spark, docs):
    mixed_df = mix_sources(
        docs.filter("doc_id < 1000"), make_rates(spark, books=2000.0)
    )
    counts = mixed_df.groupBy("row.doc_id").agg(F.count("*"), F.max("copy")).collect()
    assert all(count == max_copy + 1 for _, count, max_copy in counts)
    assert mean(count for _, count, _ in counts) == pytest.approx(2000, abs=12)
    assert variance(count for _, count, _ in counts) == pytest.approx(2000, rel=0.35)


def test_mix_depends_on_seed_but_not_partitioning(spark, docs):
    subset_df = docs.filter("doc_id < 300")
    rates_df = make_rates(spark, web=1.0)
    baseline = mix_sources(subset_df, rates_df).collect()
    assert mix_sources(subset_df.repartition(5), rates_df).collect() == baseline
    assert mix_sources(subset_df, rates_df, seed=1).collect() != baseline


@pytest.mark.parametrize("hot_key", [None, 7])
def test_hot_key_rows_are_sampled_independently_without_partition_skew(
    spark, docs, hot_key
):
    doc_id = when(col("doc_id") < 10_000, hot_key).otherwise(col("doc_id"))
    text = concat(lit("text "), col("doc_id") % 2)
    skewed_df = docs.withColumns({"doc_id": doc_id, "text": text})
    rates_df = make_rates(spark, web=0.5)
    mixed_df = mix_sources(skewed_df, rates_df)
    rows = mixed_df.collect()
    assert sum(row.row.doc_id == hot_key for row in rows) == pytest.approx(
        3500, rel=0.07
    )
    assert len({row.shuffle_key for row in rows}) == len(rows)
    assert max(count_rows_per_partition(mixed_df)) < 0.28 * len(rows)
    assert mix_sources(skewed_df.repartition(5), rates_df).collect() == rows


def test_edge_case_rows_preserve_all_columns(spark):
    docs = make_edge_case_documents(spark).withColumn(
        "source", when(col("doc_id") % 2 == 0, "even")
    )
    mixed_df = mix_sources(docs, compute_sampling_rates(docs, epochs=15)).select(
        "row.*"
    )
    assert mixed_df.dtypes == docs.dtypes
    assert set(mixed_df.select("doc_id", "text").collect()) == set(
        docs.select("doc_id", "text").collect()
    )


def test_query_plan_has_no_python_operators(spark, sample_tables, capsys):
    queries.mixed_sources(spark, sample_tables).explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "RDD")
    )


def test_empty_input(docs):
    empty_df = docs.filter("doc_id < 0")
    assert mix_sources(empty_df, compute_sampling_rates(empty_df)).count() == 0
