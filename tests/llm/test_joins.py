import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from ordermill.llm import joins
from ordermill.llm.numbering import add_group_index
from tests.llm.plans import get_executed_plan
from tests.support import collect_sorted_rows


def make_skewed_df(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 50)
    return spark.range(6000, numPartitions=4).withColumn("key", key)


def test_broadcasts_small_lookup_table(spark):
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS value")
    assert "BroadcastHashJoin" in get_executed_plan(
        joins.join_lookup_table(make_skewed_df(spark), lookup_df, "key", ["id"])
    )


def test_large_lookup_salts_hot_key_and_matches_plain_join(spark, without_broadcasts):
    df = make_skewed_df(spark)
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS value")
    joined_df = joins.join_lookup_table(df, lookup_df, "key", ["id"])
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", "left")
    )
    partition_counts = (
        joined_df.filter("key = 0").groupBy(spark_partition_id()).count().collect()
    )
    assert max(row["count"] for row in partition_counts) < 500


def test_bloom_prefilter_drops_unmatched_rows_without_shuffle(spark, as_on_large_data):
    df = spark.range(50_000)
    lookup_df = spark.range(0, 50_000, 100)
    filtered_df = joins.bloom_prefilter(df, lookup_df, "id")
    assert "Exchange hashpartitioning" not in get_executed_plan(filtered_df)
    assert lookup_df.exceptAll(filtered_df).isEmpty() and filtered_df.count() < 550
    assert joins.bloom_prefilter(df, lookup_df.limit(0), "id").isEmpty()


@pytest.mark.parametrize("blocks", [joins.FILTER_BLOCKS, 1])
def test_inner_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, without_broadcasts, monkeypatch, blocks
):
    monkeypatch.setattr(joins, "FILTER_BLOCKS", blocks)
    df = make_skewed_df(spark)
    lookup_df = spark.range(0, 4000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.join_lookup_table(df, lookup_df, "key", ["id"], "inner")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key")
    )


def test_group_index_is_contiguous_and_independent_of_partitioning(
    spark, as_on_large_data
):
    def collect_indexed_rows(df):
        return collect_sorted_rows(
            add_group_index(df, "key", [col("id")], "place"), "key", "place", "id"
        )

    actual = collect_indexed_rows(make_skewed_df(spark))
    assert actual == collect_indexed_rows(make_skewed_df(spark).repartition(7))
    for key in (0, 1):
        indices = [index for group, index, _ in actual if group == key]
        assert indices == list(range(len(indices)))
