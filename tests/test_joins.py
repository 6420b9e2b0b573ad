import pytest
from pyspark.sql import functions as F

from reeltag.operators import joins
from reeltag.operators.joins import LookupTable, salted_join
from tests.helpers import create_df, get_physical_plan, collect_sorted


@pytest.fixture
def unaided(spark, monkeypatch):
    """Return a session with auto-broadcast and AQE disabled, and salting set to 50 rows per salt."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def make_skewed_inputs(spark):
    skewed_key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") > 9, F.col("id") % 400
    )
    skewed_df = spark.range(4000).withColumn("key", skewed_key)
    return skewed_df, create_df(
        spark, [(key, str(key)) for key in range(300)], "key bigint, found string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(unaided, how):
    skewed_df, lookup_df = make_skewed_inputs(unaided)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert collect_sorted(
        salted_join(skewed_df, lookup_df, ["key"], "id", how)
    ) == collect_sorted(expected_df)


def test_salted_join_distributes_hot_key_across_partitions(unaided):
    skewed_df, lookup_df = make_skewed_inputs(unaided)
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", "left")
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("found")).collect()
    )
    assert max(count for _, count in partition_counts) < 1000


def test_salted_join_distributes_duplicate_rows_across_partitions(unaided):
    duplicates_df = unaided.range(4000, numPartitions=40).select(
        (F.col("id") * 0).alias("key"), F.lit("same").alias("content")
    )
    joined_df = salted_join(
        duplicates_df, make_skewed_inputs(unaided)[1], ["key"], "content"
    )
    partition_counts = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 4000 and max(partition_counts) < 1500


def test_lookup_is_broadcast_only_within_size_threshold(unaided, monkeypatch):
    skewed_df, lookup_df = make_skewed_inputs(unaided)
    broadcast_join_df = LookupTable(lookup_df, ["key"]).join(skewed_df, "id")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    shuffle_join_df = LookupTable(lookup_df, ["key"]).join(skewed_df, "id")
    assert "hashpartitioning" not in get_physical_plan(broadcast_join_df)
    assert "SortMergeJoin" in get_physical_plan(shuffle_join_df)
    assert collect_sorted(broadcast_join_df) == collect_sorted(shuffle_join_df)
