"""Tests for the memory footprint of tree training as the row count grows."""

from panelcast.models.inputs import checkpoint_shards


def test_shard_size_stays_bounded_for_large_input(spark):
    sharded_df = checkpoint_shards(spark.range(1_000_000), "id", spread=2)
    shard_sizes = (
        sharded_df.selectExpr("spark_partition_id() AS shard")
        .groupBy("shard")
        .count()
        .collect()
    )
    assert sum(size for _, size in shard_sizes) == 1_000_000
    assert max(size for _, size in shard_sizes) < 255_000
