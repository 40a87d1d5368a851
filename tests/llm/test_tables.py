"""Tests for scratch table storage."""

import pyarrow.parquet as pq

from landfall.llm.tables import SHUFFLE_CLEANUP_CONF, store
from landfall.session import session_settings


def test_store_limits_row_group_size_and_preserves_session_config(spark):
    array_expr = "transform(sequence(1, 20000), n -> xxhash64(n, id)) AS numbers"
    with session_settings(spark, {"parquet.block.size": str(1 << 20)}):
        stored_df, count = store(
            spark.range(40, numPartitions=1).selectExpr(array_expr)
        )
    assert count == 40
    assert pq.read_metadata(stored_df.inputFiles()[0]).num_row_groups >= 5
    assert not any(spark.conf.get(key, None) for key in SHUFFLE_CLEANUP_CONF)
