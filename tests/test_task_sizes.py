"""Task count, not task size, must scale with the input, even in a session configured for small tables."""

import pytest

from tallyhouse.operators.sizing import bounded_tasks, get_shuffle_partitions
from tallyhouse.session import overridden
from tests.support import stored_customer, stored_order


@pytest.fixture(autouse=True)
def one_shuffle_partition(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


def test_partitions_scale_with_input_and_session_config_is_restored(spark):
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        original_conf = spark.conf.getAll
        df = spark.range(2**30)
        with bounded_tasks(df):
            assert get_shuffle_partitions(df) == 4096
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1024"
        assert spark.conf.getAll == original_conf


def test_unknown_input_size_adds_no_partitions(spark):
    df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id bigint")
    with bounded_tasks(df):
        assert get_shuffle_partitions(df) == 1
