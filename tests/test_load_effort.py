"""Tests that a load distributes its work evenly across cores."""

from cartwheel.plans import messages
from cartwheel.schemas import FACTS
from cartwheel.sources.star import ParquetStar
from tests.support import collect_column, create_messages_df, make_payload


def test_decode_partition_count_is_multiple_of_core_count(spark, tmp_path, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    load_slices = messages.load_slices

    def record_partition_count(partitioned_df, *args):
        partition_counts.append(partitioned_df.rdd.getNumPartitions())
        return load_slices(partitioned_df, *args)

    monkeypatch.setattr(messages, "load_slices", record_partition_count)
    user_ids = list(range(20 * cores))
    star = ParquetStar(spark, str(tmp_path))
    batch_df = create_messages_df(
        spark, [make_payload(user_id=user_id) for user_id in user_ids]
    )
    messages.load_messages(batch_df.repartition(cores + 1), star, "batch")
    assert partition_counts == [2 * cores]
    assert collect_column(star.read(FACTS), "user_id", order="evento_id") == user_ids
