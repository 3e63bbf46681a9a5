"""Test that the row key used to reassemble rows adds little size overhead."""

from pyspark.sql import functions as F

from namelink.operators.numbering import BUCKET_COLUMN, apply_with_row_key
from tests.support import rows


def test_bucket_ids_fit_in_three_bytes_and_partition_evenly(spark):
    bucketed = apply_with_row_key(
        spark.range(1_000_000),
        lambda keyed: keyed.withColumn("lot", F.col(BUCKET_COLUMN)),
    )
    partition_stats = rows(
        bucketed.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.min("lot"), F.max("lot")
        )
    )
    _, row_counts, min_bucket_ids, max_bucket_ids = zip(*partition_stats)
    assert min(min_bucket_ids) >= 0 and max(max_bucket_ids) < 1 << 24
    assert len(row_counts) > 1 and max(row_counts) < 1.05 * min(row_counts)
