from tendero.plans.layouts import BUCKET_ROWS, bucket_count


def test_buckets_grow_in_number_and_not_in_size(spark):
    assert bucket_count(spark.range(5), spark.range(0)) == 8
    assert bucket_count(spark.range(5), spark.range(20 * BUCKET_ROWS + 1)) == 21
