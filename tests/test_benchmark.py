import datetime as dt

from pyspark.sql import functions as F

from tendero.functions.periods import month_label
from tendero.plans import benchmark


def test_each_form_is_computed_once_to_warm_up_and_count_and_three_times_for_its_time(spark, small, monkeypatch):
    runs = spark.sparkContext.accumulator(0)

    def counted(rows):
        def pass_on(batches):
            runs.add(1)
            yield from batches

        return rows.coalesce(1).mapInArrow(pass_on, rows.schema)

    forms = [("some", "a", lambda x: counted(x.catalog_product)), ("none", "a", lambda x: x.catalog_product.where("price < -1"))]
    monkeypatch.setattr(benchmark, "query_forms", lambda: forms)
    got = benchmark.run_suite(spark, small).collect()
    assert [tuple(r) for r in got] == [("some", "a", spark.read.parquet(f"{small}/catalog_product.parquet").count()), ("none", "a", 0)]
    assert runs.value == 4


def test_month_labels_of_all_years(spark):
    days = [dt.date(2024, 3, 9), dt.date(2024, 12, 1), dt.date(999, 1, 2), dt.date(1000, 10, 2), dt.date(9999, 12, 31)]
    rows = spark.createDataFrame([(d,) for d in days], "day date")
    labels = rows.select(month_label(F.col("day")), month_label(F.col("day"), "_")).collect()
    assert [tuple(r) for r in labels] == [(f"{d.year:04d}-{d.month:02d}", f"{d.year:04d}_{d.month:02d}") for d in days]
