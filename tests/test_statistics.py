import re

from shop_helpers import check_against_sql
from tendero.plans.analytics import TOP_CITIES_FOR_CATEGORY_SQL
from tendero.plans.statistics import (
    QUESTION_TABLES,
    run_plan_joins_from_statistics,
    run_store_table_statistics,
    statistics_session,
    store_question_tables,
    store_table_statistics,
    top_cities_from_catalog,
)


def test_a_column_of_nulls_and_a_second_run(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS statistics_test")
    spark.sql("SELECT 1 AS a, CAST(NULL AS STRING) AS b").write.mode("overwrite").saveAsTable("statistics_test.t")
    assert [tuple(r) for r in store_table_statistics(spark, "statistics_test", ["t"]).collect()] == [("t", "a", 1, 0, 1), ("t", "b", 1, 1, 0)]
    spark.sql("SELECT 2 AS a, 'x' AS b").write.mode("append").saveAsTable("statistics_test.t")
    assert [tuple(r) for r in store_table_statistics(spark, "statistics_test", ["t"]).collect()] == [("t", "a", 2, 0, 2), ("t", "b", 2, 1, 1)]
    spark.sql("DROP DATABASE statistics_test CASCADE")


def test_category_question_from_the_catalog_equals_sql(spark, folder):
    check_against_sql(run_plan_joins_from_statistics(spark, folder), folder, TOP_CITIES_FOR_CATEGORY_SQL)


def test_stored_statistics_change_the_join_order(spark, small):
    database, session = store_question_tables(spark, small), statistics_session(spark)

    def join_order():
        plan = top_cities_from_catalog(session, database)._jdf.queryExecution().optimizedPlan().toString()
        return re.findall(rf"Relation spark_catalog\.{database}\.(\w+)", plan)

    assert join_order() == list(QUESTION_TABLES)
    store_table_statistics(session, database, list(QUESTION_TABLES))
    # One category's products leave few lines, so these two are joined before lines meet orders and shoppers.
    order = join_order()
    assert abs(order.index("order_line") - order.index("catalog_product")) == 1, order
