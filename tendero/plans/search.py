"""Substring search over shopper emails and product names through trigram postings.

The postings are derived tables: they go stale with each load and are
rebuilt by the layout refresh. A search answers exactly as a full scan does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.operators.trigrams import build_postings, gram_frequencies, trigram_search, write_postings
from tendero.session import work_dir
from tendero.sources.tables import Extracts

EMAIL_POSTINGS_SCHEMA = T.StructType([T.StructField("gram", T.StringType()), T.StructField("customer_id", T.LongType())])
NAME_POSTINGS_SCHEMA = T.StructType([T.StructField("gram", T.StringType()), T.StructField("product_id", T.LongType())])


def email_trigrams(shopper: DataFrame) -> DataFrame:
    """Grams of each shopper's email exactly as stored."""
    return build_postings(shopper, "customer_id", F.col("email"))


def product_name_trigrams(catalog: DataFrame) -> DataFrame:
    """Grams of each product's lower-cased name."""
    return build_postings(catalog, "product_id", F.lower(F.col("name")))


def search_emails(shopper: DataFrame, postings: DataFrame, needle: str = "customer123", frequencies: DataFrame | None = None) -> DataFrame:
    """Name and email of each distinct shopper row whose email contains ``needle``."""
    rows = trigram_search(shopper.distinct(), postings, needle, "customer_id", F.col("email"), frequencies)
    return rows.select("name", "email")


def search_product_names(
    catalog: DataFrame, postings: DataFrame, needle: str = "42", limit: int = 50, frequencies: DataFrame | None = None
) -> DataFrame:
    """Distinct products whose lower-cased name holds the lower-cased needle; first ``limit`` by id."""
    rows = trigram_search(catalog.distinct(), postings, needle.lower(), "product_id", F.lower(F.col("name")), frequencies)
    return rows.orderBy("product_id").limit(limit)


EMAIL_TRIGRAMS_SQL = """
SELECT DISTINCT substring(email, i, 3) AS gram, customer_id FROM (
  SELECT email, customer_id, unnest(generate_series(1, length(email) - 2)) AS i
  FROM shopper WHERE email IS NOT NULL AND length(email) >= 3)
"""

PRODUCT_NAME_TRIGRAMS_SQL = """
SELECT DISTINCT substring(t, i, 3) AS gram, product_id FROM (
  SELECT t, product_id, unnest(generate_series(1, length(t) - 2)) AS i
  FROM (SELECT lower(name) AS t, product_id FROM catalog_product) WHERE t IS NOT NULL AND length(t) >= 3)
"""


def _built(spark: SparkSession, postings: DataFrame, name: str, id_col: str, schema: T.StructType):
    out = work_dir(spark, name)
    write_postings(postings, f"{out}/postings", id_col)
    stored = spark.read.schema(schema).parquet(f"{out}/postings")
    gram_frequencies(stored).write.mode("errorifexists").parquet(f"{out}/frequencies")
    return stored, spark.read.parquet(f"{out}/frequencies")


def run_build_email_trigrams(spark: SparkSession, folder: str) -> DataFrame:
    stored, _ = _built(spark, email_trigrams(Extracts(spark, folder).shopper), "email_trigrams", "customer_id", EMAIL_POSTINGS_SCHEMA)
    return stored


def run_build_product_name_trigrams(spark: SparkSession, folder: str) -> DataFrame:
    stored, _ = _built(
        spark, product_name_trigrams(Extracts(spark, folder).catalog_product), "name_trigrams", "product_id", NAME_POSTINGS_SCHEMA
    )
    return stored


def run_trigram_search_emails(spark: SparkSession, folder: str, needle: str = "customer123") -> DataFrame:
    shopper = Extracts(spark, folder).shopper
    stored, freq = _built(spark, email_trigrams(shopper), "email_trigrams", "customer_id", EMAIL_POSTINGS_SCHEMA)
    return search_emails(shopper, stored, needle, freq)


def run_trigram_search_products(spark: SparkSession, folder: str, needle: str = "42", limit: int = 50) -> DataFrame:
    catalog = Extracts(spark, folder).catalog_product
    stored, freq = _built(spark, product_name_trigrams(catalog), "name_trigrams", "product_id", NAME_POSTINGS_SCHEMA)
    return search_product_names(catalog, stored, needle, limit, freq)
