"""Accounts that probably belong to one person.

Two accounts are linked when they share an inbox (trimmed, lower-cased
email) or both a name and a city (trimmed, lower-cased; the city also
without accents). Groups are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.text import email_key, fold_label, trim_space
from tendero.operators.components import connected_components, star_edges
from tendero.session import checkpoint_root
from tendero.sources.tables import Extracts


def account_keys(shopper: DataFrame) -> DataFrame:
    """One row per distinct (account, email key, name key, city key)."""
    return shopper.select(
        "customer_id",
        email_key(F.col("email")).alias("email_key"),
        F.lower(trim_space(F.col("name"))).alias("name_key"),
        fold_label(F.col("city")).alias("city_key"),
    ).distinct()


def account_identity_components(shopper: DataFrame) -> DataFrame:
    """customer_id, group_id (smallest id in the group) and group_size for every distinct account."""
    checkpoint_root(shopper.sparkSession)
    # The keys feed both edge sets and the vertex list; the folding helper runs once.
    keys = account_keys(shopper).checkpoint(eager=True)
    edges = star_edges(keys, ["email_key"], "customer_id").unionByName(
        star_edges(keys, ["name_key", "city_key"], "customer_id")
    )
    accounts = keys.select("customer_id").distinct()
    groups = connected_components(accounts, edges, "customer_id")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        "customer_id", F.col("component").alias("group_id"), "group_size"
    )


def run_account_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    return account_identity_components(Extracts(spark, folder).shopper)
