"""Orders whose recorded status changes contradict each other or the order itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.sources.tables import ORDER_STATUSES, Extracts

CREATED, PAID, SHIPPED, COMPLETED, CANCELLED = ORDER_STATUSES
CHANGES = (PAID, SHIPPED, COMPLETED, CANCELLED)


def _highest_rank(status: Column) -> Column:
    """The highest place in the order lifecycle, from 1; null if no status is in it."""
    return F.max(F.when(status.isin(*ORDER_STATUSES), F.array_position(F.array(*map(F.lit, ORDER_STATUSES)), status)))


def audit_status_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per order and problem. Exact repeats of a row count once.

    - ``unknown_order``: it has changes, but there is no such order;
    - ``bad_status``: a change to no known status; such changes count for none of the problems after ``before_order``;
    - ``before_order``: a change from before the order was placed;
    - ``repeated``: two changes to the same status;
    - ``skipped``: shipped but never paid, or completed but never shipped;
    - ``backwards``: a later status was first reached before an earlier one;
    - ``state_differs``: the changes end in another status than the order has.

    Both tables are summed per order before they meet, so a busy order costs no more than others in the join.
    """
    status, at = F.col("status"), F.col("changed_at")
    valid = F.coalesce(status.isin(*CHANGES), F.lit(False))
    per_id = changes.groupBy("order_id", "change_id", "status").agg(F.min("changed_at").alias("changed_at"))
    counts = [F.count_if(status == s).alias(f"n_{s}") for s in CHANGES]
    firsts = [F.min(F.when(status == s, at)).alias(f"at_{s}") for s in CHANGES]
    history = per_id.groupBy("order_id").agg(
        F.bool_or(~valid).alias("bad"), F.min("changed_at").alias("first_change"), _highest_rank(F.when(valid, status)).alias("reached"), *counts, *firsts
    )
    placed = orders.groupBy("order_id").agg(F.min("order_date").alias("placed"), _highest_rank(status).alias("rank"), F.lit(True).alias("known"))
    both = placed.join(history, "order_id", "full")
    n, first = (lambda s: F.coalesce(F.col(f"n_{s}"), F.lit(0))), (lambda s: F.col(f"at_{s}"))
    problems = {
        "unknown_order": F.col("known").isNull(),
        "bad_status": F.col("bad"),
        "before_order": F.col("first_change") < F.col("placed"),
        "repeated": F.greatest(*map(n, CHANGES)) > 1,
        "skipped": ((n(SHIPPED) > 0) & (n(PAID) == 0)) | ((n(COMPLETED) > 0) & (n(SHIPPED) == 0)),
        "backwards": F.coalesce(first(SHIPPED) < first(PAID), F.lit(False))
        | F.coalesce(first(COMPLETED) < first(SHIPPED), F.lit(False))
        | F.coalesce(first(COMPLETED) < first(PAID), F.lit(False)),
        "state_differs": F.coalesce(F.col("reached"), F.lit(1)) != F.col("rank"),
    }
    found = F.array_compact(F.array(*(F.when(holds, F.lit(name)) for name, holds in problems.items())))
    return both.select("order_id", F.explode(found).alias("problem"))


def run_audit_status_history(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return audit_status_history(x.purchase_order, x.order_status_change)


AUDIT_STATUS_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_status_change),
v AS (SELECT *, list_position(['PAID', 'SHIPPED', 'COMPLETED', 'CANCELLED'], status) AS step FROM c
  WHERE status IN ('PAID', 'SHIPPED', 'COMPLETED', 'CANCELLED')),
f AS (SELECT order_id, step, min(changed_at) AS t FROM v GROUP BY ALL),
o AS (SELECT order_id, min(order_date) AS placed,
  max(list_position(['CREATED', 'PAID', 'SHIPPED', 'COMPLETED', 'CANCELLED'], status)) AS rank FROM purchase_order GROUP BY order_id)
SELECT DISTINCT order_id, 'unknown_order' AS problem FROM c WHERE order_id NOT IN (SELECT order_id FROM o)
UNION SELECT order_id, 'bad_status' FROM c WHERE status IS NULL OR status NOT IN ('PAID', 'SHIPPED', 'COMPLETED', 'CANCELLED')
UNION SELECT order_id, 'before_order' FROM c JOIN o USING (order_id) WHERE changed_at < placed
UNION SELECT order_id, 'repeated' FROM v GROUP BY order_id, step HAVING count(DISTINCT change_id) > 1
UNION SELECT order_id, 'skipped' FROM f a WHERE step IN (2, 3) AND NOT EXISTS (FROM f b WHERE b.order_id = a.order_id AND b.step = a.step - 1)
UNION SELECT a.order_id, 'backwards' FROM f a JOIN f b ON a.order_id = b.order_id AND a.step < b.step AND b.step <= 3 AND b.t < a.t
UNION SELECT order_id, 'state_differs' FROM o LEFT JOIN (SELECT order_id, max(step) + 1 AS reached FROM v GROUP BY order_id) USING (order_id)
  WHERE rank IS NOT NULL AND coalesce(reached, 1) <> rank
"""
