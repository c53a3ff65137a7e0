"""Corrections of stored facts whose quantity the feed later sent anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.keys import BROADCAST_ROWS, has_at_most
from martflow.operators.load import LOAD_FACTS_SQL, write_facts
from martflow.schemas import FACT_KEY
from martflow.session import stored


def last_quantities(lines: DataFrame) -> DataFrame:
    """The last quantity sent for each (order_id, product_id), and when: last_quantity, received_at.

    Lines without a quantity don't count; of lines received at the same time the smallest quantity does.
    """
    latest = F.max(F.struct("received_at", (-F.col("quantity").cast("long")).alias("negative")))
    return (lines.where("quantity IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL").groupBy(*FACT_KEY)
            .agg(latest.alias("latest"))
            .select(*FACT_KEY, (-F.col("latest.negative")).cast("int").alias("last_quantity"), "latest.received_at"))


def correct_quantities(spark: SparkSession, facts: DataFrame, lines: DataFrame, target: str,
                       broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Write ``facts`` with the last quantities sent to the new folder ``target``; return the corrections.

    A fact is corrected where its quantity is null or differs from the last one sent for its key.
    Its sale amount becomes that quantity times the fact's own price. All other facts and columns
    stay as they are, and a second run over the new table corrects nothing. With more than
    ``broadcast_rows`` lines, only the facts' keys and quantities are shuffled, to find the keys to
    correct; whole facts are shuffled only if there are more than ``broadcast_rows`` of these.
    """
    last = last_quantities(lines)
    differs = F.col("last_quantity").isNotNull() & ~F.col("quantity").eqNullSafe(F.col("last_quantity"))
    if not has_at_most(lines, broadcast_rows):
        last = stored(facts.select(*FACT_KEY, "quantity").join(last, FACT_KEY).where(differs).drop("quantity").distinct(),
                      "last-quantities")
    if has_at_most(last, broadcast_rows):
        last = F.broadcast(last)
    joined = facts.join(last, FACT_KEY, "left").withColumn("_differs", differs)
    new_total = (F.col("last_quantity") * F.col("product_price")).cast("decimal(18,2)")
    write_facts(joined.withColumns({"quantity": F.when(F.col("_differs"), F.col("last_quantity")).otherwise(F.col("quantity")),
                                    "total_sale": F.when(F.col("_differs"), new_total).otherwise(F.col("total_sale"))}),
                target, mode="errorifexists")
    return joined.where("_differs").select(
        *FACT_KEY, "order_date", F.col("quantity").alias("old_quantity"), F.col("last_quantity").alias("new_quantity"),
        F.col("total_sale").alias("old_total"), new_total.alias("new_total"), "received_at")


CORRECTED_QUANTITIES_SQL = f"""
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY received_at DESC, quantity) AS rn
                 FROM order_lines WHERE quantity IS NOT NULL) WHERE rn = 1
)
SELECT f.order_id, f.product_id, f.order_date, f.quantity AS old_quantity, l.quantity AS new_quantity,
       f.total_sale AS old_total, CAST(l.quantity * f.product_price AS DECIMAL(18,2)) AS new_total, l.received_at
FROM ({LOAD_FACTS_SQL}) f JOIN last l ON f.order_id = l.order_id AND f.product_id = l.product_id
WHERE f.quantity IS DISTINCT FROM l.quantity
"""
