"""Training rows from order history: what was known of a customer on a day, and what came next.

Orders are summed once per customer and year between cut-offs.  Each sum then
counts at every later cut-off, so no order is repeated for each of them.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.sources.tables import read_table

CUT_OFFS = tuple(datetime.date(year, 1, 1) for year in range(1996, 2002))
DAYS_AHEAD = 90


def _sum_known(column: str) -> Column:
    """Sum without NULL and NaN; NULL if nothing is left."""
    return F.sum(F.when(~F.isnan(column), F.col(column)))


def reorder_training_table(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    regions: DataFrame,
    cut_offs: Sequence[datetime.date] = CUT_OFFS,
    days_ahead: int = DAYS_AHEAD,
) -> DataFrame:
    """One row per customer and cut-off (at midnight) with an order before it.

    ``regions`` names the region of each ``n_nationkey``.  ``reordered`` is 1 if the
    customer orders again less than ``days_ahead`` days after the cut-off.  Nothing
    else depends on orders from the cut-off on.
    """
    days = F.array(*[F.lit(d) for d in sorted(cut_offs)])
    at = F.col("o_orderdate")
    quantities = lines.groupBy("l_orderkey").agg(_sum_known("l_quantity").alias("l_quantity"))
    dated = orders.where(F.col("o_custkey").isNotNull() & at.isNotNull())
    known = dated.join(quantities, F.col("o_orderkey") == F.col("l_orderkey"), "left").select(
        F.col("o_custkey").alias("c_custkey"),
        "o_totalprice",
        "l_quantity",
        F.to_date(at).alias("day"),
        F.filter(days, lambda d: d > F.to_date(at)).alias("before"),
        F.filter(days, lambda d: (d <= F.to_date(at)) & (F.to_date(at) < F.date_add(d, days_ahead))).alias("after"),
    )
    periods = known.groupBy("c_custkey", "before", "after").agg(
        F.count("*").alias("n"),
        _sum_known("o_totalprice").alias("spent"),
        _sum_known("l_quantity").alias("quantity"),
        F.max("day").alias("latest"),
    )
    before = F.transform("before", lambda d: F.struct(d.alias("cut_off"), F.lit(True).alias("is_before")))
    after = F.transform("after", lambda d: F.struct(d.alias("cut_off"), F.lit(False).alias("is_before")))
    placed = periods.select("*", F.inline(F.concat(before, after)))
    earlier = {c: F.when(F.col("is_before"), F.col(c)) for c in ("n", "spent", "quantity", "latest")}
    history = placed.groupBy("c_custkey", "cut_off").agg(
        F.sum(earlier["n"]).alias("n_orders"),
        F.sum(earlier["spent"]).alias("spent"),
        F.sum(earlier["quantity"]).alias("quantity"),
        F.date_diff("cut_off", F.max(earlier["latest"])).alias("days_since_last"),
        F.max(F.when(F.col("is_before"), 0).otherwise(1)).alias("reordered"),
    )
    who = customers.join(F.broadcast(regions), F.col("c_nationkey") == F.col("n_nationkey"), "left")
    return who.join(history.where("n_orders > 0"), "c_custkey").select(
        "c_custkey", "cut_off", F.col("c_mktsegment").alias("segment"), "region",
        "n_orders", "spent", "quantity", "days_since_last", "reordered",
    )


def build_reorder_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers at the start of each year from 1996 to 2001, and whether they ordered again within 90 days."""
    nations, regions = read_table(spark, data_dir, "nation"), read_table(spark, data_dir, "region")
    named = nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey"))
    of_nation = named.groupBy("n_nationkey").agg(F.min("r_name").alias("region"))
    tables = (read_table(spark, data_dir, name) for name in ("customer", "orders", "lineitem"))
    return reorder_training_table(*tables, of_nation)


REORDER_TRAINING_SQL = """
WITH cut AS (SELECT CAST(make_date(y, 1, 1) AS DATE) AS cut_off FROM range(1996, 2002) t(y)),
lines AS (
    SELECT l_orderkey, sum(l_quantity) FILTER (WHERE NOT isnan(l_quantity)) AS quantity FROM lineitem GROUP BY 1
),
dated AS (
    SELECT o_custkey, o_orderdate, CASE WHEN NOT isnan(o_totalprice) THEN o_totalprice END AS price, quantity
    FROM orders LEFT JOIN lines ON o_orderkey = l_orderkey
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
)
SELECT c_custkey, cut_off, any_value(c_mktsegment) AS segment, any_value(r_name) AS region,
       count(*) FILTER (WHERE o_orderdate < cut_off) AS n_orders,
       sum(price) FILTER (WHERE o_orderdate < cut_off) AS spent,
       sum(quantity) FILTER (WHERE o_orderdate < cut_off) AS quantity,
       CAST(cut_off - max(CAST(o_orderdate AS DATE)) FILTER (WHERE o_orderdate < cut_off) AS INTEGER) AS days_since_last,
       CAST(bool_or(o_orderdate >= cut_off AND o_orderdate < cut_off + INTERVAL 90 DAY) AS INTEGER) AS reordered
FROM customer JOIN dated ON c_custkey = o_custkey CROSS JOIN cut
LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey
GROUP BY c_custkey, cut_off
HAVING count(*) FILTER (WHERE o_orderdate < cut_off) > 0
"""
