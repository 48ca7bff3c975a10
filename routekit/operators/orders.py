"""Order eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routekit.config import DEFAULT, RouteConfig
from routekit.functions.codes import DATETIME_TEXT, norm, parse_datetime_text
from routekit.sqlref import view


def eligible_orders(orders: DataFrame, cfg: RouteConfig = DEFAULT) -> DataFrame:
    """Orders that may enter route reports.

    Drops duplicate invoices, cancelled and uncollected orders, and orders of
    excluded hubs.  Codes compare trimmed and case-insensitively; a NULL type,
    status or hub makes an order ineligible (three-valued logic).  The text
    confirmation time is parsed: ``confirmed`` is true only for a real
    date-time, and the zero date '0000-00-00 00:00:00' means not confirmed.
    """
    ts = parse_datetime_text("confirmed_at")
    return (
        orders.where(
            ~norm("order_type").isin(*cfg.excluded_order_types)
            & ~norm("status").isin(*cfg.excluded_statuses)
            & ~F.col("hub_id").isin(*cfg.excluded_hubs)
        )
        .select(
            "order_id",
            "hub_id",
            F.coalesce(ts.isNotNull(), F.lit(False)).alias("confirmed"),
            ts.alias("confirmed_at"),
        )
    )


DATETIME_TEXT_SQL = DATETIME_TEXT.strip("^$")

ELIGIBLE_ORDERS_SQL = view("eligible_orders", f"""
SELECT order_id, hub_id,
       coalesce(regexp_full_match(confirmed_at, '{DATETIME_TEXT_SQL}')
                AND try_cast(confirmed_at AS TIMESTAMP) IS NOT NULL, false) AS confirmed,
       CASE WHEN regexp_full_match(confirmed_at, '{DATETIME_TEXT_SQL}')
            THEN try_cast(confirmed_at AS TIMESTAMP) END AS confirmed_at
FROM shipment_orders
WHERE lower(trim(order_type)) <> 'nfduplicada'
  AND lower(trim(status)) NOT IN ('cancelado', 'nadacoletado')
  AND hub_id <> 44
""")
