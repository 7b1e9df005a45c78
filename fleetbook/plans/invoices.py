"""Invoice line items: extended, tax and total amounts in floating point,
as the invoicing tables store them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetbook.functions.money import line_amounts


def invoice_line_amounts(lines: DataFrame) -> DataFrame:
    """``lines`` has line_item_id, invoice_id, quantity, unit_price and a
    nullable tax_rate. Tax is NULL when the rate is; the total treats a NULL
    rate as 0."""
    extended, tax, total = line_amounts("quantity", "unit_price", "tax_rate")
    return lines.select("line_item_id", "invoice_id", "quantity", "unit_price", "tax_rate",
                        extended.alias("extended_amount"), tax.alias("tax_amount"),
                        total.alias("total_amount"))


INVOICE_LINE_AMOUNTS_SQL = """
SELECT line_item_id, invoice_id, quantity, unit_price, tax_rate,
       CAST(quantity AS DOUBLE) * CAST(unit_price AS DOUBLE) AS extended_amount,
       CAST(quantity AS DOUBLE) * CAST(unit_price AS DOUBLE) * CAST(tax_rate AS DOUBLE) AS tax_amount,
       CAST(quantity AS DOUBLE) * CAST(unit_price AS DOUBLE) * (1 + coalesce(CAST(tax_rate AS DOUBLE), 0)) AS total_amount
FROM line_items
"""
