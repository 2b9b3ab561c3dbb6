"""Monetary amounts are exact 64-bit integers in whole currency units."""

# SQL for an order line's quantity times its own price. Two 32-bit factors cannot overflow a bigint.
LINE_TOTAL_SQL = "CAST(quantity AS bigint) * price"
