"""Small helpers for writing reference SQL (DuckDB dialect) of the analyses.

The reference SQL states what an analysis returns in plain SQL over the raw
tables; tests run it in DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations


def half_up(expr: str, digits: int) -> str:
    """Round half up as Spark does: through a decimal, so 0.145 gives 0.15."""
    return f"CAST(round(CAST(({expr}) AS DECIMAL(38, 12)), {digits}) AS DOUBLE)"


# Each transaction once.
TRANSACTIONS_CTE = "tx AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)"
