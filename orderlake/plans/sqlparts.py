"""SQL fragments shared by the reference SQL of several jobs (DuckDB dialect)."""

# silver: every (orders row, status event) pair of one order, in-transit dropped
SILVER_CTE = """silver AS (
    SELECT o.order_id, o.order_time, o.branch, h.history_id, h.status, h.updated_at,
           CAST(h.updated_at AS DATE) AS updated_day
    FROM shop_orders o JOIN order_history h ON o.order_id = h.order_id
    WHERE h.status IS NOT NULL AND h.status <> 'intransit')"""

# spans: every opening silver row paired with every delivered silver row of its order
SPANS_CTE = SILVER_CTE + """,
spans AS (
    SELECT s.order_id, s.history_id, s.branch, s.order_time AS start_time,
           d.updated_at AS end_time, date_diff('second', s.order_time, d.updated_at) AS secs
    FROM silver s JOIN silver d ON s.order_id = d.order_id
    WHERE s.status = 'new' AND d.status = 'delivered')"""


def rounded_mean_sql(total: str, n: str) -> str:
    """Exact mean days from an integer second sum, two decimals, halves away from zero."""
    return (f"CAST(sign({total}) * ((2 * abs({total}) + 864 * {n}) // (1728 * {n})) AS DOUBLE) / 100")
