"""SQL over views, on a question the library has no job for: orders of a branch by their last event."""

from __future__ import annotations

from orderlake.operators.sql import global_view_sql, temp_view_sql
from orderlake.sources import tables
from tests.helpers import write_tables
from tests.test_lifecycle import EDGE_HISTORY, EDGE_ORDERS

QUESTION = """
SELECT placed.branch, max_by(seen.status, seen.history_id) AS last_status, placed.order_id
FROM {0}placed JOIN {0}seen USING (order_id)
WHERE placed.branch IN ('north', 'west')
GROUP BY placed.branch, placed.order_id
ORDER BY placed.order_id"""

ANSWER = [("north", "delivered", 1), ("north", "new", 2), ("north", "intransit", 3), ("north", "delivered", 6),
          ("west", "delivered", 8), ("west", "delivered", 9)]


def test_questions_over_session_and_global_views(spark, scratch):
    root = write_tables(spark, scratch, shop_orders=EDGE_ORDERS, order_history=EDGE_HISTORY)
    views = {"placed": tables.shop_orders(spark, root), "seen": tables.order_history(spark, root)}
    assert [tuple(r) for r in temp_view_sql(spark, views, QUESTION.format("")).collect()] == ANSWER
    assert [tuple(r) for r in global_view_sql(spark, views, QUESTION.format("global_temp.")).collect()] == ANSWER
