"""Double entries against brute force, gaps in sales by hand, and sales from two streams."""

from __future__ import annotations

import os
import random
from collections import Counter
from decimal import Decimal

import spokestar.queries as q
from spokestar.operators import staging
from spokestar.operators.gaps import sales_gaps_by_store
from spokestar.plans.deliveries import OrderDeliveries
from spokestar.schemas import feed_schema
from spokestar.sources.layers import LayerStore
from tests.fixtures import ORDER_ITEMS, day


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def plain_groups(rows) -> dict[int, int]:
    """Compare all rows with each other."""
    group = {row[0]: row[0] for row in rows}
    usable = [(i, zipcode, f"{first} {last}".strip(" ").lower()) for i, first, last, zipcode in rows if None not in (i, first, last, zipcode)]
    linked = set()
    for a in usable:
        for b in usable:
            if a[0] != b[0] and a[1] == b[1] and edits(a[2], b[2]) <= 2:
                linked |= {a[0], b[0]}
                old, new = sorted((group[a[0]], group[b[0]]))
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: group[i] for i in linked}


def test_gaps_by_hand(spark):
    orders = [(1, 1, 4, day("2016-01-01"), None, None, 1, 1), (2, 1, 4, day("2016-01-03"), None, None, 1, 1),
              (3, 1, 4, day("2016-01-04"), None, None, 2, 1), (7, 1, 4, day("2016-01-02"), None, None, None, 1),
              # Without lines this is no sale, but it is the last day.
              (50, 1, 4, day("2016-01-06"), None, None, 1, 1), (2, 1, 4, None, None, None, 3, 1)]
    stg = [staging.CLEANERS[feed](spark.createDataFrame(rows, feed_schema(feed))) for feed, rows in (("order_items", ORDER_ITEMS), ("orders", orders))]
    assert Counter(map(tuple, sales_gaps_by_store(*stg).collect())) == Counter([
        (1, day("2016-01-02"), day("2016-01-02"), 1), (1, day("2016-01-04"), day("2016-01-06"), 3), (2, day("2016-01-05"), day("2016-01-06"), 2)])


def test_deliveries_are_audited_against_all_earlier_ones(spark, scratch_dir):
    deliveries = [[1, 2, 2, 40_000, None], [2, 3, 40_000, -1, 0], [], [None], [1 << 40, 3, 3, -1, 32_768, 32_769]]
    seen, rows = set(), 0
    for ids in deliveries:
        table = spark.createDataFrame([(i,) for i in ids], "order_id bigint")
        ids = [i for i in ids if i is not None]
        known, rows = len(set(ids) & seen), rows + len(ids)
        seen |= set(ids)
        # A new store each time: all that is known comes from what was stored.
        assert OrderDeliveries(LayerStore(spark, scratch_dir)).audit(table) == {
            "row_count": len(ids), "new_orders": len(set(ids)) - known, "known_orders": known, "duplicate_count": rows - len(seen)}
