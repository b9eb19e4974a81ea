"""Publishing runs: versions, failures and the audit table."""

from __future__ import annotations

from mercato.plans.warehouse import warehouse_build
from mercato.plans import commerce, crm


def test_the_whole_warehouse_is_published(spark, smallest):
    built = {r["object"]: (r["status"], r["row_count"]) for r in warehouse_build(spark, smallest).collect()}
    assert len(built) == 23
    assert {status for status, _ in built.values()} == {"success"}
    assert built["orders_fact"][1] == commerce.orders_fact(spark, smallest).count()
    assert built["deals_fact"][1] == crm.deals_fact(spark, smallest).count()
