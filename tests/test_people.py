"""Persons on records made up for the test: long chains, a shared address, and identities without links."""

from __future__ import annotations

from mercato.operators.people import person_identities, record_links


def test_chains_join_identities(spark):
    visits = [("v1", "7"), ("v1", "7"), ("v2", " Ann@X.test "), ("v3", None), (None, "9"), ("  ", "8"), ("v4", "  ")]
    pages = spark.createDataFrame(visits, "anonymous_id string, user_id string")
    customers = spark.createDataFrame([(7, "ann@x.test"), (10, None), (None, "lone@x.test")], "customer_id long, email string")
    orders = spark.createDataFrame([(11, "ANN@x.test"), (9, "c0@x.test")], "customer_id long, email string")
    # Contacts c0 to c39 in one chain of addresses, in an order that doesn't follow it.
    chain = [(f"ct-{i // 2}", f"c{(i + 1) // 2}@x.test") for i in range(80)]
    contacts = spark.createDataFrame(chain[::-1], "contact_id string, contact_email string")
    got = {r["identity"]: (r["identity_type"], r["person_id"]) for r in person_identities(record_links(pages, pages.limit(0), customers, orders, contacts)).collect()}
    ann = {i for i, (_, person) in got.items() if person == "customer:11"}
    assert ann == {"customer:11", "customer:7", "email:ann@x.test", "visitor:v1", "visitor:v2"}
    chained = {i for i, (_, person) in got.items() if person == "contact:ct-0"}
    assert chained == {"customer:9"} | {f"contact:{c}" for c, _ in chain} | {f"email:{e}" for _, e in chain}
    alone = {i for i, (_, person) in got.items() if person == i} - {"customer:11", "contact:ct-0"}
    assert alone == {"visitor:v3", "visitor:v4", "customer:8", "customer:10", "email:lone@x.test"}
    assert all(kind == i.split(":")[0] for i, (kind, _) in got.items())
