"""Customers joined by their contacts, demand net of returns and prices in carts, each against a plain replay."""

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from shopcast.operators.customers import customers_of_orders, orders_by_contact
from shopcast.operators.groups import connected_groups
from shopcast.operators.returns import taken_back
from shopcast.plans import demand, store
from tests.frames import assert_same, close, duck


def _rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _roots(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


def test_groups_of_chains_stars_and_cycles(spark):
    rng = random.Random(4)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(70)]
    rng.shuffle(chain)
    star = [("s500", f"s{i:03}") for i in range(300)]
    random_pairs = [(f"r{rng.randrange(90):02}", f"r{rng.randrange(90):02}") for _ in range(70)]
    pairs = chain + star + random_pairs + [("x", "x"), ("y", None), (None, None)] + star[:5]
    got = connected_groups(spark.createDataFrame(pairs, "a string, b string"), "a", "b").collect()
    roots = _roots(chain + star + random_pairs)
    assert len(got) == len({r.value for r in got})
    assert {r.value: r.smallest for r in got} == {v: r for v, r in roots.items() if v != r}
    assert connected_groups(spark.createDataFrame([], "a string, b string"), "a", "b").collect() == []


def _expected_customers(orders):
    """Per smallest order id: e-mails, phones, number of orders, revenue; and each order's customer."""
    contacts, pairs = {}, []
    for o in orders:
        email, digits = o["customer_email"] or "", re.sub(r"[^0-9]", "", o["customer_phone"] or "")
        valid = re.fullmatch(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", email)
        contacts[o["id"]] = email.lower() if valid else None, digits[-9:] if len(digits) >= 9 else None
        pairs += [(o["id"], "~" + c) for c in contacts[o["id"]] if c] + [(o["id"], o["id"])]
    roots, expected = _roots(pairs), defaultdict(lambda: [set(), set(), 0, 0.0])
    for o in orders:
        customer = expected[roots[o["id"]]]
        for values, contact in zip(customer, contacts[o["id"]]):
            values |= {contact} - {None}
        customer[2] += 1
        customer[3] += o["total_amount"] if o["status"] == "Completado" else 0
    return expected, {o["id"]: roots[o["id"]] for o in orders}


def _assert_customers(customers, expected):
    got = {r.customer_id: r for r in customers}
    assert len(got) == len(customers) and got.keys() == expected.keys()
    for name, (emails, phones, n, revenue) in expected.items():
        r = got[name]
        assert (r.emails, r.phones, r.n_orders) == (sorted(emails), sorted(phones), n)
        assert close(r.completed_revenue, revenue, abs_=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customers_of_the_store(spark, data_root, folder, scratch):
    path = f"{data_root}/{folder}"
    expected, of_order = _expected_customers(_rows(duck(path), "SELECT * FROM store_orders"))
    _assert_customers(store.store_customers(spark, path, out=scratch).collect(), expected)
    written = spark.read.parquet(f"{scratch}/order_customers").collect()
    assert len(written) == len(of_order) and {r.order_id: r.customer_id for r in written} == of_order


def test_customers_share_contacts(spark):
    # Names, addresses and numbers are made up for the test.
    rng = random.Random(5)
    emails = [f"person{i}@example.com" for i in range(120)] + ["no address", "", None]
    phones = [f"9{i:08}" for i in range(120)] + ["12345", "", None]
    orders = []
    for i in range(150):
        email, phone = rng.choice(emails), rng.choice(phones)
        orders.append({"id": f"o{i:03}", "customer_email": email.upper() if email and i % 3 else email,
                       "customer_phone": f"+51 {phone[:3]} {phone[3:]}" if phone and i % 2 and len(phone) > 8 else phone,
                       "status": rng.choice(["Completado", "Pendiente"]), "total_amount": float(i)})
    schema = "id string, customer_email string, customer_phone string, status string, total_amount double"
    rows = [tuple(o.values()) for o in orders]
    expected, _ = _expected_customers(orders)
    assert max(n for _, _, n, _ in expected.values()) > 5
    _assert_customers(customers_of_orders(orders_by_contact(spark.createDataFrame(rows, schema))).collect(), expected)
    assert customers_of_orders(orders_by_contact(spark.createDataFrame([], schema))).collect() == []


def _take_back(events):
    """Units taken from each purchase; events are (ts, units), returns negative and first at a tie."""
    stack, taken = [], defaultdict(int)
    for ts, units in sorted(events, key=lambda e: (e[0], e[1] > 0)):
        if units > 0:
            stack.append([ts, units])
        while units < 0 and stack:
            part = min(-units, stack[-1][1])
            taken[stack[-1][0]] += part
            units += part
            stack[-1][1] -= part
            if not stack[-1][1]:
                stack.pop()
    return taken


def test_returns_of_a_busy_buyer(spark):
    rng = random.Random(8)
    bought = [("hot", t, rng.randint(1, 9)) for t in range(0, 3000, 2)] + [("b", 1, 3), ("c", 5, 2)]
    returned = [("hot", t, -rng.randint(1, 12)) for t in range(0, 3000, 3)] + [("b", 1, -2), ("c", 6, -9), ("d", 1, -1)]
    schema = "buyer string, ts int, units long"
    got = taken_back(spark.createDataFrame(bought, schema), spark.createDataFrame(returned, schema)).collect()
    expected = {(b, ts): n for b in "hot b c d".split()
                for ts, n in _take_back([e[1:] for e in bought + returned if e[0] == b]).items()}
    assert len(got) == len(expected) and {(r.buyer, r.ts): r.taken for r in got} == expected
    assert ("b", 1) not in expected and expected["c", 5] == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_net_demand_equals_replay(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    events, days = defaultdict(list), defaultdict(lambda: [0, 0])
    for code, customer, ts, units in duck(path).execute(f"""
            WITH {demand.CLEAN_LINES_CTE}, back AS (
              SELECT DISTINCT * EXCLUDE (loaded_at) FROM invoice_lines WHERE starts_with(InvoiceNo, 'C')
                AND Quantity < 0 AND CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL)
            SELECT StockCode, CustomerID, InvoiceDate AT TIME ZONE 'UTC', Quantity FROM clean
            UNION ALL SELECT StockCode, CustomerID, InvoiceDate AT TIME ZONE 'UTC', Quantity FROM back""").fetchall():
        events[code, customer].append((ts, units))
        if units > 0:
            days[code, ts.date()][0] += units
    for (code, _), of_buyer in events.items():
        for ts, n in _take_back(of_buyer).items():
            days[code, ts.date()][1] += n
    got = demand.net_demand(spark, path).collect()
    assert len(got) == len(days) and sum(r.returned_quantity for r in got) > 0
    assert {(r.stock_code, r.day): (r.quantity, r.returned_quantity, r.net_quantity) for r in got} == {
        k: (q, b, q - b) for k, (q, b) in days.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_net_demand_equals_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(demand.net_demand(spark, path), duck(path), demand.NET_DEMAND_SQL, key=["stock_code", "day"])
