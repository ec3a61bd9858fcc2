import datetime as dt
import json

import pytest

from shopcast.operators import sales
from tests.frames import close


def _rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _replay_carts(events):
    seen, carts = set(), {}
    for e in sorted(events, key=lambda e: (e["ts"], e["event_id"])):
        if e["event_id"] in seen:
            continue
        seen.add(e["event_id"])
        cart = carts.setdefault(e["cart_id"], {})
        pid, act = e["product_id"], e["action"]
        if act != "clear" and (pid is None or (act in ("add", "set") and e["quantity"] is None)):
            continue
        if act == "clear":
            cart.clear()
        elif act == "remove":
            cart.pop(pid, None)
        elif act == "add":
            if pid in cart:
                cart[pid][0] += e["quantity"]
            else:
                cart[pid] = [e["quantity"], e["price"]]
        elif act == "set" and pid in cart:
            if e["quantity"] <= 0:
                del cart[pid]
            else:
                cart[pid][0] = e["quantity"]
    return carts


def _cart_lines(carts):
    return {(c, p): (q, pr) for c, lines in carts.items() for p, (q, pr) in lines.items()}


def _check_out(cart, catalog):
    """Outcome of one replayed cart, whose lines are in the order of their creation."""
    def stocked(pid, q):
        return "unknown_product" if pid not in catalog else "insufficient_stock" if catalog[pid][1] < q else None

    for rule in (stocked, lambda pid, q: "invalid_item" if q < 1 or cart[pid][1] is None or cart[pid][1] < 0 else None):
        for pid, (q, _) in cart.items():
            if rule(pid, q):
                return False, rule(pid, q), pid, None, None
    items = tuple((catalog[pid][0], q, price) for pid, (q, price) in cart.items())
    return True, None, None, items, sum(price * q for _, q, price in items)


def _replay_catalog(snapshot, changes):
    rows = {r["id"]: dict(r, updated_at=None) for r in snapshot}
    seen = set()
    for e in sorted(changes, key=lambda e: (e["ts"], e["event_id"])):
        if e["event_id"] in seen:
            continue
        seen.add(e["event_id"])
        op, pid = e["op"], e["product_id"]
        if op in ("insert", "update") and ((e["price"] is not None and e["price"] < 0)
                                           or (e["stock"] is not None and e["stock"] < 0)):
            continue
        ts = e["ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        if op == "insert" and pid not in rows:
            rows[pid] = {"id": pid, "stock_code": None, "name": e["name"],
                         "description": e["description"] if e["description"] is not None else "",
                         "price": e["price"] if e["price"] is not None else 0.0,
                         "stock": e["stock"] if e["stock"] is not None else 0,
                         "image_data": e["image_data"],
                         "created_at": ts.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00",
                         "updated_at": ts}
        elif op == "update" and pid in rows:
            row = rows[pid]
            for f in ["name", "description", "price", "stock"]:
                if e[f] is not None:
                    row[f] = e[f]
            if e["remove_image"]:
                row["image_data"] = None
            elif e["image_data"] is not None:
                row["image_data"] = e["image_data"]
            row["updated_at"] = ts
        elif op == "delete":
            rows.pop(pid, None)
    return rows


def test_stock_cover_window_name_match_and_current_stock(spark):
    from shopcast.operators import sales

    # Made-up catalog: "Mug" twice (the earliest created wins), "Lamp" never sold.
    products = spark.createDataFrame([
        ("p1", "Mug", 40, "2024-01-01T00:00:00Z"), ("p2", "Mug", 5, "2024-02-01T00:00:00Z"),
        ("p3", "Lamp", 7, "2024-01-01T00:00:00Z"), ("p4", "Pen", 9, "2024-01-01T00:00:00Z")],
        "id string, name string, stock int, created_at string")
    current = spark.createDataFrame([("p1", 30)], "product_id string, current_stock bigint")

    def items(*pairs):
        return json.dumps([{"name": n, "quantity": q, "price": 1.0} for n, q in pairs])

    # Made-up orders: the newest completed one (10 March) ends a 10-day window.
    orders = spark.createDataFrame([
        ("o1", "Completado", items(("Mug", 4), ("Pen", 3)), "2024-03-10T09:00:00Z"),
        ("o2", "Completado", items(("Mug", 2), ("Mug", -1)), "2024-03-01T23:59:59Z"),
        ("o3", "Completado", items(("Mug", 100)), "2024-02-29T12:00:00Z"),   # before
        ("o4", "Pendiente", items(("Pen", 50)), "2024-03-09T12:00:00Z"),      # not done
        ("o5", "Completado", "not json", "2024-03-05T12:00:00Z"),
        ("o6", "Completado", items(("Pen", 1)), "yesterday")],                 # no date
        "id string, status string, items string, created_at string")
    got = {r["product_id"]: r for r in sales.stock_cover(products, current, orders, 10).collect()}
    assert {k: (r["stock"], r["units_recent"]) for k, r in got.items()} == {
        "p1": (30, 6), "p2": (5, 0), "p3": (7, 0), "p4": (9, 3)}
    assert got["p1"]["daily_rate"] == pytest.approx(0.6)
    assert got["p1"]["cover_days"] == pytest.approx(50.0)
    assert got["p4"]["cover_days"] == pytest.approx(30.0)
    assert got["p3"]["cover_days"] is None and got["p2"]["cover_days"] is None
    assert got["p1"]["window_start"] == dt.date(2024, 3, 1)
    assert got["p1"]["window_end"] == dt.date(2024, 3, 10)
