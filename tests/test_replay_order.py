"""The log replay and the daily balances against a plain walk over the same calls, one at a time."""

import datetime as dt
import hashlib
import random
import re
from decimal import Decimal

import pytest
from souk.plans.replay import replay_call_log
from souk.sources import calls as K
from tests.builders import call, frame, rows_of, tables

UTC = dt.timezone.utc
START = dt.datetime(2026, 12, 1, 9, tzinfo=UTC)
CENT = Decimal("0.01")


def derived(kind, call_id):
    h = hashlib.md5(f"{kind}\x01{call_id}".encode()).hexdigest()
    return "-".join([h[:8], h[8:12], h[12:16], h[16:20], h[20:]])


def slug_of(name):
    return re.sub(" +", "-", re.sub("[^a-z0-9_ -]", "", name.lower()))


class Shop:
    """The shop's state, changed by one call at a time."""

    def __init__(self, rows):
        self.products = {p["id"]: dict(p) for p in rows["products"]}
        self.checkouts = {c["id"]: dict(c, lines=[]) for c in rows["checkouts"]}
        for line in rows["order_lines"]:
            self.checkouts[line["checkout_id"]]["lines"].append(line)
        self.requests = {w["id"]: dict(w) for w in rows["withdrawal_requests"]}
        self.wallets = {w["seller_id"]: {k: Decimal(w[k]) for k in w if k != "seller_id"} for w in rows["seller_wallets"]}
        self.holds, self.days, self.clock = [], {}, dt.datetime(2026, 12, 1, tzinfo=UTC)
        self.sellers = {"ann": "s1", "bob": "s2"}
        self.owners = {"s1": "ann", "s2": "bob"}

    def wait(self, until):
        """Let the clock run: midnight closes a day, 01:00 releases escrow."""
        while self.clock + dt.timedelta(hours=1) <= until:
            self.clock += dt.timedelta(hours=1)
            if self.clock.hour == 1:
                for seller, amount, due in [h for h in self.holds if h[2] <= self.clock]:
                    self.wallets[seller]["pending_balance"] -= amount
                    self.wallets[seller]["available_balance"] += amount
                self.holds = [h for h in self.holds if h[2] > self.clock]
            if self.clock.hour == 0:
                self.days[self.clock.date() - dt.timedelta(days=1)] = {s: dict(w) for s, w in self.wallets.items()}

    def apply(self, row, body):
        self.wait(row["received_at"])
        getattr(self, ACTIONS[row["route"]])(row, body)

    def edit(self, row, body):
        product = self.products[body["id"]]
        if "name" in body and body["name"] != product["name"]:
            product["slug"] = slug_of(body["name"])
        product.update({k: Decimal(v) if k == "price" else v for k, v in body.items() if k != "id"})

    def moderate(self, row, body):
        for product in self.products.values():
            if row["actor_id"] == "boss" and product["slug"] == body["slug"]:
                product["status"] = "approved" if row["route"] == K.PRODUCT_APPROVE else "rejected"

    def cart(self, row, body):
        lines = []
        for item in body["items"]:
            product = self.products[item["product_id"]]
            if product["status"] != "approved" or product["stock_quantity"] < item["quantity"]:
                return
            subtotal = product["price"] * item["quantity"]
            fee = (subtotal * Decimal("0.1")).quantize(CENT, "ROUND_HALF_UP")
            lines.append({**item, "seller_id": product["seller_id"], "subtotal": subtotal, "seller_earning": subtotal - fee})
        self.checkouts[derived("checkout", row["call_id"])] = {
            "user_id": row["actor_id"], "payment_status": "pending", "gateway_reference": None, "lines": lines,
            "total_amount": sum(line["subtotal"] for line in lines)}

    def start(self, row, body):
        if body["checkoutId"] in self.checkouts:
            self.checkouts[body["checkoutId"]]["gateway_reference"] = body["reference"]

    def pay(self, row, body):
        checkout = self.checkouts.get(body["metadata"]["checkoutId"])
        if (not checkout or checkout["payment_status"] == "paid" or body["reference"] != checkout["gateway_reference"]
                or body["amount"] != checkout["total_amount"] * 100 or not checkout["lines"]):
            return
        checkout["payment_status"] = "paid"
        for line in checkout["lines"]:
            self.products[line["product_id"]]["stock_quantity"] -= line["quantity"]
            wallet = self.wallets[line["seller_id"]]
            wallet["pending_balance"] += Decimal(line["seller_earning"])
            wallet["lifetime_sales"] += Decimal(line["subtotal"])
            self.holds.append((line["seller_id"], Decimal(line["seller_earning"]), row["received_at"] + dt.timedelta(days=8)))

    def cancel(self, row, body):
        checkout = self.checkouts.get(body["checkoutId"])
        if checkout and checkout["user_id"] == row["actor_id"] and checkout["payment_status"] != "paid":
            del self.checkouts[body["checkoutId"]]

    def withdraw(self, row, body):
        seller, amount = self.sellers[row["actor_id"]], Decimal(body["amount"])
        is_open = any(r["seller_id"] == seller and r["status"] in ("pending", "processing") for r in self.requests.values())
        if self.wallets[seller]["available_balance"] >= amount and not is_open:
            self._reserve(seller, amount, back=amount)
            self.requests[derived("withdrawal_request", row["call_id"])] = {
                "seller_id": seller, "amount": amount, "status": "pending"}

    def decide(self, row, body):
        request = self.requests[body["requestId"]]
        if request["status"] == "pending":
            request["status"] = "processing" if body["decision"] == "approve" else "rejected"
            if body["decision"] == "reject":
                self._reserve(request["seller_id"], -Decimal(request["amount"]), back=-Decimal(request["amount"]))

    def transfer(self, row, body):
        request = self.requests[body["requestId"]]
        if request["status"] == "processing":
            request["status"] = "paid" if body["ok"] else "failed"
            self._reserve(request["seller_id"], -Decimal(request["amount"]),
                          back=0 if body["ok"] else -Decimal(request["amount"]))

    def _reserve(self, seller, amount, back):
        self.wallets[seller]["reserved_balance"] += amount
        self.wallets[seller]["available_balance"] -= back


ACTIONS = {
    K.PRODUCT_EDIT: "edit", K.PRODUCT_APPROVE: "moderate", K.PRODUCT_DECLINE: "moderate", K.CART_INIT: "cart",
    K.GATEWAY_INIT: "start", K.GATEWAY_VERIFY: "pay", K.CHECKOUT_CANCEL: "cancel", K.WITHDRAWAL_REQUEST: "withdraw",
    K.WITHDRAWAL_DECIDE: "decide", K.TRANSFER_RESULT: "transfer",
}


def shop_rows():
    seller = {"commission_rate": "10.00", "gateway_recipient_code": "RCP", "is_verified": True}
    checkouts = [{"id": f"o{i}", "user_id": f"u{i % 2}", "total_amount": Decimal("40.00"), "payment_status": "pending",
                  "gateway_reference": f"stored{i}"} for i in range(12)]
    return {
        "users": [{"id": i, "role": r, "email": f"{i}@shop.example"} for i, r in
                  {"boss": "admin", "ann": "seller", "bob": "seller", "u0": "customer", "u1": "customer"}.items()],
        "sellers": [{"id": "s1", "user_id": "ann", **seller}, {"id": "s2", "user_id": "bob", **seller}],
        "seller_wallets": [{"seller_id": s, "available_balance": "25.00", "pending_balance": "0.00",
                            "reserved_balance": "15.00", "lifetime_sales": "0.00"} for s in ("s1", "s2")],
        "products": [{"id": f"p{i}", "seller_id": f"s{i % 2 + 1}", "name": f"Item {i}", "slug": f"item-{i}",
                      "price": Decimal("20.00"), "stock_quantity": 9, "status": "approved"} for i in range(4)],
        "checkouts": checkouts,
        "order_lines": [{"id": f"l{c['id']}", "checkout_id": c["id"], "product_id": f"p{i % 4}", "quantity": 2,
                         "seller_id": f"s{i % 2 + 1}", "unit_price": "20.00", "subtotal": "40.00",
                         "commission_amount": "4.00", "seller_earning": "36.00"} for i, c in enumerate(checkouts)],
        "withdrawal_requests": [{"id": "w1", "seller_id": "s1", "amount": "15.00", "status": "pending"},
                                {"id": "w2", "seller_id": "s2", "amount": "15.00", "status": "processing"}],
    }


def random_log(rng, shop, length, routes):
    """Calls that keep naming the shop's current rows, new checkouts included, and the state after them."""
    log, at = [], START
    for i in range(length):
        at += dt.timedelta(hours=rng.choice([0, 1, 5]), minutes=rng.randint(1, 50))
        route, actor, seq = rng.choice(routes), rng.choice(["u0", "u1"]), 1000 * i
        shop.wait(at)
        checkout_id = rng.choice(sorted(shop.checkouts) or ["none"])
        checkout, product = shop.checkouts.get(checkout_id, {}), rng.choice(sorted(shop.products))
        body = {
            K.PRODUCT_EDIT: {"id": product, **rng.choice([
                {"price": rng.choice(["20", "30.5"])}, {"stock_quantity": rng.randint(0, 9)}, {"status": "approved"},
                {"name": rng.choice(["Item 1", "New Item", "Best"])}])},
            K.PRODUCT_APPROVE: {"slug": shop.products[product]["slug"]},
            K.PRODUCT_DECLINE: {"slug": rng.choice(["item-1", "new-item", "best"])},
            K.CART_INIT: {"items": [{"product_id": rng.choice(sorted(shop.products)), "quantity": rng.randint(1, 4)}
                                    for _ in range(rng.randint(1, 2))]},
            K.GATEWAY_INIT: {"checkoutId": checkout_id, "reference": f"ref{i}", "access_code": "x"},
            K.GATEWAY_VERIFY: {"id": i, "status": "success", "currency": "NGN", "metadata": {"checkoutId": checkout_id},
                               "reference": checkout.get("gateway_reference") or "none",
                               "amount": int(checkout.get("total_amount", 0) * 100)},
            K.CHECKOUT_CANCEL: {"checkoutId": checkout_id},
            K.WITHDRAWAL_REQUEST: {"amount": rng.choice(["20", "40", "60"])},
            K.WITHDRAWAL_DECIDE: {"requestId": rng.choice(["w1", "w2"]), "decision": rng.choice(["approve", "reject"])},
            K.TRANSFER_RESULT: {"requestId": rng.choice(["w1", "w2"]), "ok": rng.random() < 0.5, "reference": "r"},
        }[route]
        if route in (K.PRODUCT_APPROVE, K.PRODUCT_DECLINE, K.WITHDRAWAL_DECIDE):
            actor = "boss"
        elif route == K.WITHDRAWAL_REQUEST:
            actor = rng.choice(["ann", "bob"])
        log.append(call(seq, route, body, actor=actor, at=at))
        shop.apply(log[-1], body)
    shop.wait(dt.datetime.combine(at.date() + dt.timedelta(days=1), dt.time(), UTC))
    return log


MONEY = ["pending_balance", "available_balance", "reserved_balance", "lifetime_sales"]


@pytest.mark.parametrize("seed", [11])
def test_replay_equals_calls_applied_one_at_a_time(spark, tmp_path, seed):
    rows = shop_rows()
    shop = Shop(rows)
    often = [K.CART_INIT, K.GATEWAY_INIT, K.GATEWAY_VERIFY, K.GATEWAY_VERIFY, K.GATEWAY_VERIFY]
    log = random_log(random.Random(seed), shop, 260, [*ACTIONS, *often, *often])
    t = tables(spark, **rows).replace(api_calls=frame(spark, "api_calls", log + log[:30]))
    final = replay_call_log(spark, t, str(tmp_path))
    columns = ["id", "slug", "price", "stock_quantity", "status"]
    assert rows_of(final["products"], *columns) == sorted(
        (i, *(p[c] for c in columns[1:])) for i, p in shop.products.items())
    assert rows_of(final["checkouts"], "id", "payment_status", "total_amount") == sorted(
        (i, c["payment_status"], c["total_amount"]) for i, c in shop.checkouts.items())
    assert final["order_lines"].count() == sum(len(c["lines"]) for c in shop.checkouts.values())
    assert rows_of(final["withdrawal_requests"], "id", "status") == sorted(
        (i, r["status"]) for i, r in shop.requests.items())
    assert rows_of(final["seller_wallets"], "seller_id", *MONEY) == sorted(
        (s, *(w[c] for c in MONEY)) for s, w in shop.wallets.items())
    assert {c["payment_status"] for i, c in shop.checkouts.items() if len(i) > 3} == {"paid", "pending"}


def test_stored_calls_are_not_parsed_again(spark, tmp_path):
    rows = [call(1, K.CHECKOUT_CANCEL, {"checkoutId": "o1"}), call(2, K.CHECKOUT_CANCEL, "no json"),
            call(3, K.CHECKOUT_CANCEL, None), call(4, K.PRODUCT_EDIT, {"id": "p1"})]
    log = frame(spark, "api_calls", rows + rows[:2])
    K.distinct_calls(log).write.parquet(str(tmp_path / "calls"))
    found = K.distinct_calls(spark.read.parquet(str(tmp_path / "calls")), K.CHECKOUT_CANCEL)
    expected = K.distinct_calls(log, K.CHECKOUT_CANCEL)
    assert found.columns == expected.columns
    assert [rows_of(df.selectExpr("call_id", "coalesce(to_json(v), '') AS v"), "call_id", "v") for df in (found, expected)] \
        == [[("call-1", '{"checkoutId":"o1"}'), ("call-2", ""), ("call-3", "")]] * 2
    assert "parse_json" not in found._jdf.queryExecution().optimizedPlan().toString()
