"""Small shop tables built inside tests, typed as the exports deliver them
and then staged (money rounded to decimal cents). All names, emails and
amounts the tests pass in are made up for the tests."""

from __future__ import annotations

import datetime as dt

from orderlens.sources import schemas
from orderlens.sources.shop import stage

EXPORT = {"customers": schemas.CUSTOMERS, "products": schemas.PRODUCTS,
          "orders": schemas.ORDERS, "order_items": schemas.ORDER_ITEMS,
          "order_feed": schemas.ORDER_FEED}


def ts(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def d(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def table(spark, name: str, rows: list[tuple]):
    """A staged table from rows given in the export's column order."""
    return stage(spark.createDataFrame(rows, EXPORT[name]), name)


def customer(cid, first="F", last="L", email="x@example.com", reg="2024-01-01", country="NL",
             city="C", age=30, segment="Basic"):
    return (cid, first, last, email, d(reg), country, city, age, segment)


def product(pid, category="Home", price=10.0, cost=5.0, name=None):
    return (pid, name or f"P{pid}", category, price, cost, "S", d("2024-01-01"))


def order(oid, cid, when, amount, status="completed", pay="paypal", discount=0.0):
    return (oid, cid, ts(when), amount, status, pay, discount)


def item(oid, pid, qty, price, total=None):
    return (oid, pid, qty, price, total if total is not None else
            (price * qty if price is not None and qty is not None else None))
