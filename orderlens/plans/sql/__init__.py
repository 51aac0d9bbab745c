"""Reference SQL (DuckDB dialect) stating what several plans return.

Each file is one SELECT over views named after the shop exports
(``shop_customers``, ``shop_products``, ``shop_orders``, ``shop_order_items``,
``shop_order_feed``). The tests run them on DuckDB and compare the Spark
plans' rows with theirs. Money is handled in whole cents and means are
rounded half away from zero, as the plans do. ``as_of`` defaults to the
current date on both sides.
"""

from __future__ import annotations

from importlib import resources


# Marts whose SQL other statements use as a named subquery, written
# ``{daily_sales}`` and so on in their text.
_MARTS = ("daily_sales", "order_feed_upsert")


def reference_sql(name: str) -> str:
    """The SQL text of ``name`` with any mart subqueries filled in."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    for mart in _MARTS:
        marker = "{" + mart + "}"
        if marker in text:
            text = text.replace(marker, reference_sql(mart))
    return text


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
