"""Accounts that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.components import linked_groups

PLACE = ["country", "city"]


def _plain(c: str) -> Column:
    """Lower-cased without outer white space; NULL if nothing is left."""
    text = F.regexp_replace(F.lower(c), r"(?U)^\s++|(?<!\s)\s++\z", "")
    return F.when(text != "", text)


def _to_first_account(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Link every account to the smallest one with the same ``keys``."""
    first = rows.groupBy(*keys).agg(F.min("customer_id").alias("b"))
    return rows.join(first, keys).select(F.col("customer_id").alias("a"), "b")


def _similar_names(people: DataFrame) -> DataFrame:
    """Links between people of one place whose ages differ by at most 1 and whose
    names differ in at most one character.

    ``people`` has one row per place, name and age. Names that differ in one
    character agree once it is left out of both; a name with one character more
    agrees with the other once it is left out. So everyone is listed under their
    name without each of its characters, and pairs are never compared. Within a
    list sorted by age, links to the youngest and the oldest match in reach
    connect exactly those whom all pairs would.
    """
    n, rest = F.length("name"), lambda i: F.concat(
        F.substring(F.col("name"), F.lit(1), i - 1), F.substring(F.col("name"), i + 1, F.length("name")))
    # Digests keep the lists of very long names short.
    entry = lambda at, text, full: F.struct(at.cast("int").alias("at"), F.sha2(text, 256).alias("text"),
                                            F.lit(full).alias("full"))
    places = F.sequence(F.lit(1), n)
    # ``at`` numbers a replaced character from the front; the name's length needs no
    # mention, since equal rests have equal lengths. 0 stands for a character too many.
    entries = F.concat(F.transform(places, lambda i: entry(i, rest(i), True)),
                       F.transform(places, lambda i: entry(F.lit(0), rest(i), False)),
                       F.array(entry(F.lit(0), F.col("name"), True)))
    in_reach = Window.partitionBy(*PLACE, "at", "text").orderBy("age").rangeBetween(-1, 1)
    match = F.when(F.col("full"), F.struct("age", "customer_id"))
    return (people.select("*", F.inline(entries))
            .select("customer_id", F.min(match).over(in_reach).alias("young"), F.max(match).over(in_reach).alias("old"))
            .select(F.col("customer_id").alias("a"), F.explode(F.array("young.customer_id", "old.customer_id")).alias("b"))
            .where("a != b").distinct())


def customer_account_groups(customers: DataFrame) -> DataFrame:
    """Accounts in a group of two or more, with the group's smallest account and size.

    Accounts are linked by the same email, or by the same country and city, ages
    at most one year apart and full names at most one character apart. Links carry
    over. Case and outer white space don't count; missing values match nothing.
    """
    rows = customers.select("customer_id", "age", *[_plain(c).alias(c) for c in
                                                    ("email", "first_name", "last_name", *PLACE)])
    emails = rows.select("customer_id", "email").dropna().distinct()
    people = (rows.withColumn("name", F.concat("first_name", F.lit(" "), "last_name"))
              .select("customer_id", *PLACE, "name", "age").dropna().distinct())
    alike = people.groupBy(*PLACE, "name", "age").agg(F.min("customer_id").alias("customer_id"))
    links = (_to_first_account(emails, ["email"])
             .unionByName(_to_first_account(people, [*PLACE, "name", "age"]))
             .unionByName(_similar_names(alike)))
    groups = linked_groups(links)
    sizes = groups.groupBy("group").agg(F.count("*").alias("accounts"))
    return groups.join(sizes, "group").select(
        F.col("node").alias("customer_id"), F.col("group").alias("group_id"), "accounts")
