"""Account groups equal those found by comparing all pairs. All people are made up."""

import random

from orderlens.operators.components import linked_groups
from orderlens.plans.accounts import customer_account_groups
from tests.builders import customer, table


def one_character_apart(a, b):
    a, b = sorted((a, b), key=len)
    drop = lambda s: {s[:i] + s[i + 1:] for i in range(len(s))}
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return a in drop(b)


def linked(x, y):
    plain = lambda v: (v or "").strip().lower()
    if plain(x[3]) and plain(x[3]) == plain(y[3]):
        return True
    fields = [[plain(r[i]) for i in (1, 2, 5, 6)] for r in (x, y)]
    if not all(map(all, fields)) or x[7] is None or y[7] is None:
        return False
    (f, l, *place), (f2, l2, *place2) = fields
    return place == place2 and abs(x[7] - y[7]) <= 1 and one_character_apart(f"{f} {l}", f"{f2} {l2}")


def by_all_pairs(rows):
    group = {r[0]: r[0] for r in rows}
    links = [(x[0], y[0]) for x in rows for y in rows if linked(x, y)]
    while True:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    return {(c, g, sizes[g]) for c, g in group.items() if sizes[g] > 1}


def test_groups_equal_all_pairs(spark):
    rnd = random.Random(5)
    first = ["Ann", "Anne", "An", "Bo", "Bob", " ann", "Zoë", "", None]
    rows = [customer(i, rnd.choice(first), rnd.choice(["Li", "Lim", "Lin", "li\t", "Kim"]),
                     rnd.choice([None, "", " ", f"{i}@x.example", f"{i % 150}@Y.example "]),
                     country=rnd.choice(["NL", "nl", "BE"]), city=rnd.choice(["A", "B", "C", "D", None]),
                     age=rnd.choice([None, *range(20, 60)])) for i in range(220)]
    rows += rows[:5] + [customer(3, "Bob", "Kim", None, city="A", age=33)]
    got = {tuple(r) for r in customer_account_groups(table(spark, "customers", rows)).collect()}
    want = by_all_pairs(rows)
    assert got == want and len({g for _, g, _ in want}) > 5


def test_no_accounts_no_groups(spark):
    assert customer_account_groups(table(spark, "customers", [])).count() == 0


def test_a_long_chain_is_one_group(spark):
    ids = list(range(300))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [(1000, 1001), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.group for r in linked_groups(links).collect()}
    assert got == {**{i: 0 for i in ids}, 1000: 1000, 1001: 1000}
