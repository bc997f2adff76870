"""Statements linked through shared settlement lines, against union-find."""

import datetime as dt
from decimal import Decimal

from batchrecon import jobs
from batchrecon.operators.components import LINK_COLUMNS, statement_groups
from testdata import data_dir

SCHEMA = ("path string, card string, branch string, pay_date date, settlement_no bigint, "
          "batch bigint, amount decimal(18,2)")


def union_find(rows):
    """Smallest path of each path's component; paths sharing a line key without nulls are linked."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_path_of_key = {}
    for r in rows:
        parent.setdefault(r["path"], r["path"])
    for r in rows:
        key = tuple(r[c] for c in LINK_COLUMNS)
        if None in key:
            continue
        if key in first_path_of_key:
            a, b = find(first_path_of_key[key]), find(r["path"])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_path_of_key[key] = r["path"]
    comp = {p: find(p) for p in parent}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return sorted((p, c, size[c]) for p, c in comp.items())


def test_chains_hot_lines_and_incomplete_keys(spark):
    d = dt.date(2019, 3, 4)
    rows = [
        # e -> d -> c -> b -> a is a chain: each neighbour pair shares one line.
        ("e", "visa", "centro", d, 1, 10, Decimal("1.00")),
        ("d", "visa", "centro", d, 1, 10, Decimal("1.00")),
        ("d", "visa", "centro", d, 2, 11, Decimal("2.00")),
        ("c", "visa", "centro", d, 2, 11, Decimal("2.00")),
        ("c", "visa", "centro", d, 3, 12, Decimal("3.00")),
        ("b", "visa", "centro", d, 3, 12, Decimal("3.00")),
        ("b", "visa", "centro", d, 4, 13, Decimal("4.00")),
        ("a", "visa", "centro", d, 4, 13, Decimal("4.00")),
        # One line held by many statements (a hot key), and a repeated line.
        *[(f"h{i}", "cabal", "sur", d, 9, 99, Decimal("9.00")) for i in range(6)],
        ("h0", "cabal", "sur", d, 9, 99, Decimal("9.00")),
        # A line with a null part links nothing; its statement has another line.
        ("x", "cabal", None, d, 5, 50, Decimal("5.00")),
        ("y", "cabal", None, d, 5, 50, Decimal("5.00")),
        ("y", "cabal", "norte", d, 6, 60, Decimal("6.00")),
        # Same key but a different amount: not linked.
        ("z", "visa", "centro", d, 1, 10, Decimal("1.01")),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in statement_groups(df).collect())
    want = union_find([r.asDict() for r in df.collect()])
    assert got == want
    assert ("e", "a", 5) in got and ("h5", "h0", 6) in got
    assert ("x", "x", 1) in got


def test_statement_groups_match_union_find_on_stored_statements(spark):
    lines = jobs.settlement_union(spark, data_dir("sf0.001"))
    got = sorted(tuple(r) for r in statement_groups(lines).collect())
    want = union_find([r.asDict() for r in lines.select("path", *LINK_COLUMNS).collect()])
    assert got == want


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    from batchrecon.operators import components as module

    rounds = []
    contract = module._contracted
    monkeypatch.setattr(module, "_contracted", lambda links: rounds.append(1) or contract(links))
    day, order = dt.date(2019, 3, 4), list(range(64))
    order = [order[i * 37 % 64] for i in range(64)]  # neighbours in the chain have unrelated names
    rows = [(f"p{order[i + side]:02}", "visa", "centro", day, i, 1, Decimal("1.00")) for i in range(63) for side in (0, 1)]
    got = {tuple(r) for r in statement_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(f"p{i:02}", "p00", 64) for i in range(64)} and len(rounds) <= 9
