"""Analyses of sales lines against plain Python, on lines made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from feedforge.operators.ranking import with_lower_count
from feedforge.plans import customers, jobs, reports
from feedforge.sinks.exports import write_wide_tables
from tests.conftest import make_relay_dir

LINES = "document string, item string, customer_id long, sale_date date, amount decimal(20,3)"


@pytest.fixture(scope="module")
def lines(spark):
    """One item and one customer in many lines, a document with very many items, and missing values."""
    rng = random.Random(4)
    day = lambda: dt.date(2026, 1, 1) + dt.timedelta(days=rng.randrange(300))
    rows = []
    for i in range(400):
        document, date, customer = f"d{i % 150}", day(), rng.choice([None, 7, 7, 7, *range(40)])
        item = rng.choice([None, "hot", "hot", *(f"i{k}" for k in range(25))])
        rows.append((document, item, customer, date if i % 17 else None, Decimal(rng.randrange(-50, 900)) / 8 if i % 11 else None))
    rows += [("large", f"i{k}", 99, dt.date(2026, 3, 1), None) for k in range(60)]
    return rows, spark.createDataFrame(rows, LINES).repartition(3).cache()


@pytest.mark.parametrize("block_items", [100, 7])
def test_items_bought_together(lines, block_items):
    rows, frame = lines
    baskets = defaultdict(set)
    for document, item, *_ in rows:
        if item is not None:
            baskets[document].add(item)
    single = Counter(i for b in baskets.values() for i in b)
    pairs = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    expected = {(a, b): (n, single[a], single[b], pytest.approx(n * len(baskets) / (single[a] * single[b]))) for (a, b), n in pairs.items()}
    found = customers.item_pairs(frame, block_items).collect()
    assert len(found) == len(expected)
    assert {(r.item_a, r.item_b): tuple(r)[2:] for r in found} == expected


def test_value_scores(lines):
    rows, frame = lines
    of = defaultdict(list)
    for document, _, customer, date, amount in rows:
        if customer is not None and date is not None:
            of[customer].append((document, date, amount or 0))
    values = {c: (max(x[1] for x in s), len({x[0] for x in s}), sum(x[2] for x in s)) for c, s in of.items()}
    score = lambda c, k: 1 + 5 * sum(v[k] < values[c][k] for v in values.values()) // len(values)
    expected = {(c, *v, *(score(c, k) for k in range(3))) for c, v in values.items()}
    assert {tuple(r) for r in customers.value_scores(frame).collect()} == expected


def test_lower_counts_with_ties_and_nulls(spark):
    values = [None, *[3] * 50, *range(30), -5]
    rows = spark.createDataFrame([(v,) for v in values], "v int").cache()
    found = Counter((r.v, r.lower) for r in with_lower_count(rows, "v", "lower", ranges=4).collect())
    present = [v for v in values if v is not None]
    assert found == Counter((v, None if v is None else sum(x < v for x in present)) for v in values)
    assert with_lower_count(rows.limit(0), "v", "lower").count() == 0


def test_cohorts(spark):
    sales = [(1, "2025-12-31"), (1, "2026-01-01"), (1, "2026-01-09"), (2, "2025-12-01"), (2, "2026-03-05"), (3, "2026-01-05"), (None, "2026-01-05"), (4, None)]
    rows = [("d", None, c, dt.date.fromisoformat(d) if d else None, None) for c, d in sales]
    found = {tuple(r) for r in customers.cohorts(spark.createDataFrame(rows, LINES)).collect()}
    assert found == {("2025-12", 0, 2, 2, 1.0), ("2025-12", 1, 1, 2, 0.5), ("2025-12", 3, 1, 2, 0.5), ("2026-01", 0, 1, 1, 1.0)}


def test_reconciliation_of_sales_feeds(spark):
    """Each side's own winner counts; NULL lines and NULL amounts are values."""
    p, c = "sales_regions", "sales_regions_items_cumulative"
    sent = [
        ("a", 1, p, 1, "1.5"), ("a", 1, c, 2, "1.5"), ("a", 1, p, 0, "9"), ("b", None, p, 1, None), ("b", None, c, 1, None), ("c", 1, p, 1, None), ("c", 1, c, 1, "0"),
        ("d", 1, p, 1, "2"), ("d", 2, p, 1, None), ("e", 1, c, 1, "3"), ("e", 1, c, 2, "4"),
    ]
    rows = [(d, n, dt.date(2026, 1, 5), f, dt.datetime(2026, 1, 1 + t), "x", 1, i, Decimal(a) if a else None) for i, (d, n, f, t, a) in enumerate(sent)]
    schema = "document string, line int, sale_date date, feed string, requested_at timestamp, extract_id string, page int, pos int, amount decimal(20,3)"
    found = reports.reconcile_sides(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in found] == [("2026-01", 3, 1, 2, 1, Decimal(2), Decimal(4))]


def test_wide_export(spark, tmp_path):
    """Weeks in the order sent, a repeated one with its last amount; no limit to their number."""
    period = lambda week, n: f'{{"{week}": {{"totalInflow": {n}}}}}'
    many = ", ".join(period(f"w{k}", k) for k in range(2500, 0, -1))
    bodies = {"a": f'{{"periods": [{period("z", 1)}, {period("b", 2)}, {period("z", 3)}]}}', "none": "{}", "many": f'{{"periods": [{many}]}}'}
    data = make_relay_dir(spark, tmp_path / "data", [(e, "cash_inflow", None, 0) for e in bodies], [(e, 1, 200, b) for e, b in bodies.items()])
    lines = jobs.cash_inflow_wide_export(spark, data).cache()
    found = {(r.extract_id, r.category_order): (r.weeks, r.amounts) for r in lines.collect()}
    assert len(found) == 9
    assert found["a", 3] == (["z", "b"], [3.0, 2.0]) and found["a", 1] == (["z", "b"], [0.0, 0.0])
    assert found["none", 2] == ([], [])
    assert found["many", 3] == ([f"w{k}" for k in range(2500, 0, -1)], [float(k) for k in range(2500, 0, -1)])

    write_wide_tables(lines, str(tmp_path / "out"))
    (file,) = (tmp_path / "out" / "extract_id=a").glob("part-*")
    assert file.read_text().splitlines() == ['"categoriaCuenta","z","b"', '"Cuentas por Cobrar",0.0,0.0', '"Órdenes de Venta",0.0,0.0', '"Total",3.0,2.0']
