"""Overviews against plain Python and hand-written answers. All records are made up for the tests."""

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal as D
from fractions import Fraction

import pytest

from feedforge.plans import overviews
from tests.conftest import make_relay_dir


def test_account_flows(spark):
    """Entries of many accounts, unbalanced ones, an account without a name, lines without amounts."""
    rng = random.Random(8)
    rows = []
    for e in range(40):
        amounts = [rng.randrange(1, 4000) for _ in range(rng.randrange(1, 30))]
        rows += [(f"e{e}", rng.choice([None, *"abcdefghij"]), D(a) / 1000 if side else None, None if side else D(a) / 1000)
                 for a in amounts for side in [rng.random() < 0.5]]
        rest = sum((d or 0) - (c or 0) for entry, _, d, c in rows if entry == f"e{e}")
        if e % 5:
            rows.append((f"e{e}", "rest", None, rest))
    nets = defaultdict(lambda: defaultdict(Fraction))
    for entry, account, debit, credit in rows:
        nets[entry][account] += Fraction(debit or 0) - Fraction(credit or 0)
    flows = defaultdict(list)
    for of in nets.values():
        received = sum(n for n in of.values() if n > 0)
        for a, given in of.items():
            for b, taken in of.items():
                if sum(of.values()) == 0 and given < 0 < taken:
                    flows[a, b].append(-given * taken / received)
    expected = {pair: (pytest.approx(float(sum(f))), len(f)) for pair, f in flows.items()}
    lines = spark.createDataFrame(rows, "entry string, account string, debit decimal(20,3), credit decimal(20,3)").repartition(3)
    for block in (100, 2):
        found = overviews.account_flows(lines, block).collect()
        assert len(found) == len(expected)
        assert {(r.from_account, r.to_account): (r.amount, r.entries) for r in found} == expected
    assert overviews.account_flows(lines.limit(0)).count() == 0


def test_reported_sales(spark):
    """Lines that change month, amount or nothing, with months in which no extract was requested."""
    rng = random.Random(5)
    asked = [dt.datetime(2025, m, 28, 23, 59) for m in (10, 11)] + [dt.datetime(2026, m, d) for m, d in ((1, 1), (1, 31), (5, 2))]
    rows = []
    for i in range(200):
        k = rng.randrange(len(asked))
        date = rng.choice([None, dt.date(2025, 9, 1), dt.date(2025, 12, 31), dt.date(2026, 1, 1)])
        rows.append((f"d{rng.randrange(12)}", rng.choice([None, 1, 2]), date, rng.choice([None, D(rng.randrange(-9, 99)) / 8]), asked[k], f"x{k}", 1, i))
    schema = "document string, line int, sale_date date, amount decimal(20,3), requested_at timestamp, extract_id string, page int, pos int"
    month = lambda d: f"{d:%Y-%m}" if d else None
    expected, before = set(), {}
    for known in ("2025-10", "2025-11", "2025-12", "2026-01", "2026-02", "2026-03", "2026-04", "2026-05"):
        winners = {r[:2]: r for r in sorted((r for r in rows if month(r[4]) <= known), key=lambda r: r[4:])}
        now = defaultdict(lambda: [0, D(0)])
        for r in winners.values():
            now[month(r[2])][0] += 1
            now[month(r[2])][1] += r[3] or 0
        expected |= {(known, m, n, a, a - before.get(m, (0, D(0)))[1]) for m, (n, a) in now.items()}
        before = now
    candidates = spark.createDataFrame(rows, schema).repartition(3)
    found = [tuple(r) for r in overviews.reported_sales(candidates).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert overviews.reported_sales(candidates.limit(0)).count() == 0


def test_projection_changes(spark):
    day = lambda d: dt.datetime(2026, 1, d)
    requests = spark.createDataFrame([("a", day(1), None), ("b", day(2), "2"), ("c", day(2), ""), ("other", day(3), "5")], "extract_id string, requested_at timestamp, subsidiary string")
    cells = [("a", 1, "w1", 0.1), ("c", 1, "w1", 0.3), ("b", 1, "w1", 9.0), ("a", 1, "w2", 4.0), ("b", 1, None, None), ("other", 1, "w1", 7.0)]
    matrix = spark.createDataFrame(cells, "extract_id string, category_order int, week string, amount double")
    found = {tuple(r) for r in overviews.projection_changes(matrix, requests).collect()}
    assert found == {("2", 1, "w1", 3, 0.1, 0.3, 0.2), ("2", 1, "w2", 1, 4.0, 4.0, 0.0), ("5", 1, "w1", 1, 7.0, 7.0, 0.0)}


@pytest.fixture(scope="module")
def relay_dir(spark, tmp_path_factory):
    sale = lambda doc, day, customer, amount: {"Documento": doc, "Línea": 1, "Fecha": day, "Cliente": customer, "Importe": amount}
    order = lambda doc, day, customer, status: {"Documento": doc, "Fecha": day, "Cliente": customer, "Estado": status, "Importe": 1}
    chance = lambda name, day, customer, stage: {"Oportunidad": name, "Cierre previsto": day, "Cliente": customer, "Etapa": stage, "Importe proyectado": 200, "Probabilidad": 25}
    answers = {
        "sales_regions": [sale("F1", "2026-01-03", "7", 10), sale("F2", "2026-02-03", "7", 5.5), sale("F3", "2026-02-04", "8", None), sale("F4", None, "7", 1), sale("F5", "2026-02-05", None, 2)],
        "sales_orders": [order("S1", "2026-02-01", "7", "Pendiente"), order("S2", "2026-03-01", "7", None), order("S3", "2026-03-01", "9", "Cerrado")],
        "purchase_orders": [order("P1", "2026-03-09", None, "Abierta"), order("P2", "9 March", None, "Abierta")],
        "sales_opportunities": [chance("O1", "2026-04-01", "7", "Propuesta"), chance("O2", "2026-04-02", "10", None), chance("O3", "2026-05-01", "7", "Cerrada ganada"), chance("O4", "2026-04-03", "x", "Propuesta")],
        "customers": [{"ID interno": "7", "Nombre": "Seven", "Región": "NORTE", "Saldo": 3, "Límite de crédito": "4.5"}, {"ID interno": "11", "Nombre": "Eleven"}],
    }
    bodies = {feed: json.dumps({"success": True, "data": records}, ensure_ascii=False) for feed, records in answers.items()}
    week = lambda name, total: {name: {"totalInflow": total}}
    bodies["cash_inflow"] = json.dumps({"periods": [week("2026-04-06", 1.5), week("2026-04-13", 2), week("2026-06-31", 9), week("soon", 9)]})
    return make_relay_dir(spark, tmp_path_factory.mktemp("overviews"), [(f, f, None, 0) for f in bodies], [(f, 1, 200, b) for f, b in bodies.items()])


def test_customer_overview(spark, relay_dir):
    """Each source's figures stand alone; customers of one source only are there too."""
    found = {tuple(r) for r in overviews.customer_overview(spark, relay_dir).collect()}
    assert found == {
        (7, "Seven", "Norte", D(3), D("4.5"), D("16.5"), dt.date(2026, 2, 3), 2, 1, D(50)),
        (8, None, None, None, None, None, dt.date(2026, 2, 4), 0, 0, None),
        (10, None, None, None, None, None, None, 0, 1, D(50)),
        (11, "Eleven", None, None, None, None, None, 0, 0, None),
    }


def test_monthly_business_summary(spark, relay_dir):
    found = {tuple(r) for r in overviews.monthly_business_summary(spark, relay_dir).collect()}
    assert found == {
        ("2026-01", D(10), 1, 1, 0, 0, None, None),
        ("2026-02", D("7.5"), 2, 1, 1, 0, None, None),
        ("2026-03", None, 0, 0, 2, 1, None, None),
        ("2026-04", None, 0, 0, 0, 0, D(150), D("3.5")),
    }
