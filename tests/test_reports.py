"""Business reports over small extracts. All documents, customers and amounts are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from feedforge.plans import reports

from tests.conftest import make_relay_dir

D = Decimal


def answer(records):
    return json.dumps({"success": True, "data": records}, ensure_ascii=False)


def rows(frame, *columns):
    return {tuple(r) for r in frame.select(*columns).collect()}


@pytest.fixture(scope="module")
def relay_dir(spark, tmp_path_factory):
    def sale(document, line, day, region, item, amount):
        return {"Documento": document, "Línea": line, "Fecha": day, "Región": region, "Cliente": "7", "Artículo": item, "Cantidad": 1, "Importe": amount}

    def order(document, status, amount, **more):
        return {"Documento": document, "Estado": status, "Moneda": "USD", "Fecha": "2026-01-20", "Importe": amount, **more}

    def line(entry, number, account, debit, credit, day="2026-01-02"):
        return {"Número": entry, "Línea": number, "Fecha": day, "Cuenta": account, "Débito": debit, "Crédito": credit}

    older = {
        "sales_regions": [sale("F1", 1, "2026-01-03", "Norte", "A", 10), sale("F1", 2, "2026-01-03", "Norte", "B", 5.5)],
        "sales_orders": [order("S1", "Pendiente", 100, Cliente="7"), order("S2", "Pendiente", 1.25, Cliente="8")],
        "purchase_orders": [order("P1", "Abierta", 30, Proveedor="Uno"), order("P2", "Abierta", 12, Proveedor="Uno")],
        "general_ledger": [line("J1", 1, "100", 50, None), line("J1", 2, "200", None, 50), line("J2", 1, "100", 8, None, "2026-01-05")],
    }
    newer = {  # corrections of documents that the older extracts have
        "sales_regions": [sale("F1", 1, "2026-02-01", "Sur", "A", 11)],
        "sales_orders": [order("S1", "Pendiente", 90, Cliente="7")],
        "purchase_orders": [order("P2", "Abierta", 13, Proveedor="Dos")],
        "general_ledger": [line("J1", 2, "200", None, 49)],
    }
    extracts, pages = [], []
    for age, found in enumerate([older, newer]):
        for feed, records in found.items():
            extracts.append((f"{feed}-{age}", feed, "3" if age else None, age))
            pages.append((f"{feed}-{age}", 1, 200, answer(records)))
    extracts.append(("failed", "sales_orders", None, 9))
    pages.append(("failed", 1, 500, answer([order("S9", "Pendiente", 1)])))
    return make_relay_dir(spark, tmp_path_factory.mktemp("reports"), extracts, pages)


def test_a_corrected_sales_line_moves_to_its_new_region_and_month(spark, relay_dir):
    found = reports.sales_by_region_month(spark, relay_dir)
    assert rows(found, "region", "month", "amount") == {("Norte", "2026-01", D("5.5")), ("Sur", "2026-02", D(11))}


def test_sales_orders_count_once_with_their_newest_amount(spark, relay_dir):
    assert rows(reports.sales_orders_by_status(spark, relay_dir), "status", "currency", "orders", "amount") == {("Pendiente", "USD", 2, D("91.25"))}


def test_purchase_orders_follow_their_newest_supplier_and_subsidiary(spark, relay_dir):
    assert rows(reports.purchase_orders_by_supplier(spark, relay_dir), "supplier", "orders", "amount") == {("Uno", 1, D(30)), ("Dos", 1, D(13))}
    found = reports.purchase_orders_by_subsidiary_month(spark, relay_dir)
    assert rows(found, "subsidiary", "month", "amount") == {("2", "2026-01", D(30)), ("3", "2026-01", D(13))}


def test_ledger_balances(spark, relay_dir):
    assert rows(reports.ledger_trial_balance(spark, relay_dir), "account", "debit", "credit", "balance", "lines") == {
        ("100", D(58), D(0), D(58), 2),
        ("200", D(0), D(49), D(-49), 1),
    }
    assert rows(reports.ledger_unbalanced_entries(spark, relay_dir), "entry", "difference") == {("J1", D(1)), ("J2", D(8))}
    running = reports.ledger_account_running_balance(spark, relay_dir).where("account = '100'")
    assert rows(running, "entry_date", "net", "balance") == {(dt.date(2026, 1, 2), D(50), D(50)), (dt.date(2026, 1, 5), D(8), D(58))}
