import json

from feedforge.plans import jobs
from tests.conftest import make_relay_dir

# Weekly answer with a second key, unsorted and repeated weeks, null and missing
# measures, a total that is not the sum, and rounding ties (made up for this test).
WEEKLY = json.dumps({"success": True, "data": {"periods": [
    {"2026-01-12": {"accountsReceivable": 1.005, "salesOrders": 2.675, "totalInflow": 99},
     "2026-01-01": {"totalInflow": 7}},
    {"2026-01-05": {"accountsReceivable": 5, "salesOrders": 5, "totalInflow": 10}},
    {"2026-01-19": {"accountsReceivable": -0.125, "salesOrders": None, "totalInflow": -0.001}},
    {"2026-01-05": {"accountsReceivable": 0.125, "totalInflow": 10.126}},
]}})


def test_cash_inflow_matrix_golden(spark, tmp_path):
    bodies = {
        "w1": WEEKLY,
        "w2": '{"success":true,"data":{"periods":[]}}',
        "w3": '{"data":{"periods":[{"w":{}}, {"v":5}]}}',
        "w4": '{"data":{"periods":[{}]}}',
        "w5": '{"data":{"periods":[{"w":{"salesOrders":"12.5"}}, {"w":{"salesOrders":1}}]}}',
        "w6": '{"periods":{"w":{}}}',
        "w7": "null",
        "w8": '{"success":false,"data":[1]}',
    }
    extracts = [(k, "cash_inflow", None, i) for i, k in enumerate(bodies)] + [("w9", "cash_inflow", "", 9)]
    pages = [(k, 1, 200, b) for k, b in bodies.items()]
    d = make_relay_dir(spark, tmp_path, extracts, pages)
    rows = jobs.cash_inflow_matrix(spark, d).collect()
    got = {(r.extract_id, r.categoriaCuenta, r.week): r.amount for r in rows}
    want_w1 = {
        ("Cuentas por Cobrar", "2026-01-12"): 1.0, ("Cuentas por Cobrar", "2026-01-05"): 0.13,
        ("Cuentas por Cobrar", "2026-01-19"): -0.13,
        ("Órdenes de Venta", "2026-01-12"): 2.67, ("Órdenes de Venta", "2026-01-05"): 0.0,
        ("Órdenes de Venta", "2026-01-19"): 0.0,
        ("Total", "2026-01-12"): 99.0, ("Total", "2026-01-05"): 10.13, ("Total", "2026-01-19"): 0.0,
    }
    assert {k[1:]: v for k, v in got.items() if k[0] == "w1"} == want_w1
    assert {k[1:] for k in got if k[0] == "w2"} == {("Cuentas por Cobrar", None), ("Órdenes de Venta", None),
                                                    ("Total", None)}
    assert {v for k, v in got.items() if k[0] == "w3"} == {0.0}
    assert {k[2] for k in got if k[0] == "w3"} == {"w", "v"}
    assert {k[0] for k in got} == {"w1", "w2", "w3", "w8"}
    status = {r.extract_id: r.status for r in jobs.all_feeds_load(spark, d).collect()}
    assert status == {"w1": "ok", "w2": "ok", "w3": "ok", "w4": "bad_shape", "w5": "bad_shape",
                      "w6": "bad_shape", "w7": "bad_shape", "w8": "ok", "w9": "missing_page"}


# Directory answer with text and boolean flags, falsy departments and a short record
# (made up for this test).
DIRECTORY = json.dumps({"success": True, "count": 99, "data": [
    {"ID": "A1", "ID interno": "1", "Nombre": "Uno", "Acceso de inicio de sesión": "true",
     "Departamento": "Ventas", "Extra": 1},
    {"ID": "A2", "ID interno": "2", "Nombre": "Dos", "Acceso de inicio de sesión": True, "Departamento": None},
    {"ID": "A3", "ID interno": "3", "Nombre": "Tres", "Acceso de inicio de sesión": "TRUE", "Departamento": 0},
    {"ID": "A4"},
]}, ensure_ascii=False)


def test_partner_directory_golden(spark, tmp_path):
    bodies = {"p1": DIRECTORY, "p2": '{"success":true}', "p3": '{"data":[null]}',
              "p4": '{"success":false,"error":"ACCESO_RECHAZADO"}', "p5": '{"data":{"a":1}}'}
    extracts = [(k, "partners", None, i) for i, k in enumerate(bodies)]
    d = make_relay_dir(spark, tmp_path, extracts, [(k, 1, 200, b) for k, b in bodies.items()])
    rows = sorted(jobs.partner_directory(spark, d).collect(), key=lambda r: r.pos)
    assert [(r.id, r.internalId, r.name, r.hasLoginAccess, r.departamento) for r in rows] == [
        ("A1", "1", "Uno", True, "Ventas"), ("A2", "2", "Dos", False, ""), ("A3", "3", "Tres", False, ""),
        ("A4", None, None, False, ""),
    ]
    counts = {r.extract_id: r["count"] for r in jobs.partner_counts(spark, d).collect()}
    assert counts == {"p1": 4, "p2": 0}
    errors = {r.extract_id: (r.kind, r.detail) for r in jobs.extract_errors(spark, d).collect()}
    assert errors["p3"][0] == "bad_shape" and errors["p5"][0] == "bad_shape"
    assert errors["p4"] == ("upstream", "ACCESO_RECHAZADO")


def _page(n, has_next, data=None, **extra):
    doc = {"success": True, "chunk": n, "count": len(data or []), "data": data or []}
    if has_next is not None:
        doc["hasNextChunk"] = has_next
    doc.update(extra)
    return json.dumps(doc)


def test_page_chains_golden(spark, tmp_path):
    pages = [
        ("a", 1, 200, _page(1, True, [1])), ("a", 2, 200, _page(2, True, [2])), ("a", 3, 200, _page(3, False, [3])),
        ("b", 1, 200, json.dumps({"data": []})),
        ("c", 1, 200, _page(1, "false")), ("c", 2, 200, _page(2, 0)),
        ("d", 1, 200, _page(1, False, totalChunks=5, totalRecords=5)),
        ("e", 1, 200, _page(1, True)), ("e", 2, 200, '{"success":false}'), ("e", 3, 200, _page(3, False)),
        ("f", 1, 200, _page(1, True)), ("f", 2, 200, _page(2, False)), ("f", 3, 200, "{bad"),
        ("g", 1, 200, _page(1, True)), ("g", 3, 200, _page(3, False)),
        ("h", 1, 200, _page(1, True, totalRecords=5)), ("h", 2, 200, _page(2, None)),
    ]
    pages += [("cap", n, 200, _page(n, True)) for n in range(1, 201)]
    pages += [("ok200", n, 200, _page(n, n < 200)) for n in range(1, 201)]
    extracts = [(k, "customers", None, i) for i, k in enumerate(["a", "b", "c", "d", "e", "f", "g", "h", "cap", "ok200"])]
    d = make_relay_dir(spark, tmp_path, extracts, pages)
    chain = {r.extract_id: (r.stop_page, r.kind, r.ignored_pages) for r in jobs.page_chain(spark, d).collect()}
    assert chain == {
        "a": (3, None, 0), "b": (1, None, 0), "c": (2, None, 0), "d": (1, None, 0), "e": (None, "upstream", 1),
        "f": (2, None, 1), "g": (None, "missing_page", 1), "h": (2, None, 0), "cap": (None, "page_cap", 0),
        "ok200": (200, None, 0),
    }
    man = {r.extract_id: (r.totalRecords, r.totalChunks, r.filesGenerated)
           for r in jobs.customers_extract(spark, d).collect()}
    assert man["a"] == (None, None, 3)
    assert man["d"] == (5, 5, 1)
    assert man["h"] == (None, None, 2)
    errors = {r.extract_id: (r.kind, r.page) for r in jobs.extract_errors(spark, d).collect()}
    assert errors == {"e": ("upstream", 2), "g": ("missing_page", 2), "cap": ("page_cap", 200)}


def test_unwrap_modes_truth_table(spark, tmp_path):
    bodies = ['{"data":[1]}', '{"data":{"a":1}}', '{"data":0}', '{"data":null}', '{"a":1}', "[1,2]", "null"]
    extracts = [(f"x{i}", "sales_regions", None, i) for i in range(len(bodies))]
    d = make_relay_dir(spark, tmp_path, extracts, [(f"x{i}", 1, 200, b) for i, b in enumerate(bodies)])
    rows = {r.extract_id: r for r in jobs.envelope_unwrap_modes(spark, d).collect()}

    def parsed(v):
        return None if v is None else json.loads(v)

    table = [(r.nullish_payload, r.falsy_payload, r.strict_payload, r.wrap_payload, r.list_payload)
             for r in (rows[f"x{i}"] for i in range(len(bodies)))]
    table = [tuple(parsed(v) for v in t) for t in table]
    doc = [json.loads(b) for b in bodies]
    assert table[0] == ([1], [1], [1], [[1]], [1])
    assert table[1] == ({"a": 1}, {"a": 1}, {"a": 1}, [{"a": 1}], None)
    assert table[2] == (0, doc[2], 0, [0], [])
    assert table[3] == (doc[3], doc[3], None, [None], [])
    assert table[4] == (doc[4], doc[4], None, [None], [])
    assert table[5] == (doc[5], doc[5], None, [None], [])
    assert table[6] == (None, None, None, None, None)
    assert rows["x3"].strict_payload == "null"
