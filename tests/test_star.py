"""The sales star schema over several loads. All lines and customers are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from feedforge.sinks.star import DIMENSIONS, load_star, star_usage, with_new_keys
from feedforge.sinks.store import read_stored

LINES = "document string, line int, sale_date date, region string, customer_id long, item string, quantity int, amount decimal(20,3)"
CUSTOMERS = "internal_id long, name string, region string, extract_id string"


def test_new_keys_go_on_from_the_known(spark):
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "value string")
    keys = None
    for upto in (40, 40, 100):
        before = {} if keys is None else {r.value: r.key for r in keys.collect()}
        keys = with_new_keys(frame([None, *(f"v{i}" for i in range(upto)), "v0"]), keys, groups=7).cache()
        found = {r.value: r.key for r in keys.collect()}
        assert keys.count() == len(found) == len(set(found.values())) == upto and min(found.values()) > 0
        assert before.items() <= found.items()


def test_star_keeps_its_keys_and_gives_back_the_lines(spark, tmp_path):
    first = [("a", 1, dt.date(2026, 1, 30), "Norte", 0, "x", 2, D("1.5")), ("a", 2, None, None, None, None, None, None), ("a", 2, dt.date(2026, 2, 2), "Sur", 5, "X", 1, D(3))]
    later = [*first[:2], ("b", 1, dt.date(2026, 2, 3), "Este", 5, "y", 1, D(4))]
    customers = spark.createDataFrame([(5, "Five", "Oeste", "e1"), (6, "Six", None, "e1")], CUSTOMERS)
    path, keys = str(tmp_path / "star"), []
    for lines in (first, first, later, first):
        load_star(spark.createDataFrame(lines, LINES), customers, path)
        facts = read_stored(spark, path, "fact_sales")
        for name, column in DIMENSIONS.items():
            dimension = read_stored(spark, path, f"dim_{name}").select(f"{name}_key", column)
            keys.append({(name, r[1]): r[0] for r in dimension.collect()})
            facts = facts.join(dimension, f"{name}_key")
        back = facts.select("document", "line", "sale_date", "region", "customer_id", "item", "quantity", "amount").collect()
        assert sorted(map(tuple, back), key=str) == sorted(lines, key=str)
    given = {}
    for found in keys:
        assert all(given.setdefault(value, key) == key for value, key in found.items())
    assert given["date", dt.date(2026, 1, 31)] == 20260131 and given["item", None] == 0
    assert {tuple(r) for r in star_usage(spark, path).collect()} == {
        ("fact_sales", 3, 3), ("dim_customer", 4, 3), ("dim_item", 3, 3), ("dim_region", 4, 3), ("dim_date", 5, 3)}
    six = read_stored(spark, path, "dim_customer").where("customer_id = 6").first()
    assert (six["name"], six["region"]) == ("Six", None)


def test_empty_star(spark, tmp_path):
    load_star(spark.createDataFrame([], LINES), spark.createDataFrame([], CUSTOMERS), str(tmp_path / "empty"))
    assert {tuple(r)[1:] for r in star_usage(spark, str(tmp_path / "empty")).collect()} == {(0, 0), (1, 0)}
