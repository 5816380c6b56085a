import duckdb
import numpy as np
import pytest

from feedforge.llm import top_scores as ts


@pytest.mark.parametrize("block", [16_384, 150])
def test_a_table_equals_its_sql(spark, data_root, monkeypatch, block):
    monkeypatch.setattr(ts, "VECTORS_PER_BLOCK", block)
    monkeypatch.setattr(ts, "QUERIES_PER_BLOCK", 3)
    folder = f"{data_root}/sf0.01"
    found = sorted(map(tuple, ts.embedding_neighbours(spark, folder).collect()))
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW embeddings AS SELECT * FROM '{folder}/embeddings.parquet'")
        assert found == sorted(db.execute(ts.EMBEDDING_NEIGHBOURS_SQL).fetchall())


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5]), (1, [1.0, 1.0]), (2, [1.0, 1.0]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [1.0]), (8, [-1.0, -1.0]), (None, [1.0, 1.0]), (9, [])]
    table = ts.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 2)
    found = ts.top_scores(spark, table, table.where("vec_id IN (0, 3, 4, 7)"), 2).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 6), (0, 2, 2, 6)]
    assert not ts.top_scores(spark, table.limit(0), table.limit(0), 2).collect()


def test_bounds_hold_for_any_length():
    rng = np.random.default_rng(4)
    for width in (1, 3, 16, 50, 64):
        x, y = rng.integers(-999, 999, (40, width)), rng.integers(-999, 999, (60, width))
        for n in ts.LEVELS:
            assert (ts.segment_statistics(x, n) @ ts.segment_statistics(y, n).T >= x @ y.T - 1e-6).all()
