import duckdb

from feedforge.plans import jobs, monitoring


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("report_feeds", "extract_requests", "landed_pages"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.sql(sql).fetchall()


def test_subsidiary_binding_matches_sql(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = sorted(tuple(r) for r in jobs.subsidiary_param_binding(spark, d).collect())
    assert got == sorted(_duck(d, jobs.SUBSIDIARY_PARAM_BINDING_SQL))


def test_page_retry_audit_matches_sql(spark, data_root):
    d = f"{data_root}/odd"
    got = sorted((r.extract_id, r.page, r.landed, r.bodies, r.final_status, r.earlier_failed)
                 for r in monitoring.page_retry_audit(spark, d).collect())
    want = sorted((r[0], r[1], r[2], r[5], r[6], r[7]) for r in _duck(d, monitoring.PAGE_RETRY_AUDIT_SQL))
    assert got == want


def test_compaction_row_count_matches_sql(spark, data_root):
    d = f"{data_root}/odd"
    assert monitoring.landed_pages_compaction(spark, d).count() == len(_duck(d, monitoring.LANDED_PAGES_COMPACTION_SQL))


def test_ingest_matches_sql(spark, data_root):
    d = f"{data_root}/odd"
    got = sorted((r.extract_id, r.page, r.http_status, r.body, r.landed_count)
                 for r in jobs.landed_pages_ingest(spark, d).collect())
    want = sorted((r[0], r[1], r[3], r[4], r[7]) for r in _duck(d, jobs.LANDED_PAGES_INGEST_SQL))
    assert got == want
