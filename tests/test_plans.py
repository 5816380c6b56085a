from feedforge.plans import jobs, monitoring, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_queries_run_without_python_evaluation(spark, data_root):
    d = f"{data_root}/sf0.001"
    for q in (jobs.all_feeds_load, jobs.cash_inflow_matrix, jobs.customers_extract, jobs.partner_directory,
              reports.sales_lines_typed, reports.ledger_trial_balance, monitoring.record_field_profile):
        plan = _plan(q(spark, d))
        assert not any(node in plan for node in PYTHON_NODES), q.__name__


def test_feed_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.sales_regions_extract(spark, f"{data_root}/sf0.001"))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "landed_pages" in line]
    assert scans and all("sales_regions" in line for line in scans)
