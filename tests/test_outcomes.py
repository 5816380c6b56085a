from feedforge.plans import feeds as fd
from feedforge.plans import jobs
from feedforge.sources.tables import read_requests


def test_every_extract_lands_in_results_or_errors_once(spark, data_root):
    data = f"{data_root}/odd"
    requests = {r.extract_id: r.feed for r in read_requests(spark, data).collect()}
    load = jobs.all_feeds_load(spark, data).collect()
    assert sorted(r.extract_id for r in load) == sorted(requests)
    errors = {r.extract_id for r in jobs.extract_errors(spark, data).collect()}
    ok = {r.extract_id for r in load if r.status == "ok"}
    assert ok.isdisjoint(errors) and ok | errors == set(requests)
    relay = fd.Relay(spark, data)
    with_results = {r.extract_id for r in fd.manifest(relay, fd.PAGED_FEEDS).collect()}
    with_results |= {r.extract_id for r in fd.weekly_matrix(relay, ["cash_inflow"]).collect()}
    with_results |= {r.extract_id for r in fd.ok_answers(relay, [f for f in fd.FEEDS if fd.FEEDS[f] not in
                                                                  ("paged", "weekly")]).collect()}
    assert with_results == ok
