import datetime as dt
import os

import pytest

from feedforge.session import build_session
from feedforge.sources.tables import EXTRACT_REQUESTS, LANDED_PAGES, REPORT_FEEDS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session(
        "local[2]",
        "feedforge-tests",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def make_relay_dir(spark, path, extracts, pages):
    """Write small relay tables below ``path``.

    ``extracts``: (extract_id, feed, subsidiary, minutes after T0) tuples.
    ``pages``: (extract_id, page, http_status, body) tuples; rows land in list order,
    one second apart, with the extract's feed.
    """
    feed_of = {e[0]: e[1] for e in extracts}
    req_rows = [(e[0], e[1], e[2], {"script": "1"}, T0 + dt.timedelta(minutes=e[3]), None) for e in extracts]
    landed_rows = []
    for i, (eid, page, status, body) in enumerate(pages):
        landed_rows.append((eid, feed_of.get(eid, "sales_regions"), None, page, status, body,
                            None if status else "socket hang up", T0 + dt.timedelta(hours=1, seconds=i)))
    spark.createDataFrame(req_rows, EXTRACT_REQUESTS).write.mode("overwrite").parquet(f"{path}/extract_requests.parquet")
    spark.createDataFrame(landed_rows, LANDED_PAGES).write.mode("overwrite").parquet(f"{path}/landed_pages.parquet")
    feeds = [
        ("cash_inflow", "/api/cash_inflow", "weekly", "s", "d", False, None, None, None, True, True),
        ("customers", "/api/customers", "paged", "s", "d", True, 3900, 200, None, True, False),
        ("purchase_orders", "/api/purchase_orders", "wrap", "s", "d", False, None, None, None, True, True),
    ]
    spark.createDataFrame(feeds, REPORT_FEEDS).write.mode("overwrite").parquet(f"{path}/report_feeds.parquet")
    return str(path)
