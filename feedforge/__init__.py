"""feedforge: Spark jobs that turn landed JSON report answers into checked tables.

The relay fetches report answers (customers, orders, sales, cash inflow, ledger) from
a remote ERP as JSON, one call per extract, and lands each page unparsed. feedforge
reads those landed pages with Spark, decodes and checks every envelope, assembles paged
answers, sets failed extracts aside in an errors table, and builds the feed results
and the reports derived from them.
"""

__version__ = "0.1.0"
