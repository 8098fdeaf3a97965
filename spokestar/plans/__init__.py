"""Jobs that publish layers: the only code that writes.

A nightly run loads the raw feeds, refreshes staging and the warehouse,
publishes the analytics tables and views, and runs both quality suites.
Each step logs one status row per table to the load log and carries on past
a failed table, so one bad feed never blocks the rest of the warehouse.
"""

from spokestar.plans.run import RunContext
from spokestar.plans.layers import ingest_raw_feeds, refresh_staging, refresh_warehouse
from spokestar.plans.publishing import publish_analytics
from spokestar.plans.quality import staging_quality_suite, warehouse_quality_suite
from spokestar.plans.nightly import nightly_full_refresh

__all__ = [
    "RunContext",
    "ingest_raw_feeds",
    "nightly_full_refresh",
    "publish_analytics",
    "refresh_staging",
    "refresh_warehouse",
    "staging_quality_suite",
    "warehouse_quality_suite",
]
