"""Reading feeds and storing warehouse layers."""

from spokestar.sources.csv_feeds import read_csv_feed, write_csv_feed
from spokestar.sources.feeds import read_feed, read_raw_tables
from spokestar.sources.layers import LayerStore

__all__ = [
    "LayerStore",
    "read_csv_feed",
    "read_feed",
    "read_raw_tables",
    "write_csv_feed",
]
