"""Reading and writing feeds and marts (Parquet and CSV)."""

from tieout.sources.feeds import Feeds, load_feeds, read_feed, validate_feeds

__all__ = ["Feeds", "load_feeds", "read_feed", "validate_feeds"]
