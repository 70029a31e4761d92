"""Readers: landed feed tables (Parquet) and the feeds' REST API (``rest``)."""

from ledgerline.sources.feeds import Feeds, read_feed

__all__ = ["Feeds", "read_feed"]
