"""Stored tables: the company and rate snapshots and the payment table
partitioned by (rail, month), with refresh, monthly load, backfill, interval
delete and published views."""

from ledgerline.warehouse.store import Warehouse

__all__ = ["Warehouse"]
