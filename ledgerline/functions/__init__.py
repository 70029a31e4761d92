"""Column expressions shared by all jobs; all are built-in Spark functions."""

from ledgerline.functions.accounts import account_country, parse_account_list
from ledgerline.functions.money import convert
from ledgerline.functions.timestamps import (
    format_cursor, month_end, month_start_instant, parse_feed_timestamp, utc_month,
)

__all__ = [
    "account_country", "parse_account_list", "convert", "format_cursor", "month_end",
    "month_start_instant", "parse_feed_timestamp", "utc_month",
]
