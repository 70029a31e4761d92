"""Account expressions: list text to accounts, and an account's country."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _trimmed(text: Column) -> Column:
    """Without white space of any kind at both ends."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def parse_account_list(text: Column | str) -> Column:
    """Company account-list text to an array of accounts, without evaluating it.

    Text in ``[...]`` or ``(...)`` is a comma-separated list of items, each
    quoted with ' or "; white space around items and an empty last item are
    ignored, and ``[]`` holds nothing. Text without brackets is one account,
    trimmed. Null gives an empty list.
    """
    t = _trimmed(F.col(text) if isinstance(text, str) else text)
    bracketed = t.rlike(r"(?s)^(\[.*\]|\(.*\))\z")
    inner = F.substring(t, F.lit(2), F.length(t) - 2)
    items = F.transform(
        F.split(inner, ","),
        lambda x: F.regexp_replace(_trimmed(x), r"""^['"]|['"]\z""", ""),
    )
    listed = F.filter(items, lambda x: x != "")
    single = F.when(t != "", F.array(t)).otherwise(F.array().cast("array<string>"))
    return (F.when(t.isNull(), F.array().cast("array<string>"))
            .when(bracketed, listed)
            .otherwise(single))


def account_country(account: Column | str) -> Column:
    """First two characters of an account as given; null for null."""
    c = F.col(account) if isinstance(account, str) else account
    return F.substring(c, 1, 2)
