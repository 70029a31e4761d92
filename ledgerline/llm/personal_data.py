"""Personal data in texts: patterns propose, checksums confirm, context scores.

Everything is built from column functions. A pattern's matches and the text
between them come from ``regexp_extract_all`` and ``split`` with the same
pattern; the running length of both gives each match its place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters before a match that are searched for context words.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
# Matches whose places are added up together, so that a text with very many takes time in proportion.
BLOCK = 256

_SPAN = "struct<kind:string,start:int,end:int,score:double>"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``prior`` is the score of a confirmed match; a context word before it adds
    ``CONTEXT_BONUS``. Repetitions in the patterns are possessive, so long runs
    cost neither stack nor backtracking.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    prior: float
    context: str


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return match.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _mod_97(match: Column) -> Column:
    """The account number's checksum: letters count from 10, country and check digits last."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(rest: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (rest * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


KINDS = (
    Kind("email",
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, "mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip, 0.6, "ip|host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, 0.6, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(8, 15), 0.6, "phone|tel|call|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
         _mod_97, 0.7, "iban|account|konto|compte|cuenta"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, "ssn|social security|passport|national id"),
)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _totals(sizes: Column) -> Column:
    """Running total of an array; every step copies the totals so far."""
    start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("all"))

    def step(state: Column, size: Column) -> Column:
        total = state["sum"] + size
        return F.struct(total.alias("sum"), F.concat(state["all"], F.array(total)).alias("all"))

    return F.aggregate(sizes, start, step, lambda state: state["all"])


def _running_total(sizes: Column) -> Column:
    """Running total of a long, non-empty array: per block, then shifted by the blocks before."""

    def shifted(blocks: Column) -> Column:
        before = F.transform(blocks, lambda block: F.element_at(block, -1))
        return F.flatten(F.zip_with(blocks, _totals(before), lambda block, end: F.transform(
            block, lambda total: total + end - F.element_at(block, -1))))

    return _once(sizes, lambda all_sizes: _once(
        F.transform(F.sequence(F.lit(1), F.size(all_sizes), F.lit(BLOCK)),
                    lambda at: _totals(F.slice(all_sizes, at, BLOCK))), shifted))


def _spans(text: Column, kind: Kind, least: float) -> Column:
    """Confirmed matches of one kind, in order, scored at least ``least``."""
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"))

    def span(pair: Column, end: Column) -> Column:
        gap, found = pair["gap"], pair["found"]
        near = F.lower(F.right(gap, F.lit(CONTEXT_CHARS))).rlike(rf"(?<!\p{{L}})(?:{kind.context})")
        score = F.lit(kind.prior) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
        return F.when(found.isNotNull() & kind.confirm(found) & (score >= least), F.struct(
            F.lit(kind.name).alias("kind"), (end - F.length(found)).alias("start"), end.alias("end"), score.alias("score")))

    def placed(pairs: Column) -> Column:
        sizes = F.transform(pairs, lambda pair: F.length(pair["gap"]) + F.coalesce(F.length(pair["found"]), F.lit(0)))
        return F.filter(F.zip_with(pairs, _running_total(sizes), span), lambda found: found.isNotNull())

    return F.when(text.rlike(kind.pattern), _once(pairs, placed)).otherwise(F.array()).cast(f"array<{_SPAN}>")


def find_personal_data(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """Adds ``spans``: every finding as (kind, start, end, score).

    Positions count code points, the end is exclusive; findings are ordered by
    kind as listed in ``KINDS``, then by start. A null or empty text has none.
    An input column named ``spans`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("spans", F.concat(*[_spans(whole, kind, least) for kind in KINDS]))
