"""Number parsing expressions for the three number formats found in the files.

* European amounts (`1.234,56`): the relational loads.
* Plain dot-decimal amounts and signed integer ids: the graph mapping and
  document ingest.
* Digit-only integers (`2023-24` reads as 202324): the relational year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicspark.functions.common import col_of
from civicspark.functions.text import strip_ws

# Optional sign, ASCII digits with at most one decimal point (at least one
# digit), optional exponent.
DECIMAL_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Plain amounts as nearly all are written, with at most ten decimals.
SHORT_AMOUNT = r"^[+-]?[0-9]+(\.[0-9]{1,10})?$"
SIGNED_INT_SHAPE = r"^[+-]?[0-9]+$"
MINUS_INT_SHAPE = r"^-?[0-9]+$"

MONEY = "decimal(19,2)"
EXACT = "decimal(28,10)"
EXACT_DECIMALS = 10


def parse_eu_amount(c, type_: str = MONEY) -> Column:
    """European amount: drop every '.', turn ',' into '.', read as decimal.

    Blank, NA, NULL (any case) and anything that is not a plain decimal
    number after the rewrite give NULL; so does a value beyond the type.
    Casting rounds halves away from zero.
    """
    s = strip_ws(col_of(c))
    rewritten = F.translate(F.regexp_replace(s, r"\.", ""), ",", ".")
    missing = s.isNull() | (s == "") | F.upper(s).isin("NA", "NULL")
    ok = rewritten.rlike(DECIMAL_SHAPE)
    return F.when(~missing & ok, rewritten.try_cast(type_))


def parse_plain_amount(c, type_: str = EXACT) -> Column:
    """Strict dot-decimal amount, exact; thousands separators, commas, words
    and values with more than ten decimals give NULL. `type_` has ten decimals."""
    s = strip_ws(col_of(c))
    digits = F.regexp_replace(s, r"[eE].*$|[+-]", "")
    written = F.char_length(F.regexp_extract(digits, r"\.(.*)$", 1))
    zeros = F.char_length(F.regexp_extract(F.replace(digits, F.lit("."), F.lit("")), r"(0*)$", 1))
    exponent = F.coalesce(F.nullif(F.regexp_extract(s, r"[eE](.*)$", 1), F.lit("")), F.lit("0")).try_cast("int")
    exact = ~digits.rlike("[1-9]") | (written - zeros - exponent <= EXACT_DECIMALS)
    return F.when(s.rlike(SHORT_AMOUNT) | (s.rlike(DECIMAL_SHAPE) & exact), s.try_cast(type_))


def parse_plain_id(c) -> Column:
    """Signed integer id ('-5', '+5', '07'); anything else gives NULL."""
    s = strip_ws(col_of(c))
    return F.when(s.rlike(SIGNED_INT_SHAPE), s.try_cast("bigint"))


def parse_document_id(c) -> Column:
    """Document id: an optional minus and ASCII digits, fitting BIGINT."""
    s = strip_ws(col_of(c))
    return F.when(s.rlike(MINUS_INT_SHAPE), s.try_cast("bigint"))


def parse_digit_int(c, type_: str = "int") -> Column:
    """Keep the ASCII digits in order and read them as an integer; no digits
    or a value beyond the type gives NULL."""
    digits = F.regexp_replace(col_of(c), "[^0-9]", "")
    return F.when(digits != "", digits.try_cast(type_))
