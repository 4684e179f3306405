"""Text cleaning expressions: white space, codes, slugs, combined texts.

All functions take and return `Column`s and compile to native Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicspark.functions.common import col_of

# The characters Python's str.isspace() accepts: ASCII controls 9-13 and
# 28-31, space, NEL, no-break space, ogham space, the en/em space block,
# line and paragraph separators, narrow no-break, math and ideographic space.
WS_CLASS = (
    r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
WS_CHARS = "".join(map(chr, (*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                             0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(col_of(c), F.lit(WS_CHARS))


def clean_text(c) -> Column:
    """Text rule: NULL becomes '' and outer white space is removed."""
    return strip_ws(F.coalesce(col_of(c), F.lit("")))


def clean_code(c) -> Column:
    """Institution code rule: text rule, outer double quotes removed, text
    rule again; the exact value '23' becomes '023' (no other padding)."""
    stripped = strip_ws(F.btrim(clean_text(c), F.lit('"')))
    return F.when(stripped == F.lit("23"), F.lit("023")).otherwise(stripped)


def slug(c) -> Column:
    """IRI-safe slug: lower-case, strip, keep a-z, 0-9, white space and '-',
    collapse separator runs to '-'; empty or NULL gives 'sin-id'."""
    lowered = strip_ws(F.lower(col_of(c)))
    kept = F.regexp_replace(lowered, r"[^a-z0-9\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}"
                            r"\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}"
                            r"\x{3000}-]", "")
    dashed = F.regexp_replace(kept, WS_CLASS[:-1] + "-]+", "-")
    return F.coalesce(F.nullif(dashed, F.lit("")), F.lit("sin-id"))


def combine_text(a, b) -> Column:
    """Join two texts with one LF after stripping both; never NULL."""
    return strip_ws(F.concat_ws("\n", clean_text(a), clean_text(b)))


def split_first_line(c) -> tuple[Column, Column]:
    """Split a text at its first LF: (subject, description), both stripped.

    Without a LF the subject is the text unchanged and the description NULL.
    """
    text = F.coalesce(col_of(c), F.lit(""))
    has_lf = F.instr(text, "\n") > 0
    head = strip_ws(F.substring_index(text, "\n", 1))
    tail = strip_ws(F.substr(text, F.instr(text, "\n") + 1))
    subject = F.when(has_lf, head).otherwise(text)
    description = F.when(has_lf, tail)
    return subject, description


def strip_leading_zeros(c) -> Column:
    """'023' gives '23'; an all-zero code keeps one zero."""
    return F.regexp_replace(col_of(c), "^0+(?=.)", "")
