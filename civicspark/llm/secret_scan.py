"""Secret scans: known key formats and high-entropy strings."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicspark.functions.common import bind

# Formats in the order of listing. A match must have the given length, that of
# its second group for assignments.
ASSIGN = (r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_=-"
MIN_ASSIGNED = 6
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
# Least entropy, in bits a character, of the most varied window of a candidate,
# by its alphabet: about what 999 of 1,000 random strings of a window's length
# reach. Letters of one case may come with digits.
MIN_ENTROPY = ((r"^[0-9_=/+-]+$", 2.25), (r"^(?:[0-9a-f]+|[0-9A-F]+)$", 2.7),
               (r"^(?:[0-9a-z_=/+-]+|[0-9A-Z_=/+-]+)$", 3.0), (r".", 3.35))
# Pairs of letters that words hardly have, and capitals around a small letter.
# Random strings have several within a window, words and their compounds don't.
UNLIKE_WORDS = (
    r"(?:(?i:a[joq]|b[ghkqvwxz]|c[gjqwxz]|d[kqz]|f[bhjkqvwxz]|g[bjkqwxz]|h[cghjkqvxz]|i[hijwy]|j[b-df-hj-npqrtvwxyz]|"
    r"k[bjkqvxz]|l[hjqz]|m[ghjqxz]|n[q]|o[qz]|p[bjqvxz]|q[a-km-rtv-z]|r[jxz]|s[xz]|t[jq]|u[hjkquvwyz]|"
    r"v[b-df-hj-lnpqt-z]|w[gjkpqu-z]|x[bgjkquvwyz]|y[ghjkquxy]|z[b-df-hj-np-vxy])|[A-Z][a-z][A-Z])")
_PART = r"(?:[A-Za-z]+[0-9]{0,4}|[0-9]{1,14})"
# Harmless strings that look random: words, their paths, numbered names, UUIDs.
# A repeat never gives back what it took, so that its length doesn't matter.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    rf"^(?!.*?(?={UNLIKE_WORDS}).{{1,{WINDOW - 2}}}?{UNLIKE_WORDS})[-_/+=]*{_PART}(?:[-_/+=]+{_PART})*+[-_/+=]*$",
    r"(?i)example",
)

_MARK, _INSTEAD = "\ue000", "\ue001"  # private characters that no format holds
_SPAN = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost matches that don't overlap, as spans in code points.

    Matches are set between marks and the text is split there, so every
    second part is a match and the parts' lengths give its place.
    """
    parts = F.split(F.regexp_replace(text, f"({pattern})", f"{_MARK}$1{_MARK}"), _MARK, -1)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(False).alias("inside"),
                     F.array().cast(_SPAN).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(part)
        span = F.struct(state["at"].alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part.alias("value"))
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"),
                        F.when(state["inside"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(_SPAN)
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda s: s["spans"])).otherwise(none)


def window_entropy(value: Column, width: int = WINDOW) -> Column:
    """Largest Shannon entropy of any `width` neighbouring characters, of those
    that keys are made of.

    The window slides by one character, and the count of each character in it
    changes only for the one that enters and the one that leaves. So does the
    sum of n * log2(n) over the counts n. Strings shorter than the window have
    entropy 0.
    """
    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def largest(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            entering, leaving = codes[i], F.when(i >= width, F.get(codes, i - width)).otherwise(-1)
            same, counts = entering == leaving, state["counts"]
            had, left = counts[entering], F.get(counts, leaving)
            total = F.when(same, state["total"]).otherwise(
                state["total"] + weight(had + 1) - weight(had)
                + F.coalesce(weight(left - 1) - weight(left), F.lit(0.0)))
            moved = F.when(same, counts).otherwise(F.transform(counts, lambda n, place: n + F.when(
                place == entering, 1).when(place == leaving, -1).otherwise(0)))
            return F.struct(total.alias("total"), F.when(i >= width - 1, F.least(state["least"], total)).otherwise(
                state["least"]).alias("least"), moved.alias("counts"))

        start = F.struct(F.lit(0.0).alias("total"), F.lit(float(width) * 64).alias("least"),
                         F.array_repeat(F.lit(0), len(KEY_CHARACTERS) + 1).alias("counts"))
        least = F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda s: s["least"])
        return F.log2(F.lit(float(width))) - least / width

    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(KEY_CHARACTERS), c))
    return F.when(F.char_length(value) < width, 0.0).otherwise(bind(codes, largest))


def _is_random(value: Column, allowed: Sequence[str]) -> Column:
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(MIN_ENTROPY):
        least = F.when(value.rlike(pattern), F.lit(bits)).otherwise(least)
    fine = F.lit(False)
    for pattern in allowed:
        fine = fine | value.rlike(pattern)
    return F.when(fine, False).otherwise(window_entropy(value) >= least)


def secret_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Secrets of a text, as an array of (start, kind, end, value).

    Places are in code points, `end` exclusive; `kind` is a place in `KINDS`.
    Spans come by start, then kind. Assigned values, access keys and long hex
    strings are always reported. Other strings of at least 20 key characters
    are if their most random window reaches the entropy of their character
    class, unless an `allowed` pattern matches. What such a string has in common
    with a reported span is cut out first, and each remainder is looked at.
    Null and empty texts have no spans.
    """
    text = F.replace(F.coalesce(text, F.lit("")), F.lit(_MARK), F.lit(_INSTEAD))
    assigned = F.filter(_matches(text, ASSIGN, 0), lambda s: F.char_length(
        F.regexp_extract(s["value"], ASSIGN, 1)) >= MIN_ASSIGNED)
    known = F.array_sort(F.concat(assigned, _matches(text, ACCESS, 1), _matches(text, HEX, 2)))

    def added(spans: Column) -> Column:
        rest = F.when(F.size(spans) > 0, _blanked(text, spans)).otherwise(text)
        return F.concat(spans, bind(rest, lambda left: F.filter(
            _matches(left, CANDIDATE, 3), lambda c: _is_random(c["value"], allowed))))

    return F.array_sort(bind(known, added))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the sorted spans, as long as before."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("done"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substr(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        blank = F.repeat(F.lit(" "), (span["end"] - F.greatest(state["at"], span["start"])).cast("int"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.concat(state["done"], gap, blank).alias("done"))

    return F.aggregate(spans, start, step, lambda s: F.concat(
        s["done"], F.substr(text, (s["at"] + 1).cast("int"), F.char_length(text))))


def redact(text: Column, spans: Column, instead: str = "[SECRET]") -> Column:
    """The text with every span, or group of overlapping spans, replaced."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("done"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substr(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            (span["start"] >= state["at"]), F.concat(state["done"], gap, F.lit(instead))
        ).otherwise(state["done"]).alias("done"))

    rest = F.aggregate(spans, start, step, lambda s: F.concat(
        s["done"], F.substr(text, (s["at"] + 1).cast("int"), F.char_length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
