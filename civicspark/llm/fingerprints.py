"""Document fingerprints: Merkle trees over sections and paragraphs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicspark.functions.common import bind

# A stretch of a line up to the end of a sentence, of 32 characters at most.
PARAGRAPH = r"[^.!?\n]{1,32}[.!?]*|[.!?]+"
SECTION = "\n"
DIGITS = 8


def fingerprint(text: Column) -> Column:
    """The Merkle tree of a text, as a string.

    A section is a line. Its paragraphs are its sentences, cut at 32
    characters so that a change in a long one stays local. Each paragraph has
    a SHA-256 digest; a section's digest is that of its paragraphs' digests,
    the root's that of the sections'. The string holds the root in full, then
    after a colon each section: the start of its digest, `=` and the starts of
    its paragraphs' digests run together, separated by commas.

    Equal texts have equal fingerprints, and other texts other roots. Null
    counts as the empty text, which has one section without paragraphs.
    """
    def section(line: Column) -> Column:
        leaves = F.transform(F.regexp_extract_all(line, F.lit(f"({PARAGRAPH})"), F.lit(0)), lambda p: F.sha2(p, 256))
        return bind(leaves, lambda digests: F.struct(
            F.sha2(F.array_join(digests, ""), 256).alias("digest"),
            F.array_join(F.transform(digests, lambda d: F.substring(d, 1, DIGITS)), "").alias("leaves")))

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), SECTION, -1), section)
    return bind(sections, lambda all_: F.concat(
        F.sha2(F.array_join(all_["digest"], ""), 256), F.lit(":"),
        F.array_join(F.transform(all_, lambda s: F.concat(
            F.substring(s["digest"], 1, DIGITS), F.lit("="), s["leaves"])), ",")))


def root(tree: Column) -> Column:
    """The root digest alone; equal for equal texts only."""
    return F.substring_index(tree, ":", 1)


def _sections(tree: Column) -> Column:
    return F.split(F.substring_index(tree, ":", -1), ",")


def paragraphs(tree: Column) -> Column:
    """Distinct paragraph digests of a fingerprint."""
    leaves = F.array_join(F.transform(_sections(tree), lambda s: F.substring_index(s, "=", -1)), "")
    return F.array_distinct(F.regexp_extract_all(leaves, F.lit(f"([0-9a-f]{{{DIGITS}}})"), F.lit(0)))


def likeness(paragraphs_a: Column, paragraphs_b: Column) -> Column:
    """Shared paragraphs over all paragraphs of two trees, 0 to 1.

    Two texts without paragraphs are alike.
    """
    shared = F.size(F.array_intersect(paragraphs_a, paragraphs_b))
    every = F.size(paragraphs_a) + F.size(paragraphs_b) - shared
    return F.when(every == 0, 1.0).otherwise(shared / every)


def changed_sections(tree_a: Column, tree_b: Column) -> Column:
    """Numbers, from 0, of the sections of the first text that the second
    doesn't have; only branches under differing digests are listed."""
    other = F.transform(_sections(tree_b), lambda s: F.substring_index(s, "=", 1))
    return F.filter(
        F.transform(_sections(tree_a), lambda s, i: F.when(
            ~F.array_contains(other, F.substring_index(s, "=", 1)), i)),
        lambda i: i.isNotNull())
