"""Fingerprints of documents as Merkle trees, in built-in Spark expressions.

A text is cut into pieces of some words, pieces form paragraphs (lines) and
paragraphs form sections. Each node's digest is made from those below it, so
equal roots mean equal texts, and two texts are compared by following only
the branches that differ. Where pieces and sections end depends on the text
near by alone: an edit leaves the digests before and after it as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lumenstat.llm.scans import once

# A piece ends at the first punctuation mark after 24 characters, with its line, or after 160 characters.
PIECE = r"[^\n]{24,158}?(?:\n|[.,;:!?]\n?)|[^\n]{0,159}\n|[^\n]{1,160}"
# One line in so many ends a section.
SECTION = 16


def _runs(items: Column, closes: Callable[[Column], Column], of: Column) -> Column:
    """The elements of ``of`` as consecutive runs. A run ends where ``closes`` holds
    for the element of ``items`` at the same place."""
    ends = F.filter(F.transform(items, lambda x, i: F.when(closes(x) | (i + 1 == F.size(items)), i + 1)),
                    lambda end: end.isNotNull())

    def cut(ends: Column) -> Column:
        before = lambda k: F.coalesce(F.get(ends, k - 1), F.lit(0))
        return F.transform(ends, lambda end, k: F.slice(of, before(k) + 1, end - before(k)))
    return once(ends, cut)


def merkle_tree(text: Column | str) -> Column:
    """The tree of a text: ``root`` (a digest in hexadecimal) and ``sections``, each
    with its ``digest`` and its ``lines``, which have a ``digest`` and the digests
    of their ``pieces``. NULL counts as empty; an empty text has no sections."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def lines(words: Column) -> Column:
        pieces = F.transform(words, lambda w: F.xxhash64(w))
        runs = once(pieces, lambda pieces: _runs(words, lambda w: w.endswith("\n"), pieces))
        return F.transform(runs, lambda p: F.struct(F.xxhash64(p).alias("digest"), p.alias("pieces")))

    def sections(lines: Column) -> Column:
        runs = _runs(lines, lambda x: F.pmod(x["digest"], F.lit(SECTION)) == 0, lines)
        return F.transform(runs, lambda r: F.struct(F.xxhash64(r["digest"]).alias("digest"), r.alias("lines")))

    def tree(sections: Column) -> Column:
        digests = F.array_join(F.transform(sections["digest"], lambda d: F.hex(d)), ",")
        return F.struct(F.md5(digests.cast("binary")).alias("root"), sections.alias("sections"))
    return once(once(once(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lines), sections), tree)


def fingerprint(tree: Column) -> Column:
    """A tree's root and the digests of its sections as one short text, to be stored
    and compared: equal for equal texts, and alike section by section."""
    sections = F.transform(tree["sections"]["digest"], lambda d: F.substring(F.lpad(F.hex(d), 16, "0"), 9, 8))
    return F.concat_ws(":", tree["root"], F.array_join(sections, ""))


def _pieces(sections: Column) -> Column:
    return F.flatten(F.flatten(F.transform(sections, lambda s: s["lines"]["pieces"])))


def likeness(left: Column, right: Column) -> Column:
    """How alike two trees are, from 0 to 1: twice the number of pieces that both have
    by the number in either. A piece that repeats counts once. Sections that both
    have are taken as they are; only the others are opened."""
    def common(both: Column) -> Column:
        changed = [_pieces(F.filter(t["sections"], lambda s: ~F.array_contains(both, s["digest"]))) for t in (left, right)]
        kept = _pieces(F.filter(left["sections"], lambda s: F.array_contains(both, s["digest"])))
        return F.size(F.array_union(kept, F.array_intersect(*changed)))
    either = sum(F.size(F.array_distinct(_pieces(t["sections"]))) for t in (left, right))
    shared = once(F.array_intersect(left["sections"]["digest"], right["sections"]["digest"]), common)
    return F.when(left["root"] == right["root"], 1.0).otherwise(2 * shared / either)


def first_change(left: Column, right: Column) -> Column:
    """Number of the first line, from 1, in which the texts of two trees differ; NULL
    if they are equal. Only the first differing section is opened."""
    def first(left: Column, right: Column) -> Column:
        return F.array_position(F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False).cast("int")

    def inside(section: Column) -> Column:
        before = F.aggregate(F.slice(left["sections"], F.lit(1), section - 1), F.lit(0), lambda n, s: n + F.size(s["lines"]))
        here = [F.coalesce(F.get(t["sections"], section - 1)["lines"]["digest"], F.array().cast("array<bigint>"))
                for t in (left, right)]
        return before + first(*here)
    section = first(left["sections"]["digest"], right["sections"]["digest"])
    return F.when(left["root"] != right["root"], once(section, inside))
