"""Running totals over arrays and cuts from long texts, in built-in expressions.

Appending to an array copies it, and a part of a text is found by counting
from the text's start, so the plain ways take time in the square of the
length. Here both work in blocks: twice the length takes about twice the time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 1024


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``out``: what the values before each one come to; ``at``: what all come to."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out"))
    return F.aggregate(values, start, lambda acc, x: F.struct(
        combine(acc["at"], x).alias("at"), F.array_append(acc["out"], acc["at"]).alias("out")))


def running(values: Column, combine: Callable[[Column, Column], Column] = lambda a, b: a + b) -> Column:
    """For each of an array of whole numbers, the sum of those before it (0 for the
    first), or what else ``combine`` makes of them, such as the largest from 0 up.

    The numbers are cut into about as many blocks as a block has numbers."""
    def blocks(values: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(values) + F.lit(1))).cast("int")
        return once(size, lambda size: F.transform(
            F.sequence(F.lit(0), F.floor(F.size(values) / size).cast("int")),
            lambda b: _scan(F.slice(values, b * size + 1, size), combine)))

    def joined(parts: Column) -> Column:
        return once(_scan(parts["at"], combine)["out"], lambda before: F.flatten(F.transform(
            parts, lambda part, b: F.transform(part["out"], lambda x: combine(F.get(before, b), x)))))
    return once(once(values, blocks), joined)


def chunks(text: Column) -> Column:
    """A text in pieces of ``CHUNK`` characters, for :func:`cut`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))


def cut(pieces: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` up to ``end``, counted from 0, of a text in ``chunks``."""
    first = F.floor(start / CHUNK).cast("int")
    many = F.greatest(F.ceil(end / CHUNK).cast("int") - first, F.lit(0))
    return F.substr(F.array_join(F.slice(pieces, first + 1, many), ""), start - first * CHUNK + 1, F.greatest(end - start, F.lit(0)))
