"""Rule-based quality filter for documents.

A table of thresholds is compiled into one projection of built-in Spark
expressions: each document's measures are computed where it is read, without
user functions and without a shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
SPLIT_SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
WINDOW = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec ce dans des du elle en est et il la le les ne pas pour que qui sur un une "
    "al con de del el es las lo los no para por se su y"
)


@dataclass(frozen=True)
class Rule:
    """A measure of the text and the range a good document keeps it in."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# Measures are SQL over the counts that `quality_measures` adds. The ranges
# follow the published heuristics for web text, widened where needed so that
# prose in the four languages passes.
RULES = (
    Rule("word_length", "word_chars / n_words", low=2, high=12),
    Rule("symbols_per_word", "n_symbols / n_words", high=0.1),
    Rule("stop_word_share", "n_stop_words / n_words", low=0.02),
    Rule("repeated_line_share", "n_dup_lines / n_lines", high=0.5),
)


def _joined(hashes: Column, steps: tuple[int, ...]) -> Column:
    """Hash of each element with those ``steps`` places on, where they exist."""
    groups = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + s) for s in steps]))
    return F.slice(groups, 1, F.greatest(F.size(hashes) - max(steps), F.lit(0)))


def _placed(hashes: Column) -> Column:
    """Windows as (hash, place) in order of hash; none if no hash repeats."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), placed)


def _repeat_starts(placed: Column) -> Column:
    """Places of the windows that occur twice or more, in text order; equal
    neighbours in ``placed`` give them."""
    none = F.array().cast("array<int>")
    return F.sort_array(F.flatten(F.zip_with(
        placed, F.slice(placed, 2, F.size(placed)),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(none))))


def _covered(starts: Column) -> Column:
    """Words inside the windows that begin at ``starts``, each counted once."""
    total = F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, s: F.struct((s + WINDOW).alias("end"),
                                (acc["n"] + s + WINDOW - F.greatest(acc["end"], s)).alias("n")),
        lambda acc: acc["n"])
    return F.coalesce(total, F.lit(0)).cast("long")


def quality_measures(docs: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
    """Add the counts that the rules read, each named with ``prefix``.

    Words are runs of characters other than ASCII white space. Columns:
    ``n_words``, ``word_chars``, ``n_symbols`` (``#*$%&|<>``), ``n_stop_words``,
    ``n_lines`` (lines holding a word), ``n_dup_lines`` (those equal to an
    earlier one) and ``n_repeat_words`` (words in windows of eight words found
    twice or more). A NULL text has no words.
    """
    p = prefix
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACE))
    empty = F.array().cast("array<string>")
    split = docs.withColumn(f"{p}words", F.when(trimmed == "", empty).otherwise(F.split(trimmed, SPLIT_SPACE)))
    split = split.withColumn(f"{p}lines", F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != ""))
    words = F.col(f"{p}words")
    # Hashes of one word, then of four and of eight in a row.
    out = split.withColumn(f"{p}hash", F.transform(words, lambda w: F.xxhash64(w)))
    for steps in ((1, 2, 3), (4,)):
        out = out.withColumn(f"{p}hash", _joined(F.col(f"{p}hash"), steps))
    out = (out.withColumn(f"{p}hash", _placed(F.col(f"{p}hash")))
           .withColumn(f"{p}hash", _repeat_starts(F.col(f"{p}hash"))))
    return out.withColumns({
        f"{p}n_words": F.size(words).cast("long"),
        f"{p}word_chars": F.length(F.array_join(words, "")).cast("long"),
        f"{p}n_symbols": F.regexp_count(body, F.lit(SYMBOL)).cast("long"),
        f"{p}n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS.split()))).cast("long"),
        f"{p}n_lines": F.size(f"{p}lines").cast("long"),
        f"{p}n_dup_lines": (F.size(f"{p}lines") - F.size(F.array_distinct(f"{p}lines"))).cast("long"),
        f"{p}n_repeat_words": _covered(F.col(f"{p}hash")),
    }).drop(f"{p}words", f"{p}lines", f"{p}hash")


def _broken(rules: tuple[Rule, ...], prefix: str) -> Column:
    """Names of the rules that a document breaks, from its measures."""
    counts = ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")
    failed = []
    for rule in rules:
        measure = rule.measure
        if prefix:
            for name in counts:
                measure = re.sub(rf"\b{name}\b", f"`{prefix}{name}`", measure)
        value = F.expr(measure)
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        failed.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*failed).cast("array<string>"))


def quality_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
                  min_words: int = 20, max_repeat_percent: int = 30, prefix: str = "") -> DataFrame:
    """Judge every document by the threshold table ``rules``.

    Adds the measures of :func:`quality_measures`, ``base_failed`` (fewer than
    ``min_words`` words, or more than ``max_repeat_percent`` percent of them in
    repeated windows), ``failed_rules`` (names of the rules broken; none are
    tried on a document that failed before) and ``kept``. Every input row is
    returned once. A NULL or empty text has no words and fails. Columns of
    ``docs`` named like an added one are replaced; give ``prefix`` to keep both.
    """
    p = prefix
    measured = quality_measures(docs, text, p)
    words = F.col(f"{p}n_words")
    too_few = (words < min_words) | (F.col(f"{p}n_repeat_words") * 100 > words * max_repeat_percent)
    measured = measured.withColumn(f"{p}base_failed", too_few)
    none = F.array().cast("array<string>")
    return (measured
            .withColumn(f"{p}failed_rules", F.when(F.col(f"{p}base_failed"), none).otherwise(_broken(rules, p)))
            .withColumn(f"{p}kept", ~F.col(f"{p}base_failed") & (F.size(f"{p}failed_rules") == 0)))


def keep_good(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_rules` keeps, columns unchanged."""
    judged = quality_rules(docs, text, prefix="_quality_", **options)
    # A filter on computed columns is pushed below them and repeats their whole
    # expression at each mention. It stays above a column that numbers the rows.
    judged = judged.select(*docs.columns, "_quality_kept", F.monotonically_increasing_id().alias("_quality_row"))
    return judged.where(F.col("_quality_kept") & (F.col("_quality_row") >= 0)).select(*docs.columns)
