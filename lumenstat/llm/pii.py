"""Finding and masking personal data, in built-in Spark expressions.

Regular expressions propose spans, checks of length, range and checksum
(Luhn, mod 97) confirm them, and words nearby raise the confidence. Patterns
use possessive repeats and look behind them, so a long run of letters or
digits is read once and not again from each of its characters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenstat.llm.scans import chunks, cut, once, running

SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
# Characters before a span that may hold a word which tells what it is.
NEAR = 40
# So many matches and the text between them are longer than that.
NEAR_PIECES = 10


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check of payment cards."""
    total = F.aggregate(
        F.transform(_characters(F.reverse(digits)), lambda c, i: c.cast("int") * (1 + i % 2)),
        F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x))
    return total % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an international account number has the remainder 1."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    value = F.transform(_characters(moved), lambda c: F.when(
        c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55))
    rest = F.aggregate(value, F.lit(0), lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97)
    return rest == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what proposes it, what confirms it, the words
    that often stand before it and its score without such a word."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    context: str
    score: float


LOCAL = "A-Za-z0-9._%+-"
# Characters of an international account number, by the country that it starts with.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}
ACCOUNT = "|".join(f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
                   for length, countries in ACCOUNT_LENGTHS.items())
KINDS = (
    Kind("email", rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda x: F.lit(True), "mail|contact|write|courriel|correo", 0.9),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda x: F.forall(F.split(x, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3)
                            & (F.right(part, F.lit(3)).cast("int") <= 255)), "ip|address|host|server", 0.6),
    Kind("card", r"[0-9](?:[ -]?[0-9]){12,}+",
         lambda x: F.when(F.length(_digits(x)) <= 19, luhn(_digits(x))).otherwise(False),
         "card|visa|credit|payment|karte|carte|tarjeta", 0.8),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda x: F.length(_digits(x)).between(9, 15),
         "phone|tel|call|mobile|fax", 0.7),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{ACCOUNT})(?![A-Za-z0-9])",
         lambda x: mod97(F.replace(x, F.lit(" "), F.lit(""))), "iban|account|konto|compte|cuenta", 0.9),
)


def _find(text: Column, kind: Kind) -> Column:
    """Spans of one kind. The text between the matches places them: a match
    starts where the pieces and matches before it end."""
    last = lambda words: F.right(words, F.lit(NEAR))

    def placed(pieces: Column, starts: Column, tails: Column) -> Column:
        def span(piece: Column, i: Column) -> Column:
            start = F.get(starts, i) + F.length(piece["gap"])
            before = F.array_join(F.slice(tails, F.greatest(i - NEAR_PIECES, F.lit(0)) + 1, F.least(i, F.lit(NEAR_PIECES))), "")
            near = F.lower(last(F.concat(before, last(piece["gap"]))))
            score = F.when(near.rlike(rf"\b(?:{kind.context})"), 0.1).otherwise(0.0) + kind.score
            return F.when(kind.confirm(piece["found"]), F.struct(
                F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(piece["found"])).alias("end"),
                score.alias("score")))
        return F.filter(F.transform(pieces, span), lambda s: s.isNotNull())

    def spans(pieces: Column) -> Column:
        lengths = F.transform(pieces, lambda p: F.length(p["gap"]) + F.length(p["found"]))
        tails = F.transform(pieces, lambda p: last(F.concat(p["gap"], p["found"])))
        return once(running(lengths), lambda starts: once(tails, lambda tails: placed(pieces, starts, tails)))

    pieces = F.filter(
        F.zip_with(F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
                   lambda gap, found: F.struct(gap.alias("gap"), found.alias("found"))), lambda p: p["found"].isNotNull())
    return F.when(text.rlike(kind.pattern), once(pieces, spans).cast(SPANS)).otherwise(F.array().cast(SPANS))


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "spans") -> DataFrame:
    """Add column ``out``: the spans of personal data in each text, by kind
    (email, ip, card, phone, iban) and then by place.

    A span has ``kind``, ``start`` and ``end`` (characters from 0, end
    exclusive) and ``score`` (0 to 1). Spans of one kind never overlap, those
    of different kinds may. A NULL or empty text has none. A column of ``docs``
    named ``out`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(out, F.concat(*[_find(body, kind) for kind in KINDS]))


def mask_personal_data(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """Replace each span of personal data that scores ``least`` or more by its
    kind in brackets, such as ``[email]``; overlapping spans become one, named
    for the first. Other columns are unchanged, and a NULL text stays NULL."""
    found = find_personal_data(docs, text, "_spans")
    in_order = F.sort_array(F.transform(F.filter("_spans", lambda s: s["score"] >= least), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    body = F.col(text)

    def masked(spans: Column, before: Column, pieces: Column) -> Column:
        """``before`` is where the text in front of each span has been written up to."""
        made = F.transform(spans, lambda s, i: F.when(s["start"] >= F.get(before, i), F.concat(
            cut(pieces, F.get(before, i), s["start"]), F.lit("["), s["kind"], F.lit("]"))))
        return F.concat(F.array_join(made, ""), cut(pieces, F.array_max(spans["end"]), F.length(body)))

    result = once(in_order, lambda spans: once(running(spans["end"], F.greatest), lambda before: once(
        chunks(body), lambda pieces: masked(spans, before, pieces))))
    return found.withColumn(text, F.when(F.size(in_order) > 0, result).otherwise(body)).select(*docs.columns)
