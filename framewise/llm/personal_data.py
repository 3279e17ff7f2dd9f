"""Find personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Everything is a Spark SQL expression over one row. Quantifiers are possessive wherever giving characters back
could not help, so that a long run of digits or letters costs time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:long,end:long,text:string,score:double>>"
_PIECE = 128
_CONTEXT = 40  # characters before a span in which a context word counts
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"

_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}  # characters of an account number by country code
_IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in _IBAN_LENGTHS.items())


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]+", "")


def luhn_valid(x: Column) -> Column:
    """Whether the digits of ``x`` pass the Luhn check: every second digit from the right counts double."""
    digits = F.transform(F.split(F.reverse(_digits(x)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    values = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(values, F.lit(0), lambda a, v: a + v) % 10 == 0


def mod97_valid(x: Column) -> Column:
    """Whether an account number in IBAN form leaves 1 modulo 97, its first four characters moved last."""
    plain = F.replace(x, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")
    values = F.transform(moved, lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1)
    step = lambda r, v: F.when(v < 0, r).otherwise((r * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return F.aggregate(values, F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``sure`` kinds are reported whatever their context."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    hint: str  # a cheap pattern or literal without which the kind cannot occur
    context: str
    score: float
    sure: bool = True


KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda x: F.lit(True), "@",
         "mail|contact|write", 0.8),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", lambda x: x.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), ".",
         "ip|address|host|server|login", 0.6),
    Kind("card", r"(?:\G|(?<![0-9]))[0-9](?:[ -]?[0-9]){15,}+", lambda x: F.length(_digits(x)).between(16, 19) & luhn_valid(x), "",
         "card|visa|credit|payment", 0.7),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda x: F.length(_digits(x)).between(8, 15), "+", "phone|call|tel|mobile|fax", 0.7),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", mod97_valid, "", "iban|account|bank", 0.9),
    Kind("local_phone", r"(?<![0-9+().-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])", lambda x: F.lit(True), "",
         "phone|call|tel|mobile|fax", 0.3, sure=False),
]


def _running(values: Column) -> Column:
    """Sums of the first, the first two, ... of an array of whole numbers.

    Arrays grow by copying, so the sums are made in pieces of _PIECE and these then put in line: the time is in proportion to the
    length up to many thousands of pieces.
    """
    def sums(part: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<long>").alias("sums"))
        grow = lambda s, v: F.struct((s["at"] + v).alias("at"), F.array_append(s["sums"], s["at"] + v).alias("sums"))
        return F.aggregate(part, start, grow, lambda s: s["sums"])

    pieces = F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_PIECE)), lambda first: sums(F.slice(values, first, _PIECE)))
    joined = lambda own: F.flatten(F.zip_with(own, F.concat(F.array(F.lit(0).cast("long")), sums(F.transform(own, lambda x: F.coalesce(F.element_at(x, -1), F.lit(0).cast("long"))))),
                                              lambda part, before: F.transform(F.coalesce(part, F.array().cast("array<long>")), lambda x: x + before)))
    return F.element_at(F.transform(F.array(pieces), joined), 1)


def _spans(text: Column, kind: Kind) -> Column:
    """All valid matches of one kind, from the text between matches and the matches themselves."""
    gaps_and_hits = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("hit"))

    def placed(pairs: Column) -> Column:
        ends = _running(F.transform(pairs, lambda p: (F.length(p["gap"]) + F.coalesce(F.length(p["hit"]), F.lit(0))).cast("long")))
        return F.arrays_zip(F.transform(pairs, lambda p, i: F.struct(p["gap"].alias("gap"), p["hit"].alias("hit"), F.get(pairs, i - 1)["hit"].alias("before"))).alias("pair"), ends.alias("end"))

    def span(x: Column) -> Column:
        hit = x["pair"]["hit"]
        before = F.concat(F.right(F.coalesce(x["pair"]["before"], F.lit("")), F.lit(_CONTEXT)), F.right(x["pair"]["gap"], F.lit(_CONTEXT)))
        near = F.right(F.lower(before), F.lit(_CONTEXT)).rlike(rf"\b(?:{kind.context})")
        return F.struct(F.lit(kind.name).alias("kind"), (x["end"] - F.length(hit)).alias("start"), x["end"].alias("end"), hit.alias("text"),
                        F.when(near, min(1.0, kind.score + 0.2)).otherwise(kind.score).cast("double").alias("score"))

    # An array of one, so that matches are searched once for both uses.
    found = F.element_at(F.transform(F.array(gaps_and_hits), placed), 1)
    spans = F.transform(F.filter(found, lambda x: x["pair"]["hit"].isNotNull() & kind.valid(x["pair"]["hit"])), span)
    occurs = F.contains(text, F.lit(kind.hint)) if kind.hint else text.rlike(kind.pattern)
    return F.when(occurs, spans.cast(SPAN)).otherwise(F.array().cast(SPAN))


def find(docs: DataFrame, text_col: str = "text", least_score: float = 0.5) -> DataFrame:
    """``row``, all columns of a document as a struct, and ``spans``, the personal data in its text.

    A span has ``kind, start, end, text, score``; places count characters, the end is exclusive. Matches of a
    kind do not overlap and are taken from the left; one that its validator refuses is dropped. Email, IP
    address, card and phone spans are always reported; the others only from ``least_score`` on and where they do not
    overlap one of these. Null and empty texts have no spans; every row is searched, repeated ones too.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.coalesce(F.col("row").getField(text_col), F.lit(""))
    rows = rows.select("row", *[_spans(text, k).alias(k.name) for k in KINDS])
    sure = F.concat(*[F.col(k.name) for k in KINDS if k.sure and k.name != "iban"])
    rows = rows.select("row", sure.alias("sure"), F.concat(F.col("iban"), F.col("local_phone")).alias("more"))
    apart = lambda s: ~F.exists("sure", lambda b: (s["start"] < b["end"]) & (b["start"] < s["end"]))
    return rows.select("row", F.concat(F.col("sure"), F.filter("more", lambda s: (s["score"] >= least_score) & apart(s))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
