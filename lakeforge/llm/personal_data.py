"""Personal data in texts, found with column expressions only.

A regular expression per kind proposes spans, checks on the digits confirm them (Luhn for
cards, the remainder by 97 for bank accounts), and words near a span that speak of its kind
raise its score.  The patterns use possessive repeats and start only where a run starts, so
matching takes time in proportion to the text, however long its runs are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
_OCTET = "0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
#: Length of an IBAN -> the countries that use it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """An IBAN of its country's length, in groups of four, as group 1; only its first four characters are consumed.

    So neither a word after a number nor a code before it can hide the number.
    """
    lengths = "|".join(
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        + (rf"\x20?[A-Z0-9]{{{length % 4}}}" if length % 4 else "") for length, countries in IBAN_COUNTRIES.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({lengths})(?![A-Za-z0-9]))[A-Z0-9]{{4}}"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column) -> Column:
    return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))


def _account(value: Column) -> Column:
    """An IBAN whose letters count as 10 to 35 leaves 1 when divided by 97, first four characters last."""
    bare = F.replace(value, F.lit(" "))
    moved = F.concat(F.substr(bare, F.lit(5)), F.left(bare, F.lit(4)))
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda total, c: F.when(
        c.rlike("[0-9]"), (total * 10 + F.ascii(c) - 48) % 97).otherwise(
        F.when(c == "", total).otherwise((total * 100 + F.ascii(c) - 55) % 97)))
    return F.length(bare).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: pattern, check, score once checked, and words that raise it.

    If the pattern only looks ahead at the match, that is its group 1, and ``consumed`` is the
    number of characters after which the search goes on.
    """
    name: str
    hint: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    context: str
    consumed: int = 0


#: In the order in which spans with one start are listed.  ``hint`` must occur in a text for a match.
KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.8, "mail|contact|write to|kontakt|correo"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), 0.6, r"\bip\b|address|server|host|login"),
    Kind("card", "", r"[0-9](?:[\x20-]?[0-9])++", _card, 0.8, "card|visa|credit|payment|karte|tarjeta|carte"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda v: F.length(_digits(v)).between(10, 15), 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", "", _iban_pattern(), _account, 0.8, "iban|account|bank|konto|cuenta|compte", consumed=4),
    Kind("ssn", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, r"social security|\bssn\b"),
)
CONTEXT_BONUS = 0.2
PAGE_CHARS = 256
THRESHOLD = 0.5


def proposed(text: Column, kind: Kind) -> tuple[Column, Column]:
    """All matches of a kind, and the text before, between and after what they consume."""
    there = F.contains(text, F.lit(kind.hint)) & text.rlike("[0-9]" if kind.name != "email" else "@")
    found = F.when(there, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(int(kind.consumed > 0))))
    return found, F.when(there, F.split(text, kind.pattern))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def running_sums(numbers: Column, part: int = 256) -> Column:
    """The sum up to each number; NULL for an empty array.

    Adding to an array copies it, so the sums are made in short parts first.
    """
    def sums(values):
        return F.aggregate(values, F.array(F.lit(0)), lambda done, x: F.array_append(done, F.element_at(done, -1) + x))

    def joined(parts):
        starts = sums(F.transform(parts, lambda own: F.element_at(own, -1)))
        return _let(starts, lambda before: F.flatten(F.transform(
            parts, lambda own, i: F.transform(F.slice(own, 2, part), lambda x: x + F.get(before, i)))))

    return _let(numbers, lambda all_: F.when(F.size(all_) > 0, _let(F.transform(
        F.sequence(F.lit(1), F.size(all_), F.lit(part)), lambda first: sums(F.slice(all_, first, part))), joined)))


def search_ends(found: Column, between: Column, kind: Kind) -> Column:
    """The place after what each match consumes."""
    return running_sums(F.transform(found, lambda value, i: F.length(F.get(between, i)) + (kind.consumed or F.length(value))))


def confirmed(found: Column, ends: Column, kind: Kind) -> Column:
    """Start and end of the matches that pass the kind's check."""
    def span(value, i):
        start = F.get(ends, i) - (kind.consumed or F.length(value))
        return F.when(kind.check(value), F.struct(start.alias("start"), (start + F.length(value)).alias("end")))

    return F.when(F.size(found) > 0, F.array_compact(F.transform(found, span)))


def scored(text: Column, spans: Column, kind: Kind, order: int) -> Column:
    """The spans that reach the threshold, with scores; the words near a span may lie in or beyond other matches."""
    def around(pages, place):
        """The page that holds a place and those beside it, and the place in them."""
        page = F.floor(place / PAGE_CHARS).cast("int")
        return (F.concat_ws("", *(F.when(page + k >= 0, F.get(pages, page + k)) for k in (-1, 0, 1))),
                place - F.greatest(page - 1, F.lit(0)) * PAGE_CHARS)

    def score(pages, span):
        (left, start), (right, end) = around(pages, span["start"]), around(pages, span["end"])
        before = F.least(start, F.lit(CONTEXT_CHARS))
        near = F.concat_ws(" ", F.substr(left, start - before + 1, before), F.substr(right, end + 1, F.lit(CONTEXT_CHARS)))
        bonus = F.when(F.lower(near).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(span["start"].alias("start"), F.lit(order).alias("rank"), span["end"].alias("end"),
                        F.lit(kind.name).alias("kind"), (F.lit(kind.score) + bonus).alias("score"),
                        F.lit(True).alias("valid"))

    # Counting characters from the start of the text for every span would take quadratic time.
    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE_CHARS}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _let(pages, lambda known: F.filter(
        F.transform(spans, lambda span: score(known, span)), lambda s: s["score"] >= THRESHOLD)))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: an array of (start, rank, end, kind, score, valid), sorted.

    Spans are in characters, end exclusive.  NULL and empty texts have none.
    """
    # One step per stage of the work, so that each pattern runs once per text.
    step = docs.withColumns({f"_{part}_{kind.name}": column for kind in KINDS
                             for part, column in zip(("found", "between"), proposed(F.col(text), kind))})
    step = step.withColumns({f"_ends_{kind.name}": search_ends(
        F.col(f"_found_{kind.name}"), F.col(f"_between_{kind.name}"), kind) for kind in KINDS})
    step = step.withColumns({f"_valid_{kind.name}": confirmed(
        F.col(f"_found_{kind.name}"), F.col(f"_ends_{kind.name}"), kind) for kind in KINDS})
    step = step.withColumns({f"_spans_{kind.name}": scored(
        F.col(text), F.col(f"_valid_{kind.name}"), kind, rank) for rank, kind in enumerate(KINDS)})
    spans = F.array_sort(F.flatten(F.array_compact(F.array(*(f"_spans_{kind.name}" for kind in KINDS)))))
    return step.withColumn("personal_data", spans).drop(
        *(f"_{part}_{kind.name}" for part in ("found", "between", "ends", "valid", "spans") for kind in KINDS))
