"""Personal data found by patterns, checksums and context words.

A pattern proposes spans, a validator confirms them (Luhn for payment cards,
mod-97 for bank accounts, number ranges and lengths for the others), and words
near a span raise its score. Spans under the reporting score are left out.
Everything runs as built-in column functions, one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import bind, text_or_empty

CONTEXT_CHARS = 24
REPORT_FROM = 0.5
CONTEXT_BONUS = 0.3


def _no_check(_value: Column) -> Column:
    return F.lit(True)


def _address_parts(value: Column) -> Column:
    """Four numbers of at most 255, leading zeros allowed."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _luhn(value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    # Longer runs of digits are never cards, and the check reads 19 digits at most.
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", F.substring(digits, 1, 19))


def _phone_length(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", "")).between(10, 15)


def _mod_97(value: Column) -> Column:
    """The bank account check: country and check digits moved last, letters as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(
        c == "", rest).when(F.ascii(c) >= 65, (rest * 100 + F.ascii(c) - 55) % 97).otherwise(
        (rest * 10 + F.ascii(c) - 48) % 97))
    return F.length(plain).between(15, 34) & (rest == 1)


# Characters of a bank account number, by the country code that it starts with.
ACCOUNT_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers in one piece or in groups of four.

    The country gives the length, so a number or word that follows is not taken
    for another group. Other codes and lengths match as far as their groups go.
    """
    known = []
    for length, countries in ACCOUNT_COUNTRIES.items():
        groups, rest = divmod(length - 4, 4)
        last = f" [A-Z0-9]{{{rest}}}" if rest else ""
        known.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}"
                     f"(?:[A-Z0-9]{{{length - 4}}}|(?: [A-Z0-9]{{4}}){{{groups}}}{last})(?![A-Za-z0-9])")
    other = (r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)"
             r"(?![A-Za-z0-9])")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``context`` is a pattern of words that raise the score."""

    name: str
    pattern: str
    score: float
    valid: Callable[[Column], Column] = _no_check
    context: str | None = None
    hint: str | None = None  # text without it cannot match: saves the search


# Possessive quantifiers keep the matcher from stepping back, which would take
# quadratic time or deep recursion on very long runs. For the same reason an
# e-mail address starts where its run of characters does, or after the last match.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         0.9, hint="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, _address_parts,
         r"(?i)\b(ip|host|server|address)\b", hint="."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.7, _luhn, r"(?i)\b(card|visa|credit|payment)\b"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, _phone_length,
         r"(?i)\b(phone|tel|call|mobile|fax)\b", hint="+"),
    Kind("iban", _account_pattern(), 0.8, _mod_97, r"(?i)\b(iban|account|bank)\b"),
    Kind("secret", r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![A-Za-z0-9])", 0.3, _no_check,
         r"(?i)\b(token|key|secret|password|credential)s?\b"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string,value:string,score:double>"


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """The reported spans of one kind, in order."""
    def placed(matches: Column, gaps: Column) -> Column:
        """Starts from the lengths of the matches and of the text between them."""
        before = F.aggregate(
            F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(matches, F.length).alias("own")),
            F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("starts")),
            lambda state, x: F.struct(
                (state["at"] + x["gap"] + F.coalesce(x["own"], F.lit(0))).cast("long").alias("at"),
                F.array_append(state["starts"], state["at"] + x["gap"]).alias("starts")))
        return bind(before["starts"], lambda starts: F.transform(matches, lambda value, i: F.struct(
            F.get(starts, i).alias("start"), F.lit(rank).alias("rank"),
            (F.get(starts, i) + F.length(value)).alias("end"), F.lit(kind.name).alias("kind"),
            value.alias("value"), _score(kind, F.get(gaps, i), F.get(gaps, i + 1)).alias("score"))))

    def found(matches: Column) -> Column:
        spans = bind(F.split(text, kind.pattern), lambda gaps: placed(matches, gaps))
        return F.when(F.size(matches) > 0, F.filter(
            spans, lambda s: (s["score"] >= REPORT_FROM) & kind.valid(s["value"])))

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    if kind.hint:
        matches = F.when(F.contains(text, F.lit(kind.hint)), matches)
    return F.coalesce(bind(matches, found), F.array()).cast(f"array<{SPAN}>")


def _score(kind: Kind, before: Column, after: Column) -> Column:
    """The kind's own score, and more if a context word is near."""
    if kind.context is None:
        return F.lit(kind.score)
    near = F.concat_ws(" ", F.right(before, F.lit(CONTEXT_CHARS)), F.left(after, F.lit(CONTEXT_CHARS)))
    return F.when(near.rlike(kind.context), F.lit(kind.score + CONTEXT_BONUS)).otherwise(F.lit(kind.score))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``docs`` with ``spans``: personal data in the whole text, by start and kind.

    A span has its kind, value, score, and start and end in code points (end
    exclusive). Spans of one kind never overlap; spans of different kinds may.
    A null or empty text has none. All rows and columns stay; a column called
    ``spans`` is replaced.
    """
    text = text_or_empty()
    kinds = [_spans(text, kind, rank) for rank, kind in enumerate(KINDS)]
    return docs.withColumn("spans", F.sort_array(F.concat(*kinds)))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
