"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is built from Spark SQL functions.  For each kind, the matches and
the text between them come from one pattern, and running sums of their lengths
give the positions.  The patterns can't start inside a run that an earlier start
has already tried, so their work grows with the text and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import read_source

_CONTEXT = 40  # characters before and after a match in which a word counts as near
_BLOCK = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _running_sums(lengths: Column) -> Column:
    """Sums of each element and all before it.  Blocks keep the copying of partial results short."""

    def within(xs: Column, start: Column) -> Column:
        sums = F.aggregate(xs, F.array(start), lambda done, x: F.array_append(done, F.element_at(done, -1) + x))
        return F.slice(sums, F.lit(2), F.size(xs))

    starts = F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(_BLOCK))
    block = lambda at: F.slice(lengths, at, F.lit(_BLOCK))
    total = lambda xs: F.aggregate(xs, F.lit(0), lambda a, x: a + x)
    before = F.aggregate(starts, F.array(F.lit(0)), lambda done, at: F.array_append(done, F.element_at(done, -1) + total(block(at))))
    return _let(before, lambda b: F.flatten(F.transform(starts, lambda at, i: within(block(at), F.get(b, i)))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(value: Column) -> Column:
    """Remainder of an account number whose first four characters go last and whose letters count from 10."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4))), "")
    return F.aggregate(
        F.array_remove(moved, ""),
        F.lit(0),
        lambda rest, c: F.when(c <= "9", rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97,
    )


@dataclass(frozen=True)
class Kind:
    """``valid`` confirms a match; a match near a word of ``context`` scores 0.3 more than ``score``."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    context: str
    score: float = 0.6


# Characters of an account number by its country.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers in groups of four; each ends where its country's do, whatever follows."""
    def rest(length: int) -> str:
        fours, last = divmod(length - 4, 4)
        return f"(?: ?[A-Z0-9]{{4}}){{{fours}}}" + (f" ?[A-Z0-9]{{{last}}}" if last else "")

    countries = (f"(?:{codes.replace(' ', '|')})[0-9]{{2}}{rest(length)}" for length, codes in _ACCOUNT_LENGTHS.items())
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(countries)})\b"


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        r"(?i)e-?mail|contact|write to|correo|courriel",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        r"(?i)\b(?:ip|host|server|address)\b",
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,}+",
        lambda m: F.length(_digits(m)).between(13, 19) & F.call_function("luhn_check", _digits(m)),
        r"(?i)card|visa|credit|karte|tarjeta|carte",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(9, 15),
        r"(?i)phone|call|tel|mobile|fax",
    ),
    Kind(
        "iban",
        _account_pattern(),
        lambda m: _mod_97(m) == 1,
        r"(?i)iban|account|konto|cuenta|compte",
    ),
    # Nothing confirms these numbers but the words around them.
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"),
        r"(?i)ssn|social security",
        score=0.3,
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _candidates(text: Column, kind: Kind, use: Callable[[Column, Column], Column]) -> Column:
    """``use(matches, gaps)`` for a text with matches, else null; there is one more gap than matches."""
    pattern = F.lit(kind.pattern)
    return _let(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda found: F.when(F.size(found) > 0, _let(F.split(text, kind.pattern, -1), lambda gaps: use(found, gaps))),
    )


def _scored(kind: Kind, found: Column, gaps: Column, i: Column) -> Column:
    near = F.concat_ws("\n", F.right(F.get(gaps, i), F.lit(_CONTEXT)), F.left(F.get(gaps, i + 1), F.lit(_CONTEXT)))
    return F.when(F.get(found, i).isNotNull() & kind.valid(F.get(found, i)), F.when(near.rlike(kind.context), kind.score + 0.3).otherwise(kind.score))


def _spans(text: Column, kind: Kind, min_score: float) -> Column:
    def spans(found: Column, gaps: Column) -> Column:
        steps = F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.coalesce(F.length(F.get(found, i - 1)), F.lit(0)))
        placed = _let(
            _running_sums(steps),
            lambda starts: F.transform(
                found,
                lambda m, i: F.struct(
                    F.lit(kind.name).alias("kind"),
                    F.get(starts, i).alias("start"),
                    (F.get(starts, i) + F.length(m)).alias("end"),
                    _scored(kind, found, gaps, i).alias("score"),
                ),
            ),
        )
        return F.filter(placed, lambda s: s["score"] >= min_score)

    return F.coalesce(_candidates(text, kind, spans), F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def personal_spans(text: Column, kinds: Sequence[Kind] = KINDS, min_score: float = 0.5) -> Column:
    """``array<struct<kind, start, end, score>>`` of the personal data in a text, by kind, then start.

    Positions are code points from 0, ends exclusive; spans of different kinds
    may overlap.  Null and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[_spans(text, kind, min_score) for kind in kinds])


def redact(docs: DataFrame, text_column: str = "text", kinds: Sequence[Kind] = KINDS, min_score: float = 0.5) -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind, such as ``[EMAIL]``.  Null texts stay null."""
    for kind in kinds:
        label = f"[{kind.name.upper()}]"

        def joined(found: Column, gaps: Column, kind: Kind = kind, label: str = label) -> Column:
            hidden = lambda i: F.when(_scored(kind, found, gaps, i) >= min_score, F.lit(label)).otherwise(F.get(found, i))
            return F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(hidden(i), F.lit("")))), "")

        text = F.col(text_column)
        docs = docs.withColumn(text_column, F.coalesce(_candidates(text, kind, joined), text))
    return docs


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def find_in_documents(spark, source_dir: str) -> DataFrame:
    """Personal data in every document, counted by kind and listed."""
    found = read_source(spark, source_dir, "documents").select("doc_id", personal_spans(F.col("text")).alias("found"))
    kinds = F.col("found")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
