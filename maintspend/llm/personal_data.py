"""Personal data in texts: proposed by pattern, confirmed by checksum, weighed by context.

Every kind has a pattern that proposes spans, a test that the matched text must
pass (number ranges, Luhn, mod-97, digit counts) and a base score. Words that
usually announce the kind raise the score when they stand close by; kinds whose
pattern alone says little (national ids) need them to reach the threshold.
Everything is built from Spark expressions in one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGITS = "regexp_replace(hit, '[^0-9]', '')"

# Luhn sum: from the right, every second digit doubled, less 9 when above 9.
_LUHN = f"""aggregate(sequence(1, length({_DIGITS})), 0, (total, i) -> total +
    CASE WHEN i % 2 = 1 THEN int(substring({_DIGITS}, -i, 1))
         WHEN substring({_DIGITS}, -i, 1) > '4' THEN 2 * int(substring({_DIGITS}, -i, 1)) - 9
         ELSE 2 * int(substring({_DIGITS}, -i, 1)) END) % 10 = 0"""

# Account numbers: the first four characters move to the end, letters count 10 to 35,
# and the number they spell leaves 1 when divided by 97.
_ACCOUNT = "concat(substring(replace(hit, ' ', ''), 5), substring(replace(hit, ' ', ''), 1, 4))"
_MOD_97 = f"""aggregate(sequence(1, length({_ACCOUNT})), 0, (rest, i) ->
    CASE WHEN substring({_ACCOUNT}, i, 1) <= '9' THEN (rest * 10 + int(substring({_ACCOUNT}, i, 1))) % 97
         ELSE (rest * 100 + ascii(substring({_ACCOUNT}, i, 1)) - 55) % 97 END) = 1"""

# Characters of an account number by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers in groups of four, as long as their country's are; of other countries, any usual length."""
    known = [f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
             + (f" ?[A-Z0-9]{{{length % 4}}}" if length % 4 else "") for length, countries in ACCOUNT_LENGTHS.items()]
    other = f"(?!{'|'.join(ACCOUNT_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return f"(?<![A-Za-z0-9])(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data; ``valid`` is a SQL test of the matched text ``hit``."""

    name: str
    pattern: str
    hint: str  # text without this pattern cannot hold a match
    valid: str
    score: float
    context: str  # lower-case pattern of words that announce the kind


# Possessive repeats and look-behinds keep the search linear in the length of the text.
KINDS = (
    Kind("email",
         "(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:[.][A-Za-z0-9-]++)++",
         "@", "true", 0.8, "mail|contact|write to"),
    Kind("ip", "(?<![0-9])[0-9]++[.][0-9]++[.][0-9]++[.][0-9]++",
         "[0-9][.][0-9]", "forall(split(hit, '[.]'), part -> double(part) <= 255)", 0.6, "address|host|server|login"),
    Kind("card", "[0-9](?:[ -]?[0-9])++",
         "[0-9][0-9 -]{10}", f"CASE WHEN length({_DIGITS}) BETWEEN 12 AND 19 THEN {_LUHN} ELSE false END",
         0.7, "card|credit|visa|payment"),
    Kind("phone", "[+][0-9][ ().0-9-]+[0-9]",
         "[+][0-9]", f"length({_DIGITS}) BETWEEN 9 AND 15", 0.6, "phone|call|tel|mobile|fax"),
    Kind("account", _account_pattern(),
         "[A-Z]{2}[0-9]{2}", _MOD_97, 0.7, "iban|account|bank|transfer"),
    Kind("national_id", "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         "[0-9]-[0-9]", "true", 0.3, "ssn|social security|national id|tax id"),
)
CONTEXT_BONUS = 0.2
NEAR = 40  # characters on either side in which context words count


def _spans(kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind from its matches and the text pieces between them."""
    return F.expr(f"""
        transform(filter(
            aggregate(sequence(1, size(hits_{kind.name})),
                named_struct('at', 0, 'spans', cast(array() AS
                    array<struct<start: int, end: int, hit: string, around: string>>)),
                (seen, i) -> named_struct(
                    'at', seen.at + length(pieces_{kind.name}[i - 1]) + length(hits_{kind.name}[i - 1]),
                    'spans', array_append(seen.spans, named_struct(
                        'start', seen.at + length(pieces_{kind.name}[i - 1]),
                        'end', seen.at + length(pieces_{kind.name}[i - 1]) + length(hits_{kind.name}[i - 1]),
                        'hit', hits_{kind.name}[i - 1],
                        'around', lower(concat(right(pieces_{kind.name}[i - 1], {NEAR}), ' ',
                                               left(pieces_{kind.name}[i], {NEAR})))))),
                seen -> seen.spans),
            span -> exists(array(span.hit), hit -> {kind.valid})),
          span -> named_struct('start', span.start, 'rank', {rank}, 'end', span.end, 'kind', '{kind.name}',
            'text', span.hit,
            'score', {kind.score}D + CASE WHEN span.around RLIKE '{kind.context}' THEN {CONTEXT_BONUS}D ELSE 0D END))
    """)


def find_personal_data(docs: DataFrame, text_col: str = "text", min_score: float = 0.5,
                       spans_col: str = "personal_data") -> DataFrame:
    """Add the personal data found in ``text_col`` as an array of spans.

    Each span has ``start`` and ``end`` (code points, end exclusive), ``rank``
    (place of its kind in ``KINDS``), ``kind``, ``text`` and ``score``; spans are
    sorted by start, then kind. Matches of one kind never overlap, those of
    different kinds may. A match that fails its test is dropped and the search
    goes on behind it. Null and empty texts have no spans. All columns of
    ``docs`` are kept; one already named ``spans_col`` is replaced.
    """
    text = F.coalesce(F.col("_source.text"), F.lit(""))
    found = docs.select(F.struct(F.col(text_col).alias("text")).alias("_source"), F.struct("*").alias("_row"))
    none = F.array().cast("array<string>")
    found = found.select("_row", text.alias("_text"), *[
        F.when(text.contains("@") if kind.hint == "@" else text.rlike(kind.hint),
               F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).otherwise(none).alias(f"hits_{kind.name}")
        for kind in KINDS])
    found = found.select("_row", *[f"hits_{kind.name}" for kind in KINDS], *[
        F.when(F.size(f"hits_{kind.name}") > 0, F.split("_text", kind.pattern)).alias(f"pieces_{kind.name}")
        for kind in KINDS])
    no_spans = "array<struct<start:int,rank:int,end:int,kind:string,text:string,score:double>>"
    spans = F.concat(*[
        F.when(F.size(f"hits_{kind.name}") > 0, _spans(kind, rank)).otherwise(F.array().cast(no_spans))
        for rank, kind in enumerate(KINDS)])
    kept = [F.col("_row")[name].alias(name) for name in docs.columns if name != spans_col]
    return found.select(*kept, F.array_sort(F.filter(spans, lambda s: s["score"] >= min_score)).alias(spans_col))
