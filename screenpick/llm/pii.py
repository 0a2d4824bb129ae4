"""Finding and redacting personal data, with built-in functions only and without a shuffle.

A regular expression proposes spans, a validator such as a checksum confirms them, and the words
around a span raise or lower its score. Patterns repeat possessively and start only where a run of
their characters does, so a megabyte of digits costs linear time and no stack.
"""

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
)

from screenpick.llm.arrays import let, prefix_scan
from screenpick.llm.documents import text_or_empty

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
MIN_SCORE = 0.5

# Characters before and after a span in which context words count, and what they do to its score.
_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_SUPPORT, _DOUBT = 0.3, -0.2

# Words that announce a number which is not personal.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "build",
    "commit",
    "checksum",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
)

# The countries whose international bank account numbers have each length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_IBAN_PATTERN = "|".join(
    rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}"
    for n, codes in _IBAN_COUNTRIES.items()
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a value pass the Luhn check."""

    def weigh(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    weighed = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), weigh)
    return aggregate(weighed, lit(0), lambda total, digit: total + digit) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Whether an international bank account number has the right check digits."""

    def append(remainder: Column, number: Column) -> Column:
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_extract_all(
        regexp_replace(value, "^(.{4})(.*)", "$2$1"), lit("[0-9A-Z]"), 0
    )
    return (
        aggregate(
            transform(rotated, lambda symbol: conv(symbol, 36, 10).cast("int")),
            lit(0),
            append,
        )
        == 1
    )


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(13, 19) & passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recogniser:
    """One kind of personal data. Every match of ``pattern`` holds a character of the class ``needs``."""

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    validator: Callable[[Column], Column] | None = None
    needs: str = "0-9"


# The first six kinds reach MIN_SCORE in any context. The others need a supporting word nearby.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact"),
        needs="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        ("ip", "address", "host", "client"),
        _is_ip,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.7,
        ("card", "credit", "debit", "visa", "mastercard"),
        _is_card,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        ("phone", "tel", "call", "mobile", "fax"),
        _is_phone,
    ),
    Recogniser(
        "iban",
        rf"\b(?=[A-Z][A-Z][0-9])(?:{_IBAN_PATTERN})\b",
        0.8,
        ("iban", "account", "bank", "transfer"),
        passes_mod_97,
    ),
    Recogniser(
        "access_key",
        r"\bAKIA(?=[A-Z]*[0-9])[A-Z0-9]{16}\b",
        0.8,
        ("key", "access", "credentials"),
    ),
    Recogniser(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        0.4,
        ("ssn", "social security"),
        _is_ssn,
    ),
    Recogniser(
        "local_phone",
        r"(?<![0-9][\x20.-]?)(?:\([0-9]{3}\)\x20?|\b[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}\b",
        0.3,
        ("phone", "tel", "call", "mobile", "fax"),
    ),
    Recogniser(
        "secret",
        r"\b(?=[A-Za-z]*+[0-9])(?=[0-9]*+[a-z])[A-Za-z0-9]{12,}+",
        0.3,
        ("password", "token", "secret", "key"),
    ),
)


def detect_pii_spans(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """The ``(kind, start, end, score)`` in a text, by recogniser and then by start; none in a null text.

    Positions count code points from 0, with the end excluded. The matches of a kind are leftmost and do
    not overlap; one that fails its validator is dropped and not tried shorter. Different kinds may overlap.
    """
    spans = concat(*(_match_spans(text, recogniser) for recogniser in recognisers))
    promising = text.rlike(
        f"[{''.join(sorted({recogniser.needs for recogniser in recognisers}))}]"
    )
    return when(
        promising, F.filter(spans, lambda span: span["score"] >= min_score)
    ).otherwise(_empty_spans())


def find_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """``(doc_id, spans)`` for every row, whether or not its id is null or repeated. See ``personal_spans``.

    A text of any length is searched whole. An empty table gives no rows. Other columns are ignored,
    whatever their names.
    """
    return docs.select(
        "doc_id",
        detect_pii_spans(text_or_empty(), recognisers, min_score).alias("spans"),
    )


def redact_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Every row, with each span in ``text`` replaced by its kind, as in ``<EMAIL>``. Null stays null.

    Overlapping spans are replaced together, under the kind of the first.
    """
    text = col("text")
    spans = detect_pii_spans(text, recognisers, min_score)
    return docs.withColumn(
        "text",
        let(spans, lambda s: when(size(s) > 0, _replace(text, s)).otherwise(text)),
    )


def _empty_spans() -> Column:
    return array().cast(SPANS_TYPE)


def _match_spans(text: Column, recogniser: Recogniser) -> Column:
    """Every match as a span, with a null score if it is invalid. Its place follows from the gaps between matches."""

    def locate(matches: Column, gaps: Column) -> Column:
        def span(end: Column, n: Column) -> Column:
            around = concat_ws(
                " ",
                right(gaps[n], lit(_CONTEXT_BEFORE)),
                gaps[n + 1].substr(1, _CONTEXT_AFTER),
            )
            valid = (
                recogniser.validator(matches[n]) if recogniser.validator else lit(True)
            )
            return struct(
                lit(recogniser.kind).alias("kind"),
                (end - length(matches[n])).alias("start"),
                end.alias("end"),
                when(valid, _score_context(around, recogniser)).alias("score"),
            )

        strides = transform(matches, lambda match, n: length(gaps[n]) + length(match))
        return transform(
            prefix_scan(strides, lambda total, stride: total + stride), span
        )

    def spans(matches: Column) -> Column:
        located = let(
            split(text, recogniser.pattern), lambda gaps: locate(matches, gaps)
        )
        return when(size(matches) > 0, located).otherwise(_empty_spans())

    return let(regexp_extract_all(text, lit(recogniser.pattern), 0), spans)


def _score_context(around: Column, recogniser: Recogniser) -> Column:
    score = lit(recogniser.score)
    for words, change in (
        (recogniser.context, _SUPPORT),
        (_NEGATIVE_CONTEXT_WORDS, _DOUBT),
    ):
        if words:
            score += when(
                around.rlike(f"(?i)(?<![a-z])(?:{'|'.join(words)})(?![a-z])"), change
            ).otherwise(0.0)
    return F.round(least(score, lit(1.0)), 6)


def _replace(text: Column, spans: Column) -> Column:
    """Pieces are cut from the text in UTF-32, where a position is found without counting from the start."""
    byte_order_mark = lit(codecs.BOM_UTF32_BE)

    def rebuild(wide: Column, spans: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    byte_order_mark, substring(wide, 4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def up_to(span: Column, n: Column) -> Column:
            done = coalesce(get(reach, n - 1), lit(0))
            label = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= done, concat(between(done, span["start"]), label)
            )

        return concat(
            array_join(transform(spans, up_to), ""),
            between(element_at(reach, -1), length(text)),
        )

    def in_order(spans: Column) -> Column:
        reach = prefix_scan(spans["end"], lambda most, end: greatest(most, end))
        return let(
            reach,
            lambda reach: let(
                encode(text, "UTF-32"), lambda wide: rebuild(wide, spans, reach)
            ),
        )

    by_start = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return let(sort_array(by_start), in_order)
