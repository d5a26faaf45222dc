"""Generate candidate PII spans and the features used to classify them.

Each generator is a regex applied independently to the full text, so spans may overlap. Patterns use possessive
quantifiers and anchors to avoid quadratic backtracking on long runs of letters or digits.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    inline,
    least,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARACTERS = 32


class CandidateGenerator(NamedTuple):
    """A regex ``pattern`` that extracts candidates of type ``kind`` from texts matching the ``hint`` prefilter.

    Matches from a ``strict`` generator that pass validation for their kind are always treated as PII.
    """

    kind: str
    strict: bool
    hint: str
    pattern: str


# Cheap prefilters that let most texts skip most generators.
HINTS = {
    "at_sign": r"@|[\[(]at[\])]",
    "digits": r"[0-9][ ().:/\[\]a-fA-F-]{0,9}[0-9]|\+[0-9]",
}

GENERATORS = (
    CandidateGenerator(
        "email",
        True,
        "at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", True, "digits", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
    ),
    CandidateGenerator("card", True, "digits", r"[0-9](?:[ -]?[0-9]){12,}+"),
    CandidateGenerator("phone", True, "digits", r"\+[0-9][ ().0-9-]+[0-9]"),
    # Emails with Unicode characters, spaces around the @, or obfuscation such as "name [at] host [dot] org".
    CandidateGenerator(
        "email",
        False,
        "at_sign",
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++ ?(?:@|[\[(]at[\])]) ?[\p{L}\p{N}-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?)[\p{L}\p{N}-]++)++",
    ),
    # Obfuscated IPv4 addresses such as "192[.]0[.]2[.]1", and IPv6 addresses.
    CandidateGenerator(
        "ip", False, "digits", r"[0-9](?<![0-9]{2})[0-9]{0,2}(?:\[\.\][0-9]{1,3}){3}"
    ),
    CandidateGenerator(
        "ip",
        False,
        "digits",
        r"[0-9a-fA-F](?<![\w:].)[0-9a-fA-F]{0,3}(?:::?[0-9a-fA-F]{1,4}){2,7}(?![\w:])",
    ),
    # Card numbers that are dot-separated or adjacent to another number, where the strict pattern would overmatch.
    CandidateGenerator(
        "card",
        False,
        "digits",
        r"[0-9](?<![0-9]{2})(?:[0-9]{12,18}|[0-9]{3}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?)(?![0-9])",
    ),
    # Phone numbers without a country code, or adjacent to another number.
    CandidateGenerator(
        "phone",
        False,
        "digits",
        r"(?=[0-9(+])(?<![\w.+-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)?"
        r"(?:[0-9]{3,4}[ .-]?[0-9]{3,4}|[0-9]{2}(?:[ .-][0-9]{2}){2,3})(?![0-9])",
    ),
)

# Context keywords that precede each kind of PII, and those that precede non-PII numbers and codes.
CUES = {
    "email": "e-?mail|mail|contact|write|courriel|correo",
    "ip": "ip|ipv6|host|server|client|address|login",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "tel|telephone|phone|call|mobile|cell|fax|telefon|téléphone|teléfono",
}
NON_PII_CUES = "order|invoice|isbn|serial|tracking|version|build|ref|id|sku|total|section|date|time|mac|token"
FILE_EXTENSIONS = "png|jpe?g|gif|svg|webp|js|css"


def passes_luhn(digits: Column) -> Column:
    return luhn_sum(digits) % 10 == 0


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum: double every second digit from the right, then add up all resulting digits."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    reversed_digits = regexp_extract_all(reverse(digits), lit("[0-9]"), 0)
    return aggregate(
        transform(reversed_digits, luhn_term),
        lit(0),
        lambda total, value: total + value,
    )


def _passes_check(kind: Column, value: Column, digits: Column) -> Column:
    octet_pattern = r"(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
    return (
        when(
            kind == "ip",
            value.rlike(rf"^{octet_pattern}(?:\[?\.\]?{octet_pattern}){{3}}$"),
        )
        .when(
            kind == "card",
            length(digits).between(13, 19) & passes_luhn(left(digits, lit(19))),
        )
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(True)
    )


def feature_columns() -> dict[str, Column]:
    """Return format and context features for the tree model, encoded as flags and small integers."""
    kind, value, digits, before, after = map(
        col, ("kind", "value", "digits", "before", "after")
    )

    def capped_count(pattern: str) -> Column:
        return least(regexp_count(value, lit(pattern)), lit(8))

    def preceded_by(keywords: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{keywords})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}+$"
        )

    features = {
        **{f"is_{name}": kind == name for name in KINDS},
        "checks_out": col("passes_check"),
        "n_digits": least(length(digits), lit(20)),
        "n_spaces": capped_count(" "),
        "n_dots": capped_count(r"\."),
        "n_dashes": capped_count("-"),
        "n_colons": capped_count(":"),
        "first_digit": coalesce(left(digits, lit(1)).try_cast("int"), lit(-1)),
        "has_area_code": value.rlike(r"^[+(]"),
        "is_abridged": value.contains("::"),
        "is_disguised": value.rlike(r"[\[(](?:at|dot|\.)[\])]"),
        "ends_in_letters": value.rlike(r"\P{L}\p{L}{2,24}$"),
        "ends_like_file": value.rlike(rf"(?i)\.(?:{FILE_EXTENSIONS})$"),
        "starts_like_date": value.rlike(r"^(?:19|20)[0-9]{2}[./-][01][0-9][./-]"),
        "own_cue": coalesce(
            *(
                when(kind == name, preceded_by(keywords))
                for name, keywords in CUES.items()
            )
        ),
        "other_cue": preceded_by(NON_PII_CUES),
        "inside_word": before.rlike(r"[\p{L}\p{N}_/#]\z")
        | after.rlike(r"^(?:[\p{L}\p{N}_]|[.,-][0-9])"),
        "beside_money": before.rlike(r"\p{Sc} ?\z")
        | after.rlike(r"^ ?(?:\p{Sc}(?!\p{Sc})|EUR|USD)"),
    }
    return {name: column.cast("int") for name, column in features.items()}


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Extract PII candidates from ``text``, deduplicated per ``key`` and partitioned by ``key``.

    Each row has ``kind``, ``start`` and exclusive ``end`` offsets in code points, a ``certain`` flag, and the
    ``feature_columns``.
    """
    kind = get(lit([generator.kind for generator in GENERATORS]), col("generator"))
    is_strict = get(
        lit([generator.strict for generator in GENERATORS]), col("generator")
    )
    features = feature_columns()
    with_features = (
        _matches(texts)
        .withColumns({"kind": kind, "digits": regexp_replace("value", "[^0-9]+", "")})
        .withColumn(
            "passes_check", _passes_check(col("kind"), col("value"), col("digits"))
        )
        .select(
            *("key", "generator", "number", "kind", "advance"),
            length("value").alias("length"),
            (is_strict & col("passes_check")).alias("certain"),
            *(column.alias(name) for name, column in features.items()),
        )
    )
    running_window = (
        Window.partitionBy("key", "generator")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = (
        with_features.repartition("key")
        .distinct()
        .withColumn("end", F.sum("advance").over(running_window))
    )
    return with_offsets.select(
        "key",
        "kind",
        (col("end") - col("length")).alias("start"),
        "end",
        "certain",
        *features,
    )


def _matches(texts: DataFrame) -> DataFrame:
    """Return each generator's matches with their index (``number``), context and end offset delta (``advance``)."""
    with_hints = texts.select(
        "key",
        "text",
        *(col("text").rlike(hint).alias(name) for name, hint in HINTS.items()),
    )
    values = {
        f"values_{n}": when(
            col(generator.hint), regexp_extract_all("text", lit(generator.pattern), 0)
        )
        for n, generator in enumerate(GENERATORS)
    }
    gaps = (split("text", generator.pattern).alias("gaps") for generator in GENERATORS)
    runs = (
        when(size(name) > 0, struct(col(name).alias("values"), gap_col))
        for name, gap_col in zip(values, gaps)
    )

    def add_context(value: Column, index: Column) -> Column:
        gap = get("run.gaps", index)
        next_gap = get("run.gaps", index + 1)
        return struct(
            index.alias("number"),
            value.alias("value"),
            (length(gap) + length(value)).alias("advance"),
            right(gap, lit(CONTEXT_CHARACTERS)).alias("before"),
            left(next_gap, lit(CONTEXT_CHARACTERS)).alias("after"),
        )

    return (
        with_hints.withColumns(values)
        .select("key", posexplode(array(*runs)).alias("generator", "run"))
        .select("key", "generator", inline(transform("run.values", add_context)))
    )
