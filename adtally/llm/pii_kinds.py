"""PII kinds, with the regular expressions and validators that detect them.

The patterns use possessive quantifiers and start only at the beginning of a run. They match the same text as
the naive patterns, but in linear time and without overflowing the stack on long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of identifier.

    Attributes:
        name: The label assigned to its spans.
        pattern: The strict regex. A match that passes ``check`` is treated as certain and seeds the bootstrapping.
        check: A validator for the matched value.
        loose_form: A permissive regex that a value must match to be discovered as this kind.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column]
    loose_form: str

    def could_be(self, value: Column) -> Column:
        """Validate ``value`` with ``check`` if it is a strict match; otherwise test it against ``loose_form``."""
        is_strict_match = value.rlike(rf"\A(?:{self.pattern})\z")
        return F.when(is_strict_match, self.check(value)).otherwise(
            value.rlike(rf"\A(?:{self.loose_form})\z")
        )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(_digits(value)), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        r"[^@\[]++(?:@|\[(?i:at)\]).++",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_valid_octets,
        r"\p{XDigit}{0,4}(?::\p{XDigit}{0,4}){2,7}|[0-9]{1,3}(?:(?:\[\.\]|[.-])[0-9]{1,3}){3}",
    ),
    PiiKind(
        "card",
        r"[0-9](?<![0-9]{2})(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
        _passes_luhn,
        r"[0-9](?:[\x20.-]?[0-9]){11,18}",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(8, 15),
        r"(?:[\x20+().-]{0,3}[0-9]){7,15}",
    ),
)

_IDENTIFIER_CHARACTER = r"[A-Za-z0-9_@%+.:\[\]-]"

# Candidate identifiers: short groups of digits, or a long token containing a digit, @ or [.
CANDIDATE_PATTERN = (
    rf"(?<!{_IDENTIFIER_CHARACTER})(?:"
    r"\+?\(?[0-9]{1,5}+(?:\)?[\x20.-]\(?[0-9]{1,8}+(?![A-Za-z0-9@]))++"
    rf"|(?=[A-Za-z_%+.:\]-]*+[0-9@\[]){_IDENTIFIER_CHARACTER}{{6,}}[A-Za-z0-9])"
)

# Every mention contains one of these characters, so texts without them can be skipped.
PREFILTER_PATTERN = r"[0-9@\[]"
