"""Regex generators for candidate PII spans. They favour recall, and their spans may overlap.

Quantifiers are possessive and matches begin only at the start of a character run, so the patterns take linear time and
constant stack space even on megabytes of letters or digits.
"""

from collections.abc import Callable
from itertools import groupby
from operator import add, attrgetter
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollmood.llm.pii.arrays import let, prefix_scan

KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 32

# No PII value of these kinds is shorter than `a@b.cd`.
_MIN_CANDIDATE_LENGTH = 6


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""

    def luhn_term(digit: Column, index: Column) -> Column:
        # Every second digit from the right is doubled, and the digits of the result are summed.
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .try_cast("int")
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def is_ip_address(value: Column) -> Column:
    return value.rlike(r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z")


def is_card_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(14, 19) & (
        luhn_remainder(extract_digits(value)) == 0
    )


def is_phone_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(10, 15)


class CandidateGenerator(NamedTuple):
    """A regex rule for one kind of PII.

    `pattern` runs only on texts that match the cheaper prefilter `clue`. Matches that pass `check` are `certain`.
    """

    kind: str
    clue: str
    pattern: str
    check: Callable[[Column], Column] = lambda value: F.lit(False)


_DIGIT = "[0-9]"
_OBFUSCATED_AT = r"(?: ?[\[({]at[\])}] ?| at (?=[\w-]++ dot ))"
_OBFUSCATED_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "email",
        "@",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)++",
    ),
    CandidateGenerator(
        "email",
        r"(?i)at[\])}]| dot ",
        rf"(?i)(?<![\w.+-])[\w.+-]++{_OBFUSCATED_AT}[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_ip_address
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?!\w)"
    ),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", is_card_number),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ ./-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?)(?![0-9])",
    ),
    CandidateGenerator("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", is_phone_number),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?=[0-9+(])(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{1,5}\) ?)?"
        r"(?:[0-9]{1,5}([ ./-])[0-9]{2,8}(?:\1[0-9]{2,8}){0,3}|[0-9]{7,12})(?![0-9])",
    ),
)


def _extract_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return a generator's matches, each with the unmatched text before and after it."""

    def build_matches(gaps: Column) -> Column:
        def build_match(value: Column, index: Column) -> Column:
            return F.struct(
                F.lit(generator.kind).alias("kind"),
                value.alias("value"),
                generator.check(value).alias("certain"),
                gaps[index].alias("before"),
                gaps[index + 1].alias("after"),
            )

        values = F.when(
            F.size(gaps) > 1, F.regexp_extract_all(text, F.lit(generator.pattern), 0)
        )
        return F.transform(values, build_match)

    return let(F.split(text, generator.pattern), build_matches)


def _add_match_offsets(matches: Column) -> Column:
    """Add `start` and `end` offsets to each match and truncate its context to `CONTEXT_CHARS`.

    Spark's regex extraction returns no positions, so offsets are a running sum of gap and match lengths.
    """

    def add_offsets(match: Column, end: Column) -> Column:
        return F.struct(
            *(match[name].alias(name) for name in ("kind", "value", "certain")),
            (end - F.length(match["value"])).alias("start"),
            end.alias("end"),
            F.right(match["before"], F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(match["after"], F.lit(CONTEXT_CHARS)).alias("after"),
        )

    offset_deltas = F.transform(
        matches, lambda match: F.length(match["before"]) + F.length(match["value"])
    )
    return F.zip_with(matches, prefix_scan(offset_deltas, add), add_offsets)


def find_candidates(text: Column) -> Column:
    """Return the candidate PII spans in a non-null text.

    Each has `kind`, `value`, `certain`, `start`, `end`, and the context `before` and `after` it. Offsets are 0-based
    and measured in code points, and `end` is exclusive.
    """

    def run_generators(bound_text: Column) -> Column:
        matches_by_prefilter = (
            F.when(
                bound_text.rlike(prefilter),
                F.array(
                    *(
                        _extract_matches(bound_text, generator)
                        for generator in generators
                    )
                ),
            )
            for prefilter, generators in groupby(
                CANDIDATE_GENERATORS, attrgetter("clue")
            )
        )
        return F.filter(
            F.flatten(F.filter(F.array(*matches_by_prefilter), F.isnotnull)),
            F.isnotnull,
        )

    candidates = F.flatten(F.transform(let(text, run_generators), _add_match_offsets))
    return F.filter(
        candidates,
        lambda span: span["certain"]
        | (F.length(span["value"]) >= _MIN_CANDIDATE_LENGTH),
    )
