"""Proposing spans that may be personal data, and describing their format and context, in built-in functions.

The patterns are for Java. Their possessive loops and guards on the character before keep the time linear and the
stack flat on very long runs of letters or digits, without changing what the certain ones match.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowweir.llm.expressions import let, exclusive_scan, sanitize_text

CONTEXT_CHARS = 32
# Every pattern needs one of these characters, and none crosses a line. So other lines are not searched further.
PREFILTER_PATTERN = r"[0-9@\[(]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), term)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10 == 0


def _passes_mod_97(account: Column) -> Column:
    def carried(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    turned = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(turned, F.lit("[0-9A-Z]"), 0), F.lit(0), carried
        )
        == 1
    )


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(14, 19) & _passes_luhn(
        _extract_digits(value)
    )


class RuleDetector(NamedTuple):
    """A kind whose leftmost non-overlapping matches are certain if they pass a check, and dropped otherwise."""

    kind: str
    pattern: str
    check: Callable[[Column], Column]


class HeuristicDetector(NamedTuple):
    """A kind with a loose pattern, whose matches a model judges. ``cues`` are words that often announce it."""

    kind: str
    pattern: str
    cues: str


RULE_DETECTORS = (
    RuleDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    RuleDetector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    RuleDetector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    RuleDetector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)
HEURISTIC_DETECTORS = (
    HeuristicDetector(
        "mailbox",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| @ )[a-z0-9-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z0-9-]++)++",
        "e-?mail|mail|write|contact",
    ),
    HeuristicDetector(
        "telephone",
        r"(?=[\d(])(?<![\w.+-])(?:1[ -])?(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w|[.-]\d)",
        "call|phone|tel|telephone|mobile|cell|fax|dial|telefon|téléphone|teléfono",
    ),
    HeuristicDetector(
        "payment",
        r"\d(?<![\w.].)\d{3}(?:(?:[ .-]\d{4}){3}|[ .-]\d{6}[ .-]\d{4,5}|\d{9,15})(?!\w)",
        "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    ),
    HeuristicDetector(
        "ssn",
        r"\d(?<![\w.-].)\d\d[ -]?\d\d[ -]?\d{4}(?!\w|[.-]\d)",
        "ssn|social security|taxpayer|tax id",
    ),
    HeuristicDetector(
        "iban",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
        "iban|account|konto|compte|cuenta",
    ),
    HeuristicDetector(
        "host",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}(?![\w:])",
        "ip|ipv6|mac|address|host|client",
    ),
    HeuristicDetector(
        "birthdate",
        r"\d(?<![\w./-].)(?:\d{3}-\d\d-\d\d|\d?[./-]\d\d?[./-]\d{4})(?!\w)",
        "born|birth|birthday|birthdate|dob|geboren|naissance|nacimiento",
    ),
)
KINDS = tuple(generator.kind for generator in (*RULE_DETECTORS, *HEURISTIC_DETECTORS))

# What stands just before or after numbers that are about things, not people.
NON_PII_PREFIX_PATTERN = (
    r"(?i)(?:\b(?:order|invoice|isbn|sku|part|serial|tracking|ticket|ref|version|build|item|pages?|total|timestamp)\b"
    r"\W*(?:no|number|id)?\W*|[$€£#] ?)$"
)
NON_PII_SUFFIX_PATTERN = (
    r"(?i)^ ?(?:[%€$£]|(?:usd|eur|km|kg|ms|bytes|units|people|items)\b)"
)


def find_candidates(text: Column | str) -> Column:
    """The matches of every pattern in a whole text, which may overlap between kinds.

    Each has its ``generator``'s place in ``KINDS``, its ``start`` in code points, its ``value``, and what stands
    ``before`` and ``after`` it in its line.
    """

    def in_lines(lines: Column) -> Column:
        starts = exclusive_scan(
            F.transform(lines, lambda line: F.length(line) + 1), lambda a, b: a + b
        )
        return F.flatten(F.zip_with(lines, starts, _find_line_candidates))

    def in_text(whole: Column) -> Column:
        return F.when(
            whole.rlike(PREFILTER_PATTERN), let(F.split(whole, "\n"), in_lines)
        ).otherwise(F.array())

    return let(sanitize_text(text), in_text)


def _find_line_candidates(line: Column, line_start: Column) -> Column:
    def located(parts: Column, generator: Column) -> Column:
        def matches(offsets: Column) -> Column:
            return F.transform(
                F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)),
                lambda at: F.struct(
                    generator.alias("generator"),
                    (line_start + offsets[at]).alias("start"),
                    parts[at].alias("value"),
                    F.substring(parts[at - 1], -CONTEXT_CHARS, CONTEXT_CHARS).alias(
                        "before"
                    ),
                    F.substring(parts[at + 1], 1, CONTEXT_CHARS).alias("after"),
                ),
            )

        offsets = exclusive_scan(
            F.transform(parts, lambda part: F.length(part)), lambda a, b: a + b
        )
        return F.when(F.size(parts) > 1, let(offsets, matches)).otherwise(F.array())

    # With breaks around its matches, a line splits into gaps and matches by turns, whose lengths give the offsets.
    broken = (
        F.regexp_replace(line, generator.pattern, "\n$0\n")
        for generator in (*RULE_DETECTORS, *HEURISTIC_DETECTORS)
    )
    found = F.flatten(
        F.transform(F.array(*(F.split(marked, "\n") for marked in broken)), located)
    )
    return F.when(line.rlike(PREFILTER_PATTERN), found).otherwise(F.array())


def is_guess(candidate: Column) -> Column:
    """Whether a model is to judge the candidate."""
    return candidate.generator >= len(RULE_DETECTORS)


def is_certain(candidate: Column) -> Column:
    """Whether a rule proposed the candidate and it passes that rule's check."""
    checks = (
        F.when(candidate.generator == index, rule.check(candidate.value))
        for index, rule in enumerate(RULE_DETECTORS)
    )
    return F.coalesce(*checks, F.lit(False))


def features(candidate: Column) -> Column:
    """A guess's format and context, as an array of small whole numbers. The first is its generator."""
    value, before = candidate.value, candidate.before

    def length_of(pattern: str) -> Column:
        return F.length(F.regexp_extract(value, pattern, 0))

    cues = (
        F.when(
            candidate.generator == index, before.rlike(rf"(?iu)\b(?:{guess.cues})\b")
        )
        for index, guess in enumerate(HEURISTIC_DETECTORS, len(RULE_DETECTORS))
    )
    is_account = candidate.generator == KINDS.index("iban")
    described = [
        candidate.generator,
        F.length(_extract_digits(value)),
        F.regexp_count(value, F.lit(r"\w++")),
        length_of(r"\w++"),
        length_of(r"(?<!\w)\w++$"),
        *(value.contains(mark) for mark in (" ", "-", ".", "/", "(", "::")),
        value.rlike("[A-Za-z]"),
        value.rlike(r"^\(?0"),
        value.rlike(r"(?<!\d)(?:19|20)\d\d(?!\d)"),
        value.rlike(r"^(?:\d{4}-\d\d-\d\d|\d\d?[./-]\d\d?[./-]\d{4})\b"),
        F.when(is_account, _passes_mod_97(value)).otherwise(
            _passes_luhn(_extract_digits(value))
        ),
        F.coalesce(*cues),
        before.rlike(NON_PII_PREFIX_PATTERN),
        candidate.after.rlike(NON_PII_SUFFIX_PATTERN),
        before.rlike(r"\d[ ,:]?$"),
        candidate.after.rlike(r"^[ ,:]?\d"),
    ]
    return F.array(*(feature.cast("int") for feature in described))
