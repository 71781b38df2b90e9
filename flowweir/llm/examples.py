"""Labelled examples for the span detectors, generated by inserting synthetic values into corpus passages.

Corpora have no annotations for secrets or PII, so the detectors are trained on synthetic values and hard
negatives embedded in text from the corpus.
"""

import random
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowweir.llm.expressions import sanitize_text

PASSAGE_CHARS = 120
# Fallback passage for a corpus with no text.
DEFAULT_PASSAGE = "We met again on the first day of the week, and the others had already left. Nobody knew why."

# Character sets for template placeholders such as <digit 4> or <hex 8-16>.
ALPHABETS = {
    "digit": string.digits,
    "high": "23456789",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "hex": "0123456789abcdef",
    "code": string.ascii_uppercase + string.digits,
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "urlsafe": string.ascii_letters + string.digits + "-_",
    "mark": "!@#$%&*",
}
PLACEHOLDER_PATTERN = re.compile(rf"<({'|'.join(ALPHABETS)}) (\d+)(?:-(\d+))?>")
CHOICE_PATTERN = re.compile(r"\{([^{}]*\|[^{}]*)\}")
OPENING, CLOSING = "«", "»"


class Example(NamedTuple):
    """A text with one sensitive span, given as code point offsets. Negative examples have an empty span."""

    text: str
    start: int = 0
    end: int = 0
    kind: str = ""


def sample_passages(docs: DataFrame, sample_size: int) -> list[list[str]]:
    """Sample up to ``sample_size`` distinct texts by hash and return a short passage from each as a list of words."""
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    # Prefilter to about twice the sample size. With a limit alone, every task would emit ``sample_size`` passages.
    sampled_df = docs.filter(
        text_hash / 2.0**63 < 2 * sample_size / max(docs.count(), 1)
    )
    texts_df = sampled_df.select(
        sanitize_text("text").alias("text"), text_hash.alias("draw")
    )
    start = 1 + F.pmod(
        "draw", F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1))
    ).cast("int")
    passages_df = texts_df.select(
        "draw", F.substr("text", start, F.lit(PASSAGE_CHARS)).alias("passage")
    )
    passages = dict(
        passages_df.distinct().orderBy("draw").limit(sample_size).collect()
    ).values()
    # Drop the first and last words, which may be truncated.
    return [words for passage in passages if (words := passage.split()[1:-1])] or [
        DEFAULT_PASSAGE.split()
    ]


def render_template(template: str, rng: random.Random) -> Example:
    """Randomly fill in a template's ``{this|that}`` choices and placeholders. Guillemets delimit the sensitive span."""

    def fill_placeholder(placeholder: re.Match) -> str:
        alphabet, min_len, max_len = placeholder.groups()
        return "".join(
            rng.choices(
                ALPHABETS[alphabet],
                k=rng.randint(int(min_len), int(max_len or min_len)),
            )
        )

    rendered = PLACEHOLDER_PATTERN.sub(
        fill_placeholder,
        CHOICE_PATTERN.sub(lambda choice: rng.choice(choice[1].split("|")), template),
    )
    if OPENING not in rendered:
        return Example(rendered)
    return Example(
        rendered.replace(OPENING, "").replace(CLOSING, ""),
        rendered.index(OPENING),
        rendered.index(CLOSING) - 1,
    )


def insert_example(
    example: Example, parts: Sequence[str], rng: random.Random, separator: str = " "
) -> Example:
    """Insert an example at a random position in a sequence of words or lines and adjust its span offsets."""
    index = rng.randint(0, len(parts))
    offset = sum(len(part) + len(separator) for part in parts[:index])
    text = separator.join([*parts[:index], example.text, *parts[index:]])
    return Example(text, example.start + offset, example.end + offset)
