"""Detect PII in text: broad regex patterns generate candidate spans, and boosted trees classify them.

Detection, including tree inference, is a single projection of built-in functions, with no Python on the executors
and no shuffle. For training, Spark aggregates a bounded set of examples into counts per feature vector.
"""

import json
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowweir.llm import boosting
from flowweir.llm.examples import (
    Example,
    render_template,
    sample_passages,
    insert_example,
)
from flowweir.llm.expressions import let, exclusive_scan
from flowweir.llm.personal_candidates import (
    KINDS,
    find_candidates,
    features,
    is_certain,
    is_guess,
)
from flowweir.llm.spans import redact

# Every Nth example is held out from training and used for calibration.
CALIBRATION_INTERVAL = 3
# Candidate thresholds, ordered so that ties go to the one closest to 0.5.
THRESHOLDS = (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8)

EXAMPLES_SCHEMA = "array<struct<text: string, start: int, end: int, kind: string>>"

# Templates for synthetic PII and for hard negatives that resemble it. See ``examples.render_template``.
# CARD and ACCOUNT are placeholders for numbers with valid check digits.
_PHONE_PREFIX_TEMPLATE = (
    "{call|Call me at|phone:|Tel.|mobile|fax|Telefon|téléphone :|teléfono}"
)
_PHONE_TEMPLATE = (
    "{(<digit 3>) <digit 3>-<digit 4>|<digit 3>-<digit 3>-<digit 4>|1-<digit 3>-<digit 3>-<digit 4>|"
    "<digit 3>.<digit 3>.<digit 4>|<digit 3> <digit 3> <digit 4>|0<digit 2> <digit 4> <digit 4>|"
    "0<high 1> <digit 2> <digit 2> <digit 2> <digit 2>|(0<digit 2-4>) <digit 6-7>|0<digit 2-3>/<digit 6-8>}"
)
_DATE_TEMPLATE = (
    "{19<digit 2>-0<high 1>-1<digit 1>|20<digit 2>-11-2<high 1>|1<digit 1>.0<high 1>.19<digit 2>|"
    "0<high 1>/2<high 1>/19<digit 2>|<high 1>/1<digit 1>/20<digit 2>|0<high 1>-12-20<digit 2>}"
)
_NON_PII_PREFIX_TEMPLATE = "{order|Order no.|invoice|Invoice number:|SKU|part|serial|tracking id|ticket #|ref|build|item|timestamp}"
_SIXTEEN_DIGIT_TEMPLATE = (
    "{<digit 4> <digit 4> <digit 4> <digit 4>|<digit 4>-<digit 4>-<digit 4>-<digit 4>}"
)
_OBFUSCATED_EMAIL_TEMPLATE = "<lower 3-9>{|.<lower 3-8>}{ [at] |(at)|[AT]| @ }<lower 3-9>{ [dot] |(dot)| dot |.}{com|de|example}"
_IPV6_TEMPLATE = "2001:db8:{<hex 1-4>:<hex 1-4>:<hex 4>:<hex 4>:<hex 1-4>:<hex 4>|:<hex 1-4>|<hex 4>::<hex 4>:<hex 2-4>}"
PII_TEMPLATES = (
    ("mailbox", f"{{||email |write to }}«{_OBFUSCATED_EMAIL_TEMPLATE}»"),
    ("telephone", f"«{_PHONE_TEMPLATE}»"),
    ("telephone", f"{_PHONE_PREFIX_TEMPLATE} «{_PHONE_TEMPLATE}»"),
    (
        "telephone",
        f"{_PHONE_PREFIX_TEMPLATE} «{{<digit 10>|0<digit 9-10>|<digit 3>-<digit 4>|<digit 3> <digit 3> <digit 3>}}»",
    ),
    (
        "payment",
        "{||card |Visa |credit card: |<digit 1-2> }«CARD»{||| 0<high 1>/2<digit 1>| <digit 3>}",
    ),
    (
        "payment",
        f"{{card|card number|Visa|Mastercard:|Karte}} «{_SIXTEEN_DIGIT_TEMPLATE}»",
    ),
    ("ssn", "{||SSN }«<digit 3>-<digit 2>-<digit 4>»"),
    (
        "ssn",
        "{SSN|ssn:|social security number|tax id} «{<digit 9>|<digit 3> <digit 2> <digit 4>}»",
    ),
    ("iban", "{||IBAN |account: |Konto }«ACCOUNT»"),
    ("host", f"{{||from |IP |client }}«{_IPV6_TEMPLATE}»"),
    ("host", "{|MAC |address }«<hex 2>:<hex 2>:<hex 2>:<hex 2>:<hex 2>:<hex 2>»"),
    (
        "birthdate",
        f"{{born|born on|DOB:|date of birth|Birthday:|geboren am|naissance :|nacimiento}} «{_DATE_TEMPLATE}»",
    ),
)
NON_PII_TEMPLATES = (
    f"{{||on |since |published |updated: }}{_DATE_TEMPLATE}{{|| 1<digit 1>:2<digit 1>:0<digit 1>}}",
    f"{_NON_PII_PREFIX_TEMPLATE} {{<digit 6-19>|<digit 3>-<digit 3>-<digit 4>|<digit 3>-<digit 2>-<digit 4>|<digit 4>-<digit 4>|CARD}}",
    "{<digit 6-12>|<digit 9-10>|<digit 13-19>|<digit 16>}",
    _SIXTEEN_DIGIT_TEMPLATE,
    "{|ISBN }978{-<digit 1>-<digit 3>-<digit 5>-|-<digit 2>-<digit 4>-<digit 3>-|<digit 9>}<digit 1>",
    "{|$|total }<digit 2-3>{ <digit 3>|.<digit 3>.<digit 3>| <digit 3> <digit 3>|.<digit 4-6>}{|| EUR| km| people}",
    "{|from |pages }{19<digit 2>-20<digit 2>|19<digit 2> 20<digit 2> 20<digit 2>|<digit 3-5>-<digit 3-4>}",
    "{|at |after }<digit 1-2>:<digit 2>:<digit 2>",
    "{|version |build }{<digit 2>.<digit 2>.<digit 2-4>|<high 1><digit 2>.<digit 2-3>.<digit 2-3>.<digit 2-3>}",
    "{|model |part }<upper 2><digit 2>{<code 8-20>| <digit 4> <digit 4> <digit 4>}",
    "{<digit 1-3>|<lower 3-8>} @ <digit 1-3>.<digit 2>",
    "<high 1><digit 1> <digit 2> <digit 2>{| <digit 2>| <digit 2> <digit 2>| <digit 2> <digit 2> <digit 2> <digit 2>}",
)


@dataclass(frozen=True)
class PersonalDataModel:
    """Boosted trees, their calibration coefficients, and a redaction probability threshold for each of ``KINDS``."""

    trees: boosting.BoostedTrees
    slope: float
    intercept: float
    thresholds: tuple[float, ...]

    def accepts(self, features_sql: str) -> str:
        """Return a SQL predicate that tests whether ``features_sql`` scores at or above its kind's threshold."""
        probability = f"1 / (1 + exp(-({self.slope!r}D * ({self.trees.sql(features_sql)}) + {self.intercept!r}D)))"
        return f"{probability} >= array({', '.join(f'{threshold!r}D' for threshold in self.thresholds)})[{features_sql}[0]]"


def fit_personal_data_model(
    documents: DataFrame, examples: int = 6_000, seed: int = 0
) -> PersonalDataModel:
    """Fit on at most ``examples`` short corpus passages, with synthetic PII and hard negatives inserted.

    A heuristic candidate is labelled positive if its kind and span match the inserted value. A third of the
    examples are held out to calibrate the trees and select each kind's threshold by F1 score. Training is
    deterministic for the same texts. If the corpus has no text, the model is fitted on the synthetic data alone.
    """
    synthetic_examples = generate_personal_examples(
        sample_passages(documents, examples), examples, random.Random(seed)
    )
    examples_array = F.from_json(
        F.lit(json.dumps([example._asdict() for example in synthetic_examples])),
        EXAMPLES_SCHEMA,
    )
    examples_df = documents.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(examples_array).alias("number", "example")
    )
    candidate = F.col("guess")
    example = F.col("example")
    candidates_df = examples_df.withColumn(
        "guess", F.explode(F.filter(find_candidates(example.text), is_guess))
    )
    is_same_span = (candidate.start == example.start) & (
        candidate.start + F.length(candidate.value) == example.end
    )
    is_positive = is_same_span & (_candidate_kind(candidate) == example.kind)
    is_held_out = F.col("number") % CALIBRATION_INTERVAL == 0
    features_df = candidates_df.select(
        features(candidate), is_positive.cast("int"), is_held_out
    ).toDF("features", "label", "held_out")
    feature_counts = sorted(features_df.groupBy(features_df.columns).count().collect())
    vectors, labels, held_out, counts = map(np.array, zip(*feature_counts))

    trees = boosting.fit_boosted_trees(
        vectors[~held_out], labels[~held_out], counts[~held_out]
    )
    vectors, labels, counts = vectors[held_out], labels[held_out], counts[held_out]
    slope, intercept = boosting.calibrate(trees.margins(vectors), labels, counts)
    probabilities = boosting.sigmoid(slope * trees.margins(vectors) + intercept)
    thresholds = (
        _select_threshold(probabilities, labels, counts * (vectors[:, 0] == kind))
        for kind in range(len(KINDS))
    )
    return PersonalDataModel(trees, slope, intercept, tuple(thresholds))


def find_personal_data(documents: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Add the PII ``spans`` found in each full ``text``, sorted by start offset and then by ``KINDS`` order.

    Spans include all validated rule matches, plus heuristic matches that the model accepts and no other span
    contains. A null or empty text has no spans. Rows are processed independently, including duplicates.
    """
    return _with_spans(documents, model, documents.drop("spans")["*"]).select(
        "row.*", "spans"
    )


def redact_personal_data(documents: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Replace each PII span in ``text`` with a marker for its kind. Null texts and texts without PII are unchanged."""
    redacted = F.col("row").withField("text", redact(F.col("row.text"), F.col("spans")))
    return _with_spans(documents, model, F.col("*")).select(F.inline(F.array(redacted)))


def _with_spans(
    documents: DataFrame, model: PersonalDataModel, passthrough_columns: Column
) -> DataFrame:
    def annotate_candidate(candidate: Column) -> Column:
        # The field order makes a span sort after any span that contains it.
        return F.struct(
            candidate.start.alias("start"),
            (-F.length(candidate.value)).alias("shortness"),
            candidate.generator.alias("generator"),
            is_certain(candidate).alias("certain"),
            F.when(is_guess(candidate), features(candidate)).alias("features"),
        )

    candidates_df = documents.select(
        F.struct(passthrough_columns).alias("row"),
        F.transform(find_candidates("text"), annotate_candidate).alias("all"),
    )
    accepted = F.expr(
        f"filter(all, it -> if(it.features IS NULL, it.certain, {model.accepts('it.features')}))"
    )
    return candidates_df.select(
        "row", let(F.sort_array(accepted), _drop_covered_spans).alias("spans")
    )


def _candidate_kind(candidate: Column) -> Column:
    return F.lit(list(KINDS))[candidate.generator]


def _drop_covered_spans(accepted: Column) -> Column:
    """Convert sorted candidates to spans, dropping heuristic matches contained in an earlier candidate."""

    def get_end(candidate: Column) -> Column:
        return candidate.start - candidate.shortness

    def null_if_covered(candidate: Column, max_previous_end: Column) -> Column:
        start = candidate.start.alias("start")
        detector_index = candidate.generator.alias("generator")
        span = F.struct(start, detector_index, get_end(candidate).alias("end"))
        return F.when(candidate.certain | (get_end(candidate) > max_previous_end), span)

    def to_output_span(span: Column) -> Column:
        kind = _candidate_kind(span)
        certain = ~is_guess(span)
        return F.struct(
            kind.alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
            certain.alias("certain"),
        )

    nullable_spans = F.zip_with(
        accepted,
        exclusive_scan(F.transform(accepted, get_end), lambda a, b: F.greatest(a, b)),
        null_if_covered,
    )
    return F.transform(
        F.sort_array(F.filter(nullable_spans, lambda span: span.isNotNull())),
        to_output_span,
    )


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> float:
    def f1_score(threshold: float) -> float:
        predicted_positives = counts * (probabilities >= threshold)
        return (
            2
            * (predicted_positives @ labels)
            / max(predicted_positives.sum() + counts @ labels, 1)
        )

    return max(THRESHOLDS, key=f1_score)


def generate_personal_examples(
    passages: Sequence[Sequence[str]], count: int, rng: random.Random
) -> Iterator[Example]:
    """Yield labelled passages, about half of which contain synthetic PII."""
    for index in range(count):
        # Drop corpus words that contain digits, since those numbers would be unlabelled.
        words = [
            word
            for word in passages[index % len(passages)]
            if not any(map(str.isdigit, word))
        ]
        kind, template = (
            rng.choice(PII_TEMPLATES)
            if rng.random() < 0.5
            else ("", rng.choice(NON_PII_TEMPLATES))
        )
        template = template.replace("CARD", _generate_card_number(rng)).replace(
            "ACCOUNT", _generate_iban(rng)
        )
        yield insert_example(
            render_template(template + "{|||.|,}", rng), words, rng
        )._replace(kind=kind)


def _format_groups_of_four(characters: str, separator: str) -> str:
    return separator.join(
        characters[start : start + 4] for start in range(0, len(characters), 4)
    )


def _generate_card_number(rng: random.Random) -> str:
    body = render_template(
        "{4<digit 14>|5<digit 14>|4<digit 14>|37<digit 12>|4<digit 11>}", rng
    ).text
    luhn_sum = sum(
        sum(divmod(int(digit) * (2 - position % 2), 10))
        for position, digit in enumerate(reversed(body))
    )
    return _format_groups_of_four(
        f"{body}{-luhn_sum % 10}",
        rng.choice(("", " ", "-", ".")) if len(body) == 15 else "",
    )


def _generate_iban(rng: random.Random) -> str:
    body = render_template(
        "{DE<digit 18>|GB<upper 4><digit 14>|FR<digit 23>|ES<digit 20>|NL<upper 4><digit 10>}",
        rng,
    ).text
    country, account = body[:2], body[2:]
    remainder = (
        int("".join(str(int(character, 36)) for character in f"{account}{country}00"))
        % 97
    )
    return _format_groups_of_four(
        f"{country}{98 - remainder:02}{account}", rng.choice(("", " "))
    )
