"""Secret detection using regex patterns and a token-level conditional random field (CRF).

Regex matches are marked ``certain``. The CRF adds secrets with no fixed format: keys from other providers,
passwords in URLs and prose, bearer tokens and private keys. Scanning is map-only and requires no shuffle.
"""

import random
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowweir.llm import crf
from flowweir.llm.examples import (
    Example,
    render_template,
    sample_passages,
    insert_example,
)
from flowweir.llm.secret_features import extract_token_features
from flowweir.llm.spans import SPANS_SCHEMA, redact
from flowweir.llm.texts import counts_to_bounds, apply_text_udf

# Maps each rule-based kind to its regex and the minimum length of the secret value (the last capture group).
PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED_KIND = "secret"
KINDS = (*PATTERNS, TAGGED_KIND)
SPAN_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "certain": pa.bool_(),
        }
    )
)

# Templates for synthetic secrets and hard negatives. See ``examples.render_template``.
_SECRET_NAME_TEMPLATE = (
    "{password|Password|passwd|pwd|db_pass|DB_PASSWORD|passphrase|secret|client_secret|SECRET_KEY|token|auth_token|"
    "accessToken|api_key|apiKey|x-api-key|aws_secret_access_key|private_key|AccountKey|credentials|auth}"
)
_KEY_TEMPLATE = "{<alnum 16-48>|<hex 16-64>|<base64 22-43>=|<base64 22-42>==|<base64 40>|<urlsafe 20-44>|<code 16-32>}"
_PASSWORD_TEMPLATE = (
    "{<alnum 8-16>|<lower 4-9><digit 1-4>|<upper 1><lower 4-8><digit 2-4>|"
    "<upper 1><lower 1-6><mark 1><lower 2-5><digit 1-4>|<alnum 3-8><mark 1><alnum 3-8>}"
)
_PROVIDER_TOKEN_TEMPLATE = (
    "{ghp_<alnum 36>|gho_<alnum 36>|github_pat_<alnum 22>_<alnum 59>|glpat-<urlsafe 20>|sk_live_<alnum 24>|"
    "xoxb-<digit 12>-<digit 12>-<alnum 24>|sk-<alnum 32-48>|AIza<urlsafe 35>|AKIA<code 16>|ASIA<code 16>|"
    "npm_<alnum 36>|hf_<alnum 34>|eyJ<urlsafe 17-33>.eyJ<urlsafe 24-80>.<urlsafe 43>}"
)
SECRET_TEMPLATES = (
    *(
        f"{_SECRET_NAME_TEMPLATE}{{=| = |: |:| := | => }}«{value}»"
        for value in (_KEY_TEMPLATE, _PASSWORD_TEMPLATE)
    ),
    *(
        f'{_SECRET_NAME_TEMPLATE}{{=| = |: }}"«{value}»"{{|;|,}}'
        for value in (_KEY_TEMPLATE, _PASSWORD_TEMPLATE, _PROVIDER_TOKEN_TEMPLATE)
    ),
    *(
        f"{_SECRET_NAME_TEMPLATE}{{=| = |: }}'«{value}»'"
        for value in (_KEY_TEMPLATE, _PASSWORD_TEMPLATE)
    ),
    *(
        f'"{_SECRET_NAME_TEMPLATE}":{{| }}"«{value}»"{{|,}}'
        for value in (_KEY_TEMPLATE, _PASSWORD_TEMPLATE)
    ),
    f"{{the|my|your|The}} {{password|passphrase}} {{is|was|is:}} «{_PASSWORD_TEMPLATE}»{{||.|,}}",
    f"{{the secret is|with token|API key|the key is|access key|key:|--token|--api-key}} «{_KEY_TEMPLATE}»{{||.|,}}",
    f"{{|Authorization: }}{{Bearer|Basic}} «{_KEY_TEMPLATE}»",
    f"{{|||Bearer |key=|use }}«{_PROVIDER_TOKEN_TEMPLATE}»{{|||.|,}}",
    f"«{_PROVIDER_TOKEN_TEMPLATE}»",
    "«{<alnum 32-48>|<base64 40>|<urlsafe 32-44>}»",
    "{postgres|mysql|mongodb|redis|amqp|https}://<lower 3-8>:«{<alnum 8-20>|<lower 4-9><digit 1-4>}»"
    "@<lower 2-8>.example{|:5432/app}",
    "-----BEGIN {|RSA |EC |OPENSSH }PRIVATE KEY-----\n«<base64 64>\n<base64 64>\n<base64 10-62>{|=|==}»\n"
    "-----END PRIVATE KEY-----",
)
CONFIG_TEMPLATES = (
    "{host|server|region|mode|user|name|<lower 3-10>|<upper 3-8>_<upper 3-8>}{=| = |: }{<lower 3-12>|<digit 1-6>|true}",
    '{title|name|label|<lower 3-10>}{=| = |: }"{<lower 3-12>|<upper 1><lower 3-9> <lower 2-8>|<lower 3-6><digit 1-3>}"',
    '"{id|name|type|<lower 3-10>}": "{<lower 3-12>|<digit 2-9>|<lower 3-6>-<digit 1-4>}",',
    "{path|file|<lower 3-8>}{=| = |: }/<lower 3-6>/<lower 3-9>{|<digit 1>}/<lower 3-9>.<lower 2-4>",
)
NON_SECRET_TEMPLATES = (
    *CONFIG_TEMPLATES,
    "{|id |uuid: |request_id=}<hex 8>-<hex 4>-<hex 4>-<hex 4>-<hex 12>",
    "{commit|checksum|sha256:|md5|etag:|digest|hash =} {<hex 7-12>|<hex 32>|<hex 40>|<hex 64>|<base64 27>=}",
    "{order|serial|id|ticket|model|} {<code 6-14>|<upper 2-3>-<digit 4-9>|<hex 6-12>|<lower 3-8><digit 1-4>}",
    "{version |v|}<digit 1>.<digit 1-2>{|.<digit 1-2>|.<digit 1>-rc<digit 1>}{|.}",
    "{<digit 1-19>|<digit 1-3>.<digit 1-3>.<digit 1-3>.<digit 1-3>|20<digit 2>-0<high 1>-1<digit 1>T1<digit 1>:30:00Z}",
    "+<digit 1-2> (<digit 3>) <digit 3>-<digit 4>",
    "<lower 3-9>{|.<lower 3-8>|<digit 1-4>|.<digit 2>}@<lower 3-8>{|<digit 1>}.example{|.com}",
    "https://{|www.}<lower 3-9>.example{|:8080}/{<lower 3-9>|<upper 1><lower 4-9>_<upper 1><lower 4-9>}/"
    "{<digit 2-8>|<lower 4-9>?page=<digit 1>}",
    "{get|set|Abstract|on}<upper 1><lower 3-9><upper 1><lower 3-9>{|<upper 1><lower 3-9><upper 1><lower 3-9>}{|()}",
    "{<lower 14-30>|<upper 8-24>|<upper 3-9>_<upper 3-9>_<upper 3-9>|<lower 3-9>_<lower 3-9>-<lower 3-9>}"
    "{||!!|***|$$$|###|%%%|&&&}",
    "{the|a|your|The} {password|secret|token|key|credentials|API key}{ is| was| of| to|,|.|}",
    "{Basic|Bearer|password|secret|token} <lower 2-12>",
    _SECRET_NAME_TEMPLATE
    + '{=| = |: }{null|None|true|""|********|$<upper 4-9>|<<lower 4-9>>|os.environ|get_<lower 4-8>()|[SECRET]}',
    "-----BEGIN {CERTIFICATE|PUBLIC KEY}-----",
)


def fit_secret_tagger(
    documents: DataFrame, num_examples: int = 6_000, seed: int = 0
) -> crf.LinearChainCRF:
    """Fit a CRF on up to ``num_examples`` short corpus passages injected with synthetic secrets and hard negatives.

    Regex matches already present in the passages are also labelled as secrets. Training is deterministic for the
    same texts. If the corpus has no text, the model is trained on synthetic data only.
    """
    examples = list(
        generate_secret_examples(
            sample_passages(documents, num_examples), num_examples, random.Random(seed)
        )
    )
    tokens = extract_token_features(pa.array([example.text for example in examples]))
    byte_spans = [
        [len(example.text[:offset].encode()) for offset in (example.start, example.end)]
        for example in examples
    ]
    starts, ends = np.repeat(byte_spans, np.diff(tokens.bounds), axis=0).T
    is_secret = (starts < ends) & (tokens.starts < ends) & (tokens.ends > starts)
    tags = np.select(
        [~is_secret, tokens.starts <= starts], [crf.OUTSIDE, crf.BEGIN], crf.INSIDE
    )
    return crf.fit_crf(tokens.features, tags, tokens.bounds, tokens.feature_count)


def generate_secret_examples(
    passages: Sequence[Sequence[str]], num_examples: int, rng: random.Random
) -> Iterator[Example]:
    """Generate labelled prose and config file examples, about half of which contain a secret."""
    for index in range(num_examples):
        words = passages[index % len(passages)]
        passage = " ".join(words)
        if first_match := next(
            (
                match
                for kind in PATTERNS
                for match in _find_pattern_matches(kind, passage)
            ),
            None,
        ):
            if index < len(passages):
                yield Example(passage, *first_match.span(1))
                continue
            words = passage[: first_match.start()].split()[:-1]
        example = render_template(
            rng.choice(rng.choice((SECRET_TEMPLATES, NON_SECRET_TEMPLATES))), rng
        )
        if rng.random() < 0.8:
            yield insert_example(example, words, rng)
        else:
            yield insert_example(
                example,
                [
                    render_template(template, rng).text
                    for template in rng.choices(CONFIG_TEMPLATES, k=3)
                ],
                rng,
                "\n",
            )


def secret_spans(text: Column | str, tagger: crf.LinearChainCRF) -> Column:
    """Return all secret spans in a text, sorted by start and then ``KINDS`` order. Null or empty texts have none.

    ``certain`` spans are each pattern's full, leftmost, non-overlapping matches whose value meets the minimum
    length. CRF spans are included unless they are contained in a ``certain`` span.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scan_texts(texts, tagger), SPAN_LIST_TYPE)

    return apply_text_udf(scan_batch, SPANS_SCHEMA, text)


def find_secrets(documents: DataFrame, tagger: crf.LinearChainCRF) -> DataFrame:
    """Add a ``spans`` column with the ``secret_spans`` of ``text``. Rows are processed independently."""
    return documents.withColumn("spans", secret_spans("text", tagger))


def redact_secrets(documents: DataFrame, tagger: crf.LinearChainCRF) -> DataFrame:
    """Replace each secret in ``text`` with a placeholder. Null texts and texts without secrets are unchanged."""
    return documents.withColumn(
        "text", redact(F.col("text"), secret_spans("text", tagger))
    )


def scan_texts(
    texts: pa.Array, tagger: crf.LinearChainCRF
) -> list[list[tuple[str, int, int, bool]]]:
    """Return the secret spans for each text in a batch. See ``secret_spans`` for details."""
    spans_by_row: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for kind_index, (kind, (pattern, _)) in enumerate(PATTERNS.items()):
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            spans_by_row[row] += [
                (match.start(), kind_index, match.end())
                for match in _find_pattern_matches(kind, texts[row].as_py())
            ]
    for row, start, end in _predict_spans(texts, tagger):
        spans_by_row[row].append((start, KINDS.index(TAGGED_KIND), end))
    return [list(_drop_covered_spans(spans)) for spans in spans_by_row]


def _find_pattern_matches(kind: str, text: str) -> Iterator[re.Match]:
    pattern, min_length = PATTERNS[kind]
    return (
        match
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    )


def _predict_spans(
    texts: pa.Array, tagger: crf.LinearChainCRF
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(row, start, end)`` for each span found by Viterbi decoding over all tokens."""
    tokens = extract_token_features(texts)
    emissions = tagger.emissions(tokens.features)
    # Force sentinel tokens to OUTSIDE so that the batch decodes as one sequence while texts stay independent.
    emissions[tokens.bounds[1:] - 1] = crf.OUTSIDE_TAG_MASK
    tags = crf.viterbi(emissions, tagger.transitions)
    is_secret = tags != crf.OUTSIDE
    is_continuation = (tags == crf.INSIDE) & np.roll(is_secret, 1)
    first_tokens = np.flatnonzero(is_secret & ~is_continuation)
    last_tokens = np.flatnonzero(is_secret & ~np.roll(is_continuation, -1))
    span_rows = np.searchsorted(tokens.bounds, first_tokens, side="right") - 1
    rows, span_offsets, counts = np.unique(
        span_rows, return_index=True, return_counts=True
    )
    for row, offset, count in zip(rows.tolist(), span_offsets, counts):
        # Map byte offsets to code point offsets: every UTF-8 byte except a continuation byte starts a code point.
        char_offsets = counts_to_bounds(
            np.frombuffer(texts[row].as_buffer(), np.uint8) >> 6 != 0b10
        )
        starts, ends = (
            tokens.starts[first_tokens[offset : offset + count]],
            tokens.ends[last_tokens[offset : offset + count]],
        )
        yield from (
            (row, start, end)
            for start, end in zip(
                char_offsets[starts].tolist(), char_offsets[ends].tolist()
            )
        )


def _drop_covered_spans(
    spans: list[tuple[int, int, int]],
) -> Iterator[tuple[str, int, int, bool]]:
    max_end = 0
    for start, kind_index, end in sorted(spans):
        is_rule_based = KINDS[kind_index] in PATTERNS
        if is_rule_based or end > max_end:
            yield KINDS[kind_index], start, end, is_rule_based
        max_end = max(max_end, end)
