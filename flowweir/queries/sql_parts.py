"""DuckDB SQL fragments shared across the query modules."""

from collections.abc import Sequence

from flowweir.schema import FLOW_FIELDS, MODEL_FEATURES

FLOWS = "(SELECT DISTINCT * FROM flow_records)"

IS_VALID = """coalesce(dataset_split IN ('train', 'test') AND label IN (0, 1), false)
    AND NOT coalesce(dur < 0 OR sbytes < 0 OR dbytes < 0, false)"""

ATTACK_TYPE = """CASE WHEN attack_cat IS NULL THEN 'unknown' WHEN attack_cat = ' ' THEN 'normal'
    ELSE trim(attack_cat, ' ') END"""
CATEGORY = "lower(trim(coalesce(attack_cat, ''), ' '))"
BYTES = "coalesce(sbytes, 0) + coalesce(dbytes, 0)"
ATTACKS = "count(*) FILTER (label = 1)"

DURATION_CATEGORY = """CASE WHEN dur < 1 THEN 'very_short' WHEN dur < 10 THEN 'short' WHEN dur < 100 THEN 'medium'
    WHEN dur < 1000 THEN 'long' ELSE 'very_long' END"""
TRAFFIC_VOLUME = """CASE WHEN sbytes + dbytes < 1000 THEN 'low' WHEN sbytes + dbytes < 100000 THEN 'medium'
    ELSE 'high' END"""

DERIVED_FEATURES = f"""{DURATION_CATEGORY} AS duration_category,
    sbytes + dbytes AS total_bytes,
    CASE WHEN dbytes > 0 THEN sbytes / dbytes ELSE 0 END AS byte_ratio,
    CASE WHEN sbytes > -1 THEN ln(1 + sbytes) END AS log_sbytes,
    CASE WHEN dbytes > -1 THEN ln(1 + dbytes) END AS log_dbytes,
    CASE WHEN dur > -1 THEN ln(1 + dur) END AS log_dur,
    if(proto = 'tcp', 1, 0) AS is_tcp,
    if(proto = 'udp', 1, 0) AS is_udp,
    if(state IN ('FIN', 'CON'), 1, 0) AS is_established,
    {TRAFFIC_VOLUME} AS traffic_volume,
    {ATTACK_TYPE} AS attack_type,
    if(label = 1, 1, 0) AS is_attack"""

SUMMARY = """dataset_split, attack_cat, label, count(*) AS flow_count, avg(dur) AS avg_duration,
    sum(sbytes + dbytes)::BIGINT AS total_bytes"""

WHOLE_NUMBER = "[+-]?[0-9]+"
DECIMAL_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf"


def format_each(template: str, names: Sequence[str] = MODEL_FEATURES) -> str:
    """Format the template with each name and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


def finite(columns: Sequence[str] = MODEL_FEATURES) -> str:
    """Build a select list that casts columns to double and replaces null, NaN and infinite values with 0."""
    return format_each("if(isfinite({0}::DOUBLE), {0}::DOUBLE, 0) AS {0}", columns)


def fill_missing(source: str) -> str:
    """Build a subquery that fills flow fields with 0 for null or NaN numbers and 'unknown' for null strings."""
    templates = {
        "string": "coalesce({0}, 'unknown')",
        "double": "if(NOT isnan({0}), {0}, 0)",
    }
    fill_exprs = (
        f"{templates.get(data_type.simpleString(), 'coalesce({0}, 0)').format(name)} AS {name}"
        for name, data_type in FLOW_FIELDS.items()
    )
    return f"(SELECT * REPLACE ({', '.join(fill_exprs)}) FROM {source})"


def utc_day(timestamp: str) -> str:
    """Build an expression for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def window_start(timestamp: str, window_seconds: int) -> str:
    """Build an expression for the start of the tumbling window that contains a timestamp."""
    return (
        f"to_timestamp(floor(epoch({timestamp}) / {window_seconds}) * {window_seconds})"
    )


def csv_fields(line: str) -> str:
    """Build an expression that splits a CSV line into unquoted fields, with null for empty fields."""
    return f"""list_transform(regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), ''))"""


def parse_as(expr: str, type_name: str) -> str:
    """Build a cast from string to the given type, yielding null for malformed or out-of-range decimal numbers."""
    if type_name == "string":
        return expr
    pattern = DECIMAL_NUMBER if type_name == "double" else WHOLE_NUMBER
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {type_name}) END"


def csv_field(name: str, type_name: str = "string") -> str:
    """Build an expression that extracts the named field from a ``CSV_LINES`` row as the given type."""
    field_expr = f"fields[list_position(names, '{name}')]"
    return f"{parse_as(field_expr, type_name)} AS {name}"


def confusion(condition: str) -> str:
    """Build the four confusion matrix counts, treating rows that match the condition as predicted positives."""
    return f"""count(*) FILTER (label = 0 AND NOT ({condition})) AS tn, count(*) FILTER (label = 0 AND {condition}) AS fp,
    count(*) FILTER (label = 1 AND NOT ({condition})) AS fn, count(*) FILTER (label = 1 AND {condition}) AS tp"""


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Build a division expression that yields 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def with_midrank(source: str, partition_by: str) -> str:
    """Build a subquery that ranks rows by ``score`` within each partition, averaging the ranks of ties."""
    return f"""(SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY score)
        + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2 AS midrank FROM {source})"""


F1 = ratio_or_zero("2 * tp", "2 * tp + fp + fn")

# ROC AUC from the Mann-Whitney U statistic. Requires a midrank column.
AUC = f"""(sum(midrank * label) - {ATTACKS} * ({ATTACKS} + 1) / 2)
    / nullif({ATTACKS} * count(*) FILTER (label = 0), 0)"""

PUBLISHABLE_FLOWS = fill_missing(f"{FLOWS} WHERE {IS_VALID}")
TRAIN_SAMPLES = f"(SELECT flow_id, label, {finite()} FROM {FLOWS} WHERE dataset_split = 'train' AND label IN (0, 1))"

CSV_HEADERS = f"""(SELECT file_id, dataset_split, list_transform({csv_fields("header_line")},
    lambda name: replace(lower(trim(coalesce(name, ''), ' ')), ' ', '_')) AS names FROM csv_files)"""
CSV_LINES = f"""(SELECT *, {csv_fields("line_text")} AS fields
    FROM csv_lines JOIN {CSV_HEADERS} USING (file_id) WHERE line_text <> '')"""

LATEST_VALID_REVIEWS = """(SELECT * FROM label_reviews WHERE withdrawn OR label IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY reviewed_at DESC, review_id DESC) = 1)"""

# All saved models as one list, latest first. MARGIN scores a flow with the list element aliased as `model`.
MODELS = """(SELECT list({'id': model_id, 'name': model_name, 'intercept': intercept, 'terms': coalesce(terms, [])}
        ORDER BY saved_at DESC, model_id DESC)
    FROM saved_models
    LEFT JOIN (SELECT model_id, list(t ORDER BY term_id) AS terms FROM model_terms t GROUP BY 1) USING (model_id))"""
_FEATURE_VALUE = " ".join(
    f"WHEN t.feature = '{name}' AND isfinite({name}::DOUBLE) THEN {name}"
    for name in MODEL_FEATURES
)
CONTRIBUTION = f"t.weight * (CASE {_FEATURE_VALUE} ELSE 0 END - t.center) / if(t.spread = 0, 1, t.spread)"
MARGIN = (
    f"model.intercept + coalesce(list_sum([{CONTRIBUTION} FOR t IN model.terms]), 0)"
)
SCORED_FLOWS = f"""(SELECT *, model.id AS model_id, {MARGIN} AS margin, 1 / (1 + exp(-margin)) AS probability
    FROM (SELECT *, unnest({MODELS}[:1]) AS model FROM {FLOWS}))"""
