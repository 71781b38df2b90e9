"""Logistic regression models with built-in feature scaling: scoring with column expressions, saving and loading."""

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flowweir.errors import InputRefused, MissingInputError
from flowweir.functions.numeric import finite_or_zero, sigmoid
from flowweir.ml.metrics import ALERT_MARGIN
from flowweir.schema import BIGINT, DOUBLE, INT, MODEL_FEATURES, STRING, columns
from flowweir.sources.lake import overwrite_folder, read_parquet_folder
from flowweir.sources.tables import read_table, create_small_dataframe

MODEL_SCHEMA = columns(
    model_id=BIGINT,
    model_name=STRING,
    intercept=DOUBLE,
    terms=ArrayType(
        columns(feature=STRING, center=DOUBLE, spread=DOUBLE, weight=DOUBLE)
    ),
)
VARIANT_TERM_FIELDS = {
    "slot": INT,
    "center": DOUBLE,
    "spread": DOUBLE,
    "weight": DOUBLE,
}
COEFFICIENT_SCHEMA = columns(
    term=STRING, center=DOUBLE, spread=DOUBLE, coefficient=DOUBLE
)


@dataclass(frozen=True)
class Term:
    """The scaling parameters and weight of one feature."""

    feature: str
    center: float
    spread: float
    weight: float


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model that scores raw flows, since each term includes its own scaling."""

    intercept: float
    terms: tuple[Term, ...]
    model_id: int = 0
    model_name: str = "logistic_regression"

    def margin(self) -> Column:
        """Return the log-odds of an attack. Null or non-finite values and unknown features are treated as 0."""
        values = (
            (
                finite_or_zero(term.feature)
                if term.feature in MODEL_FEATURES
                else F.lit(0.0)
            )
            for term in self.terms
        )
        term_exprs = (
            term.weight * (value - term.center) / (term.spread or 1.0)
            for term, value in zip(self.terms, values)
        )
        return self.intercept + sum(term_exprs, F.lit(0.0))

    def slope(self, feature: str) -> float:
        """Return the change in margin per unit of an unscaled feature."""
        return sum(
            term.weight / (term.spread or 1.0)
            for term in self.terms
            if term.feature == feature
        )

    def without(self, feature: str) -> "LinearModel":
        """Return a copy of the model with one feature's terms dropped, without refitting."""
        return replace(
            self, terms=tuple(term for term in self.terms if term.feature != feature)
        )

    def score(self, flows: DataFrame, *keep_cols: str) -> DataFrame:
        """Score flows, returning ``keep_cols`` plus ``model_id``, ``margin``, ``probability`` and ``prediction``."""
        margin = F.col("margin")
        model_id = F.lit(self.model_id).cast("long")
        margins = flows.select(
            *keep_cols, model_id.alias("model_id"), self.margin().alias("margin")
        )
        return margins.withColumns(
            {
                "probability": sigmoid(margin),
                "prediction": (margin > ALERT_MARGIN).cast("int"),
            }
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as a DataFrame with one row per term and one for the intercept."""
        records = [
            {
                "term": term.feature,
                "center": term.center,
                "spread": term.spread,
                "coefficient": term.weight,
            }
            for term in self.terms
        ]
        return create_small_dataframe(
            spark,
            [*records, {"term": "intercept", "coefficient": self.intercept}],
            COEFFICIENT_SCHEMA,
        )

    def to_record(self) -> dict:
        """Serialize the model to a record matching ``MODEL_SCHEMA``."""
        return asdict(self)

    @classmethod
    def from_record(cls, record: Mapping) -> "LinearModel":
        """Build a model from a record matching ``MODEL_SCHEMA``."""
        return cls(
            record["intercept"],
            _parse_terms(record["terms"]),
            record["model_id"],
            record["model_name"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save weights and scaling as a single record so they stay in sync, overwriting any existing model."""
        overwrite_folder(
            create_small_dataframe(spark, [self.to_record()], MODEL_SCHEMA), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``. Reject a folder with multiple models, as row order is nondeterministic."""
        records = (
            read_parquet_folder(spark, path, MODEL_SCHEMA)
            .filter(F.col("intercept").isNotNull())
            .take(2)
        )
        if not records:
            raise MissingInputError(f"no logistic model is stored in {path}")
        if len(records) > 1:
            raise InputRefused(f"{path} holds several models")
        return cls.from_record(records[0])


def compute_margins_per_model(
    flows: DataFrame, models: Sequence[LinearModel], *keep_cols: str
) -> DataFrame:
    """Return one row per flow and model, with ``keep_cols``, the model index ``variant`` and the margin ``score``.

    The models are embedded in the plan as one literal, so the generated code does not grow with the number of models.
    """
    max_terms = max((len(model.terms) for model in models), default=0)
    feature_slots = {name: slot for slot, name in enumerate(MODEL_FEATURES, start=1)}
    fields = {
        f"{name}_{i}": data_type
        for i in range(max_terms)
        for name, data_type in VARIANT_TERM_FIELDS.items()
    }
    variant_schema = columns(variant=INT, intercept=DOUBLE, **fields)
    variants = []
    for index, model in enumerate(models):
        values = [index, model.intercept]
        for term in model.terms + (Term("", 0.0, 1.0, 0.0),) * (
            max_terms - len(model.terms)
        ):
            values += [
                feature_slots.get(term.feature, 0),
                term.center,
                term.spread or 1.0,
                term.weight,
            ]
        variants.append(dict(zip(variant_schema.names, values)))
    term_exprs = (
        f"weight_{i} * (inputs[slot_{i}] - center_{i}) / spread_{i}"
        for i in range(max_terms)
    )
    return (
        flows.select(
            *keep_cols,
            F.array(F.lit(0.0), *map(finite_or_zero, MODEL_FEATURES)).alias("inputs"),
        )
        .select(
            "*",
            F.inline(
                F.from_json(F.lit(json.dumps(variants)), ArrayType(variant_schema))
            ),
        )
        .select(
            *keep_cols,
            "variant",
            F.expr(f"intercept + ({' + '.join(['0D', *term_exprs])})").alias("score"),
        )
    )


def _parse_terms(rows: Iterable[Mapping]) -> tuple[Term, ...]:
    return tuple(
        Term(row["feature"], row["center"], row["spread"], row["weight"])
        for row in rows
    )


def saved_models(
    spark: SparkSession, data_dir: str, count: int | None = None
) -> list[LinearModel]:
    """Load models from the ``saved_models`` and ``model_terms`` tables, newest first, up to ``count`` if given."""
    sorted_models = read_table(spark, data_dir, "saved_models").orderBy(
        F.desc("saved_at"), F.desc("model_id")
    )
    model_rows = sorted_models.collect() if count is None else sorted_models.take(count)
    model_terms = read_table(spark, data_dir, "model_terms").filter(
        F.col("model_id").isin([model.model_id for model in model_rows])
    )
    terms_by_model = defaultdict(list)
    for row in sorted(model_terms.collect(), key=lambda row: row.term_id):
        terms_by_model[row.model_id].append(row)
    return [
        LinearModel(
            model.intercept,
            _parse_terms(terms_by_model[model.model_id]),
            model.model_id,
            model.model_name,
        )
        for model in model_rows
    ]


def load_latest_saved_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the most recently saved model. Raises ``MissingInputError`` if there is none."""
    models = saved_models(spark, data_dir, count=1)
    if not models:
        raise MissingInputError(f"no model is saved in {data_dir}")
    return models[0]
