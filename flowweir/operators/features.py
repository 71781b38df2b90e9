"""Add derived traffic features to a DataFrame of flows."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowweir.functions import traffic
from flowweir.schema import ATTACK


class Feature(NamedTuple):
    """A derived feature, defined by its input columns and an expression over them."""

    inputs: tuple[str, ...]
    expression: Callable[..., Column]


FEATURES = {
    "duration_category": Feature(("dur",), traffic.duration_category),
    "total_bytes": Feature(("sbytes", "dbytes"), traffic.total_bytes),
    "byte_ratio": Feature(("sbytes", "dbytes"), traffic.byte_ratio),
    "log_sbytes": Feature(("sbytes",), F.log1p),
    "log_dbytes": Feature(("dbytes",), F.log1p),
    "log_dur": Feature(("dur",), F.log1p),
    "is_tcp": Feature(("proto",), lambda proto: traffic.to_indicator(proto == "tcp")),
    "is_udp": Feature(("proto",), lambda proto: traffic.to_indicator(proto == "udp")),
    "is_established": Feature(
        ("state",), lambda state: traffic.to_indicator(traffic.is_established(state))
    ),
    "attack_type": Feature(("attack_cat",), traffic.attack_type),
    "is_attack": Feature(
        ("label",), lambda label: traffic.to_indicator(label == ATTACK)
    ),
    "traffic_volume": Feature(("sbytes", "dbytes"), traffic.traffic_volume),
}


def feature(name: str) -> Column:
    """Build the aliased expression for a derived feature from the standard flow columns."""
    inputs, expression = FEATURES[name]
    return expression(*map(F.col, inputs)).alias(name)


def derive_features(flows: DataFrame, *names: str) -> DataFrame:
    """Add the named features in one projection. Defaults to all features whose input columns are present."""
    available = (
        name
        for name, (inputs, _) in FEATURES.items()
        if set(inputs) <= set(flows.columns)
    )
    return flows.withColumns({name: feature(name) for name in names or available})
