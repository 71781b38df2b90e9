"""Apply analyst corrections and withdrawals to the warehouse flow table using merge-on-read.

Reviews are sparse but spread across the table, so updating files in place would rewrite nearly all of it. Instead,
the first merge replaces the table with a view that joins the base rows in ``<table>_as_loaded`` to the small
``<table>_verdicts`` table. Corrections are visible to all readers and persist across reloads of the flows.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowweir.errors import MissingInputError
from flowweir.operators.reviews import REVIEW_ORDER, latest_valid_reviews
from flowweir.schema import LABEL_REVIEWS, columns, types_of
from flowweir.sources.warehouse import (
    AS_LOADED,
    append_to_table,
    create_table,
    get_load_table_name,
)

log = logging.getLogger(__name__)

VERDICTS = "_verdicts"
CORRECTED = ("label", "attack_cat")
VERDICT_TABLE = columns(
    **types_of(LABEL_REVIEWS, "flow_id", *REVIEW_ORDER, "withdrawn", *CORRECTED)
)


def merge_reviews(reviews: DataFrame, flow_table: str) -> DataFrame:
    """Apply reviews to a flow table and return its rows, with the applied ``review_id`` and ``label_changed``.

    Only reviews newer than those stored for a flow are written, so duplicate and out-of-order reviews are handled
    and an interrupted merge is safe to rerun. A newer review can restore a withdrawn flow.
    """
    spark = reviews.sparkSession
    verdict_table = flow_table + VERDICTS
    if not spark.catalog.tableExists(get_load_table_name(spark, flow_table)):
        raise MissingInputError(
            f"there is no flow table {flow_table}; load the flows first"
        )
    create_table(spark, verdict_table, VERDICT_TABLE)
    existing_df = spark.table(verdict_table).select(
        F.col("flow_id").alias("known"), F.struct(*REVIEW_ORDER).alias("order")
    )
    is_superseded = (F.col("flow_id") == F.col("known")) & (
        F.struct(*REVIEW_ORDER) <= F.col("order")
    )
    append_to_table(
        latest_valid_reviews(reviews).join(existing_df, is_superseded, "left_anti"),
        verdict_table,
    )
    _apply_verdicts(spark, flow_table)
    log.info("merged the reviews into %s", flow_table)
    return spark.table(flow_table)


def register_correction_views(spark: SparkSession) -> None:
    """Recreate the views in the current namespace. Without a metastore, they do not persist across sessions."""
    for table in spark.catalog.listTables(pattern=f"*{VERDICTS}"):
        flow_table = table.name.removesuffix(VERDICTS)
        if spark.catalog.tableExists(get_load_table_name(spark, flow_table)):
            _apply_verdicts(spark, flow_table)


def _apply_verdicts(spark: SparkSession, flow_table: str) -> None:
    base_table = flow_table + AS_LOADED
    if not spark.catalog.tableExists(base_table):
        spark.sql(f"ALTER TABLE {flow_table} RENAME TO {base_table}")
    select_exprs = (
        (
            f"if(verdict IS NULL, flows.{name}, verdict.{name}) AS {name}"
            if name in CORRECTED
            else f"flows.`{name}`"
        )
        for name in spark.table(base_table).columns
    )
    spark.sql(f"""
        CREATE OR REPLACE VIEW {flow_table} AS
        SELECT {", ".join(select_exprs)}, verdict.review_id,
            verdict IS NOT NULL AND NOT (verdict.label <=> flows.label) AS label_changed
        FROM {base_table} flows
        LEFT JOIN (
            SELECT flow_id, max(struct({", ".join([*REVIEW_ORDER, "withdrawn", *CORRECTED])})) AS verdict
            FROM {flow_table}{VERDICTS}
            GROUP BY flow_id
        ) latest ON latest.flow_id = flows.flow_id
        WHERE verdict.withdrawn IS NOT TRUE
        """)
