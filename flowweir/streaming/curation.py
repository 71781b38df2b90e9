"""Streaming curation of flows into the data lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowweir.operators.quality import rejected_flows, valid_flows
from flowweir.plans.curation import curate
from flowweir.schema import FLOW_RECORDS, LAKE_PARTITIONS, STRING, columns, types_of
from flowweir.sources import storage
from flowweir.sources.batch_table import BATCH_ID
from flowweir.sources.lake import overwrite_partitions, read_parquet_folder
from flowweir.sources.tables import create_small_dataframe
from flowweir.streaming.job import StreamJob


class LakeCurator(StreamJob):
    """Appends valid flows to ``<job_dir>/lake`` with missing values filled and features added; quarantines the rest.

    The lake is partitioned by split, volume and batch ID, so a replayed batch overwrites only its own partitions.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.lake_path = f"{job_dir}/lake"
        self.flows = self._flow_ledger()
        self.quarantine = self._log(
            "quarantine", columns(**types_of(FLOW_RECORDS), reasons=STRING)
        )

    def select(self, flows: DataFrame) -> DataFrame:
        return flows.select(*FLOW_RECORDS.names)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with storage.cached(self.flows.first_arrivals(batch_df, batch_id)) as new_flows:
            curated = curate(valid_flows(new_flows)).withColumn(
                BATCH_ID, F.lit(batch_id)
            )
            overwrite_partitions(curated, self.lake_path, [*LAKE_PARTITIONS, BATCH_ID])
            self.quarantine.append(rejected_flows(new_flows), batch_id)
            self.flows.record(new_flows, batch_id)

    def result(self) -> DataFrame:
        empty_df = curate(create_small_dataframe(self.spark, [], FLOW_RECORDS))
        if not storage.exists(self.spark, self.lake_path):
            return empty_df
        return read_parquet_folder(self.spark, self.lake_path, empty_df.schema).select(
            *empty_df.columns
        )
