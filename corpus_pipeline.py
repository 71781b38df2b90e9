"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the session, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns, including extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowweir.llm import (
    mixing,
    near_duplicates,
    quality_classifier,
    queries,
    secret_scan,
)
from flowweir.llm.corpus import read_corpus
from flowweir.session import build_session
from flowweir.sources.storage import checkpoint_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words."""
    return quality_classifier.drop_low_quality(
        docs, queries.fit_production_quality_model(docs, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster. Rows with no words or a null ID are always kept."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. All rows are kept, and null text stays null."""
    redacted_df = secret_scan.redact_secrets(docs, secret_scan.fit_secret_tagger(docs))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target share. Repeated rows keep their ``doc_id``."""
    return mixing.apply_mix(docs, queries.plan_production_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all rows, including repeats. Return one row per chunk, with its token ``ids``."""
    # The earlier stages have grown the executors' heaps, which leaves little memory for Python workers.
    return queries.pack_production_documents(docs, low_memory=True)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing intermediate results as Parquet in shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    for _, stage in upstream_stages:
        docs = checkpoint_table(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder into packed training sequences."
    )
    parser.add_argument(
        "corpus_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
