"""Small test corpora. All text, junk text, credentials and personal data in this directory are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowweir.llm.corpus import TABLES

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "an ber co di el fa gor hu in ja ke lum mo nes or pi ra sen tu ve".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "\n lead and trail \n",
    "no break space\x1fhere\x85too",
    "zero\0byte and 😀 beyond the plane, İstanbul ΟΔΟΣ é ́",
    "same line\nsame line\r\nsame line\n\n \n \nsame line",
    "a b c d e a b c d e f a b c d",
]


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).coalesce(2)


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    lang: str = "en",
    source: str = "web",
) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    rows = (
        (doc_id, text, lang, source, None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    )
    return make_df(spark, TABLES["documents"], rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns(dict.fromkeys(names, F.lit("theirs")))


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list:
    return sorted(
        df.collect(), key=lambda row: (row[id_column] is None, row[id_column])
    )


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def prose(seed: int, length: int = 120) -> str:
    """Generate sentences of random pseudo-words with occasional line breaks."""
    rng, words = random.Random(seed), []
    for _ in range(length):
        word = "".join(rng.choices(SYLLABLES, k=rng.choice((1, 1, 2, 3, 4))))
        word = word.capitalize() if not words or "." in words[-1] else word
        words.append(word + rng.choices((" ", ", ", ". ", ".\n"), (86, 5, 7, 2))[0])
    return "".join(words).strip()


def junk(seed: int, length: int = 120) -> str:
    """Generate low-quality text. The seed cycles through all caps, symbols, a keyword list and one repeated word."""
    words = prose(seed, length).split()
    return (
        "!! ".join(words).upper(),
        "### ".join(words),
        " | ".join(words),
        " ".join(words[:1] * length),
    )[seed % 4]


def make_unique_words(prefix: str, count: int) -> str:
    """Generate unique numbered words, which makes the overlap between two texts easy to count."""
    return " ".join(f"{prefix}{i}" for i in range(count))
