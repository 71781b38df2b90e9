"""End-to-end tests for the corpus pipeline stages."""

from collections import Counter

import corpus_pipeline
from flowweir.llm.corpus import TABLES
from flowweir.sources.storage import checkpoint_table
from tests.llm.corpora import (
    make_df,
    junk,
    prose,
    with_conflicting_columns,
    split_words,
)

# A fake credential.
SECRET = "password=7fq2mx9ka4"


def write_corpus(spark, data_dir, rows, labels) -> str:
    make_df(spark, TABLES["documents"], rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, TABLES["labels"], labels).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = [
        *map(prose, range(40)),
        f"{prose(40)} {SECRET}",
        prose(41, 6_000),
        prose(1),
        f"{prose(2)} more",
    ]
    texts += [None, " ", *map(junk, range(24))]
    rows = [
        (doc_id, text, None, (None, "a", "b")[doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id < 44), 0) for doc_id in range(len(rows))],
    )
    docs = with_conflicting_columns(
        make_df(spark, TABLES["documents"], [*rows, rows[0]]),
        "score",
        "kept",
        "spans",
        "copies",
        "ids",
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = checkpoint_table(stage(spark, docs, data_dir))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, redacted, mixed, pieces = stage_outputs

    assert sorted(row.doc_id for row in filtered) == [0, *range(44)]
    assert sorted(row.doc_id for row in deduplicated) == list(range(42))
    expected = {
        row.doc_id: row.text.replace(SECRET, "[ASSIGN]") for row in deduplicated
    }
    assert all(
        (row.text, row.n_chars) == (expected[row.doc_id], len(row.text))
        for row in redacted + mixed
    )
    assert len(redacted) == len(deduplicated) and {row.ids for row in mixed} == {
        "theirs"
    }
    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts[None] > 2.5 * word_counts["a"] > 0
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
