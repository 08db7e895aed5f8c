"""Test the corpus pipeline end to end, on synthetic documents that exercise every stage."""

import pytest

import corpus_pipeline
from closebell.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from tests.builders import values
from tests.llm.texts import create_documents_df, replace_words, generate_text, table

ITEM = generate_text(99, 30)

# This is a fake credential.
TEXT_WITH_SECRET = (
    f'{generate_text(5, 40)} token = "3f9a1c77d02be64850a1f3c9be7d4402c61a5e98"'
)

ROWS = [
    (1, generate_text(1, 200), "xx"),
    (1, generate_text(1, 200), "xx"),
    (2, replace_words(generate_text(1, 200), [50]), "xx"),
    (3, f"{generate_text(3, 100)} {ITEM}", "xx"),
    (4, generate_text(4, 50_000, ["qw", "yb", "fg", "cj"]), "yy"),
    (5, TEXT_WITH_SECRET, None, None, len(TEXT_WITH_SECRET)),
    (None, generate_text(6, 60), "xx"),
    (7, None, "xx"),
    (8, "12 34", "yy"),
    (9, ""),
]


def run_pipeline(spark, data_dir, rows):
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    chunks_df = run_pipeline(spark, tmp_path, ROWS)
    stage_dfs = [
        read_corpus_table(spark, f"{tmp_path}/stages", name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == create_documents_df(spark, []).select(*DOCUMENT_COLUMNS).dtypes
        for df in stage_dfs
    )
    doc_ids_by_stage = [
        values(df, "doc_id") for df in (*stage_dfs, chunks_df.filter("start = 0"))
    ]
    assert doc_ids_by_stage == [
        [None, 1, 1, 2, 3, 4, 5],
        [None, 1, 3, 4, 5],
        *[[None, 1, 4, 5]] * 3,
    ]
    redacted_text = f'{generate_text(5, 40)} token = "[SECRET]"'
    assert values(stage_dfs[3].subtract(stage_dfs[2]), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]


def test_handles_empty_corpus(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).isEmpty()


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[1:]).values())
def test_later_stages_preserve_null_rows(spark, tmp_path, stage):
    table(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = create_documents_df(spark, [(None, None), (1, ""), (1, "")])
    assert values(stage(spark, docs_df, str(tmp_path)), "doc_id") == [None, 1, 1]
