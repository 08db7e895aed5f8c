"""Test the reports on the sample tables against reference SQL and known ground truth."""

import pytest

from closebell.llm import reports, reports_sql
from closebell.llm.__main__ import main
from closebell.llm.corpus import read_corpus_table
from tests.builders import values
from tests.comparing import assert_same_table, run_sql


@pytest.mark.parametrize(
    "report, statement",
    [
        (reports.repeated_passages, reports_sql.REPEATED_BYTES),
        (reports.page_verdicts, reports_sql.PAGE_RULE_MATCHES),
        (reports.document_quality, reports_sql.BASE_TEXT_STATISTICS),
        (reports.near_duplicate_classes, reports_sql.JACCARD_CLASSES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_report_matches_reference_sql(spark, data_root, report, statement):
    data_dir = str(data_root / "sf0.001")
    expected = run_sql(data_dir, statement)
    assert_same_table(
        report(spark, data_dir).toArrow().select(expected.column_names), expected
    )


def test_quality_predictions_match_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored_df = reports.document_quality(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    assert (
        scored_df.filter("NOT base_failed")
        .selectExpr("avg(int(kept = (quality = 1)))")
        .first()[0]
        > 0.98
    )


def test_flags_all_verbatim_benchmark_matches(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    verbatim_query = "SELECT doc_id FROM documents SEMI JOIN benchmark ON contains(documents.text, benchmark.text)"
    verbatim_ids = set(run_sql(data_dir, verbatim_query)["doc_id"].to_pylist())
    flagged_ids = set(
        values(
            reports.benchmark_leaks(spark, data_dir).filter("contaminated"), "doc_id"
        )
    )
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(verbatim_ids)
    )


def test_cli_secret_counts_match_token_assignments(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    token_count_query = """SELECT doc_id, len(regexp_extract_all(text, '(?i)token = "')) AS n_secrets FROM documents"""
    main(["document_secrets", "--input", data_dir, "--output", f"{tmp_path}/secrets"])
    actual_df = spark.read.parquet(f"{tmp_path}/secrets").select("doc_id", "n_secrets")
    assert_same_table(actual_df.toArrow(), run_sql(data_dir, token_count_query))
