"""Reports that run each operator with its default parameters on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.chat import format_windows, parse_windows
from closebell.llm.corpus import read_corpus_table
from closebell.llm.decontamination import flag_contaminated
from closebell.llm.languages import (
    identify_languages,
    is_held_out,
    train_language_model,
)
from closebell.llm.near_duplicates import cluster_near_duplicates
from closebell.llm.packing import pack_documents
from closebell.llm.quality import BASE_STATISTICS, score_quality
from closebell.llm.repeats import remove_duplicate_substrings
from closebell.llm.secret_examples import generate_training_findings
from closebell.llm.secrets import scan_secrets, train_forest
from closebell.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules, create_rules_df

# URL allow/block rules used by the page report.
PAGE_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained without the `held_out` documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~is_held_out()))
    return identify_languages(
        docs.select("doc_id", is_held_out().alias("held_out"), "text"), model
    ).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a hash of the remaining text."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated by a benchmark item, and which item matches best."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed by `PAGE_RULES`."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rules_df(spark, PAGE_RULES)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base statistics and whether it passes the quality filter."""
    scored_docs = score_quality(read_corpus_table(spark, data_dir, "documents"))
    return scored_docs.select(
        "doc_id",
        *BASE_STATISTICS,
        "base_failed",
        "kept",
        F.round("distance", 2).alias("distance")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Hash each conversation's turns and training targets after formatting them as windows and parsing them back."""
    windows = parse_windows(format_windows(turns)).selectExpr(
        "*",
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '') AS transcript",
    )
    conversations = windows.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(F.struct("first_turn", "transcript", "loss_text"))
        ).alias("parts"),
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("loss_text")).alias("loss_chars"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.transcript, ''), 256) AS turns_sha256",
        "loss_chars",
        "sha2(array_join(parts.loss_text, ''), 256) AS loss_sha256",
        "formatted_chars",
        "bigint(size(parts)) AS n_windows",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the packed sequence and offset of each document chunk, with a checksum of its token IDs."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and the number of documents similar to it."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).select("doc_id", "class_id", "n_links")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of the secrets in each document, with a hash of the redacted text."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return scan_secrets(
        docs, train_forest(generate_training_findings(spark)), path="source"
    ).selectExpr(
        "doc_id",
        "n_candidates",
        "bigint(size(secrets)) AS n_secrets",
        "to_json(secrets) AS secrets",
        "sha2(redacted, 256) AS redacted_sha256",
    )
