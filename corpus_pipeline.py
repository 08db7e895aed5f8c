"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. Every stage
except the last returns the columns of `documents` and drops any others. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from closebell.llm.decontamination import drop_contaminated
from closebell.llm.languages import filter_by_language, train_language_model
from closebell.llm.near_duplicates import drop_near_duplicates
from closebell.llm.packing import pack_documents
from closebell.llm.secret_examples import generate_training_findings
from closebell.llm.secrets import scan_secrets, train_forest
from closebell.session import new_scratch_dir


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified by a model trained on the rows that have a `lang`.

    Null, letterless and ambiguous texts are dropped. If no row has a `lang`, all rows are dropped.
    The remaining rows are unchanged, including duplicates and rows with nulls in other columns.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_by_language(docs, train_language_model(docs)).select(
        *DOCUMENT_COLUMNS
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest `doc_id`, per exact or near-duplicate group. Rows with no id or no words are all kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text copies a `benchmark` item, regardless of its id. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact the credentials in each text and update its `n_chars`. All rows are kept, and null texts stay null."""
    scanned_docs = scan_secrets(
        docs.select(*DOCUMENT_COLUMNS),
        train_forest(generate_training_findings(spark)),
        path="source",
    )
    n_chars = F.when(
        F.col("redacted") != F.col("text"), F.length("redacted")
    ).otherwise(F.col("n_chars"))
    return scanned_docs.withColumns(
        {"text": F.col("redacted"), "n_chars": n_chars}
    ).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences: one row per chunk, with its token ids and their checksum. Null text counts as empty."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the output of the last stage.

    Each output is written to `<stage>.parquet` in `output_dir` (default: a new shared scratch directory) and read back.
    """
    stage_output_dir = output_dir or new_scratch_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{stage_output_dir}/{name}.parquet")
        docs = read_corpus_table(spark, stage_output_dir, name)
    return docs
