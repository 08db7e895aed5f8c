"""Data quality checks that find pending rows which would violate the stored tables' constraints."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from closebell.functions.companies import PROFILE_FIELD_MAP
from closebell.operators.cleaning import round_staged
from closebell.operators.constraints import (
    Rule,
    find_duplicate_keys,
    length_rules,
    not_null_rules,
    find_orphan_keys,
    row_rules,
    unrounded_price_rules,
    value_rules,
    find_violations,
)
from closebell.operators.lookup import lookup
from closebell.sinks.store import Store
from closebell.sources.folder import read_table
from closebell.sources.profiles import with_parsed_profile
from closebell.tables import (
    BAR_KEY,
    COMPANY,
    ERROR_LOG,
    JOB_HISTORY,
    PENDING_ERRORS,
    PRICE_FIELDS,
    PRICES,
    PROFILE_FETCHES,
    RAW_BARS,
    RUN_MESSAGES,
    STAGED_PRICES,
    STORED_TABLES,
)

# (table, unique key) pairs. Staged prices are checked against the key of their target table.
_UNIQUE_KEYS = [
    *(
        (table, table.key)
        for table in (
            COMPANY,
            PRICES,
            JOB_HISTORY,
            ERROR_LOG,
            RUN_MESSAGES,
            PENDING_ERRORS,
        )
    ),
    (STAGED_PRICES, BAR_KEY),
]

# (child, parent) pairs, where the child table references the parent's primary key.
_FOREIGN_KEYS = [
    *((child, COMPANY) for child in (RAW_BARS, STAGED_PRICES, PRICES)),
    *((child, JOB_HISTORY) for child in (ERROR_LOG, PENDING_ERRORS, RUN_MESSAGES)),
]


def check_price_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per staged price and value rule it violates after rounding. Nulls violate no rule."""
    staged_df = round_staged(read_table(spark, data_dir, STAGED_PRICES))
    return find_violations(
        staged_df, value_rules(PRICES), "stage_seq", "load_id"
    ).select("stage_seq", "rule_name", "load_id")


def check_column_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find not-null, length and numeric range violations in staged prices, messages and fetched profiles."""
    staged_rules = [
        *not_null_rules(PRICES, [*BAR_KEY, "volume"]),
        *length_rules(PRICES, STAGED_PRICES.columns),
        *unrounded_price_rules(PRICE_FIELDS),
    ]
    error_rules = [
        *not_null_rules(ERROR_LOG, PENDING_ERRORS.columns),
        *length_rules(ERROR_LOG, PENDING_ERRORS.columns),
    ]
    message_rules = [
        Rule("not_null", "msg_kind = 'start' AND job_name IS NULL", "job_name"),
        Rule("not_null", "msg_kind = 'finish' AND job_status IS NULL", "job_status"),
        *length_rules(JOB_HISTORY, RUN_MESSAGES.columns),
    ]
    profile_rules = length_rules(COMPANY, ["ticker"]) + [
        Rule(
            "too_long",
            f"length(profile.{field}) > {COMPANY.max_lengths[column]}",
            field,
        )
        for field, column in PROFILE_FIELD_MAP.items()
    ]
    checks = [
        (STAGED_PRICES, read_table(spark, data_dir, STAGED_PRICES), staged_rules),
        (PENDING_ERRORS, read_table(spark, data_dir, PENDING_ERRORS), error_rules),
        (RUN_MESSAGES, read_table(spark, data_dir, RUN_MESSAGES), message_rules),
        (
            PROFILE_FETCHES,
            with_parsed_profile(read_table(spark, data_dir, PROFILE_FETCHES)),
            profile_rules,
        ),
    ]
    return _union_all(
        find_violations(
            df, rules, f"'{table.name}' AS source_table", f"{table.key[0]} AS row_id"
        )
        for table, df, rules in checks
    ).distinct()


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each table, whether or not the rows that share a key are identical."""
    return _union_all(
        find_duplicate_keys(read_table(spark, data_dir, table), key_cols).selectExpr(
            f"'{table.name}' AS source_table",
            f"{_key_to_string(key_cols)} AS row_key",
            "copies",
        )
        for table, key_cols in _UNIQUE_KEYS
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers with no matching company and job ids with no matching run, and count their orphan rows."""
    return _union_all(
        find_orphan_keys(
            read_table(spark, data_dir, child),
            read_table(spark, data_dir, parent),
            parent.key,
        ).selectExpr(
            f"'{child.name}' AS child_table",
            f"{_key_to_string(parent.key)} AS missing_key",
            f"'{parent.name}' AS parent_table",
            "orphan_rows",
        )
        for child, parent in _FOREIGN_KEYS
    )


def check_audit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose status, end time or step violates a job history or error log constraint."""
    finishes_df = read_table(spark, data_dir, RUN_MESSAGES).filter(
        "msg_kind = 'finish'"
    )
    starts_df = read_table(spark, data_dir, JOB_HISTORY).select("job_id", "started_at")
    checks = [
        (
            RUN_MESSAGES,
            lookup(
                finishes_df.withColumnRenamed("sent_at", "ended_at"),
                starts_df,
                ["job_id"],
                "msg_id",
            ),
            JOB_HISTORY,
        ),
        (PENDING_ERRORS, read_table(spark, data_dir, PENDING_ERRORS), ERROR_LOG),
    ]
    violations_df = _union_all(
        find_violations(
            df,
            value_rules(target),
            f"'{source.name}' AS source_table",
            "msg_id",
            "job_id",
        )
        for source, df, target in checks
    )
    return violations_df.select(
        "source_table", "msg_id", "rule_name", "job_id"
    ).distinct()


def check_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each rule and key constraint of every stored table. All counts should be 0."""
    store = Store(spark, data_dir, seed_dir=data_dir)
    count_dfs = []
    for table in filter(store.has, STORED_TABLES):
        df = store.read(table)
        source_expr = f"'{table.name}' AS source_table"
        rules = row_rules(table, list(table.columns))
        stack_args = ", ".join(
            f"'{rule.label}', count_if({rule.breach})" for rule in rules
        )
        count_dfs.append(
            df.selectExpr(
                source_expr,
                f"stack({len(rules)}, {stack_args}) AS (rule_name, bad_rows)",
            )
        )
        key_violations = {
            "primary_key": find_duplicate_keys(df, table.key).selectExpr(
                "copies AS bad_rows"
            )
        }
        if parent := table.parent:
            orphans_df = find_orphan_keys(df, store.read(parent), parent.key)
            key_violations["foreign_key"] = orphans_df.selectExpr(
                "orphan_rows AS bad_rows"
            )
        for rule_name, keys_df in key_violations.items():
            count_dfs.append(
                keys_df.selectExpr(
                    source_expr,
                    f"'{rule_name}' AS rule_name",
                    "coalesce(sum(bad_rows), 0) AS bad_rows",
                )
            )
    return _union_all(count_dfs)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _key_to_string(key_cols: Iterable[str]) -> str:
    return (
        "concat_ws('|', " + ", ".join(f"string({column})" for column in key_cols) + ")"
    )
