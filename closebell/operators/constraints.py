"""Table constraints expressed as queries. Parquet does not enforce constraints, so jobs validate before writing."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from closebell.errors import ConstraintViolation
from closebell.functions.decimals import PRICE_OVERFLOW_THRESHOLD
from closebell.tables import Table


class Rule(NamedTuple):
    """A validation rule whose SQL condition, `breach`, is true for invalid rows. A null result is not a violation."""

    name: str
    breach: str
    column: str = ""

    @property
    def label(self) -> str:
        return f"{self.column}_{self.name}" if self.column else self.name


def not_null_rules(table: Table, columns: Iterable[str]) -> list[Rule]:
    """Build not-null rules for the `columns` that the table requires."""
    return [
        Rule("not_null", f"{name} IS NULL", name)
        for name in columns
        if name in table.required
    ]


def length_rules(table: Table, columns: Iterable[str]) -> list[Rule]:
    """Build rules for the `columns` that have a maximum length, measured in code points."""
    limits = table.max_lengths
    return [
        Rule("too_long", f"length({name}) > {limits[name]}", name)
        for name in columns
        if name in limits
    ]


def unrounded_price_rules(columns: Sequence[str]) -> list[Rule]:
    """Build not-null and range rules for doubles that will be stored as prices. NaN is treated as null."""
    return [
        *(
            Rule("not_null", f"{name} IS NULL OR isnan({name})", name)
            for name in columns
        ),
        *(
            Rule(
                "out_of_range",
                f"abs(nanvl({name}, 0)) >= {PRICE_OVERFLOW_THRESHOLD}",
                name,
            )
            for name in columns
        ),
    ]


def value_rules(table: Table) -> list[Rule]:
    return [Rule(name, condition) for name, condition in table.breaches.items()]


def row_rules(table: Table, columns: Sequence[str]) -> list[Rule]:
    """Build all row-level rules: not-null and length rules for `columns`, plus the table's value rules."""
    return [
        *not_null_rules(table, columns),
        *length_rules(table, columns),
        *value_rules(table),
    ]


def first_violation(rules: Sequence[Rule]) -> Column:
    """Return the label of the first rule a row violates, or null if the row is valid."""
    return F.expr(
        "CASE "
        + " ".join(f"WHEN {rule.breach} THEN '{rule.label}'" for rule in rules)
        + " END"
    )


def find_violations(
    df: DataFrame, rules: Sequence[Rule], *select_exprs: str
) -> DataFrame:
    """Return one row per input row and violated rule, with `select_exprs`, `column_name` and `rule_name`."""
    violation_exprs = ", ".join(
        f"CASE WHEN {rule.breach} THEN struct('{rule.column}' AS column_name, '{rule.name}' AS rule_name) END"
        for rule in rules
    )
    return df.selectExpr(
        *select_exprs, f"inline(array_compact(array({violation_exprs})))"
    )


def violation_summary(rules: Sequence[Rule], key: Sequence[str]) -> list[Column]:
    """Build the `bad_rows` count and `example` aggregates that `raise_on_violation` expects."""
    violation = first_violation(rules)
    example = F.when(
        violation.isNotNull(),
        F.concat_ws(" ", *(F.col(name).cast("string") for name in key), violation),
    )
    return [F.count(violation).alias("bad_rows"), F.min(example).alias("example")]


def raise_on_violation(table: Table, summary: Row) -> None:
    """Raise `ConstraintViolation` if the `violation_summary` row reports any invalid rows."""
    if summary.bad_rows:
        raise ConstraintViolation(
            f"{summary.bad_rows} rows break the rules of {table.name}, such as {summary.example}"
        )


def require_valid(
    df: DataFrame, table: Table, rules: Sequence[Rule], *extra_aggs: Column
) -> Row:
    """Raise `ConstraintViolation` if any row violates one of the table's `rules`.

    Returns a summary with the row count (`rows`) and any `extra_aggs`, computed in the same pass.
    """
    summary = df.agg(
        F.count("*").alias("rows"), *violation_summary(rules, table.key), *extra_aggs
    ).first()
    raise_on_violation(table, summary)
    return summary


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count in `copies`. Keys containing nulls are ignored."""
    return (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return each `child` key missing from `parent`, with its `orphan_rows` count. Keys containing nulls are ignored."""
    child_key_counts = (
        child.dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.count("*").alias("orphan_rows"))
    )
    return child_key_counts.join(parent.select(*key), list(key), "left_anti")
