"""Tests for salted joins on skewed keys, where the lookup table is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from closebell.operators import lookup
from closebell.plans import company_run, deliveries, feed, messages, staged_loads
from closebell.reports import checks, operations, peers
from closebell.streaming import monitors
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import values, write_tables
from tests.comparing import assert_matches_sql
from tests.stated_queries import REFERENCE_QUERIES


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch, session_settings):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SPLIT", 3)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def sides(spark):
    """Return a skewed DataFrame (a third of the keys are 7, another third are null) and a lookup table."""
    skewed_df = spark.range(3_000).selectExpr(
        "id", "CASE WHEN id < 1000 THEN 7 WHEN id < 2000 THEN id END AS key"
    )
    return skewed_df, spark.range(1_500).selectExpr("id AS key", "-id AS found")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(sides, how):
    skewed_df, lookup_df = sides
    assert values(
        lookup.lookup(skewed_df, lookup_df, ["key"], "id", how), "*"
    ) == values(skewed_df.join(lookup_df, "key", how), "*")


@pytest.mark.parametrize("text_length, broadcast", [(10, True), (10_000, False)])
def test_string_length_counts_toward_broadcast_threshold(
    spark, monkeypatch, capsys, sides, text_length, broadcast
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 5_000)
    lookup_df = spark.range(3).selectExpr(
        "id AS key", f"repeat('x', {text_length}) AS message"
    )
    lookup.lookup(sides[0], lookup_df, ["key"], "id").explain()
    assert ("_salt" not in capsys.readouterr().out) == broadcast


def test_hot_and_null_keys_are_distributed_across_partitions(sides, session_settings):
    session_settings({"spark.sql.adaptive.enabled": "false"})
    partition_counts_df = (
        lookup.lookup(*sides, ["key"], "id").groupBy(F.spark_partition_id()).count()
    )
    assert max(values(partition_counts_df, "count")) < 600


@pytest.mark.parametrize(
    "query",
    [
        company_run.company_run_audit,
        deliveries.failed_run_audit,
        feed.bar_quarantine,
        messages.run_finish,
        messages.error_log_append,
        staged_loads.guarded_load,
        staged_loads.price_upsert,
        checks.check_audit_rules,
        operations.error_summary,
        peers.comovement_groups,
        monitors.stream_error_bursts,
    ],
)
def test_salted_queries_match_reference_sql(spark, tmp_path, query):
    input_dir = write_tables(tmp_path, **generate_edge_case_tables(seed=5))
    assert_matches_sql(query(spark, input_dir), input_dir, REFERENCE_QUERIES[query])
