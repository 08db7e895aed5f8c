"""Check every SQL-expressible query against its reference SQL on sample, edge-case and empty data."""

import pytest

from closebell.plans import company_run
from closebell.reports import series
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import raw_bar, roster_page, write_tables
from tests.comparing import assert_matches_sql, run_sql
from tests.stated_queries import REFERENCE_QUERIES


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.001")
    tables = generate_edge_case_tables(seed=1)
    if request.param == "empty":
        tables = dict.fromkeys(tables, [])
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, tmp_path, query):
    if (
        query is series.period_bars
        and run_sql(data_dir, REFERENCE_QUERIES[query])["volume"].null_count
    ):
        with pytest.raises(Exception, match="the volume of WILD overflows"):
            query(spark, data_dir).collect()
        capped_bars = [
            bar | {"volume": min(bar["volume"], 2**58)}
            for bar in generate_edge_case_tables(seed=1)["daily_stock_price"]
        ]
        data_dir = write_tables(tmp_path, daily_stock_price=capped_bars)
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_QUERIES[query])


# Deliberately corrupted rows, each of which is enough to fail an entire run.
FATAL_ROWS = {
    "unreadable": {
        "raw_bars": [raw_bar("T1", 1, bar_date="soon", ingest_seq=2**62)],
        "roster_pages": [roster_page("fourth", [], html=None, page_id=-1)],
    },
    "too_large": {
        "raw_bars": [raw_bar("T1", 400, raw_volume=2.0**63, ingest_seq=2**62)],
        "roster_pages": [roster_page("fourth", ["LONG"], page_id=-1)],
    },
    "overlong": {
        "roster_pages": [roster_page("fourth", ["NEVER-FETCHED"], page_id=-1)]
    },
}


@pytest.mark.parametrize("query, fault", [(company_run.company_run_audit, "overlong")])
def test_failed_dry_run_matches_reference_sql(spark, tmp_path, query, fault):
    tables = {
        name: rows + FATAL_ROWS[fault].get(name, [])
        for name, rows in generate_edge_case_tables(seed=1).items()
    }
    input_dir = write_tables(tmp_path, **tables)
    assert_matches_sql(query(spark, input_dir), input_dir, REFERENCE_QUERIES[query])
