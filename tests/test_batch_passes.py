"""Tests for validating a batch and computing its upsert extent in a single pass."""

import pytest

from closebell.operators.constraints import Rule, require_valid
from closebell.tables import PRICES
from tests.builders import create_df, stored_bar, values


@pytest.mark.parametrize(
    "volumes, expected", [([], (0, [], 0, 0)), ([1, 2, None], (1, [201601], 2, 2))]
)
def test_extent_counts_rows_with_null_predicate_as_new(
    spark, make_store, volumes, expected
):
    changes = make_store(daily_stock_price=[stored_bar("A", 1)]).changes()
    batch_df = create_df(
        spark,
        PRICES,
        [
            stored_bar("A", 1 + 31 * n, volume=volume)
            for n, volume in enumerate(volumes)
        ],
    )
    extent = changes.extent(PRICES, "volume = 1").alias("extent")
    summary = require_valid(batch_df, PRICES, [Rule("negative", "volume < 0")], extent)
    assert (summary.rows, summary.extent) == (len(volumes), expected)
