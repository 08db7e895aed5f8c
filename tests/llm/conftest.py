from collections.abc import Callable

import pytest


@pytest.fixture
def plan_of(capsys) -> Callable:
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def without_broadcasts(monkeypatch, session_settings) -> None:
    """Disable broadcast joins so that every lookup uses the salted join, with a hot key threshold of five rows."""
    monkeypatch.setattr("closebell.operators.lookup.BROADCAST_BYTES", -1)
    monkeypatch.setattr("closebell.operators.lookup.ROWS_PER_SPLIT", 5)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
