"""Generate a full set of small test tables covering boundary values, ties, nulls and sparse ids.

All data is synthetic, and many strings are intentionally malformed.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from closebell.operators.cleaning import LANDED_FIELDS
from closebell.tables import JOB_STATUSES, PIPELINE_STEPS, PRICE_FIELDS
from tests.builders import (
    company,
    day,
    fetch_row,
    ledger_row,
    raw_bar,
    roster_page,
    staged_bar,
    stored_bar,
)

START_TIME = datetime(2016, 12, 29, tzinfo=UTC)
ACTIVE_TICKERS = [f"T{index}" for index in range(12)] + [
    "BR-B",
    "Ünï",
    "😀",
    "￮",
    "FLAT",
    "ONE",
    "TWO",
    "OLD",
    "NEW",
]
INACTIVE_TICKERS = ["GONE", "WILD"]
UNKNOWN = [None, "", " T1", "t1", "ELEVENCHARS"]

EDGE_PRICES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -0.00004,
    -0.00005,
    0.00005,
    10.00005,
    10.00015,
    1e-30,
    99999999.9999,
    99999999.99994,
    99999999.99995,
    -99999999.99995,
    1e8,
    1e300,
]
EDGE_VOLUMES = [
    None,
    math.nan,
    math.inf,
    0.0,
    -0.9,
    -1.0,
    10.9,
    2.0**63,
    -(2.0**63),
    2.0**63 - 1024,
]
EDGE_DATES = [
    None,
    "",
    "N/A",
    "2016",
    "2016-1-05",
    "2016-01-5",
    "2016-01-5T",
    "2016-01-5 ",
    " 2016-01-05",
    "+2016-01-5",
    "2016-02-30",
    "2015-02-29",
    "2016-13-01",
    "0000-01-01",
    "20160105",
    "２０１６-01-05",
    "2016-02-29junk",
]
EDGE_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '[{"longName": "x"}]',
    '"text"',
    '{"longName": "cut',
    "{} trailing",
    "{}{}",
    "{}]",
    "{'longName': 'x'}",
    "{}",
    ' {"longName": "", "shortName": " "}\n',
    '{"longName": null, "shortName": ""}',
    '{"LongName": "x", "office": {"sector": "nested"}}',
    '{"longName": 12, "sector": true, "country": {"a": [1]}}',
    '{"longName": "\\u00e9\\ud83d\\ude00\\n\\"", "sector": " padded "}',
    '{"longName": "' + "😀" * 200 + '", "shortName": "' + "s" * 201 + '"}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    job_ids = sorted(rng.sample(range(-5, 10**15), 10) + [7, 8])
    return {
        "company": _make_companies(rng),
        "daily_stock_price": _make_prices(rng),
        "raw_bars": _with_sparse_ids(rng, "ingest_seq", _make_raw_bars(rng)),
        "staged_prices": _with_sparse_ids(rng, "stage_seq", _make_staged_prices(rng)),
        "roster_pages": _make_roster_pages(rng),
        "profile_fetches": _with_sparse_ids(
            rng, "fetch_id", _make_profile_fetches(rng)
        ),
        "bar_fetches": _with_sparse_ids(rng, "fetch_id", _make_bar_fetches(rng)),
        "etl_job_history": [_make_job_history_row(rng, job_id) for job_id in job_ids],
        "etl_error_log": _with_sparse_ids(
            rng, "error_id", [_make_error_log_row(rng, job_ids) for _ in range(80)]
        ),
        "run_messages": _with_duplicates(
            rng, [_make_run_message(rng, job_ids) for _ in range(90)]
        ),
        "pending_errors": _with_duplicates(
            rng, [_make_error_report(rng, job_ids) for _ in range(150)]
        ),
        "daily_stock_indicator": _make_indicators(rng),
    }


def _with_sparse_ids(
    rng: random.Random, id_column: str, rows: list[dict]
) -> list[dict]:
    rng.shuffle(rows)
    last_id = -70_000
    for row in rows:
        row[id_column] = last_id = last_id + rng.choice(
            [1, 1, 1, 1, 500, 70_000, 10**12]
        )
    return rng.sample(rows, len(rows))


def _with_duplicates(rng: random.Random, messages: list[dict]) -> list[dict]:
    messages = _with_sparse_ids(rng, "msg_id", messages)
    return messages + rng.choices(messages, k=30)


def _random_time_near_midnight(rng: random.Random, max_days: int) -> datetime:
    return START_TIME + timedelta(
        days=rng.randint(1, max_days),
        microseconds=rng.choice([-1, 0, 1, 7 * 3_600 * 10**6]),
    )


def _make_companies(rng: random.Random) -> list[dict]:
    def make_company(ticker: str) -> dict:
        sector = rng.choice(["Fuels", "fuels", "", None])
        industry = rng.choice(["Wells"] * 4 + ["", None])
        return company(
            ticker, ticker not in INACTIVE_TICKERS, sector=sector, industry=industry
        )

    return [
        make_company(ticker)
        for ticker in [*ACTIVE_TICKERS, *INACTIVE_TICKERS, "SILENT", "HOLLOW"]
    ]


def _make_prices(rng: random.Random) -> list[dict]:
    market_returns = {day_number: rng.gauss(0, 0.02) for day_number in range(1, 363)}
    rows = [stored_bar("ONE", 350), stored_bar("TWO", 100), stored_bar("TWO", 350)]
    rows += [stored_bar("OLD", day_number) for day_number in range(-400, -395)]
    rows += [stored_bar("FLAT", day_number, 7) for day_number in range(200, 363)]
    for day_number in range(200, 363):
        price = rng.choice([0, "0.0001", 3, "99999999.9999"])
        volume = rng.choice([0, 1, 7, 10**15, 2**63 - 1])
        rows.append(stored_bar("WILD", day_number, price, volume))
    for ticker in [*ACTIVE_TICKERS[:16], "GONE"]:
        price = 10.0
        noise_stddev = rng.choice([0.005, 0.02])
        density = rng.choice([1, 1, 0.9, 0.5])
        for day_number in range(
            rng.choice([150, 220, 300]), rng.choice([340, 363, 363])
        ):
            price *= 1 + market_returns[day_number] + rng.gauss(0, noise_stddev)
            if rng.random() < density:
                bar = stored_bar(
                    ticker,
                    day_number,
                    round(price, 2),
                    rng.choice([0, 100, 100, 100, 300, 900]),
                )
                rows.append(
                    bar
                    | rng.choice(
                        [{}] * 30
                        + [{"adj_close_price": Decimal(0)}, {"ohlc_valid": False}]
                    )
                )
    return rows


def _make_indicators(rng: random.Random) -> list[dict]:
    correct_values = {
        "daily_return": 0,
        "volume_change_rate": 0,
        **dict.fromkeys(("ma5", "ma20", "ma60", "ma120"), 7),
    }
    overrides = [
        {},
        {},
        {},
        {"ma120": None},
        {"ma5": Decimal("7.0001"), "daily_return": Decimal("-0.000001")},
    ]
    keys = [("FLAT", day_number) for day_number in rng.sample(range(190, 370), 150)] + [
        ("ONE", 350),
        ("t1", 350),
    ]
    return [
        stored_bar(*key, created_at=START_TIME) | correct_values | rng.choice(overrides)
        for key in keys
    ]


def _make_raw_bars(rng: random.Random) -> list[dict]:
    non_fatal_overrides = [
        {"raw_open": 50.0},
        {"raw_close": None},
        {"raw_volume": math.nan},
        {"raw_volume": -0.9},
        {"raw_volume": 10.9},
        {"raw_adj_close": 0.0},
        {"raw_adj_close": 0.1 + 0.2},
        {"bar_date": None},
        {"raw_low": -0.00004},
        {"raw_high": 10.00001, "raw_low": 10.00004},
        {"bar_date": "N/A", "raw_open": None},
        *[{}] * 20,
    ]
    rows = [
        raw_bar("HOLLOW", 364, raw_low=None),
        raw_bar("SILENT", -400),
        raw_bar("FLAT", 300, 7, raw_adj_close=6.0),
    ]
    for ticker in ACTIVE_TICKERS:
        for day_number in [
            *range(355, 368),
            -396,
            -365,
            -364,
            *rng.choices(range(150, 368), k=150),
            *[366] * 8,
        ]:
            price = rng.choice(
                [
                    7,
                    10,
                    10.00005,
                    10.00015,
                    round(rng.uniform(1, 20), 6),
                    rng.uniform(1, 20),
                ]
            )
            bar_date = str(day(day_number)) + rng.choice(
                ["", "", " 00:00:00", "T20:00:00-05:00"]
            )
            rows.append(
                raw_bar(ticker, day_number, price, bar_date=bar_date)
                | rng.choice(non_fatal_overrides)
            )
    rows = [row | {"landed_at": _random_time_near_midnight(rng, 3)} for row in rows]
    for ticker in INACTIVE_TICKERS + UNKNOWN:
        for field in LANDED_FIELDS:
            edge_values = {"bar_date": EDGE_DATES, "raw_volume": EDGE_VOLUMES}.get(
                field, EDGE_PRICES
            )
            landed_at_override = {
                "landed_at": START_TIME + timedelta(days=field == "bar_date")
            }
            rows += [
                raw_bar(
                    ticker,
                    rng.randint(355, 368),
                    **{field: value},
                    **landed_at_override,
                )
                for value in edge_values
            ]
    return rows


def _make_staged_prices(rng: random.Random) -> list[dict]:
    rows = [
        staged_bar(
            rng.randint(1, 6),
            rng.choice(ACTIVE_TICKERS + INACTIVE_TICKERS),
            rng.choice([200, 301, 302, 361, 370]),
            price,
        )
        for price in rng.choices([10.00005, 10.00015, 0.0, 7.0, 0.0001, 5000.0], k=70)
    ]
    overrides = [{field: value} for field in PRICE_FIELDS for value in EDGE_PRICES]
    overrides += [{"ticker": ticker} for ticker in UNKNOWN] + [
        {"trade_date": None},
        {"volume": None},
        {"volume": -1},
    ]
    for load_id, override in enumerate(overrides, 100):
        valid_bar = staged_bar(
            load_id, rng.choice(ACTIVE_TICKERS), rng.randint(340, 365)
        )
        rows += [
            valid_bar,
            valid_bar
            | {"ohlc_valid": rng.choice([True, False, False, None])}
            | override,
        ]
    return rows


def _make_roster_pages(rng: random.Random) -> list[dict]:
    symbols = [
        *ACTIVE_TICKERS[:10],
        "BR.B",
        " <a href='x'>Ünï</a>\n",
        "<b></b>",
        "",
        "GONE",
        "T1",
        "t1",
        "JOIN",
        " T2",
    ]
    invalid_html = [
        None,
        "",
        "<p>Busy</p>",
        "<table><tr><th>Symbols</th></tr><tr><td>T1</td></tr></table>",
    ]
    pages = []
    for snapshot in range(8):
        for url in ("first", "second", "third"):
            page = roster_page(url, rng.choices(symbols, k=rng.choice([0, 8, 14, 14])))
            if snapshot < 7 and rng.random() < 0.25:
                page["html"] = rng.choice(invalid_html)
            fetched_at = _random_time_near_midnight(rng, 40) - timedelta(
                days=170 - 20 * snapshot
            )
            pages.append(
                page | {"page_id": len(pages) * 20_000, "fetched_at": fetched_at}
            )
    return pages


def _make_profile_fetches(rng: random.Random) -> list[dict]:
    rows = [
        fetch_row("ELEVENCHARS", {}),
        fetch_row("LONG", {"exchange": "x" * 51}),
        fetch_row("LONG", {"shortName": "n" * 201}),
    ]
    rows += [
        fetch_row(f"P{index}", payload) for index, payload in enumerate(EDGE_PAYLOADS)
    ]
    for ticker in [*ACTIVE_TICKERS[1:], "GONE", "JOIN", "t1"]:
        for round_no in rng.choices([-(2**31), 1, 2, 3, 70_000, 2**31 - 1], k=16):
            payload = rng.choice(
                EDGE_PAYLOADS + [{"longName": "Same", "sector": "Fuels"}] * 4
            )
            error_fields = rng.choice(
                [
                    {},
                    {"error_type": "Timeout"},
                    {"error_type": "Refused", "error_msg": "line\nbreak"},
                ]
            )
            rows.append(fetch_row(ticker, payload, round_no=round_no, **error_fields))
    return rows


def _make_bar_fetches(rng: random.Random) -> list[dict]:
    header = "Date,Open,High,Low,Close,Adj Close,Volume"
    payloads = [
        None,
        None,
        "",
        header,
        f"{header}\r\n,T,T,T,T,T,T\r\n\r\n",
        f"{header}\n2016-12-30,1,2,1,2,1.5,10\n\n2016-12-30,1,2,1,2,1.75,10.5",
        f"{header}\r\n2016-12-30,n/a,NaN,inf,1e999,1f,\r\n2016-12-31,+1,.5,2.,-1E2\r\n",
        "Volume,Extra,Adj Close,Close,Low,High,Open,Date\n,T,T,T,T,T,T,T\n7,x,3,4,2,5,3,2017-01-02,more\n7,x,3\n",
        "Date,Open,High,Low,Close,adj close,Volume\n2016-12-30,1,2,1,2,1,10\n",
        f"\n{header}\n",
    ]
    return [
        fetch_row(
            rng.choice(ACTIVE_TICKERS + ["GONE", "t1"]),
            payload,
            error_type=rng.choice([None, "Timeout"]),
        )
        for payload in payloads * 7
    ]


def _make_run_counts(rng: random.Random) -> dict:
    return {
        name: rng.choice([None, 0, 3, 2**31 - 1])
        for name in ("total_record", "success_record", "failed_record")
    }


def _make_job_history_row(rng: random.Random, job_id: int) -> dict:
    started_at = _random_time_near_midnight(rng, 3)
    ended_at = rng.choice(
        [None, started_at, started_at + timedelta(microseconds=1_500_001)]
    )
    run_fields = {
        "started_at": started_at,
        "ended_at": ended_at,
        "job_name": rng.choice(["stock_etl", "company_etl"]),
    }
    return ledger_row(
        job_id, rng.choice(JOB_STATUSES), **run_fields, **_make_run_counts(rng)
    )


def _make_error_log_row(rng: random.Random, job_ids: list[int]) -> dict:
    return {
        "job_id": rng.choice([*job_ids[:8], 999]),
        "ticker": rng.choice([None, "T1", "t1", "T2"]),
        "pipeline_step": rng.choice(["extract", "extract", "load"]),
        "task_name": rng.choice(["bars", "profiles"]),
        "error_type": rng.choice(["Timeout", "timeout"]),
        "error_msg": f"message {rng.random()}",
        "occurred_at": _random_time_near_midnight(rng, 6),
    }


def _make_run_message(rng: random.Random, job_ids: list[int]) -> dict:
    return {
        "sent_at": _random_time_near_midnight(rng, 3),
        "msg_kind": rng.choice(["start", "finish", "finish", "Start"]),
        "job_id": rng.choice([*job_ids, None, 999]),
        "job_name": rng.choice([None, "", "stock_etl", "😀" * 100, "n" * 101]),
        "job_status": rng.choice([*JOB_STATUSES, None, "Success", "s" * 21]),
        **_make_run_counts(rng),
    }


def _make_error_report(rng: random.Random, job_ids: list[int]) -> dict:
    return {
        "sent_at": START_TIME
        + timedelta(minutes=5 * rng.randint(0, 25), microseconds=rng.choice([0, 0, 1])),
        "job_id": rng.choice([*job_ids[:4], None, 999]),
        "ticker": rng.choice([None, "", "T1", "t1", "😀" * 10, "ELEVENCHARS"]),
        "pipeline_step": rng.choice([*PIPELINE_STEPS * 3, None, "Load", "p" * 21]),
        "task_name": rng.choice(["bars"] * 6 + [None, "", "t" * 101]),
        "error_type": rng.choice(["Timeout"] * 6 + [None, "e" * 100, "e" * 101]),
        "error_msg": rng.choice(["", "two\nlines", "two\nlines", None]),
    }
