"""A small synthetic market dataset that combines data skew and data quality edge cases.

One hot ticker has a third of the rows, with long runs of nulls and many rows on a single date. One bar and one
event are duplicated hundreds of times. Some ticker names differ only in case, whitespace or Unicode normalisation.
"""

import random
from datetime import date, datetime, timedelta
from itertools import groupby
from math import inf, nan
from pathlib import Path

from pricetide.schemas import PRICE_COLUMNS
from tests.support import write_table

HOT_TICKER = "QUZOXA"
TICKER_NAMES = [
    "AAA",
    "aaa",
    " AAA",
    "",
    "NA",
    "\u00c9",
    "E\u0301",
    "\uff21",
    "\U0001f4c8",
    'a,"b"\\',
    "#A",
]
FIRST_DAY = date(2021, 6, 1)
# The feed spans the start of daylight saving time in New York.
FIRST_BAR_TS = datetime(2024, 3, 9, 22)


def _maybe_corrupt(rng: random.Random, value, *replacements, share: float = 0.03):
    return rng.choice([None, *replacements]) if rng.random() < share else value


def _generate_random_walk(
    rng: random.Random, ticker: str | None, length: int
) -> list[dict]:
    close_price, bars = rng.uniform(5, 300), []
    for _ in range(length):
        close_price *= (
            1
            + rng.gauss(0, 0.02)
            + (rng.choice([-0.5, -0.2, 0.15, 0.9]) if rng.random() < 0.015 else 0)
        )
        open_price = close_price * rng.uniform(0.99, 1.01)
        prices = {
            "open": open_price,
            "high": max(close_price, open_price) * rng.uniform(1, 1.02),
            "low": min(close_price, open_price) * rng.uniform(0.98, 1),
            "close": close_price,
        }
        bar = {
            column: _maybe_corrupt(
                rng, round(price, 2), nan, inf, -inf, -0.0, 0.0, -1.0
            )
            for column, price in prices.items()
        }
        bars.append(
            {
                **bar,
                "volume": _maybe_corrupt(rng, rng.randrange(2**33), -1, 0),
                "name": ticker,
            }
        )
    return bars


def _generate_series(rng: random.Random) -> list[list[dict]]:
    hot_series = _generate_random_walk(rng, HOT_TICKER, 900)
    for bar in hot_series[200:290]:
        bar["close"] = None
    for bar in hot_series[400:520]:
        bar["volume"] = None

    def generate_linear_series(ticker: str, step: float) -> list[dict]:
        closes = (round(50.1 + step * i, 2) for i in range(90))
        return [
            {**dict.fromkeys(PRICE_COLUMNS, c), "volume": 7, "name": ticker}
            for c in closes
        ]

    other_series = [_generate_random_walk(rng, ticker, 110) for ticker in TICKER_NAMES]
    return [
        hot_series,
        *other_series,
        _generate_random_walk(rng, None, 260),
        _generate_random_walk(rng, "ONE", 1),
        generate_linear_series("FLAT", 0),
        generate_linear_series("UP", 0.1),
    ]


def _with_ids(records: list[dict], id_column: str) -> list[dict]:
    return [{**record, id_column: 2**34 + i} for i, record in enumerate(records)]


def daily_prices(rng: random.Random) -> list[dict]:
    rows = []
    for bars in _generate_series(rng):
        day = FIRST_DAY
        for i, bar in enumerate(bars):
            day += timedelta(
                days=0 if 600 <= i < 800 else rng.choice([0, 1, 1, 1, 1, 3, 5, 6, 20])
            )
            rows.append({**bar, "date": _maybe_corrupt(rng, day)})
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return _with_ids(rows, "row_id")


def intraday_prices(rng: random.Random) -> list[dict]:
    rows = []
    for bars in _generate_series(rng):
        event_time = FIRST_BAR_TS
        for bar in bars:
            event_time += timedelta(
                seconds=rng.choice(
                    [0, 1, 20, 60, 60, 300] + [9000] * (rng.random() < 0.5)
                )
            )
            delay = timedelta(
                seconds=rng.choice([0, 1, 1, 1, 1, 200, 500, 600, 600.000001, 90_000])
            )
            rows.append(
                {
                    **bar,
                    "ts": _maybe_corrupt(rng, event_time),
                    "published_at": event_time + delay,
                }
            )
    rows.append(
        {
            **_generate_random_walk(rng, "AAA", 1)[0],
            "ts": datetime(2031, 1, 1),
            "published_at": FIRST_BAR_TS,
        }
    )
    rng.shuffle(rows)
    rows = _with_ids(rows, "bar_id")
    duplicate_bar = next(
        row
        for row in rows
        if row["name"] == HOT_TICKER and row["ts"] == row["published_at"]
    )
    return sorted(
        rows + rng.sample(rows, 80) + [duplicate_bar] * 500,
        key=lambda row: row["published_at"],
    )


def price_updates(rng: random.Random, prices: list[dict]) -> list[dict]:
    update_keys = [(row["name"], row["date"]) for row in rng.sample(prices, 25)]
    update_keys += [
        (
            rng.choice([HOT_TICKER, "NEW", "aaa", None]),
            FIRST_DAY + timedelta(rng.randrange(3500)),
        )
        for _ in range(25)
    ]
    rows = [
        {
            **_generate_random_walk(rng, ticker, 1)[0],
            "date": day,
            "published_at": FIRST_BAR_TS + timedelta(seconds=rng.randrange(3)),
        }
        for ticker, day in update_keys
        for _ in range(rng.randint(1, 4))
    ]
    single_day_bar = {
        "name": "BRIEF",
        "date": FIRST_DAY,
        "open": 1.0,
        "high": 1.0,
        "low": 1.0,
        "close": 1.0,
    }
    rows += [{**single_day_bar, "volume": 5, "published_at": FIRST_BAR_TS}]
    rng.shuffle(rows)
    rows = _with_ids(
        [*rows, {**single_day_bar, "published_at": FIRST_BAR_TS + timedelta(days=1)}],
        "update_id",
    )
    return rng.sample(rows[:-1], 15) + rows


def price_csv_lines(rng: random.Random) -> list[dict]:
    # Synthetic edge cases: values and lines that a lenient parser would accept or fail on.
    edge_case_numbers = [
        "NA",
        "N/A",
        "null",
        "",
        " 7 ",
        "+7",
        "7.",
        ".5",
        "1e3",
        "1e999",
        "1d",
        "0x10",
        "Infinity",
        " NA",
        " ",
    ]
    edge_case_numbers += ["\uff17", "7\t", '"1,200"', '""', '7"', '"7" ']
    edge_cases_by_column = {
        **dict.fromkeys(PRICE_COLUMNS, edge_case_numbers),
        "volume": [*edge_case_numbers, str(2**63 - 1), str(2**63)],
    }
    edge_case_dates = [
        "2023-02-30",
        "2024-2-03",
        "0000-01-01",
        " 2023-01-05",
        "2023-01-05T00:00",
        "NaN",
    ]
    edge_case_lines = [
        "",
        "   ",
        "\r",
        "\ufeff",
        "\t",
        ",,,,,,",
        ",,,,,,,,",
        '"open',
        '"' + '""x' * 20_000,
        "a," * 20_000,
    ]
    standard_header = "date,open,high,low,close,volume,name"
    headers = [
        standard_header,
        "\ufeffname,remark,date,close,high,low,open,volume,remark\r",
        '"date","open","high","low","close","volume","name"',
        "date,open,high,low,close,name",
        "date,open,high,low,close,volume,name,name",
        "date, open,high,low,close,volume,Name",
        'date,"open,high,low,close,volume,name',
    ]
    files = {"header only.csv": [standard_header], "blank.csv": ["", " "]}
    for file_index, header in enumerate(headers):
        lines = [" ", header, *edge_case_lines, header]
        for row_index, bar in enumerate(
            _generate_random_walk(rng, None, 500 if file_index == 0 else 90)
        ):
            ticker = rng.choice([HOT_TICKER] * 8 + TICKER_NAMES)
            fields = {
                c: rng.choice(values) if rng.random() < 0.04 else str(bar[c])
                for c, values in edge_cases_by_column.items()
            }
            fields["name"] = (
                '"' + ticker.replace('"', '""') + '"'
                if '"' in ticker or row_index % 5 == 0
                else ticker
            )
            fields["date"] = (
                rng.choice(edge_case_dates)
                if rng.random() < 0.05
                else str(FIRST_DAY + timedelta(row_index))
            )
            columns = header.strip("\ufeff\r").replace('"', "").split(",")
            lines.append(
                ",".join(fields.get(column, "") for column in columns)
                + "\r" * header.endswith("\r")
            )
        files[f"prices_{file_index}.csv"] = lines
    lines = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, file_lines in sorted(files.items())
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return _with_ids(lines, "line_id")


def past_predictions(rng: random.Random, prices: list[dict]) -> list[dict]:
    def add_noise(value: float | None) -> float | None:
        return (
            None
            if value is None
            else _maybe_corrupt(rng, value + rng.gauss(0, 2), nan, inf, 1e5)
        )

    return [
        {
            **row,
            "target": row["open"],
            "linear_regression_pred": (
                row["close"] if row["name"] == "FLAT" else add_noise(row["close"])
            ),
            "random_forest_pred": (
                None if row["name"] == "UP" else add_noise(row["open"])
            ),
            "is_test": _maybe_corrupt(rng, rng.random() < 0.3),
        }
        for row in prices
        if row["name"] != "aaa"
    ] + [{"row_id": 1, "name": "NO PRICES"}]


def storage_trials(rng: random.Random) -> list[dict]:
    variants = [("csv", "none"), ("CSV", "none")]
    variants += [
        ("parquet", codec) for codec in ("zstd", "lz4", "brotli", "gzip", "snappy")
    ]
    trials = [
        {
            "run_id": run_id,
            "scale": _maybe_corrupt(rng, scale),
            "format": _maybe_corrupt(rng, file_format),
            "compression": _maybe_corrupt(rng, codec),
            "phase": _maybe_corrupt(rng, phase),
            "row_count": _maybe_corrupt(rng, rng.randrange(2**40)),
            # Multiples of 1/8 MiB and 0.5 ms produce exact rounding ties.
            "size_bytes": _maybe_corrupt(rng, rng.randrange(4) * 2**17, share=0.5),
            "elapsed_us": _maybe_corrupt(rng, rng.randrange(-1, 7) * 500, share=0.3),
        }
        for run_id in range(12)
        for scale in ("1x", "10x", "")
        for file_format, codec in rng.sample(variants, 5)
        for phase in ("write", "read", "read")
    ]
    trials = _with_ids(trials, "trial_id")
    return trials + rng.sample(trials, 60)


def ticker_requests(rng: random.Random, bars: list[dict]) -> list[dict]:
    def sample_timestamp() -> datetime | None:
        return rng.choice(
            [
                rng.choice(bars)["ts"],
                FIRST_BAR_TS + timedelta(minutes=rng.randrange(-300, 12_000)),
            ]
        )

    tickers = (
        [HOT_TICKER] * 12
        + [None] * 4
        + ["UNKNOWN"] * 4
        + ["NO PRICES", "ONE", *TICKER_NAMES]
    )
    requests = [
        {"name": rng.choice(tickers), "requested_at": sample_timestamp()}
        for _ in range(700)
    ]
    burst_requests = [
        {"name": "AAA", "requested_at": FIRST_BAR_TS + timedelta(hours=5)}
    ] * 400
    return _with_ids(requests + burst_requests, "request_id")


def generate_events(rng: random.Random) -> list[dict]:
    rows = [
        {
            "event_id": rng.randrange(5),
            "ts": _maybe_corrupt(
                rng, FIRST_BAR_TS + timedelta(minutes=rng.randrange(30))
            ),
            "user_id": _maybe_corrupt(rng, rng.choice([1, 1, 2, 3, 4])),
            "value": _maybe_corrupt(
                rng, float(rng.randrange(100)), nan, inf, share=0.1
            ),
        }
        for _ in range(600)
    ]
    return (
        rows
        + [
            {
                "event_id": 2,
                "ts": FIRST_BAR_TS + timedelta(minutes=9),
                "user_id": 1,
                "value": 40.0,
            }
        ]
        * 300
    )


def build(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the records for every input table, keyed by table name."""
    rng = random.Random(seed)
    prices = daily_prices(rng)
    bars = intraday_prices(rng)
    return {
        "daily_prices": prices,
        "intraday_prices": bars,
        "price_updates": price_updates(rng, prices),
        "price_csv_lines": price_csv_lines(rng),
        "past_predictions": past_predictions(rng, prices),
        "storage_trials": storage_trials(rng),
        "ticker_requests": ticker_requests(rng, bars),
        "events": generate_events(rng),
    }


def write(tables: dict[str, list[dict]], output_dir: Path) -> Path:
    for table_name, records in tables.items():
        write_table(output_dir, table_name, records)
    return output_dir


def write_csv_files(lines: list[dict], output_dir: Path) -> Path:
    """Write `price_csv_lines` records as CSV files, one per `file_name`."""
    for file_name, file_lines in groupby(lines, key=lambda line: line["file_name"]):
        (output_dir / file_name).write_bytes(
            "".join(line["line_text"] + "\n" for line in file_lines).encode()
        )
    return output_dir
