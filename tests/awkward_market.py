"""Synthetic market data in which every ticker, name and corrupted value covers an edge case."""

from datetime import date, datetime, timedelta
from math import inf, nan
from random import Random

import pandas as pd

from tests.rows import make_feed_row, stored

DAYS = [timestamp.date() for timestamp in pd.bdate_range("2009-12-01", "2024-03-28")]
EXTREME_DATES = [date(1, 1, 1), date(9999, 12, 31)]
LAST_ACTIVE_INDEX = DAYS.index(date(2024, 1, 10))

# Symbols that differ only in case or padding, look like nulls or numbers, or sort differently in
# UTF-16 than by code point.
EDGE_CASE_SYMBOLS = ["NA", "NULL", "1E5", "na", "NA ", "", "O'K", "Ａ", "\U0001d400"]
EDGE_CASE_NAMES = [
    'Quote "Prime", Inc.',
    "  padded\t",
    "back\\slash\\",
    "two\nlines",
    "carriage\rreturn",
    '"',
    "#hash",
    "Größe 控股",
    "NULL",
]
EDGE_CASE_DATES = [
    None,
    "",
    "junk",
    "2024-02-30",
    "2024-13-01",
    "0000-01-01",
    "2024-4-2",
    " 2024-04-02",
    "2024-04-",
    "２０２４-04-02",
    "1989-12-29",
    "2024-04-0312",
    "2024-04-04T23:59:59-11:00",
]
EDGE_CASE_PRICES = [None, nan, inf, -inf, 0.0, -1.5]


def _random_walk(rng: Random, returns: list[float], noise: float) -> list[float]:
    closes = [50.0]
    for daily_return in returns[1:]:
        closes.append(round(closes[-1] * (1 + daily_return + rng.gauss(0, noise)), 4))
    return closes


def _random_price(rng: Random, odd_share: float) -> float | None:
    return (
        rng.choice(EDGE_CASE_PRICES) if rng.random() < odd_share else rng.uniform(1, 99)
    )


def _generate_history(rng: Random) -> list[tuple]:
    returns = [rng.gauss(0.0005, 0.01) for _ in DAYS]
    index_closes = _random_walk(rng, returns, 0)
    twin_closes = _random_walk(rng, returns, 0.004)
    recent = slice(DAYS.index(date(2022, 12, 1)), None)

    def make_closes(day_range: slice, noise: float = 0.01) -> dict[date, float]:
        return dict(list(zip(DAYS, _random_walk(rng, returns, noise)))[day_range])

    closes = {
        "QQQ": {
            d: c
            for d, c in zip(DAYS[5:-2], index_closes[5:])
            if (d.month, d.day) != (7, 4)
        },
        "DOUBLE": {d: 2 * c for d, c in zip(DAYS, index_closes)},
        "TWIN1": dict(zip(DAYS, twin_closes)),
        "TWIN2": dict(zip(DAYS, twin_closes)),
        "FLAT": dict.fromkeys(DAYS, 0.1),
        "": make_closes(slice(LAST_ACTIVE_INDEX - 2499, LAST_ACTIVE_INDEX + 1)),
        "DAY_SHORT": make_closes(
            slice(LAST_ACTIVE_INDEX - 2498, LAST_ACTIVE_INDEX + 1)
        ),
        "DAY_EARLY": make_closes(slice(LAST_ACTIVE_INDEX - 2600, LAST_ACTIVE_INDEX)),
        "NO_FOLD": make_closes(slice(-2501, None)),
        "ONE_TEST": make_closes(slice(-2502, None)),
        "HALTED": {
            d: c for d, c in make_closes(slice(-1200, None)).items() if d.year != 2021
        },
        "ONE_BAR": {date(2023, 9, 29): 7.0},
        "ONE_TRAIN": {
            date(2023, 9, 30): 7.0,
            date(2023, 10, 1): 8.0,
            date(2023, 10, 2): 8.0,
        },
        "WEEKENDS": {
            date(2009, 1, 3): 1.0,
            date(2023, 3, 4): 2.0,
            date(2024, 6, 1): 3.0,
        },
        "ZERO_MEAN": {d: (-1.0) ** i for i, d in enumerate(DAYS[-30:])},
    }
    closes |= {
        symbol: make_closes(recent, 0.002 * i)
        for i, symbol in enumerate(EDGE_CASE_SYMBOLS[1:], 1)
        if symbol
    }
    closes["NA"] = make_closes(slice(None))
    rows = [
        stored(ticker, d, close, 10, rng.choice([0, 500, 900, 2**62]))
        for ticker, series in closes.items()
        for d, close in series.items()
    ]
    rows += [
        stored("NA", d, rng.choice(EDGE_CASE_PRICES), 11, None)
        for d in DAYS[600:900:25]
    ]
    rows += [
        stored("NA", d, price, 11) for d, price in zip(DAYS[-150::20], EDGE_CASE_PRICES)
    ]
    rows += [stored("TWIN1", d, 999.0, 9) for d in DAYS[::100]]
    rows += [("HALTED", DAYS[-1], nan, 1.0, 2.0, 1.5, -5, inf, 2.0, 0.5, 12)]
    # The index is stored with every load, making it a skewed key with over a third of the rows.
    rows += [
        stored("QQQ", d, c + 1, load_id)
        for d, c in closes["QQQ"].items()
        for load_id in range(6)
    ]
    return rows + rows[::50]


def _feed(rng: Random) -> tuple[list[tuple], list[tuple]]:
    days = (
        DAYS[-12:]
        + [date(2024, 4, d) for d in range(1, 13)]
        + [date(2021, 6, 1), DAYS[0]]
    )
    requests, rows = [], []
    for symbol in [
        *EDGE_CASE_SYMBOLS,
        "QQQ",
        "TWIN1",
        "FLAT",
        "HALTED",
        "DAY_SHORT",
        "UNSEEN",
    ] * 4:
        request_id = len(requests) + 1
        fetched_at = datetime(2024, 4, 2, 23) + timedelta(
            minutes=30 * rng.randrange(150)
        )
        error_text = rng.choice([None, None, None, "", "timeout"])
        requests.append((request_id, symbol, fetched_at, error_text))
        raw_dates = [
            f"{d} 00:00:00-04:00" for d in rng.choices(days, k=rng.choice([0, 9, 20]))
        ]
        for raw_date in raw_dates + rng.sample(EDGE_CASE_DATES, 2):
            close = _random_price(rng, odd_share=0.2)
            rows.append(
                [
                    symbol,
                    raw_date,
                    0.1 if symbol == "FLAT" else close,
                    fetched_at,
                    request_id,
                ]
            )
    rng.shuffle(rows)
    feed = [make_feed_row(feed_id, *row) for feed_id, row in enumerate(rows)]
    fetched_at = datetime(2024, 4, 3)
    feed.append(
        (-1, 1, "NA", "2024-04-15", 1.0, 1.0, 2.0, 1.5, -1, None, nan, inf, fetched_at)
    )
    feed.append(
        (
            -2,
            1,
            "NA",
            "2024-04-16",
            1.0,
            nan,
            2.0,
            1.5,
            -1,
            None,
            None,
            None,
            fetched_at,
        )
    )
    feed += [
        make_feed_row(-3 - i, "NA", d, 5.0, fetched_at)
        for i, d in enumerate(EXTREME_DATES)
    ]
    return requests, feed + feed[::7]


def _generate_model_outputs(rng: Random) -> tuple[list[tuple], list[tuple]]:
    days = DAYS[-135:] + [date(2024, 3, 30), date(2024, 4, 2), date(2024, 4, 3)]
    models = [
        ("1", None),
        ("1", "Linear Regression"),
        ("2", "Forest"),
        ("2", "forest"),
        ("2", ""),
    ]
    forecasts, scores = [], []
    for ticker in ["NA", "NA ", "FLAT", "QQQ", "ZERO_MEAN", "UNSEEN"]:
        for run_id, (version, name) in enumerate(models):
            for d in rng.sample(days, 120):
                price = _random_price(rng, odd_share=0.1)
                forecasts.append((ticker, d, price, version, name, run_id))
                probability = rng.choice(
                    [None, nan, 0.6, 0.35, rng.randrange(201) / 200]
                )
                scores.append((ticker, d, probability, version, run_id))
    forecasts += [("NA", d, 4.0, "1", None, 0) for d in EXTREME_DATES]
    # Two models with identical forecasts force a tie for the best model.
    forecasts += [
        ("TWIN1", d, 50.1, "1", name, i) for i, name in enumerate("ba") for d in days
    ]
    return forecasts + forecasts[::9], scores + scores[::9]


def _generate_directory() -> tuple[list[tuple], list[tuple]]:
    tickers = [
        "NA",
        "",
        "TWIN1",
        "TWIN2",
        "FLAT",
        "DOUBLE",
        "QQQ",
        "NO_FOLD",
        "ONE_TEST",
    ]
    symbols = [
        (ticker, name, "A", "N", 100, "N")
        for ticker, name in zip(tickers, EDGE_CASE_NAMES)
    ]
    symbols += [
        (ticker, "\U0001d400", None, "Y", None, None) for ticker in EDGE_CASE_SYMBOLS
    ] * 2
    symbols += [("NA", "", "B", None, 1, "Y"), ("NULL", "Ａ", "A", "N", 1, "N")]
    symbols += [
        (None, "No symbol", "A", "N", 1, "N"),
        ("NEVER_ASKED", None, "A", "N", 1, "N"),
    ]
    lot_sizes = ["100", "007", "1,000", "-1", " 1", "1.0", "1234567890", "١٢", ""]
    raw_lines = [
        f"{ticker}|{name}|A|N|{lot}|"
        for ticker, name, lot in zip(EDGE_CASE_SYMBOLS, EDGE_CASE_NAMES, lot_sizes)
    ]
    raw_lines += [
        "Symbol|Name|Tier|Test|Lot|Fund",
        "Page 1|||||",
        "",
        None,
        "a|b|c",
        "a|b|c|d|e|f|",
    ]
    raw_lines += ["NEW|New Co.||||", "NEW|New Co.||||", "CR|Ends in a return|A|N|1|N\r"]
    line_rows = [(i, date(2024, 4, 1), line) for i, line in enumerate(raw_lines)]
    return symbols, [*line_rows, (99, date(2024, 3, 1), "OLD|Older download|A|N|1|N")]


def generate_tables() -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng, fetched_at = Random(7), datetime(2024, 4, 1)
    history = _generate_history(rng)
    rng.shuffle(history)
    requests, feed = _feed(rng)
    forecasts, scores = _generate_model_outputs(rng)
    symbols, lines = _generate_directory()
    profiles = [
        ("NA", {"industry": "Old"}, None),
        ("NA", {"industry": "Ignored"}, ""),
        ("NULL", None, None),
        ("1E5", {}, None),
        ("na", {"Industry": "Banks"}, None),
        ("NA ", {"industry": None}, None),
        ("", {"industry": ""}, None),
        ("QQQ", {"industry": "Funds", "sector": "Finance"}, None),
    ]
    industries = [
        (ticker, "Chips", 1)
        for ticker in [*EDGE_CASE_SYMBOLS, "TWIN1", "TWIN2", "DOUBLE", "FLAT"]
    ]
    industries += [
        ("NA", None, 2),
        ("", "chips", 2),
        ("ONLY_HERE", "", 1),
        ("NO_FOLD", "N/A", 1),
    ]
    return {
        "price_history": history,
        "price_feed": feed,
        "price_requests": requests,
        "symbol_file_lines": lines,
        "symbols": symbols,
        "company_profiles": [
            (i, ticker, fetched_at, *rest) for i, (ticker, *rest) in enumerate(profiles)
        ],
        "industries": industries * 2,
        "past_forecasts": forecasts,
        "direction_scores": scores,
        "watchlist": [("NA",), ("NA",), (None,), ("twin1",), ("QQQ",), ("MISSING",)],
    }
