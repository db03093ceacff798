"""Synthetic price history with signals the models must detect and bad records they must ignore."""

from math import nan
from random import Random

from tests.awkward_market import DAYS
from tests.rows import stored


def _generate_bars(ticker: str, rng: Random) -> list[tuple]:
    """Generate bars with price momentum, where high volume makes a next-day rise more likely."""
    rows = []
    close_price = 100.0
    is_up = True
    is_high_volume = True
    for bar_date in DAYS[-3150:]:
        is_up = rng.random() < 0.15 + 0.3 * is_up + 0.4 * is_high_volume
        is_high_volume = rng.random() < 0.5
        open_price = close_price
        close_price = close_price * (1 + rng.uniform(0, 0.01)) ** (1 if is_up else -1)
        prices = (
            open_price,
            max(open_price, close_price) + 0.01,
            min(open_price, close_price) - 0.01,
            close_price,
        )
        volume = rng.randrange(1000, 2000) * (3 if is_high_volume else 1)
        rows.append((ticker, bar_date, *prices, volume, 0.0, 0.0, None, 5))
    return rows


def history() -> list[tuple]:
    """Return price history rows for the index, two eligible tickers and two ineligible ones."""
    rng = Random(11)
    rows = [row for ticker in ("QQQ", "NA", "") for row in _generate_bars(ticker, rng)]
    rows += _generate_bars("YOUNG", rng)[-300:] + [stored("ONE_BAR", DAYS[-1], 1.0)]
    rows += [stored("QQQ", bar_date, 0.0, load_id=4) for bar_date in DAYS[-3150::3]]
    rows += [
        stored("NA", DAYS[-40], nan, load_id=6),
        stored("", DAYS[-3140], 99.0, 6, None),
    ]
    rng.shuffle(rows)
    return rows + rows[::10]
