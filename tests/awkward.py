"""Small synthetic test tables with nulls, duplicates, ties, hot keys and malformed values."""

from datetime import date
from math import inf, nan
from pathlib import Path
from random import Random

from tests.building import day, make_bar_delivery, write_source_table

SENTENCES = [
    "The Board will RAISE the lending rate as prices stay hot.",
    "Growth is not very good, and the slack is bad!",
    "Members chose to keep the target (for now) unchanged?",
    "Trade is extremely good without any doubt.",
    "The balance sheet will be reduced; aid is said to be hothot.",
    "Short one.",
    "For immediate release",
    "For release at 2:00 p.m. EST",
    "Voting against:\nthe hot seat.\n\nA rate cut lowers the rate.",
    "Implementation note follows\r\n\r\nand is good.",
    "See https://bank.example/hot for a good \U0001f4c8 chart of ÉTÉ trade *** 2024/monetary20240101a.htm",
    " \x1c\t",
]


def layoff_reports(draw: Random) -> list[tuple]:
    percentages = [
        None,
        "",
        "100%",
        "99.995%",
        "99.994",
        "1%",
        " 12.345 %",
        "-.005%",
        "5.",
        "1e2",
        "10-20%",
        "9" * 12,
    ]
    rows = [
        (
            draw.choice(
                [
                    None,
                    "",
                    "Acme",
                    "ACME",
                    "Acme ",
                    "Zed",
                    "Ärm",
                    "\U0001f3ed",
                    "Ａ",
                    *"BCDEFG",
                ]
            ),
            draw.choice([None, "Port"]),
            draw.choice([None, None, 0, -5, 10, 10, 20, 30, 45, 7_000_000_000]),
            draw.choice(
                [
                    None,
                    date(2021, 12, 31),
                    date(2022, 1, 1),
                    date(2022, 10, 5),
                    date(2024, 2, 29),
                ]
            ),
            draw.choice(percentages),
            draw.choice([None, "", " ", "Food"]),
            draw.choice([None, "wire"]),
            draw.choice([None, "Seed", "Public"]),
            draw.choice([None, nan, inf, 0.0, 5.0, 5.0, 12.5]),
            draw.choice([None, "UAE", "uae", "United Arab Emirates", "Peru"]),
            draw.choice([None, date(2022, 1, 1), date(2023, 6, 1), date(2024, 3, 1)]),
        )
        for _ in range(150)
    ]
    percentage_only_row = (
        "Early",
        None,
        None,
        date(2020, 1, 1),
        "100%",
        None,
        None,
        "Idea",
        None,
        None,
        None,
    )
    return [
        *rows,
        *rows[:20],
        *[rows[0]] * 80,
        percentage_only_row,
        (None,) * 11,
        (None,) * 11,
    ]


def cafe_transactions(draw: Random) -> list[tuple]:
    menu = {
        "Tea": 1.5,
        "tea ": 2.0,
        'Soup, "Daily"': 3.0,
        "Two\r\nlines\n": 3.0,
        "茶\\": 4.25,
        "#Ice": 0.0,
        "Pie": 5.0,
    }
    dates = ["2024-01-15", "2024-01-31", " 2024-03-02 ", "2023-12-01"] * 3 + [
        "2023-02-29",
        "2024-1-5",
        None,
    ]
    invalid_numbers = [
        None,
        "",
        "ERROR",
        "UNKNOWN",
        "NaN",
        "3,50",
        "1e2",
        "2\n",
        "1" + "0" * 15,
        "٢",
    ]

    def maybe_corrupt(text: str) -> str | None:
        return draw.choice(
            [text] * 8
            + [f" {text} ", draw.choice(invalid_numbers), draw.choice(invalid_numbers)]
        )

    rows = []
    for i in range(400):
        item = draw.choice(["Tea", "Tea", *menu])
        price = menu[item] + (item == "Pie") * (i % 2)
        quantity = draw.choice([1, 1, 2, 3, 0, -1])
        rows.append(
            (
                draw.choice(
                    [f"TXN_{i}"] * 6
                    + [f"txn-00{i // 3}", "TXN_R1", "TXN_", "TXN_" + "9" * 19]
                ),
                draw.choice([item] * 12 + [None, "", "ERROR", "UNKNOWN"]),
                maybe_corrupt(
                    draw.choice([f"{quantity}", f"{quantity}.0", f"{quantity}", "1.5"])
                ),
                maybe_corrupt(f"{price}"),
                maybe_corrupt(f"{price * quantity + (i % 37 == 0)}"),
                draw.choice([None, "", "Cash", "cash", "Credit Card", "ERROR"]),
                draw.choice([None, "In-store", "Takeaway", " Takeaway"]),
                draw.choice(dates),
                draw.choice([None, 1, 1, 1, *range(2, 12)]),
            )
        )
    return [*rows, *rows[:30], *[rows[1]] * 200]


def card_accounts(draw: Random) -> list[tuple]:
    def generate_amounts() -> list:
        return [
            draw.choice([None, nan, inf, 0.0, -40.0, *[float(draw.randrange(900))] * 8])
            for _ in range(6)
        ]

    rows = [
        (
            draw.choice([None, nan, 0.0, -1.0, -7.0, 100.0, 100.0, 500.0, 793.0]),
            1,
            draw.choice([None, *range(8)]),
            draw.choice([None, *range(5)]),
            draw.choice([None, 0, 25, 26, 35, 50, 51, 200, 240]),
            *(draw.choice([None, -3, -2, -1, 0, 0, 1, 2, 12]) for _ in range(6)),
            *generate_amounts(),
            *generate_amounts(),
            draw.choice([None, 0, 0, 0, 1, 1, 2]),
        )
        for _ in range(120)
    ]
    return [
        (account_id, *row)
        for account_id, row in enumerate(
            [*rows, *[rows[0]] * 60, (None,) * 23 + (0,), (None,) * 24]
        )
    ]


def bureau_scores(draw: Random) -> list[tuple]:
    scores = [None, nan, -1.0, 1.5, 0.0, 1.0, 0.1, 0.29, 0.35, 0.5, 0.57, 0.58, 0.9]
    coarse = [(account_id, "coarse", draw.choice(scores)) for account_id in range(200)]
    fine = [(account_id, "fine", draw.random()) for account_id in range(100)]
    return [
        *coarse,
        *fine,
        *fine[:30],
        *((account_id, "flat", 0.05) for account_id in range(40)),
        (180, "one_class", 0.7),
    ]


def price_bars(draw: Random) -> list[dict]:
    calendars = {
        "COIN": range(-260, 30),
        "STOCK": [
            day_number
            for day_number in range(-300, 25)
            if day(day_number).weekday() < 5
        ],
        "GAPPY": [*range(-90, -60), *range(-20, 10)],
        "BOND": range(-100, 20, 2),
        "SOLO": range(-5, 60),
        "ONE": [3],
        "EARLY": range(1, 6),
        "LATE": range(8, 11),
        "UNLISTED": range(360, 370),
    }
    rows = [
        make_bar_delivery("FLAT", day_number, 0.1, 0.0)
        for day_number in range(-220, 20)
    ]
    for ticker, days in calendars.items():
        close = 50.0
        for day_number in days:
            close *= draw.lognormvariate(0.002, 0.02)
            rows.append(
                make_bar_delivery(
                    ticker,
                    day_number,
                    close,
                    draw.choice([None, nan, *[float(draw.randrange(99))] * 60]),
                )
            )
    restated_closes = {
        -250: 61.0,
        -40: None,
        -39: nan,
        -38: 0.0,
        -37: inf,
        -36: -3.0,
        29: None,
    }
    rows += [
        make_bar_delivery("COIN", day_number, close, late=30)
        for day_number, close in restated_closes.items()
    ]
    return [
        *rows,
        *rows[::9],
        *[rows[300]] * 400,
        make_bar_delivery("GONE", 1, 5.0),
        make_bar_delivery("GONE", 1, None, late=2),
    ]


def statements(draw: Random) -> list[tuple]:
    texts = [
        None,
        "",
        " ",
        "hot " * 900,
        *(" ".join(draw.choices(SENTENCES, k=draw.randint(1, 7))) for _ in range(90)),
    ]
    dates = [
        None,
        day(-400),
        day(-297),
        day(29),
        day(30),
        *[day(6)] * 20,
        *map(day, range(-45, 29, 2)),
    ]
    markets = [None, "nowhere", "apart", "solo", "solo", *["big"] * 8]
    return [
        (
            doc_id,
            draw.choice(markets),
            draw.choice(dates),
            draw.choice([None, 2023, 2024]),
            f"wire/{doc_id}",
            text,
        )
        for doc_id, text in enumerate([*texts, *texts[:25]])
    ]


def write_edge_case_tables(data_dir: Path) -> str:
    for generate_rows in (
        layoff_reports,
        cafe_transactions,
        card_accounts,
        bureau_scores,
        price_bars,
        statements,
    ):
        write_source_table(data_dir, generate_rows.__name__, generate_rows(Random(7)))
    markets = {
        "big": {
            "COIN": "COIN",
            "STOCK": "COIN",
            "GAPPY": "FLAT",
            "FLAT": "COIN",
            "BOND": "GONE",
            "GONE": None,
        },
        "solo": {"SOLO": "STOCK"},
        "single_day": {"ONE": None},
        "apart": {"EARLY": "LATE", "LATE": "EARLY"},
        "nowhere": {"coin": "COIN"},
    }
    assets = [
        (market, *member)
        for market, members in markets.items()
        for member in members.items()
    ]
    write_source_table(
        data_dir,
        "assets",
        [
            (ticker, ticker.title(), market, None, benchmark)
            for market, ticker, benchmark in assets
        ],
    )
    event_dates = [
        None,
        date(2020, 2, 29),
        day(-620),
        day(-615),
        day(-100),
        day(-100),
        day(18),
        day(19),
        day(99),
    ]
    events = [
        (ticker, event_date)
        for ticker in (None, "COIN", "GAPPY", "coin")
        for event_date in event_dates
    ]
    write_source_table(
        data_dir,
        "asset_events",
        [(event_id, *event, "Split") for event_id, event in enumerate(events)],
    )
    terms = {
        "hawkish": ["hot", "HOT", "raise", ""],
        "dovish": ["aid", "slack", "doubt"],
        "other": ["the"],
    }
    terms["uncertainty"] = ["doubt", "(for now)", "one.", "été"]
    write_source_table(
        data_dir,
        "policy_terms",
        [(category, term) for category, entries in terms.items() for term in entries],
    )
    return write_source_table(
        data_dir,
        "word_valence",
        [("good", 1.9), ("bad", -2.5), ("doubt", -1.5), ("very", 0.0), ("été", 1.0)],
    )
