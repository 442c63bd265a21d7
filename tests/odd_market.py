"""Small synthetic market dataset with malformed values and heavy data skew.

One stock and one date each account for a third of the rows, and a third of the scores are tied.
"""

import datetime as dt
import json
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.columns import CATEGORY_FEATURES, NUMERIC_FEATURES

N_ROWS = 1200
NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
STOCK_CODES = [
    "SH000001",
    "sh000001",
    "000002",
    " SZ3",
    "",
    "ＳＺ4",
    "\U0001d4b3",
    None,
]
INDUSTRIES = [
    "bank",
    "Bank",
    "bank ",
    "",
    "missing",
    "énergie",
    "ａ",
    "\U0001d4b3",
    None,
]
DATE_STRINGS = [
    *("2020-03-08", "2021/03/14", "20220103", " 2021-03-14 02:30:00 ", "", "  ", None),
    *(
        "2021-02-30",
        "2021-06",
        "00000101",
        "2021-1-5",
        "2021/01/05 10:00:00",
        "2021-01-05\n",
    ),
]
NUMBER_STRINGS = [
    *("12", " +1.5e3 ", ".5", "7.", "-0.25", "", " ", None),
    *("1,200", "NaN", "inf", "1e999", "12d", "0x1p3", "１２", "3\t", "--"),
]


class _MarketDataGenerator(random.Random):
    def spoil(self, value, replacements, probability):
        return self.choice(replacements) if self.random() < probability else value

    def number(self, low, high):
        return self.spoil(
            round(self.uniform(low, high), 2), [*NULL_AND_NON_FINITE_VALUES, 0.0], 0.006
        )

    def probability(self):
        return self.spoil(
            round(self.random(), 2), [*NULL_AND_NON_FINITE_VALUES, 0.0, 1.0], 0.05
        )

    def date(self):
        weekly_date = dt.datetime(2021, 1, 1) + dt.timedelta(
            weeks=self.randint(-70, 70)
        )
        boundary_dates = [
            dt.datetime(2022, 1, 1),
            dt.datetime(2020, 12, 31, 23, 59, 59, 999999),
            None,
        ]
        return self.spoil(
            self.spoil(weekly_date, boundary_dates, 0.03),
            [dt.datetime(2022, 3, 4)],
            1 / 3,
        )

    def quote(self):
        date = self.date()
        unseen_industries = ["space"] if date and date.year > 2020 else []
        return {
            "date": date,
            "stock_code": self.spoil(self.choice(STOCK_CODES), ["QX9"], 1 / 3),
            "close": self.number(9.8, 10.2),
            "volume": self.number(100, 900),
            "turnover": self.number(0, 1),
            "industry": self.spoil(
                self.choice(INDUSTRIES + unseen_industries), ["metal"], 1 / 3
            ),
            "market": self.choice(["QA", "QB", None]),
            "size_group": self.choice(
                ["small", "large", *[None for _ in unseen_industries]]
            ),
        }

    def logits(self):
        member_logits = [
            self.spoil(self.randint(-300, 300) / 256, NULL_AND_NON_FINITE_VALUES, 0.01)
            for _ in "abcd"
        ]
        return self.spoil(member_logits, [None, [], [900.0], [-900.0, -60.0]], 0.04)

    def request_body(self):
        fields = {name: round(self.gauss(0, 0.02), 4) for name in NUMERIC_FEATURES}
        fields |= {
            name: self.choice(["bank", "QA", "énergie", ""])
            for name in CATEGORY_FEATURES
        }
        for name in fields:
            fields[name] = self.spoil(
                fields[name], [None, "1.5", 7, True, [1], {}], 0.02
            )
        body = json.dumps(fields | {"trace": {"market": 1}})
        return self.spoil(
            body, [None, "", body[:-1], f"[{body}]", f"{body} x", body.upper()], 0.1
        )


def write_edge_case_market_data(folder):
    rng = _MarketDataGenerator(7)
    ids = rng.sample(range(10 * N_ROWS), N_ROWS)
    quotes = [rng.quote() for _ in ids]
    updates = [{"update_id": row_id} | rng.quote() for row_id in ids[:200]]
    requests = [
        {"request_id": row_id, "sent_at": rng.date(), "body": rng.request_body()}
        for row_id in ids[:200]
    ]
    tables = {
        "price_bars": [
            {
                "bar_id": row_id,
                "datetime": quote["date"],
                "instrument": quote["stock_code"],
            }
            | {
                "open": rng.number(9, 11),
                "close": rng.spoil(quote["close"], [-3.0], 0.002),
            }
            | {
                "high": 11.0,
                "low": 9.0,
                "volume": quote["volume"],
                "factor": rng.number(0, 1),
            }
            for row_id, quote in zip(ids, quotes)
        ],
        "stock_panel": [
            {"row_id": n} | quote | {"amount": 1.0} for n, quote in zip(ids, quotes)
        ],
        "panel_updates": updates + updates[:20],
        "score_requests": requests + requests[:20],
        "model_scores": [
            {"row_id": row_id, "tree_prob": rng.spoil(rng.probability(), [0.5], 1 / 3)}
            | {"forest_prob": rng.probability(), "linear_prob": math.nan}
            for row_id in [-1, *ids[50:]]
        ],
        "member_logits": [
            {"row_id": row_id, "logits": rng.logits()} for row_id in ids[:-50]
        ],
        "quote_exports": [
            {
                "line_id": row_id,
                "trade_date": rng.choice(DATE_STRINGS),
                "symbol": rng.choice(STOCK_CODES),
            }
            | {
                name: rng.choice(NUMBER_STRINGS)
                for name in ("close", "volume", "amount")
            }
            for row_id in ids[:300]
        ],
        "labeled_train": [
            {"sample_id": row_id, "survived": rng.choice([0, 1, 1, 1, 2, None])}
            for row_id in ids
        ],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{name}.parquet")
