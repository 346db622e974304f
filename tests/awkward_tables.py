"""Small versions of the standard tables with dirty data, edge cases and skewed keys.

All rows are synthetic, including the deliberately corrupted CSV and JSON lines.
"""

import csv
import datetime as dt
import io
import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from shelfcast.schemas import TABLE_SCHEMAS
from shelfcast.sources.csv_exports import HEADER
from tests.helpers import NAN, make_arrow_table, day, second

# The last two sort differently by code point than by UTF-16 code unit.
FAMILY_SIZES = {
    "TEA": 600,
    "tea": 40,
    " TEA ": 14,
    "": 20,
    'A "B", C': 3,
    "ｚ": 0,
    "🥐": 520,
}
STORES = (1, 2, 3, 70, -5, 2**40)
PRODUCTS = ("P1", "P1", "p1", "P1 ", "", "Ñ", None)
TILLS = ("S1", "S1", "S2", None)

BROKEN_CSV_LINES = (
    "",
    HEADER,
    ",,,,,",
    ",,,,",
    ",,,,,,",
    "7",
    "#REF,2017-07-02,1,TEA,1.0,0",
    "id,2017-07-02,1,TEA,1.0,0",
    "9223372036854775808,2017-07-02,1,TEA,1.0,0",
    "9223372036854775807,2017-07-02,1,TEA,12345678.5,0",
    "1,2017-02-30,HQ,TEA,1.0,0",
    "1,2017-07-02x,1,TEA,1.0,0",
    "1,2017-07-02,1.0,TEA,1.0,0",
    '1,2017-07-02,1,TEA,"1,5",0',
    "1,2017-07-02,1,TEA,1d,0",
    "1,2017-07-02,1,TEA,1.0,2147483648",
    '"1","2017-07-02","1","","4","0"',
    "2,2017-07-02,2,back\\slash,4,0",
)

BROKEN_TILL_LINES = (
    "",
    "  ",
    "PING",
    "null",
    "7",
    "{}",
    "[]",
    '[{"timestamp": "2017-08-16T10:00:00", "product_id": "P1", "store_id": "S1", "sales": 99}]',
    '{"timestamp": "2017-08-16T10:00:00", "product_id": "P1", "store_id": "S1", "sales": 99',
    '{"timestamp": "2017-08-16T10:00:00", "till": {"sales": 99, "store_id": "S9"}}',
    '{"Timestamp": "2017-08-16T10:00:00", "product_id": "P1", "store_id": "S1", "Sales": 99}',
)


class _RandomDataGenerator(random.Random):
    def mostly(self, value, *edge_cases):
        """Usually return ``value``; occasionally return None or one of ``edge_cases``."""
        return value if self.random() > 0.06 else self.choice((None, *edge_cases))

    def series(self) -> tuple:
        return self.mostly(self.choice(STORES)), self.mostly(
            self.choice(list(FAMILY_SIZES))
        )

    def sale(self, first_day: int, last_day: int) -> tuple:
        """Generate a sale. A third of all sales belong to one series, and most of those to one day."""
        store, family = self.series()
        sale_date = self.mostly(day(self.randint(first_day, last_day)), day(-200))
        if self.random() < 1 / 3:
            store = 1
            family = "TEA"
            sale_date = day(self.choice((20, 20, 20, 21, last_day)))
        units = self.randint(4, 14) * FAMILY_SIZES.get(family, 9) / 8
        on_promotion = self.mostly(self.choice((0, 0, 1, 5)), -1)
        return sale_date, store, family, self.mostly(units, NAN, -2.0), on_promotion

    def event(self) -> tuple:
        """Generate (event time, product, store, units), with many times on a window boundary."""
        offset = self.choice(
            (self.randrange(0, 900, 30), self.randrange(900_000) / 1000, 45)
        )
        event_time = self.mostly(
            second(offset), dt.datetime(2000, 1, 1), second(14 * 3600)
        )
        units = self.mostly(self.choice((1, 2, 10, 25, 30)), -30, -60, 2**31 - 1)
        return event_time, self.choice(PRODUCTS), self.choice(TILLS), units


def _random_csv_line(rng: _RandomDataGenerator, line_number: int) -> str:
    fields = [rng.mostly(line_number // 2), *rng.sale(-5, 30)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        "NaN" if f != f else f for f in fields
    )
    return buffer.getvalue()


def _random_till_line(rng: _RandomDataGenerator) -> str:
    event_time, product, store, units = rng.event()
    timestamp = event_time and event_time.isoformat() + rng.choice(
        ("", "", "Z", "+00:05")
    )
    fields = {
        "timestamp": rng.mostly(
            timestamp, "soon", "2017-02-30T10:00:00", "2017-08-16T25:00:00"
        ),
        "product_id": product,
        "store_id": store,
        "sales": rng.mostly(
            units, "7", 7.5, 7.0, True, 2**31, 10**30, [1], {"sales": 1}
        ),
    }
    return json.dumps(dict(rng.sample(list(fields.items()), rng.mostly(4, 3) or 4)))


def _random_alert(rng: _RandomDataGenerator) -> tuple:
    if rng.random() < 0.5:
        store, family = rng.series()
        alert_date = rng.mostly(
            str(day(rng.randint(15, 33))), "2017-13-01", str(second(0))
        )
        alert_type = rng.mostly(
            rng.choice(("RESTOCK", "SPIKE", "DROP")), "spike", "RECALL"
        )
        return (
            family,
            store,
            None,
            None,
            alert_date,
            alert_type,
            rng.mostly("Check 5 items", ""),
            None,
        )
    alert_date = rng.mostly(
        str(second(rng.randrange(0, 120, 30))), "2017-08-16", "yesterday"
    )
    total = rng.choice((51, 60, "060", "", "9" * 18, "9" * 19, "٧٧"))
    message = rng.mostly(f"Sold {total} items in 1 minute", "", "no figure")
    product_store = rng.choice(PRODUCTS), rng.choice(TILLS)
    return None, None, *product_store, alert_date, "REALTIME_SPIKE", message, "CRITICAL"


def _random_scenario(rng: _RandomDataGenerator, scenario_id: int) -> tuple:
    series = rng.sale(1, 1)[1:3]
    return (
        scenario_id,
        *series,
        rng.mostly(day(rng.randint(15, 60))),
        rng.mostly(scenario_id % 2 == 0),
    )


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(7)
    ids = rng.sample(range(-1000, 10**12), 2400)
    updates = [(n, second(rng.randrange(4)), *rng.sale(24, 36)) for n in range(400)]
    updates.append((400, second(0), day(31), 1, "BRAND NEW", 5.0, 0))
    csv_lines = [
        HEADER,
        *[_random_csv_line(rng, n) for n in range(900)],
        *BROKEN_CSV_LINES * 2,
    ]
    csv_lines += ["5,2017-07-20,1,TEA,640.0,0"] * 300
    file_lines = [(f"export-{n // 700}.csv", line) for n, line in enumerate(csv_lines)]
    file_lines += [("header-only.csv", HEADER)]
    file_lines += [("odd.csv", "1,,2017-07-01,5,,"), ("odd.csv", "2,,3,6.5,,")]
    pos_lines = [*[_random_till_line(rng) for _ in range(900)], *BROKEN_TILL_LINES]
    events = [
        (n // 2, second(rng.randrange(0, 4000, 20)), *rng.event()) for n in range(1200)
    ]
    forecast_dates = [
        *[str(day(n)) for n in range(27, 34)] * 4,
        None,
        "2017-02-30",
        "2017-7-30",
    ]
    predictions = (
        0.0,
        -3.0,
        13.0,
        26.25,
        70.0,
        499.95,
        500.0,
        512.25,
        1200.0,
        NAN,
        None,
    )
    return {
        "sales_history": [(row_id, *rng.sale(-35, 30)) for row_id in ids],
        "sales_updates": updates + rng.sample(updates, 60) + [updates[0]] * 150,
        "sales_csv_lines": [(n, *line) for n, line in enumerate(file_lines)],
        "product_daily_sales": [
            (
                rng.mostly(day(rng.randint(1, 20))),
                *rng.event()[1:3],
                rng.mostly(12, -4, 30),
            )
            for _ in range(300)
        ],
        "pos_lines": [(n, second(9 * n), line) for n, line in enumerate(pos_lines)],
        "pos_events": events
        + [(e[0], second(5000), *e[2:]) for e in rng.sample(events, 80)],
        "stored_forecasts": [
            (
                f"f{n}",
                *rng.sale(1, 1)[1:3],
                rng.choice(forecast_dates),
                rng.choice(predictions),
            )
            for n in range(700)
        ],
        "stored_alerts": [(f"a{n}", *_random_alert(rng)) for n in range(700)],
        "what_if_scenarios": [_random_scenario(rng, n) for n in range(200)],
        "dashboard_picks": [(1, "TEA")] * 20
        + [(2, ""), (70, None), (None, "tea"), (99, "TEA")],
        "stock_levels": [
            (
                n,
                *rng.sale(5, 29)[:3],
                rng.choice((0.0, 0.0, -2.0, 13.0, 900.0, 1e6, NAN, None)),
            )
            for n in range(600)
        ],
    }


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all standard tables to ``folder``; those missing from ``rows_by_table`` are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)
