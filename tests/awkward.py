"""Small input tables covering edge cases and boundary values. All rows, including the malformed text, are synthetic."""

import datetime as dt
import random

from tests.support import OPEN_END_DATE, day, make_timestamp

SHOP_IDS = [-(2**63), -7, 0, *range(1, 25), 2**40, 2**63 - 1]
HOT_SHOP_ID = 5
GAP_DAYS = [1, 1, 1, 1, 2, 6, 7, 8, 28, 29, 30, 31, 32, 33, 61, 89, 90, 91, 121]

EDGE_CASE_CSV_LINES = [
    "",
    " ",
    ",,",
    "1,2021-01-01",
    "1,2021-01-01,3,",
    "1;2021-01-01;3",
    "SHOP_ID,DATE,N_TRANS",
    "TOTAL,,99",
    '"1,5",2021-01-01,3',
    '"2,2021-03-01,3',
    ' " 003 " , "2021-05-05" , " -4 " ',
    "\t1,2021-01-01,3",
    "\N{BYTE ORDER MARK}1,2021-01-01,3",
    "１２,2021-01-01,3",
    "-1,2021-01-01,3",
    "+1,2021-01-01,3",
    "1.0,2021-01-01,3",
    "999999999999999999,2021-01-01,999999999",
    "1000000000000000000,2021-01-01,3",
    "4,2021-02-29,3",
    "4,2020-02-29,1234567890",
    "4,2021-2-1,3",
    "4,2021-13-01,3",
    "4,0000-01-01,3",
    "4,1582-10-10,+3",
    "4,2021-01-01 00:00:00,3",
    "4,2021-06-01\r,3",
    "4,2021-07-01,3\r",
    "4,2021-08-01,n/a",
    "4,2021-09-01," + "x" * 20_000,
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def random_shop_id():
        return maybe_null(HOT_SHOP_ID if rng.random() < 0.33 else rng.choice(SHOP_IDS))

    def random_date():
        """Return a date biased toward quarter starts, so rows share dates and hit reporting period boundaries."""
        quarter_start = dt.date(
            rng.choice([2020, 2021, 2021, 2022, 2022, 2023]),
            rng.choice([1, 4, 7, 10]),
            1,
        )
        return quarter_start + dt.timedelta(
            rng.choice([-30, -1, 0, 0, 1, 7, 29, rng.randrange(90)])
        )

    def random_timestamp(date):
        hours = rng.choice([0, 0, 2.5, 12, 24 - 1e-6 / 3600])
        return make_timestamp(date.isoformat(), hours=hours)

    def make_rows_with_ids(make_row, count):
        ids = rng.sample([*range(-50, count), *range(2**21, 2**21 + 50), 2**62], count)
        return [(row_id, *make_row()) for row_id in ids]

    def with_duplicates(records):
        records = records + rng.choices(records, k=len(records) // 5)
        rng.shuffle(records)
        return records

    trading_days = [
        (1, day("1969-12-31")),
        (1, day("1970-01-30")),
        (2, day("2000-01-01")),
        (99, day("2023-02-01")),
    ]
    for shop_id in SHOP_IDS[:-3] + SHOP_IDS[-2:]:
        date, gaps = min(random_date(), random_date()), rng.choice(
            [GAP_DAYS, GAP_DAYS, [1] * 60 + GAP_DAYS, [14, 15, 44, 45, 46]]
        )
        for _ in range(rng.choice([1, 2, 15, 40, 150])):
            trading_days.append((shop_id, date))
            date += dt.timedelta(rng.choice(gaps))
    trading_days += [(random_shop_id(), random_date()) for _ in range(80)]

    def make_activity(shop_id, date):
        loaded_at = random_timestamp(
            date + dt.timedelta(rng.choice([0, 1, 1, 1, 2, 7, 45, 400]))
        )
        return (
            maybe_null(shop_id),
            maybe_null(date),
            maybe_null(rng.choice([-9, 0, 1, 1, 40, 2**31 - 1])),
            loaded_at,
        )

    def make_receipt():
        shop_id, date = rng.choice(
            [
                rng.choice(trading_days),
                (random_shop_id(), random_date()),
                (3, day("2021-03-14")),
            ]
        )
        channel = rng.choice(["app", "App", " app ", "app\t", "counter", "", " ", None])
        return (
            shop_id,
            channel,
            maybe_null(random_timestamp(date)),
            random_timestamp(date + dt.timedelta(rng.choice([0, 0, 500]))),
        )

    def make_correction():
        shop_id, date = rng.choice(
            [rng.choice(trading_days), (random_shop_id(), random_date())]
        )
        operation = rng.choice(
            ["upsert", "upsert", "delete", "delete", "DELETE", "", None]
        )
        return (
            shop_id,
            maybe_null(date),
            operation,
            maybe_null(rng.randrange(9)),
            random_timestamp(day(800)),
        )

    def make_status_report():
        status = rng.choice(
            ["open", "open", "closed", "Closed", "open ", "refit", "", None]
        )
        return (
            random_shop_id(),
            maybe_null(random_date()),
            status,
            random_timestamp(day(800)),
        )

    def make_period():
        start = random_date()
        end = rng.choice(
            [
                start,
                OPEN_END_DATE,
                random_date(),
                start + dt.timedelta(rng.choice([1, 28, 89, 90, 91])),
            ]
        )
        return (
            random_shop_id(),
            rng.choice(["open"] * 5 + ["closed"] * 5 + ["Open", None]),
            maybe_null(start),
            maybe_null(end),
        )

    def make_shop(shop_id):
        shop_format = rng.choice(["kiosk", "Kiosk ", "stall", "unknown", " ", None])
        predecessor = rng.choice([None, None, 777, shop_id, *rng.sample(SHOP_IDS, 5)])
        district = rng.choice([1, 1, 1, 2, 3, 4, 77, None])
        franchisee = rng.choice([1, 1, 2, None])
        return shop_id, shop_format, district, franchisee, predecessor

    files = {
        name: []
        for name in (
            "a.csv",
            "A.csv",
            "_b.csv._COPYING_",
            "in/büro 1%.csv",
            "",
            "x" * 300,
        )
    }
    valid_lines = [
        f"{shop_id},{date},1"
        for shop_id, date in with_duplicates(trading_days)
        if shop_id in range(12)
    ]
    for line in valid_lines[20:] + EDGE_CASE_CSV_LINES:
        files[rng.choice(list(files))].append(line)
    files |= {"clean.csv": valid_lines[20:30], "header_only.csv": []}
    headers = [
        "SHOP_ID,DATE,N_TRANS",
        "\N{BYTE ORDER MARK}SHOP_ID,DATE,N_TRANS",
        "77,2021-01-01,1",
        "",
    ]
    lines = [
        (name, line_no, line)
        for name, body in files.items()
        for line_no, line in enumerate([rng.choice(headers), *body], 1)
    ]
    return {
        "shop_activity": with_duplicates(
            [make_activity(*pair) for pair in with_duplicates(trading_days)]
        ),
        "activity_csv_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
        "till_receipts": with_duplicates(make_rows_with_ids(make_receipt, 500)),
        "activity_corrections": make_rows_with_ids(make_correction, 400),
        "status_reports": make_rows_with_ids(make_status_report, 400),
        "declared_periods": make_rows_with_ids(make_period, 250),
        "supply_deliveries": make_rows_with_ids(
            lambda: (random_shop_id(), maybe_null(random_date()), maybe_null(3)), 200
        ),
        "shops": [make_shop(shop_id) for shop_id in SHOP_IDS if shop_id != 7],
        "districts": [
            (1, "North", 720),
            (2, "North", -330),
            (3, None, 45),
            (4, "north ", None),
            (5, "South", 0),
        ],
        "report_dates": [
            (-99, OPEN_END_DATE),
            (-98, day("1950-01-01")),
            (-97, None),
            *make_rows_with_ids(lambda: (random_date(),), 30),
        ],
        **{
            name: [
                (
                    random_shop_id(),
                    maybe_null(
                        random_timestamp(random_date() + dt.timedelta(rng.randrange(4)))
                    ),
                )
                for _ in range(200)
            ]
            for name in ("lineitem", "orders", "events")
        },
    }
