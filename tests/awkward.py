"""Small datasets that cover the edge cases allowed by the standard table schemas.

All data is synthetic, including the deliberately malformed lines and messages.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from casecast.schemas import CASES_FIELD
from casecast.sources.dataset import TABLES, get_table_path
from tests.building import make_arrow_table

INT_MAX = 2**31 - 1
REGIONS = ["North", "Silent", None]
HOT = ("Hotland", "HOT")
SERIES = [
    ("Alba", "ALB"),
    ("Alba", '"ALB"'),
    ("alba", "alb"),
    (" Alba\t", " ALB\t"),
    ("Café", "CAF"),
    ("Cafe\N{COMBINING ACUTE ACCENT}", "CAF"),
    ("Мира", "MIR-01"),
    ("МИРА", "nan"),
    ('Isle, "The" \\ Great', '"NaN"'),
    ("NaN", "NaN"),
    ("", ""),
    ("#hash", "HSH"),
    ("\N{GLOBE WITH MERIDIANS}", "GLB"),
    ("\N{FULLWIDTH LATIN CAPITAL LETTER Z}", "ZED"),
    ("Long" * 300, "LNG"),
    ("North REGION", "REG"),
    ("Dalewbury", "DAL"),
    (None, "NON"),
    ("Codeless", None),
    *((f"Place {number}", "XPL") for number in range(14)),
]
RAW_COUNT_STRINGS = [
    None,
    "",
    "nan",
    "-5",
    "1,234",
    "1\N{NO-BREAK SPACE}234",
    "1.5e+03",
    "est. 12",
    "1.2.3",
    ".",
    "7.",
    "0",
]
MALFORMED_LINES = [
    "",
    " ",
    '"',
    '"Cut, off',
    "a,b,c",
    "a,b,2001,4,",
    ",,,",
    'Open,OPN,2001,"12',
    '"",,2001*,<100',
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"17",
    b"{}",
    b'[{"Entity": "Alba", "Code": "ALB"}]',
    b'{"Entity": "Alba", "Code": "ALB", "Year": 19',
    b'{"Entity": "Alba", "Code": "ALB"} junk',
    b'{"Entity": "Al\xffba", "Code": "ALB"}',
    b'{"Entity": 5, "Code": true, "Year": 1e3, "meta": {"Year": 1}, "timestamp": NaN}',
]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp near the start of March or a daylight saving time gap, with frequent ties."""
    start = rng.choice(
        [datetime(2025, 2, 28, 22), datetime(2025, 2, 20), datetime(2025, 3, 9, 1)]
    )
    return start + timedelta(minutes=20 * rng.randrange(9))


def _generate_reports(rng: random.Random) -> list[tuple]:
    """Generate shuffled (entity, code, year, count) rows, skewed so that one hot key holds a third of them."""
    rows = []
    for entity, code in SERIES:
        intercept = rng.randrange(2000)
        slope = rng.randrange(-40, 90)
        years = rng.sample(range(1998, 2025), rng.choice([1, 2, 5, 11, 24, 27, 27]))
        for yr in years + rng.choices(years, k=2):
            cases = max(intercept + slope * (yr - 1998) + rng.randrange(60), 0)
            rows.append(
                (
                    entity,
                    code,
                    yr,
                    rng.choices([cases, 10 * cases, -99, None], [60, 1, 1, 1])[0],
                )
            )
    rows += [("Constant", "CON", yr, 7) for yr in range(2000, 2025)]
    rows += [
        ("Surging", "SUR", yr, 40 + yr % 3 + 60 * (yr == 2024))
        for yr in range(2014, 2025)
    ]
    rows += [("Zero", "ZER", yr, 0) for yr in range(2010, 2025)]
    rows += [
        ("Straight", "STR", yr, 50_000_003 * (yr - 2000)) for yr in range(2000, 2025)
    ]
    rows += [
        ("Extreme", "EXT", 2010 + step, [INT_MAX, -INT_MAX - 1][step % 3 == 1])
        for step in range(12)
    ]
    rows += [
        ("Wild years", "WLD", yr, yr % 89)
        for yr in (0, 99, *range(2010, 2020), 2031, 20_240_101)
    ]
    rows += [("One year", "ONE", 2020, cases) for cases in (3, 4, 10)]
    rows += [
        ("Single", "SIN", 2020, 3),
        ("Undated", "UND", None, 3),
        ("Undated", "UND", None, 9_000_000),
    ]
    rows += [
        ("Part dated", "PRT", yr, 5 + (yr or 0) % 7) for yr in (None, 2001, 2002, 2004)
    ]
    rows += [("Uncounted", "UNC", yr, None) for yr in (2001, 2002)]
    rows += [
        (*HOT, rng.randrange(2005, 2025), rng.randrange(90_000, 90_003))
        for _ in range(len(rows) // 2)
    ]
    rng.shuffle(rows)
    return rows


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    files = {
        "2025 a+b%*.csv": ["Entity,Code,Year,Cases"],
        "_hidden/é.csv": ["\N{BYTE ORDER MARK}Entity,Code,Year,Cases"],
        "blank header.csv": [""],
        "no header.csv": [None],
    }
    for entity, code, yr, cases in _generate_reports(rng):
        buffer = io.StringIO()
        raw_cases = (
            cases
            if cases is None
            else rng.choice([cases, cases, f"{cases:,}", f"{cases}.0", f"{cases}.5"])
        )
        csv.writer(buffer, lineterminator="").writerow([entity, code, yr, raw_cases])
        rng.choice(list(files.values())).append(buffer.getvalue())
    files["broken.csv"] = [
        "entity,code,year,cases",
        *MALFORMED_LINES,
        f"Big,BIG,+2001,{INT_MAX + 1}",
    ]
    files["only header.csv"] = ["Entity,Code,Year,"]
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return [row for row in rows if row[2] is not None]


def _generate_topic_messages(rng: random.Random) -> list[tuple]:
    payloads = list(MALFORMED_PAYLOADS)
    for entity, code, yr, cases in _generate_reports(rng):
        raw_cases = (
            math.nan
            if cases is None
            else rng.choices([cases, float(cases), f"{cases:,}"], [12, 1, 1])[0]
        )
        body = {
            "Entity": entity,
            "Code": math.nan if code == "" else code,
            "Year": yr,
            CASES_FIELD: raw_cases,
        }
        if entity == "Place 3":
            body["Year"] = rng.choice([str(yr), float(yr)])
        payloads.append(json.dumps(body, ensure_ascii=rng.random() < 0.5).encode())
    return [
        (2**40 + 7 * index, _random_timestamp(rng), payload)
        for index, payload in enumerate(payloads)
    ]


def _random_forecast_value(rng: random.Random) -> float | None:
    return rng.choice(
        [
            None,
            math.nan,
            math.inf,
            -2.5,
            0.0,
            0.0,
            5000.5,
            5000.5,
            rng.uniform(0, 4000),
            12.25,
        ]
    )


def _generate_forecast_writes(rng: random.Random) -> list[tuple]:
    years = [2026, 2026, 2027, None]
    writes = [
        (
            2**41 + index,
            rng.randrange(2, 6),
            _random_timestamp(rng),
            *key,
            rng.choice(years),
            _random_forecast_value(rng),
        )
        for index, key in enumerate(rng.choices(SERIES, k=100) + [HOT] * 50)
    ]
    return [
        *writes,
        *writes[::5],
        (1, 1, _random_timestamp(rng), None, None, None, 1.0),
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every standard table, keyed by table name."""
    rng = random.Random(seed)
    history = [
        (*key, rng.choice([str(cases), rng.choice(RAW_COUNT_STRINGS)]))
        for *key, cases in _generate_reports(rng)
    ]
    keys = [key for key in [*SERIES, HOT, ("No history", "NOH")] if None not in key]
    stored_forecasts = [
        (*key, yr, _random_forecast_value(rng))
        for key in keys
        for yr in (2023, 2024, 2026)
    ]
    entities = [entity for entity, _ in SERIES] + [HOT[0]] * 15 + ["Unknown"]
    entity_lists = [
        None,
        [],
        [None],
        *(rng.choices(entities, k=rng.randrange(1, 6)) for _ in range(20)),
    ]
    year_bounds = [None, None, 2005, 2015, 2016, 2026]
    return {
        "csv_lines": _generate_csv_lines(rng),
        "topic_messages": _generate_topic_messages(rng),
        "observations": [
            (
                2**33 + 3 * index,
                *report,
                rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
            )
            for index, report in enumerate(_generate_reports(rng))
        ],
        "case_history": history + history[::9],
        "stored_forecasts": [*stored_forecasts, ("Undated", "UND", 2026, 6000.0)],
        "forecast_writes": _generate_forecast_writes(rng),
        "view_requests": [
            (index, selection, *rng.choices(year_bounds, k=2))
            for index, selection in enumerate(entity_lists)
        ],
        "region_members": [
            (region, *key)
            for key in [*SERIES, HOT, HOT]
            for region in ("All", rng.choice(REGIONS))
        ],
        "region_cases": [
            (office, region, yr, rng.choice([None, 0, 900, 5000, 2**32]))
            for office, region in enumerate(["All", "All", "North", "Memberless"])
            for yr in range(2015, 2025)
        ],
        "populations": [
            (entity, yr, rng.choice([None, 0, -1, 1000, 52_300, 2**33]))
            for entity in sorted({entity for entity, _ in keys})[1:]
            for yr in rng.sample(range(2000, 2031), 20)
        ],
    }


def write_data_folder(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every standard table as Parquet with its rows shuffled. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        pq.write_table(
            make_arrow_table(random.Random(0).sample(rows, len(rows)), schema),
            get_table_path(str(folder), name),
        )
    return str(folder)
