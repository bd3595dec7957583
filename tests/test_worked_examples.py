"""Tests for queries on small synthetic datasets with hand-computed results, covering ties, nulls and boundaries."""

from datetime import datetime
from math import nan, sqrt

import pytest

from casecast.plans.catalog import QUERIES
from tests.awkward import write_data_folder
from tests.comparing import assert_rows_equal

MONDAY, TUESDAY, WEDNESDAY = (datetime(2025, 1, day) for day in (6, 7, 8))


def make_observation_tables(first_yr: int = 2000, later=(), **series) -> dict:
    """Build observations from each entity's yearly case counts, followed by the (entity, year, cases) rows in `later`."""
    rows = [
        (entity, *point)
        for entity, counts in series.items()
        for point in enumerate(counts, first_yr)
    ]
    return {
        "observations": [
            (obs_id, entity, "X", yr, cases, None)
            for obs_id, (entity, yr, cases) in enumerate([*rows, *later])
        ]
    }


def make_case_history_tables(*rows) -> dict:
    return {"case_history": [(entity, "X", yr, cases) for entity, yr, cases in rows]}


def make_stored_forecast_tables(*rows) -> dict:
    return {
        "stored_forecasts": [(entity, "X", yr, cases) for entity, yr, cases in rows]
    }


HISTORY = [
    ("A", 2000, "1,0"),
    ("A", 2001, "30"),
    ("A", 2002, "30"),
    ("A", None, "99"),
    ("A", 2003, "1.2.3"),
]
HISTORY += [
    ("B", 2000, "4"),
    ("B", 2000, None),
    ("C", 2000, "-5"),
    ("C", 2001, "n/a"),
    (None, 2000, "1"),
]
REQUESTS = [
    (1, ["A", "A", None, "a"], 2001, 2026),
    (2, ["B"], None, None),
    (3, ["A"], 2002, 2001),
]
REQUESTS += [(4, None, None, None), (5, ["C"], None, 2001)]
WRITES = [
    (1, 1, MONDAY, 0.0),
    (2, 3, TUESDAY, 5.0),
    (3, 3, TUESDAY, 10.0),
    (3, 3, TUESDAY, 10.0),
]
WRITES += [(5, 4, TUESDAY, 1.0), (4, 4, WEDNESDAY, 15.0), (6, 5, MONDAY, nan)]
FORECAST_WRITE_LOG = [(*write[:3], "A", "X", 2026, write[3]) for write in WRITES] + [
    (7, 6, WEDNESDAY, "A", None, 2026, 99.0)
]

# The absolute leave-one-out errors for the series 0, 0, 5, 0, 0 are 2.5, 1 / 0.7, 5, 1 / 0.7 and 2.5.
SPIKE_SUM_OF_SQUARES = 2 * 2.5**2 + 2 / 0.7**2 + 5**2

EXAMPLES = {
    "time_holdout_metrics": (
        make_observation_tables(
            A=[0, 2, 4, 6, 10, 99],
            B=[5, 8],
            C=[1],
            later=[("A", 2005, 7), ("A", 2005, None)],
        ),
        [("A", "X", 4, 2, sqrt(6.5), 1 - 13 / 4.5), ("B", "X", 1, 1, 3.0, None)],
    ),
    "cross_validated_error": (
        make_observation_tables(A=[0, 0, 5, 0, 0], B=[3] * 6, C=[1, 2, 3, 4, None]),
        [
            (
                "A",
                "X",
                5,
                sqrt(SPIKE_SUM_OF_SQUARES / 5),
                5.0,
                1 - SPIKE_SUM_OF_SQUARES / 20,
            ),
            ("B", "X", 6, 0.0, 0.0, None),
        ],
    ),
    "rolling_backtest": (
        make_observation_tables(
            A=[8, 6, 4, 2, 0, 3], B=[0, 1, 2, 3, 4, None, None, 5], C=[1] * 5
        ),
        [("A", "X", 1, -3.0, 3.0, 3.0, 3.0), ("B", "X", 1, 2.0, 2.0, 2.0, 1.0)],
    ),
    "smoothed_forecast": (
        make_observation_tables(
            2020,
            A=[7] * 5,
            B=[0, 0, 0, 0, 100],
            C=[10, 10, 10, 10, -90],
            D=[0, 0, 0, 0, None, 100],
            E=[1] * 4,
        ),
        [
            ("A", "X", 0.2, 0.2, 0.0, 7.0),
            ("B", "X", 0.2, 0.2, 50.0, 28.0),
            ("C", "X", 0.2, 0.2, 50.0, 0.0),
            ("D", "X", 0.2, 0.2, 50.0, 22.0),
        ],
    ),
    "model_selection": (
        make_observation_tables(2015, A=range(10), B=[0] * 4 + [10] * 6, C=range(9)),
        [("A", "X", "line", 0.0, 0.0, 11.0), ("B", "X", "last", 0.0, 2.8, 10.0)],
    ),
    "forecast_histogram": (
        make_stored_forecast_tables(
            *zip("ABCDEF", [2026] * 6, [None, nan, 4.999, 5.0, 95.0, 100.0]),
            ("Newbury", 2026, 1e3),
            ("A", 2025, 1e3),
        ),
        [(n, 5.0 * n, 5.0 * n + 5, {0: 3, 1: 1, 19: 2}.get(n, 0)) for n in range(20)],
    ),
    "trend_summary": (
        make_case_history_tables(*HISTORY),
        [
            ("A", 3, 2000, 2002, 10.0, "rising", 2001, 30.0),
            ("B", 2, 2000, 2000, 0.0, "flat", 2000, 4.0),
            ("C", 2, 2000, 2001, -5.0, "falling", 2000, 5.0),
        ],
    ),
    "requested_series": (
        make_case_history_tables(*HISTORY)
        | make_stored_forecast_tables(("A", 2026, nan), ("A", 2025, 1.0))
        | {"view_requests": REQUESTS},
        [
            (1, "A", yr, cases, "history")
            for yr, cases in [(2001, 30.0), (2002, 30.0), (2003, None)]
        ]
        + [
            (1, "A", 2026, 0.0, "forecast"),
            (2, "B", 2000, 4.0, "history"),
            (2, "B", 2000, 0.0, "history"),
        ]
        + [(5, "C", 2000, 5.0, "history"), (5, "C", 2001, 0.0, "history")],
    ),
    "requested_trends": (
        make_case_history_tables(*HISTORY) | {"view_requests": REQUESTS},
        [(1, "A", 2, 0.0, 30.0), (5, "C", 2, -5.0, 0.0)],
    ),
    "forecast_accuracy": (
        make_case_history_tables(*HISTORY, ("D", 2005, "0"))
        | make_stored_forecast_tables(
            ("A", 2000, 13.0),
            ("B", 2000, 0.0),
            ("C", 2001, 9.0),
            ("A", 2001, nan),
            ("D", 2005, 2.0),
        ),
        [(2000, 2, -0.5, 3.5, sqrt(12.5), 50.0), (2005, 1, 2.0, 2.0, 2.0, None)],
    ),
    "forecast_revisions": (
        {"forecast_writes": FORECAST_WRITE_LOG},
        [
            ("A", "X", 2026, 1, 0.0, None, None, None),
            ("A", "X", 2026, 3, 10.0, 1, 0.0, 0.0),
            ("A", "X", 2026, 4, 15.0, 3, 10.0, 50.0),
            ("A", "X", 2026, 5, None, 4, 15.0, None),
        ],
    ),
    "headlines_after_each_run": (
        make_stored_forecast_tables(("B", 2026, 10.0), ("South (WB)", 2026, 99.0))
        | {"forecast_writes": FORECAST_WRITE_LOG},
        [(1, 2, 10.0, 5.0, 10.0, "B"), (3, 2, 20.0, 10.0, 10.0, "A")]
        + [(run_id, 2, 25.0, 12.5, 15.0, "A") for run_id in (4, 5, 6)],
    ),
    "yearly_top20": (
        make_case_history_tables(
            *((f"P{n:02}", 2000, "5") for n in range(22)),
            ("P21", 2001, "9"),
            ("N", 2001, "9"),
            ("P00", 2003, None),
        ),
        [(2000, n + 1, f"P{n:02}", 5.0, None) for n in range(20)]
        + [
            (2001, 1, "N", 9.0, None),
            (2001, 2, "P21", 9.0, 22),
            (2003, 1, "P00", 0.0, None),
        ],
    ),
    "year_over_year": (
        make_case_history_tables(
            ("A", 2000, ""),
            ("A", 2001, "10"),
            ("A", 2001, "4"),
            ("A", 2002, "15"),
            ("A", 2006, "5"),
        ),
        [
            ("A", 2000, 0.0, None, None, 0.0),
            ("A", 2001, 10.0, 0.0, 0.0, 5.0),
            ("A", 2002, 15.0, 10.0, 50.0, 25 / 3),
            ("A", 2006, 5.0, None, None, 10.0),
        ],
    ),
    "series_gaps": (
        make_observation_tables(
            A=[1, None, 0, 1],
            B=[None, 1, 2],
            later=[("A", 2007, 1), ("A", 2007, None), ("A", 2009, None)],
        ),
        [("A", "X", 2001, 2001, 1), ("A", "X", 2004, 2006, 3)],
    ),
    "entity_key_conflicts": (
        make_observation_tables(
            **{"Café": [1], " café": [1, None], "CAFÉ": [1, 2], "Cafe": [1]}
        ),
        [
            ("Café", "X", "café", 3, 1, False),
            (" café", "X", "café", 3, 2, True),
            ("CAFÉ", "X", "café", 3, 2, False),
        ],
    ),
    "suspected_slips": (
        make_observation_tables(
            slip=[40, 42, -99, 430, 44, 46],
            outbreak=[10, 11, 9, 10, 12, 10, 11, 10, 70, 500],
        ),
        [("slip", "X", 2003, 430, 45.0)],
    ),
    "growth_decomposition": (
        make_case_history_tables(*HISTORY)
        | {
            "populations": [
                ("A", 2000, 100),
                ("A", 2001, 200),
                ("A", 2002, 0),
                ("C", 2000, 9),
            ]
        },
        [("A", 2000, 2001, 20.0, 12.5, 7.5)],
    ),
    "incidence_rate_map": (
        {
            "stored_forecasts": [
                ("A", '"abc"', 2026, 1.0),
                ("B", "BBB", 2026, nan),
                ("C", "CCC", 2026, 1.0),
            ],
            "populations": [
                ("A", 2020, 1000),
                ("A", 2026, -1),
                ("A", 2027, 5),
                ("B", 2026, 7),
                ("C", 2027, 9),
            ],
        },
        [
            ("A", '"abc"', "ABC", 1.0, 2020, 1000, 100.0, 95.0, 1.0),
            ("B", "BBB", "BBB", 0.0, 2026, 7, 0.0, 95.0, 0.0),
            ("C", "CCC", "CCC", 1.0, None, None, None, 95.0, None),
        ],
    ),
    "regional_rollup": (
        make_case_history_tables(*HISTORY)
        | {
            "region_members": [
                ("R", "A", "1"),
                ("R", "A", "2"),
                ("R", "B", None),
                ("R", "Z", "1"),
                ("R", None, "1"),
            ],
            "populations": [("A", 2000, 1000), ("B", 2000, 0), ("B", 2001, 5)],
            "region_cases": [
                (1, "R", 2000, 7),
                (2, "R", 2000, 8),
                (1, "R", 2001, None),
            ],
        },
        [("R", 2000, 3, 2, 14.0, 1000, 1000.0, 15)]
        + [("R", yr, 3, 1, 30.0, None, None, None) for yr in (2001, 2002)],
    ),
    "publish_csv_by_header": (
        {
            "csv_lines": [
                *(
                    ("a", *line)
                    for line in enumerate(
                        ['﻿Year,"N,o",Entity,Year', '"1,990",,"A ""1""",5', "", "x"], 1
                    )
                ),
                ("a", 250_000, '19x,7,B,"open, to the end'),
                ("headless", 2, "A,AAA,1990,1"),
            ]
        },
        [
            (
                "a",
                'A "1"',
                None,
                1990,
                None,
                r'{"Year":1990,"N,o":null,"Entity":"A \"1\""}',
                None,
            ),
            ("a", "B", None, None, None, '{"Year":null,"N,o":"7","Entity":"B"}', None),
            ("a", *[None] * 5, "x"),
            ("headless", *[None] * 5, "A,AAA,1990,1"),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(spark, tmp_path, name):
    input_tables, expected = EXAMPLES[name]
    assert_rows_equal(
        QUERIES[name](spark, write_data_folder(tmp_path, input_tables)),
        expected,
        slack=1e-5,
    )
