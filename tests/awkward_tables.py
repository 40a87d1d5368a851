"""Small synthetic source tables for testing edge cases.

They contain nulls in every nullable column, NaN and infinities, boundary and out-of-range dates,
text with quotes and line breaks, malformed CSV lines, exact duplicates, and one skewed key per
table that holds about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from landfall.domain.arrivals import RECORD_COLUMNS
from landfall.domain.cities import RACE_COLUMNS
from landfall.domain.schemas import SCHEMAS
from tests.support import to_arrow

NAN, INF = float("nan"), float("inf")
NON_FINITE_VALUES = [None, NAN, INF, -INF]
EDGE_CASE_SAS_DATES = [
    *NON_FINITE_VALUES,
    0.0,
    -0.0,
    -0.5,
    20546.5,
    20453.49,
    1e300,
    -715509.5,
    2936549.5,
    21184.0,
]
PORTS = ["AAA", "BBB", "CCC", "aaa", " AAA", "ÉÉ", "😀", "ﬀ2", "", None, "ZZZ"]
STATES = ["OH", "IA", "UT", "oh", "OH ", "07", "", None, "XX"]
CITIES = [
    "Alder",
    "alder ",
    "Aldér",
    "Alders",
    "Birch",
    "B",
    "",
    'Cedar, "Old"',
    "😀dar",
    None,
]
TEXTS = [
    None,
    "",
    " ",
    "NA",
    "007",
    'a "b", c',
    "a\\",
    '\\"',
    "x\ny",
    "x\r\ny",
    "x\ry",
    '"',
    "研究",
]
START = datetime(2016, 3, 1)


def _generate_record(rng: random.Random) -> tuple:
    choice = rng.choice
    arrival = (
        float(rng.randint(20089, 21184))
        if rng.random() < 0.85
        else choice(EDGE_CASE_SAS_DATES)
    )
    typical_departure = (arrival or 20100.0) + rng.randint(-2, 30)
    return (
        7 if rng.random() < 0.33 else choice([None, -1, 2**63 - 1, *range(100, 400)]),
        choice([101, 101, 101, 102, 103, 104, 105, 106, -5, 999, None]),
        "AAA" if rng.random() < 0.33 else choice(PORTS),
        arrival,
        choice(
            [1.0] * 9
            + [2.0, 2.5, -0.0, 0.0, 0.0005, 12345678.5, 1e15, *NON_FINITE_VALUES]
        ),
        choice(STATES),
        choice(
            [typical_departure, typical_departure, None, choice(EDGE_CASE_SAS_DATES)]
        ),
        choice(
            [30.0] * 6
            + [
                0.0,
                -0.0,
                9.999,
                120.0,
                120.5,
                -2.0,
                1e40,
                0.1234567895,
                *NON_FINITE_VALUES,
            ]
        ),
        choice([1.0, 2.0, 3.0, None]),
        choice(["F", "M", " f ", "\tM", "X", "", None]),
        choice([1986.0] * 6 + [1984.5, 1e29, *NON_FINITE_VALUES]),
        choice(["LA", "LW", "la", " LA", "", None]),
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 10)
    return rng.sample(rows, len(rows))


def _generate_arrivals(rng: random.Random) -> list[tuple]:
    def generate_row() -> tuple:
        filing_date = date(2015, 1, 1) + timedelta(rng.randint(0, 1150))
        admnum = rng.choice([None, 0, -3, 5, *[rng.randint(10, 900)] * 12])
        return (
            *_generate_record(rng),
            admnum,
            rng.choice(TEXTS),
            rng.choice([filing_date] * 9 + [None]),
        )

    return _add_duplicates(rng, [generate_row() for _ in range(900)])


def _generate_updates(rng: random.Random) -> list[tuple]:
    def generate_row(update_id: int) -> tuple:
        cicid, *fields = _generate_record(rng)
        if rng.random() < 0.5:
            fields[4], fields[5], fields[10] = (
                "OH",
                rng.choice([NAN, NAN, None, 0.0, -0.0]),
                None,
            )
        reported_at = START + timedelta(hours=rng.choice([0, rng.randint(0, 9000)]))
        return (
            update_id,
            reported_at,
            rng.random() < 0.2,
            cicid or 5000 + update_id,
            *fields,
        )

    return _add_duplicates(rng, [generate_row(update_id) for update_id in range(300)])


def _generate_temperatures(rng: random.Random) -> list[tuple]:
    home_country = "United States"
    sites = [
        *[("Alder", home_country, "40.00N", "90.00W")] * 4,
        ("alder ", home_country, "40.0N", "90.00W"),
        ("Birch", home_country, "0.00N", "179.90E"),
        ("Birch", home_country, None, "179.90W"),
        ("B", home_country, "89.90N", "10.00E"),
        ("", home_country, "91.00N", "10.00E"),
        (None, home_country, "10.00S", "20.50W"),
        (None, None, None, None),
        ("Cedar", "united states", "10.00S", "19.50W"),
        ("Cedar", "Canada", " 50.00N", "97.W"),
        ("😀dar", "Canada", "50.00N\n", "97.00W"),
    ]
    invalid_dates = [
        None,
        "",
        "2013-02-30",
        "2012-1-1",
        "2012-01-01 ",
        "2012-01-01\n",
        "0000-01-01",
    ]
    rows = []
    for site_index, site in enumerate(sites):
        years = [
            year for year in range(2005 + site_index % 4, 2017) if rng.random() < 0.9
        ]
        months = [
            (year, month)
            for year in years
            for month in range(1, 13)
            if rng.random() < 0.98
        ]
        for year, month in months:
            temperature = (
                rng.uniform(-5, 25)
                if rng.random() < 0.99
                else rng.choice(NON_FINITE_VALUES)
            )
            rows.append(
                (f"{year}-{month:02}-{rng.randint(1, 28):02}", temperature, 0.5, *site)
            )
        rows.append((rng.choice(invalid_dates), 7.0, None, *site))
    rows += [(day, 1.0, None, *sites[5]) for day in ["1582-10-10", *invalid_dates]]
    return _add_duplicates(rng, rows)


def _generate_demographics(rng: random.Random) -> list[tuple]:
    choice = rng.choice

    def generate_row() -> tuple:
        return (
            choice([choice(CITIES), f"Town {rng.randint(0, 40)}"]),
            choice(["Ohio", "Ohio", "Io;wa", "", None]),
            choice([35.5, 35.5, rng.uniform(20, 60), choice(NON_FINITE_VALUES)]),
            choice([100, 100, None]),
            110,
            choice([210, 500, 0, -1, 2**31 - 1, None]),
            9,
            choice([20, 90, None]),
            choice([2.5, rng.uniform(1, 5), choice(NON_FINITE_VALUES)]),
            "OH" if rng.random() < 0.4 else choice(STATES),
            choice([*RACE_COLUMNS, "White", "white", "Other", "", None]),
            choice([1, 5, rng.randint(0, 99), -4, 2**31 - 1, None]),
        )

    return _add_duplicates(rng, [generate_row() for _ in range(500)])


def _generate_airports(rng: random.Random) -> list[tuple]:
    coordinates = [
        (40.1, -90.0),
        (0.0, -179.95),
        (90.0, -170.0),
        (-10.0, -20.0),
        (41.79, -90.0),
    ]
    coordinates += [(41.81, -90.0), (50.0, -97.0), (-120.0, 40.0)]
    coordinates += [(NAN, 1.0), (None, 2.0), (-0.0, 180.0)]
    choice = rng.choice

    def generate_row() -> tuple:
        leading_fields = (
            choice(["K1", "K2", "k0", "", None]),
            "small",
            choice(TEXTS),
            10,
            "NA",
            "US",
        )
        return (
            *leading_fields,
            choice(STATES),
            "Alder",
            choice(PORTS),
            "0A7",
            *choice(coordinates),
        )

    return _add_duplicates(rng, [generate_row() for _ in range(60)])


def _generate_files_and_lines(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    header = ",".join(RECORD_COLUMNS)
    valid_line = "1,101,AAA,20546.5,1.0,OH,20550,30,2,F,1986,LA"
    fields = [
        "",
        '""',
        "7",
        "7.",
        ".5",
        "+1e3",
        "1e999",
        " 7",
        "NaN",
        "0x10",
        "٧",
        '"a,""b"""',
    ]
    fields += [
        '"7"',
        'a"b',
        '"a"b',
        '"open',
        "3000000",
        "-715509.5",
        '"' + 'ab""' * 4000 + '"',
    ]

    def generate_line() -> str:
        values = valid_line.split(",")
        values[rng.randrange(12)] = rng.choice(fields)
        return rng.choice(
            [",".join(values)] * 6
            + [valid_line, "", " ", header, "1,2", valid_line + ","]
        )

    def generate_body(num_lines: int) -> list[str]:
        return [generate_line() for _ in range(num_lines)]

    lines_by_path = {
        "input/arrivals-1.csv": [header, *generate_body(300)],
        "input/arrivals_1.csv": [header, *generate_body(3)],
        "input/Arrivals-1.csv": [header],
        "input/arrivals-2.csv": [header.upper(), *generate_body(40)],
        "input/arrivals-3.csv": [
            ",".join(f'"{column}"' for column in reversed(RECORD_COLUMNS)),
            *generate_body(40),
        ],
        "input/arrivals-4.csv": [
            'gender,"x,""y",cicid,,CICID, i94res,x',
            *generate_body(40),
        ],
        "input/arrivals-5.csv": ['"cicid,i94res', *generate_body(5)],
        "input/arrivals-6.csv": ["", *generate_body(5)],
        "input/arrivals-7.csv": [],
        "input/arrivals-8.CSV": [header, valid_line],
        "input/sub/_hidden.csv": ["a", "1"],
        "input/_sub/input/Ä b.csv.csv": ["a", "1"],
        "input/.csv": ["a", "1"],
        "archive/input/arrivals-1.csv": [header, valid_line],
        "input/demographics.csv": [
            "City;Count;Note",
            'A,b;007;"x;y"',
            "C;-2147483648;",
            "D",
        ],
        "input/types.csv": [
            "big,huge,day,moment,flag,no_day,no_time,empty",
            "2147483648,9223372036854775808,2016-02-29,2016-02-29,TRUE,2015-02-29,2016-01-01,",
            '-9223372036854775808,1,,2016-01-01 23:59:59,false,2015-02-28,2016-01-01 24:00:00,"",x',
        ],
    }
    files = [
        (file_id, path, len("".join(file_lines)), START)
        for file_id, (path, file_lines) in enumerate(lines_by_path.items())
    ]
    lines = [
        (file_id, line_no, text)
        for file_id, file_lines in enumerate(lines_by_path.values())
        for line_no, text in enumerate(file_lines, start=1)
    ]
    files.append((90, "input/arrivals-headless.csv", 9, START))
    lines += [(90, 2, valid_line), (99, 1, header), (99, 2, valid_line)]
    return files, rng.sample(lines, len(lines))


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    files, lines = _generate_files_and_lines(rng)
    return {
        "arrivals": _generate_arrivals(rng),
        "arrival_updates": _generate_updates(rng),
        "country_codes": [
            *[
                (101, "Ä"),
                (101, "Z"),
                (101, "Z"),
                (102, None),
                (103, None),
                (103, " pad "),
            ],
            *[(None, "Nowhere"), (-5, "😀"), (-5, "ﬀ"), (104, ""), (500, "Unused")],
        ],
        "port_codes": [
            *[("AAA", " alder , x, oh "), ("AAA", "ZED, IA"), ("BBB", "BIRCHES, OH")],
            *[("CCC", None), ("ÉÉ", "ALDÈRE, IA"), ("😀", "NO COMMA"), ("", ",OH")],
            *[(None, "B, UT"), ("aAA", "DAR,OH")],
        ],
        "state_codes": [
            *[
                ("OH", "Ohio"),
                ("OH", "Ohio"),
                ("IA", "Iowa"),
                ("IA", " Iowa"),
                ("UT", None),
            ],
            *[("07", "Seventh"), (None, "None"), (None, None), ("NV", "Unused")],
        ],
        "visa_classes": [
            *[
                ("LA", "leisure", 10),
                ("LA", " study", 5),
                ("LA", None, -1),
                ("LW", None, None),
            ],
            *[("la", "Émigré", -3), ("", "", 0), (None, "none", 1)],
        ],
        "city_temperatures": _generate_temperatures(rng),
        "city_demographics": _generate_demographics(rng),
        "airport_codes": _generate_airports(rng),
        "input_files": files,
        "input_lines": lines,
        "orders": [
            (key, key % 3, rng.choice(["F", None]), 1.5, START, "LOW")
            for key in range(20)
        ],
    }


def write_tables(folder: Path, **tables: list[tuple | dict]) -> str:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
