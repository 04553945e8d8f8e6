"""Small tables full of awkward rows. Every name, figure and garbled text here is made up for the tests."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tierfit.schema import (
    BAND_FORM_FIELDS,
    NUMERIC_FORM_FIELDS,
    DATA_COLUMNS,
    REGIONS,
    TABLES,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
HOT_COUNTRY = "Hotland"
HEADER = ",".join(column.capitalize() for column in DATA_COLUMNS)

# Names that differ only in case, whitespace or Unicode normalization, and names that sort differently in UTF-16.
_EDGE_CASE_NAMES = [
    "",
    "hotland",
    "Hotland ",
    "Caf\u00e9",
    "Cafe\u0301",
    'A "B", C',
    "\uff21",
    "\U0001d400",
    "x" * 450,
]
_EDGE_CASE_NUMBERS = [
    *[
        "",
        " ",
        "nan",
        "inf",
        "-Infinity",
        "1e999",
        "0",
        "-0",
        "-3",
        "1,5",
        "7d",
        "7f",
        "0x1A",
        "1_0",
        "\u0663",
    ],
    *[
        "+5",
        "5.",
        ".5",
        "5e0",
        "5E+0",
        "\t5\u00a0",
        "\u20035\n",
        "5 5",
        ".",
        "e5",
        "5" + " " * 2000 + "x",
        None,
    ],
]
_EDGE_CASE_BANDS = ["0", "11", "2.0", "+3", "010", " 7 ", "-1", "9" * 20, None]


def write_table(data_dir, name, rows, files=1):
    """Append rows to a table's directory as Parquet part files."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in TABLES[name].items()]
    )
    path = Path(data_dir) / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    n_existing = len(list(path.iterdir()))
    for i in range(files):
        pq.write_table(
            pa.Table.from_pylist(rows[i::files], schema),
            path / f"part-{n_existing + i}.parquet",
        )


def write_edge_case_tables(data_dir):
    """Write all six tables, each as several part files, and return the directory."""
    for name, rows in make_edge_case_tables().items():
        write_table(data_dir, name, rows, files=3)
    return str(data_dir)


def make_edge_case_tables():
    """Return the edge-case rows, keyed by table name."""
    rng = Random(7)
    records = _make_records(rng)
    featured = [
        HOT_COUNTRY,
        HOT_COUNTRY,
        None,
        "HOTLAND",
        "Nowhere",
        *(f"Country {i}" for i in range(30)),
    ]
    return {
        "country_years": records,
        "csv_uploads": _make_uploads(rng),
        "console_requests": _make_requests(rng, records),
        "form_submissions": _make_submissions(rng),
        "model_specs": _make_model_specs(),
        "featured_countries": [
            {"country": name, "added_on": date(2019, 1, 1)} for name in featured
        ],
    }


def record(rng, country, region="Asia", year=None, wealth=None):
    """Generate a valid record with a known signal. About half share one HIV value, to produce duplicate band edges."""
    wealth = min(
        max((rng.random() if wealth is None else wealth) + rng.gauss(0, 0.05), 0.02),
        0.98,
    )
    adult = rng.uniform(60, 120) + 1400 * (1 - wealth) ** 2
    infant = rng.uniform(2, 9) + 90 * (1 - wealth) ** 2
    schooling = rng.uniform(2, 5) + 9 * wealth
    polio = rng.randint(60, 95)
    thinness = rng.uniform(1, 12)
    noise = rng.gauss(0, 0.5 + wealth)
    return {
        "country": country,
        "region": region,
        "year": year or rng.choice([*range(2000, 2016), 2015, 2015]),
        "infant_deaths": round(infant, 1),
        "under_five_deaths": round(infant * rng.uniform(1.1, 1.4), 1),
        "adult_mortality": round(adult, 2),
        "alcohol_consumption": round(max(rng.gauss(4, 3), 0.0), 2),
        "hepatitis_b": rng.randint(50, 99),
        "measles": rng.choice([64, rng.randint(30, 99)]),
        "bmi": round(rng.uniform(20, 24) + 5 * wealth, 1),
        "polio": polio,
        "diphtheria": polio + rng.randint(-3, 3),
        "incidents_hiv": rng.choice([0.1, round(rng.expovariate(1), 2)]),
        "gdp_per_capita": int(300 + 60000 * wealth**3 * rng.uniform(0.5, 1.5)),
        "population_mln": round(0.1 + rng.lognormvariate(1.5, 1.3), 2),
        "thinness_ten_nineteen_years": round(thinness, 1),
        "thinness_five_nine_years": round(thinness + rng.random(), 1),
        "schooling": round(schooling, 1),
        "economy_status_developed": int(wealth > 0.75),
        "economy_status_developing": int(wealth <= 0.75),
        "life_expectancy": round(
            88
            - 0.9 * adult**0.5
            - 0.07 * infant
            + 0.3 * schooling
            + len(region) / 9
            + noise,
            1,
        ),
    }


def _make_records(rng):
    """Generate skewed records: one country holds a third of the rows, and another is the only one in its region."""
    shared_regions = [region for region in REGIONS if region != "Oceania"]
    rows = [record(rng, HOT_COUNTRY, wealth=0.3) for _ in range(330)]
    rows += [record(rng, "Lone Island", "Oceania") for _ in range(12)]
    for i, country in enumerate(
        [*_EDGE_CASE_NAMES, *(f"Country {i}" for i in range(45))]
    ):
        wealth, n_rows = rng.random(), rng.choice([1, 2, 12, 16, 16, 24])
        rows += [
            record(rng, country, shared_regions[i % 8], wealth=wealth)
            for _ in range(n_rows)
        ]
    rows += [dict(row) for row in rng.sample(rows, 15)]

    overrides = [(column, None) for column in DATA_COLUMNS]
    overrides += [
        (c, v)
        for c in ("bmi", "adult_mortality", "life_expectancy")
        for v in (math.nan, math.inf, -math.inf)
    ]
    overrides += [
        (c, v)
        for c in ("infant_deaths", "gdp_per_capita", "population_mln", "schooling")
        for v in (0, -1)
    ]
    overrides += [
        ("adult_mortality", -1.0),
        ("adult_mortality", 0.0),
        ("alcohol_consumption", -0.0),
    ]
    overrides += [
        ("region", spelling)
        for spelling in ("asia", " Asia", "Unassigned", "", "${x} 'y' \\")
    ]
    rows += [rng.choice(rows) | {column: value} for column, value in overrides] + [
        dict.fromkeys(DATA_COLUMNS)
    ]
    rng.shuffle(rows)
    return [
        {
            "record_id": 2**33 * (i % 3 - 1) + i,
            **row,
            "received_at": _random_timestamp(rng, 2010, 400),
        }
        for i, row in enumerate(rows)
    ]


def to_csv_line(row):
    """Format a record as a CSV line without quoting or escaping its values."""
    return ",".join(str(row[column]) for column in DATA_COLUMNS)


def _make_uploads(rng):
    def make_lines(count, country=None):
        countries = (country or f"Country {rng.randrange(60)}" for _ in range(count))
        return [
            to_csv_line(record(rng, name, rng.choice(REGIONS))) for name in countries
        ]

    def make_line(**overrides):
        return to_csv_line(record(rng, "Country 1") | overrides)

    edge_case_lines = [
        *(
            make_line(country=name)
            for name in (
                '"A ""B"", C"',
                " Hotland",
                "NA",
                '""',
                '"open',
                'mid"dle',
                '"a"b',
            )
        ),
        make_line(country='"' + 'ab""' * 3000 + '"'),
        *(
            make_line(year=year)
            for year in (
                "",
                "N/A",
                " +2004 ",
                '"2004"',
                "2004.0",
                "\t2004",
                "2147483648",
                " NA",
            )
        ),
        *(
            make_line(bmi=bmi)
            for bmi in (
                "NaN",
                "nan",
                "1e999",
                "2.5e1",
                ".5",
                "25.",
                '"2,5"',
                "25f",
                "\u0662",
                " ",
            )
        ),
        make_line(infant_deaths=0),
        make_line(region="asia"),
        make_line(life_expectancy="NA"),
        make_line() + ",",
        make_line().rpartition(",")[0],
        "",
        " ",
        HEADER,
    ]
    duplicated_csv = "\n".join([HEADER, *make_lines(20) * 2])
    csv_texts = [
        "\n".join([HEADER, *make_lines(300), *make_lines(300, HOT_COUNTRY)]) + "\n",
        "\ufeff"
        + "\r\n".join([HEADER.upper(), *make_lines(40), "", *make_lines(3)])
        + "\r\n",
        "\n".join(
            [
                HEADER.replace("_", " ")
                .replace("Bmi", '"\tBMI\u00a0"')
                .replace("s hiv", "s/hiv"),
                *make_lines(30),
            ]
        ),
        "\n".join([HEADER, *edge_case_lines]),
        "\n".join([HEADER, *make_lines(5, HOT_COUNTRY)]) + "\r",
        "\n".join([",".join(reversed(HEADER.split(","))), *make_lines(3)]),
        'a b,a/b,A b,a b,,"x,y"\n1,2.5,x,,9223372036854775807,1\n-4,1,2,NA,9223372036854775808, 7 \n1,2\n',
        "\n" + HEADER + "\n" + make_line(),
        *[duplicated_csv, duplicated_csv, HEADER, "\ufeff", "", None],
    ]
    return [
        {
            "file_id": 2**32 + i,
            "file_name": "upload.csv",
            "uploaded_at": datetime(2019, 1, 1 + i % 3),
            "csv_text": text,
        }
        for i, text in enumerate(csv_texts)
    ]


def _make_requests(rng, records):
    yes_no_answers = ["y", "Y", " yes\u00a0", "YES", "n", "No\r", "\tno", None] * 4 + [
        "",
        "maybe",
        "\uff59",
        "y e s",
    ]
    rows = []
    for i in range(600):
        source_record, values = rng.choice(records), record(
            rng, None, rng.choice(REGIONS)
        )
        row = {
            column: str(values[column])
            for column in ("region", "economy_status_developing", *NUMERIC_FORM_FIELDS)
        }
        row |= {band: str(rng.randint(1, 10)) for band in BAND_FORM_FIELDS}
        row["year"] = rng.choice(["{}", "{}.0", "{}e0", "{}.5"]).format(
            source_record["year"] or 2000
        )
        if i % 2:
            row[
                rng.choice(["year", "economy_status_developing", *NUMERIC_FORM_FIELDS])
            ] = rng.choice(_EDGE_CASE_NUMBERS)
        if i % 5 == 0:
            row[rng.choice(BAND_FORM_FIELDS)] = rng.choice(_EDGE_CASE_BANDS)
        if i % 7 == 0:
            row["region"] = rng.choice(
                ["\u00a0middle EAST ", "ASIA", "Atlantis", "South  America", " ", None]
            )
        answers = {
            "consent": rng.choice(yes_no_answers),
            "share_ranges": rng.choice(yes_no_answers),
            **row,
        }
        metadata = {
            "request_id": 2**35 + i,
            "requested_at": _random_timestamp(rng),
            "country": source_record["country"],
        }
        rows.append(metadata | answers)
    return rows


def _make_submissions(rng):
    rows = []
    for i in range(300):
        values = record(rng, None)
        row = {
            "submission_id": 2**34 + i,
            "submitted_at": _random_timestamp(rng),
            "consent": rng.choice(
                ["Yes, all of it", "No", "No", "yes", " Yes", "", None]
            ),
            "share_ranges": rng.choice(["Yes", "Yes, bands", "No", "YES", None]),
            "year": rng.choice([2003, 2011, 15, 2019, None]),
            "economy_status": rng.choice(
                ["Developed", "Developing", None] * 4 + ["developing", ""]
            ),
            "region": rng.choice([*REGIONS, None, None, "asia"]),
        }
        for column in NUMERIC_FORM_FIELDS:
            row[column] = rng.choice(
                [float(values[column])] * 6
                + [None, math.nan, math.inf, -math.inf, 0.0, 1e9]
            )
        rows.append(
            row
            | {
                band: rng.choice([*range(1, 11)] * 3 + [None, 0, 11, -(2**31)])
                for band in BAND_FORM_FIELDS
            }
        )
    return rows + rng.choices(rows, k=40)


def _make_model_specs():
    terms = {
        "plain": [
            ("schooling", "raw", None),
            ("schooling", "raw", 7),
            ("region", "flags", None),
        ],
        "Plain": [("gdp_per_capita", "log", None), ("gdp_per_capita", "sqrt", None)],
        "banded": [
            ("bmi", "band", 2),
            ("bmi", "band", 100),
            ("incidents_hiv", "band", 20),
            ("bmi", "band", 2),
        ],
        "collinear": [
            ("economy_status_developed", "raw", None),
            ("economy_status_developing", "raw", None),
        ],
        "log of zero": [("alcohol_consumption", "log", None), ("year", "raw", None)],
        "label": [("life_expectancy", "raw", None)],
        "too many bands": [("bmi", "band", 101), ("year", "raw", None)],
        "no bands": [("bmi", "band", None)],
        "nulls": [(None, None, None), (None, "flags", None), (None, "raw", None)],
        "wrong case": [("BMI", "raw", None), ("bmi", "cbrt", None)],
        "text": [("region", "raw", None), ("country", "flags", None)],
    }
    return [
        dict(zip(TABLES["model_specs"], (name, *term)))
        for name, rows in terms.items()
        for term in rows
    ]


def _random_timestamp(rng, year=2019, days=6):
    """Return a random timestamp, often near midnight, where a time zone shift would change the date."""
    return datetime(year, 1, 1) + timedelta(
        days=rng.randrange(days), minutes=rng.choice([1, 700, 1439])
    )
