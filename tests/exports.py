"""Builders for small test exports. All rows, including the corrupted ones, are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.plans.export import (
    JANUARY_1_2025,
    JANUARY_31_2026,
    OCTOBER_1_2025,
    TABLES,
)
from reelmart.schemas import METADATA_COLUMNS

HEADER = "id,date,title,revenue,theaters,distributor"

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

TITLES = [
    None,
    "None",
    "",
    " ",
    "NA",
    "null",
    "00731",
    "Untitled Preview",
    "Alpha",
    "alpha",
    "Alpha ",
    "Alphas",
    "Al-pha!",
    "Am\N{LATIN SMALL LETTER E WITH ACUTE}lie",
    "Amelie",
    "Ame\N{COMBINING ACUTE ACCENT}lie",
    'A "quoted", title',
    "back\\slash\\",
    "a|2024-01-05",
    "#1",
    "\N{CLAPPER BOARD}",
    "\N{CLAPPER BOARD}x",
    "\N{FULLWIDTH TILDE}",
    "Мост",
    "мост",
    "?!",
    "x",
    "long " * 80,
    "long " * 79 + "lung",
]
DATES = [
    None,
    "",
    "None",
    "2024-02-30",
    "2023-02-29",
    "2024-02-29",
    "2024-1-5",
    "20240105",
    " 2024-01-05",
    "2024-01-05 00:00:00",
    "2024-01-1T",
    "01/05/2024",
    "0000-01-01",
    "1500-03-01",
    "2023-12-31",
    "2024-12-31",
    "2025-01-01",
    "2025-06-30",
    "2025-07-01",
    *(str(date(2024, 1, 1) + timedelta(days)) for days in (0, 1, 2, 4, 6, 7, 15, 24)),
]
DISTRIBUTORS = [
    None,
    "None",
    "-",
    "",
    "Quillmarrow Pictures",
    "Quillmarrow Pictures",
    "quillmarrow pictures",
    "Acme, Inc.",
    "ACME Inc",
    *(f"Studio {letter}" for letter in "ABCDE"),
]
REVENUES = [
    None,
    0,
    -5,
    -5_000,
    100,
    100,
    5_000,
    15_000,
    65_536,
    125_000,
    1_234_500_000,
]
THEATERS = [None, 0, -1, 1, 2, 3, 1_234]
INGESTION_TIMES = [
    1_704_153_599,
    1_704_153_600,
    1_704_153_601,
    JANUARY_1_2025 - 1,
    JANUARY_1_2025,
    OCTOBER_1_2025,
    JANUARY_31_2026,
    JANUARY_31_2026 + 1,
]
ATTRIBUTES = {
    "year": [None, "2024", "2023\N{EN DASH}2024", "N/A", "2024\n"],
    "runtime": [None, "112 min", "1 h 5 min", " 90 min"],
    "genre": [
        None,
        "",
        "N/A",
        "Drama",
        "drama,Music",
        "Drama, Drama,",
        "Musical,\tSci-Fi",
        f"Comedy,{NO_BREAK_SPACE}DRAMA\N{IDEOGRAPHIC SPACE}",
        "War, Western, Crime, Family, Sport",
    ],
    "director": [None, "N/A", "Ann Lee", "Ann Lee, Ann Lee"],
    "writer": [None, "", f"Ann Lee,{NO_BREAK_SPACE}Bo Ray"],
    "actors": [None, "Bo Ray, N/A,, Cy"],
    "plot": [None, "", 'Line one.\r\n"Line" two \\ \N{LINE SEPARATOR}'],
    "imdb_rating": [
        None,
        "",
        "N/A",
        "NaN",
        "7.5d",
        "7,5/10",
        "7.",
        ".5",
        "7.5\n",
        "7.5/10",
        "7.5",
        "8",
        "8.0/10/2",
        "6.1/10",
        "0/10",
        "9.9",
    ],
    "rotten_tomatoes": [None, "85%", "85", "8.5%"],
    "metacritic": [None, "71/100"],
    "metascore": [None, "71", "-1", "9" * 19, "\N{ARABIC-INDIC DIGIT SEVEN}"],
    "imdb_votes": [None, "12,345", ",", "1,2,3"],
    "imdb_id": [None, "", "N/A"] * 6 + ["zz1", "zz2", "zz3"],
    "box_office": [None, "$1,234,567", "$0", "1,000", "$12.50", "$900"],
}

# The corrupted lines and API responses are synthetic test data.
MALFORMED_LINES = [
    "",
    " ",
    "a,b,c,d,e",
    "a,b,c,d,e,f,g",
    'a,b,"unclosed,d,e,f',
    'a,b,c,d,e,"unclosed',
    'a,b,c"d,1,2,e',
    'a,b,"c"d,1,2,e',
    'a,b, "c",1,2,e',
]
UNUSUAL_LINES = [HEADER, ",,,,,", '"","","","","",""', '#1,2024-01-05,"""",1,2,""""""']
FAILURE_PAYLOADS = [
    None,
    "",
    "[]",
    '[{"Title":"Alpha"}]',
    "null",
    '"limit"',
    "<html>limit</html>",
    '{"Response":"False","Error":"limit',
    '{"Title":"Alpha"} x',
    '{"Title":"Alpha"}}',
    "{'Title':'Alpha'}",
    '{"Response":"False"}',
    '{"Response":"False","Error":null}',
    '{"Response":"False","Error":"No such film."}',
    '{"Response":"False","Error":"LiMiT hit"}',
]
RATINGS = [
    None,
    "N/A",
    [],
    {"Source": "IMDb", "Value": "1/10"},
    '[{"Source":"IMDb","Value":"1/10"}]',
    [
        {"Source": "IMDb", "Value": "2/10"},
        {"Source": "Internet Movie Database", "Value": "3/10"},
    ],
    [{"Source": "IMDb", "Value": "2/10"}, {"Source": "IMDb"}, {"Source": "Metacritic"}],
    [{"Source": "Metacritic via Rotten Tomatoes", "Value": "40%"}, {"Value": "5"}],
    [
        None,
        "x",
        {"Source": "imdb", "Value": "9"},
        {"Source": "Metacritic", "Value": "60/100"},
    ],
]


def ingestion_values(stamp: int) -> tuple[int, str]:
    return stamp, str(datetime.fromtimestamp(stamp, UTC).date())


def load(
    revenue_date,
    title,
    revenue,
    stamp=100,
    *,
    row_id="r",
    theaters=None,
    distributor=None,
) -> tuple:
    """Build a bronze revenue row."""
    return (
        row_id,
        revenue_date,
        title,
        revenue,
        theaters,
        distributor,
        *ingestion_values(stamp),
    )


def make_metadata_row(title, stamp=100, **attributes) -> tuple:
    """Build a bronze metadata row."""
    values = {"title": title, **attributes}
    return *map(values.get, METADATA_COLUMNS), *ingestion_values(stamp)


def write_rows(path: Path, schema: StructType, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write(export_dir: Path, **tables: list[tuple]) -> str:
    """Write an export. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_rows(export_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(export_dir)


def write_feed_file(
    feed_dir: Path,
    stamp: int,
    *lines: str,
    name: str = "takings.csv",
    header: str = HEADER,
) -> None:
    """Write a CSV file to a ``batch_time`` partition of the feed."""
    partition_dir = feed_dir / f"batch_time={stamp}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / name).write_text("\n".join([header, *lines]) + "\n", "utf-8")


def _csv_line(values: list, quote_all: bool) -> str:
    fields = ("" if value is None else str(value) for value in values)
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or set(field) & set('",')
            else field
        )
        for field in fields
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables of random edge-case values, sampled from small pools to make ties common."""
    rng = random.Random(seed)
    choice = rng.choice
    ids = [None, "", "a", "b"]

    def make_source_row() -> list:
        return [
            choice(pool)
            for pool in (ids, DATES, TITLES, REVENUES, THEATERS, DISTRIBUTORS)
        ]

    def make_feed_line() -> str:
        if rng.random() < 0.25:
            return choice(MALFORMED_LINES + UNUSUAL_LINES)
        row = make_source_row()
        row[2] = choice([row[2], "Only In The Feed"])
        row[3] = choice(
            [row[3], row[3], "12.0", "-7.0", "7.5", "n/a", "$1,200", "9" * 19, " 1"]
        )
        return _csv_line(row, quote_all=rng.random() < 0.3)

    def make_payload(title: str | None) -> str | None:
        if rng.random() < 0.4:
            return choice(FAILURE_PAYLOADS)
        body = {
            "Title": choice([title] * 8 + [choice(TITLES), None]),
            "Response": choice(["True", "True", "false", None, False]),
            "Genre": choice(ATTRIBUTES["genre"]),
            "Plot": choice(ATTRIBUTES["plot"]),
            "imdbID": choice(ATTRIBUTES["imdb_id"]),
            "imdbRating": choice(ATTRIBUTES["imdb_rating"]),
            "Ratings": choice(RATINGS),
            "title": {"unknown": ["field"]},
        }
        sampled_fields = {
            name: value for name, value in body.items() if rng.random() < 0.9
        }
        return json.dumps(
            sampled_fields, indent=choice([None, 1]), ensure_ascii=choice([True, False])
        )

    loads = [
        (*make_source_row(), *ingestion_values(choice(INGESTION_TIMES)))
        for _ in range(1_200)
    ]
    loads += loads[:30] + [
        load("2025-10-02", "Late Arrival", 7, OCTOBER_1_2025),
        load("2024-01-05\n", "two\r\nlines\n", None, row_id="\r", distributor=" "),
    ]
    metadata_titles = rng.sample(TITLES, len(TITLES) // 2) + [None, "Never Shown"]
    metadata = [
        make_metadata_row(
            title,
            choice(INGESTION_TIMES),
            **{name: choice(pool) for name, pool in ATTRIBUTES.items()},
        )
        for title in metadata_titles * 6
    ]
    corrections = [
        (
            row_id,
            title,
            revenue_date,
            distributor,
            revenue,
            tickets,
            *ingestion_values(choice(INGESTION_TIMES)),
        )
        for row_id, revenue_date, title, revenue, tickets, distributor in (
            make_source_row() for _ in range(400)
        )
    ]
    batch_times = {
        "a.csv": INGESTION_TIMES[1],
        "b.csv": INGESTION_TIMES[1],
        "c.csv": INGESTION_TIMES[-1] + 86_400,
    }
    return {
        "revenue_loads": loads,
        "metadata_loads": metadata + metadata[:5],
        "revenue_corrections": corrections + corrections[:5],
        "revenue_feed": [
            (
                name,
                line_number,
                batch_time,
                HEADER if line_number == 1 else make_feed_line(),
            )
            for name, batch_time in batch_times.items()
            for line_number in range(1, 80)
        ],
        "lookup_responses": [
            (response_id, title, choice(INGESTION_TIMES), make_payload(title))
            for response_id, title in enumerate(TITLES * 5)
        ],
        "job_runs": [
            (
                run_id,
                choice(
                    [
                        "silver_revenues",
                        "silver_revenues@site1",
                        "Silver_Revenues",
                        "rare",
                    ]
                ),
                choice(INGESTION_TIMES[:3]),
                choice(["success", "SUCCESS", "failed", "cancelled"]),
                choice([None, *INGESTION_TIMES[:5]]),
            )
            for run_id in rng.sample(range(100), 40)
        ],
    }
