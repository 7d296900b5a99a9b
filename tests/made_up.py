"""Small synthetic input tables for tests. All projects, names and defects are fictional."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from defect_curves.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_NAMES = [
    "",
    "Nómina",
    "Nómina",
    "NÓMINA",
    "Nómina ",
    "Two\t words",
    "two words",
    'It\'s "quoted"\nand broken 🐞',
    "x" * 1500,
]


def write_table(path: Path, table: str, rows: Iterable[tuple]) -> None:
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def make_date_key(day: date) -> int:
    """Return an opaque surrogate key for the date."""
    return 5_000_000 - day.toordinal()


def make_star_tables(
    counts: Mapping[str, Sequence[int]], status: str = "Terminado", first_key: int = 1
) -> dict[str, list[tuple]]:
    """Build a clean star schema from monthly defect counts per project, starting January 2015."""
    months = [date(2015 + index // 12, index % 12 + 1, 15) for index in range(120)]
    events = [
        (key, month)
        for key, series in enumerate(counts.values(), first_key)
        for month, count in zip(months, series)
        for _ in range(count)
    ]
    return {
        "projects": [
            (key, name, status, "Banca") for key, name in enumerate(counts, first_key)
        ],
        "calendar": [(make_date_key(month), month) for month in months],
        "defects": [
            (
                defect_id,
                key,
                make_date_key(month),
                "Alta",
                None,
                datetime(month.year, month.month, 20),
            )
            for defect_id, (key, month) in enumerate(events)
        ],
    }


def make_dirty_tables() -> dict[str, list[tuple]]:
    """Build all six input tables with every data quality issue the jobs must handle."""
    rng = random.Random(7)
    projects = _make_dirty_projects(rng)
    return {
        "projects": projects,
        "calendar": _make_dirty_calendar(),
        "defects": _make_dirty_defects(rng),
        "project_updates": _make_dirty_updates(),
        "legacy_defects": _make_dirty_legacy_lines(rng),
        "reported_counts": _make_dirty_reported_counts(),
    }


def _make_dirty_projects(rng: random.Random) -> list[tuple]:
    names = EDGE_CASE_NAMES + [
        f"Project {number}" for number in range(len(EDGE_CASE_NAMES), 50)
    ]
    statuses = ["Completado", "Terminado"] * 17 + ["Activo"] * 8
    statuses += [
        "terminado",
        "Terminado ",
        " Completado",
        "COMPLETADO  ",
        "Terminado parcial",
    ]
    statuses += ["Termínado", "Cancelado", None]
    portfolios = ["Banca", "Banca", "Salud", "salud", None]
    rows = [
        (key, *pair, rng.choice(portfolios))
        for key, pair in enumerate(zip(names, statuses))
    ]
    return rows + [
        rows[10],
        (11, "Project 11 renamed", "Terminado", "Salud"),
        (12, "Project 12", "Activo", "Banca"),
        (13, None, "Terminado", None),
        (None, "No key", "Terminado", "Banca"),
        (None, "No key", "Terminado", "Banca"),
        (50, "Project 14", "Completado", "Seguros"),
        (51, "Project 15", "Activo", "Banca"),
        (52, "Project 35", "Activo", "Seguros"),
        (53, None, "Completado", "Banca"),
        (60, "No defects", "Planeado", "Turismo"),
        (61, "One month", "Terminado", "Turismo"),
        (62, "Spike", "Terminado", "Móviles"),
        (63, "Level", "Terminado", "Energía"),
    ]


def _make_dirty_calendar() -> list[tuple]:
    days = [
        date(2018, 1, 1) + timedelta(offset)
        for offset in range(3000)
        if offset % 97 != 50
    ]
    rows = [(make_date_key(day), day) for day in days]
    return rows + [
        *rows[::41],
        *((key, day + timedelta(40)) for key, day in rows[5::301]),
        *((key, None) for key, _ in rows[7::211]),
        (0, None),
        (None, date(2018, 1, 1)),
    ]


def _make_dirty_defects(rng: random.Random) -> list[tuple]:
    events = [(61, date(2020, 5, day)) for day in (1, 9, 31)]
    events += [(62, date(2019, 3, 3))] * 9 + [(62, date(2019, 9, 3))]
    events += [(63, date(2021, month, 4)) for month in (1, 2, 3, 4)]
    for key in range(56):
        start = date(2018, 1, 1) + timedelta(rng.randrange(2000))
        scale_days = rng.uniform(40, 300)
        for _ in range(1500 if key == 9 else rng.choice([2, 8, 25, 40, 90])):
            events.append(
                (key, start + timedelta(int(rng.weibullvariate(scale_days, 2))))
            )
    events.append((16, date(2026, 2, 2)))

    rows = []
    for defect_id, (key, day) in enumerate(events):
        delay = timedelta(
            days=rng.choice([0, 0, 1, 2, 90, 400]), seconds=rng.randrange(86_400)
        )
        severity = rng.choice(["Alta", "Alta", "Baja", "Baja ", "Crítica", None])
        loaded_at = datetime(day.year, day.month, day.day) + delay
        rows.append(
            (defect_id, key, make_date_key(day), severity, "made up", loaded_at)
        )
    for defect_id, key, day, *rest in rng.sample(rows[20:], 150):
        key_variants = [
            (key, day),
            (key, day - 45),
            (14, day),
            (None, day),
            (key, None),
            (key, 0),
        ]
        rows.append((defect_id, *rng.choice(key_variants), *rest))
    # The first and last load years contain no valid rows.
    rows += [
        (-1, None, None, None, None, datetime(year, 12, 31, 23))
        for year in (2011, 2030)
    ]
    rng.shuffle(rows)
    return rows


def _make_dirty_updates() -> list[tuple]:
    def july(day: int) -> datetime:
        return datetime(2025, 7, day)

    return [
        (1, 34, "Project 34", "Terminado", "Banca", july(1)),
        (2, 17, "Project 17", "Activo", "Banca", july(9)),
        (3, 18, "Project 19", "Terminado", None, july(2)),
        (4, 54, "Newly listed", "Completado", "Salud", july(3)),
        (4, 54, "Newly listed", "Completado", "Salud", july(3)),
        (5, None, "Project 20", "Terminado", "Banca", july(4)),
        (6, 11, "Interim name", "Terminado", "Salud", july(5)),
        (7, 17, "Sent late", "Terminado", "Banca", july(1)),
        (8, 11, "Final name", "Terminado", "Salud", july(5)),
        (9, 21, None, None, None, july(6)),
        (10, 50, "Project 14", "Activo", "Seguros", july(7)),
        (11, 70, "Not begun", "Planeado", None, july(8)),
    ]


def _make_dirty_legacy_lines(rng: random.Random) -> list[tuple]:
    raw_dates = [
        None,
        "",
        "  ",
        "2019-02-29",
        "31/01/2018",
        "2018-01-01Z",
        "2018-01-01 24:00:00",
    ]
    raw_dates += [
        "0000-01-01",
        "\t2018-01-01",
        " 2020-02-29T23:59:59.999999  ",
        "2027-01-01",
    ]
    raw_dates += [
        str(date(2020, 1, 1) + timedelta(rng.weibullvariate(200, 2)))
        for _ in range(150)
    ]
    names = [None, *EDGE_CASE_NAMES]
    return [
        (line_id, rng.choice(names), raw_date)
        for line_id, raw_date in enumerate(raw_dates * 2)
    ]


def _make_dirty_reported_counts() -> list[tuple]:
    series = {
        1: [(1, 3.0), (2, 2.5), (2, 2.5), (3, 4.0), (6, 1.0)],
        2: [(1, 5.0)],
        3: [(1, 0.0), (4, 0.0)],
        4: [(7, 12.0)],
        5: [(1, 900.0), (2, 1500.0), (3, 800.0)],
        6: [(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0)],
        7: [(1, 4.0), (2, 6.0), (3, 2.0), (9, 0.0)],
        None: [(1, 1.0), (-3, 1.0)],
    }
    bad_rows = [
        (None, 1.0),
        (0, 1.0),
        (2, None),
        (2, float("nan")),
        (2, float("inf")),
        (1, -1.0),
    ]
    series |= {
        key: [(1, 3.0), (2, 4.0), bad_row] for key, bad_row in enumerate(bad_rows, 10)
    }
    return [(key, *row) for key, rows in series.items() for row in rows]
