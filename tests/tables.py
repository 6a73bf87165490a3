"""Raw tables for tests. Every row is made up, the broken text deliberately so."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from snapweave.operators.combine import literal_rows
from snapweave.sources.raw import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The last two sort one way by code point and the other way in UTF-16.
_NAMES = ["Ora", "ora", "Ora ", "", None, "～", "\U0001f642"]
_URLS = ["/", "/", "/signup", "/signup", "/pricing", "/checkout"]
_URLS += ["/Signup", "/signup ", *_NAMES[3:]]
_MAX_ID = 2**63 - 1

make_df = literal_rows


def write_file(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows, given in the table's column order, as one Parquet file."""
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema((name, _ARROW_TYPES[kind]) for name, kind in columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Make a source folder; tables that are not given are empty."""
    for table in SCHEMAS:
        write_file(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def hit(
    user: int | None,
    time: str,
    url: str | None = "/",
    device: int | None = 1,
    late: int = 0,
):
    """A row of ``web_events`` that is received ``late`` days after its time."""
    moment = datetime.fromisoformat(time)
    return user, device, url, moment, moment + timedelta(days=late)


def _web_events(pick: random.Random) -> list[tuple]:
    # Few users, days and clock times, so that ties, repeats and exact half hours are common.
    users = [None, -7, 0, 9, 10, 11, 12, 13, 14, 15, 16, _MAX_ID]
    offsets = (0, 1, 2, 8, 9, 17, 23, 24, 29, 30, 31)
    days = [datetime(2023, 1, 1) + timedelta(days=offset) for offset in offsets]
    seconds = [
        0,
        0.000001,
        1800,
        3599.999999,
        3600,
        5400.000001,
        43200,
        84600,
        86399.999999,
    ]
    moments = [
        (pick.choice(users), pick.choice(days), pick.choice(seconds))
        for _ in range(300)
    ]
    moments += [
        (20 + n, pick.choice(days), pick.choice(seconds)) for n in [*range(15)] * 2
    ]
    moments += [(1, days[3], 300 * pick.randrange(288)) for _ in range(170)]
    moments += [(1, datetime(2023, 1, day), 60) for day in range(22, 32)]
    rows = []
    for user, day, second in moments:
        time = day + timedelta(seconds=second)
        received = pick.choice(
            [time] * 6 + [day, day + timedelta(days=1), datetime(2023, 1, 31)]
        )
        device = pick.choice([None, 99, 1, 2, 3, 4, 5])
        rows.append((user, device, pick.choice(_URLS), time, received))
    rows += [(9, 1, url, None, days[0]) for url in ("/", "/", None)]
    rows += [hit(2, f"2023-01-{day} 08:00") for day in range(24, 31)]
    # Daylight saving skips this time in the strained session's zone.
    rows += [hit(None, "2023-03-12 02:30:00.25")]
    return rows + pick.sample(rows, 40)


def _imports(pick: random.Random, events: list[tuple]) -> list[tuple]:
    ids = [None, "", " ", "9", " 009 ", "-7", "-0", str(_MAX_ID)] * 3
    ids += ["+9", "9.0", "9\n", "\t9", "٩", "undefined", str(_MAX_ID + 1), "-"]
    times = [
        "2023-01-02 00:30:00",
        "2023-01-02T00:30:00.0 ",
        "2024-02-29 23:59:59.999999",
    ] * 5
    times += [
        None,
        "",
        "2023-02-29 10:00:00",
        "2023-01-02 24:00:00",
        "2023-01-02 23:59:60",
    ]
    times += ["2023-01-02", "2023-1-2 00:30:00", "2023-01-02 00:30:00.1234567"]
    times += ["2023-01-02 00:30:00Z", "2023-01-02 00:30:00\n", "2023-01-02 00:30:00."]
    lines = [
        (
            pick.choice(ids),
            pick.choice(ids),
            pick.choice(["/", None]),
            pick.choice(times),
        )
        for _ in range(200)
    ]
    stored = [*pick.sample(events, 40), hit(None, "2023-03-12 02:30:00.25")]
    lines += [
        tuple(None if value is None else str(value) for value in row[:4])
        for row in stored
    ]
    return [(number, *line) for number, line in enumerate(lines)]


def _player_seasons(pick: random.Random) -> list[tuple]:
    names = [name for name in _NAMES if name is not None] + [
        f"Victor {n}" for n in range(14)
    ]
    rows = []
    for name in names:
        for season in pick.sample(
            [1999, 2000, 2001, *range(2018, 2024)], pick.randint(1, 7)
        ):
            descriptions = [
                pick.choice(["a", "a", "a", "a", "", None]) for _ in range(6)
            ]
            stats = (
                pick.choice([1, None]),
                pick.choice([None, 0, 10, 15, 20, 20.1, 31]),
                None,
                2.5,
            )
            loaded = pick.choice([date(2022, 7, 31)] * 3 + [date(2022, 8, 1)])
            rows.append((name, *descriptions, season, *stats, loaded))
    return rows + pick.sample(rows, 10)


def _actor_films(pick: random.Random) -> list[tuple]:
    actors = [name for name in _NAMES if name is not None] + [
        f"a{n}" for n in range(24)
    ]
    rows = []
    for film in range(45):
        year = pick.choice([None, 1973, 1974, 1975, 2005, 2006, 2007, 2021, 2023, 2025])
        for actor in pick.sample(
            actors, 9 if film < 2 else pick.choice([1, 1, 1, 2, 3, 4])
        ):
            figures = pick.choice([None, 2**31 - 1]), pick.choice(
                [None, 5.9, 6, 6.9, 7.1, 8, 9.3]
            )
            name, title = pick.choice(_NAMES), pick.choice(_NAMES)
            rows.append((name, actor, title, f"f{film}", year, *figures))
    rows += [("Solo", "alone", "Monologue", "solo", 1975, 1, 1.0)]
    return rows + pick.sample(rows, 10)


def _game_details(pick: random.Random) -> list[tuple]:
    minutes = [None, "", "34", "34:12", "34.000000:12", "0:00", "7.5:0.25"]
    minutes += ["DNP", "12:xx", "3:", "9\n"]
    rows = []
    for game in range(1, 26):
        league = range(-1, 12) if game % 2 else range(95, 104)
        for player in pick.sample(league, pick.randint(1, 8)):
            for _ in range(pick.choice([1, 1, 1, 2, 3])):
                team = pick.choice([1, 2, 10, 77])
                abbreviation = pick.choice([f"T{team % 9}"] * 4 + [None])
                name = pick.choice([f"P{player}"] * 7 + _NAMES)
                line = pick.choice([None, "F", "g", ""]), pick.choice(minutes)
                points = pick.choice([None, -31, 0, 10, 15, 21]), pick.choice([None, 3])
                rows.append((game, team, abbreviation, player, name, *line, *points))
    rows += [(1, 1, "T1", 500, None, None, "0:00", 4, None)]
    return rows + pick.sample(rows, 15)


def _games(pick: random.Random) -> list[tuple]:
    dates = [
        None,
        date(2021, 1, 5),
        date(2021, 1, 5),
        date(2021, 1, 6),
        date(2023, 3, 1),
    ]
    rows = []
    for game in range(3, 30):
        teams = pick.choice([1, 2, None]), pick.choice([10, 2, None])
        outcome = pick.choice([90, None]), 80, pick.choice([1, 0, 2, None])
        season = pick.choice([None, 2019, 2020, 2022, 2022, 2023])
        rows.append((game, *teams, *outcome, season, pick.choice(dates)))
    return rows


def edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Small tables that are dense in nulls, repeats, ties, conflicts and boundary values."""
    pick = random.Random(seed)
    events = _web_events(pick)
    devices = [
        (1, "OS", "phone", "Scan (x) Bot"),
        (2, None, "Phone", "Scan (xBot"),
        (3, "Unknown", None, None),
        (4, "(overall)", "", ""),
        (5, "OS", "tv", ") Bot) Bot"),
    ]
    teams = [
        (1, "T1", "Owls", "Easton", "Dome", 1950),
        (1, "T1", "Owls", None, "Arena", 1950),
        (2, None, "Elks", "Weston", None, None),
        (2, "T2", None, "Weston", "Hall", 1960),
        (10, "T1", 'The "Ten"', "", "Court\\", 1970),
        (11, "T3", "Idlers", "Norton", "Gym", 1980),
    ]
    return {
        "web_events": events,
        "web_event_imports": _imports(pick, events),
        "devices": devices + devices[:2],
        "player_seasons": _player_seasons(pick),
        "actor_films": _actor_films(pick),
        "games": _games(pick),
        "game_details": _game_details(pick),
        "teams": teams + teams[-2:],
    }


def get_file_mtimes(folder: str) -> dict[str, int]:
    """The data files below a folder with their modification times, to see what a job rewrote."""
    files = Path(folder).rglob("*.parquet")
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}
