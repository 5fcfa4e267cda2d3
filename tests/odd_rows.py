"""Edge-case rows for every table. All rows are synthetic, and malformed values are intentional."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from scorepath.sources.schemas import TABLE_SCHEMAS

INT_MAX = 2**31 - 1
INT_MIN = -(2**31)
LONG_MAX = 2**63 - 1


def make_trip(
    ride_id,
    src,
    dst,
    started="2021-12-10 08:00:00",
    ended="2021-12-10 08:10:00",
    **overrides,
):
    """Build a raw trip row. Station names default to their IDs; ``overrides`` sets columns by name."""
    row = {
        "ride_id": ride_id,
        "started_at": started,
        "ended_at": ended,
        "start_station_id": src,
        "end_station_id": dst,
    }
    row |= {"start_station_name": src, "end_station_name": dst, **overrides}
    return tuple(row.get(name) for name in TABLE_SCHEMAS["trips"].names)


def make_match_row(name, kills="1", date="2021-12-10 10:00:00", **overrides):
    """Build a raw match row with valid numeric defaults; ``overrides`` sets columns by name."""
    row = {
        "match_id": "m",
        "team_id": "1",
        "game_size": "50",
        "team_size": "1",
        "team_placement": "1",
    }
    row |= {"player_assists": "0", "player_dmg": "0", "player_dist_walk": "1"}
    row |= {"player_name": name, "player_kills": kills, "match_date": date, **overrides}
    return tuple(row.get(column) for column in TABLE_SCHEMAS["match_stats"].names)


def _make_station_trip(ride_id, station_id, name, latitude, longitude):
    return make_trip(
        ride_id,
        station_id,
        None,
        start_station_name=name,
        start_lat=latitude,
        start_lng=longitude,
    )


_TIMES = [
    ("2021-12-05 00:00:00", "2021-12-25 00:00:00"),
    ("2021-12-04 23:59:59", "2021-12-05 00:00:00"),
    ("2021-12-24 23:59:59", "2021-12-25 00:00:01"),
    ("2021-12-26 00:00:00", "2021-12-06 00:00:00"),
    ("2021-12-9 7:0:0", "10-12-2021"),
    ("2021-3-14 2:30:00", "2021-11-7 1:30:00"),
    ("1-1-1500", "9999-12-31 23:59:59"),
    ("1969-12-31 23:30:00", "1970-01-01 00:30:00"),
    ("2021-02-30 10:00:00", "2021-12-10 25:00:00"),
    (" 2021-12-10 08:00:00", "2021-12-10 08:00:00\n"),
    ("2021-12-10", "2021-12-10 08:00:00.5"),
    ("", "2021-12-10 08:00:00"),
    ("2021-12-10 08:00:00", None),
    ("2021-12-10 08:00:00", "2021-12-10 08:00:00"),
]

_NUMBERS = [
    "12.9",
    "-0.9",
    " 3 ",
    "+4",
    "1e2",
    ".5",
    "5.",
    "2147483647.5",
    "2147483648",
    "-2147483648",
    "1e999",
]
_INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "1,5",
    "1_0",
    "٣",
    "--1",
    "e5",
]

_FILE_LINES = {
    "movies.dat": [
        '900001::"Open quote::Comedy',
        "900001::Same id, other title::Comedy|Comedy|",
        "900001::Same id, other title::Heist",
        "900002::::",
        "900003::Colon:::Comedy",
        "+900004:: padded ::Cape-et-Épée",
        "::No id::Comedy",
        " 7::Padded id::Comedy",
        "9223372036854775808::Too large::Comedy",
        "1::Too::many::fields",
        "",
    ],
    "users.dat": [
        "1::F::1::1::00501",
        "1::M::::::",
        "900001::::-1::+2::0",
        "2::F::2147483648::1::x",
        "::F::x::1::1",
    ],
    "ratings.dat": [
        "1::900001::5::1700000000",
        "1::900001::5::1700000000",
        "900001::900002::::",
        "900001::900003::-2147483648::9223372036854775807",
        "900001::900001::1::100",
        "900002::900001::1::101",
        "900002::900002::5::",
        "1::900001::4.0::1",
        "1::::4::1",
    ],
    "Movies.dat": ["1::Wrong case::Comedy"],
    "": ["nameless"],
}

_REVIEWS = [
    "{'item_id': 'a', 'recommend': True, 'review': 'a \"fine\" game'}",
    "{'item_id': 'b', 'recommend': False, 'review': \"it's dull\"}",
    "{'item_id': '', 'recommend': 'True', 'review': ' ok 🙂 '}",
    "{'recommend': None, 'review': 'a\\nb \\\\'}",
    "{'item_id': 'a', 'recommend': True, 'review': '}, {'}",
    "{'item_id': 'c', 'recommend': True, 'review': 'says \"review\": \"twice\" here'}",
    "{'item_id': 'c', 'recommend': True, 'review': 'x\"} y'}",
    "{'review': 'first', 'item_id': 'a', 'recommend': True}",
    "{'item_id': 7, 'recommend': True, 'review': ''}",
    "{'extra': [1, {'item_id': 2}], 'item_id': 'd', 'recommend': True, 'posted': ''}",
    "{}",
    "null",
]

_REVIEW_LINES = [
    *(f"{{'user_id': 'odd', 'reviews': [{review}]}}" for review in _REVIEWS),
    f"{{'user_id': '', 'reviews': [{', '.join(_REVIEWS[:6])}]}}",
    f"  {{'reviews': [{_REVIEWS[0]}]}}  ",
    f"{{'user_id': 'tail', 'reviews': [{_REVIEWS[0]}]}} tail",
    f"[{{'user_id': 'list', 'reviews': [{_REVIEWS[0]}]}}]",
    "{'user_id': 'text', 'reviews': 'none'}",
    "{}",
    "{}{}",
    " ",
]

EDGE_CASE_ROWS = {
    "movies": [
        (900001, "Velmora Lantern, The (1987)", "Comedy|Comedy|"),
        (900002, None, None),
        (900003, "", ""),
        (900004, "Only null ratings", "Comedy|Lonely"),
        (900005, "Unrated", "\U0001f3ac|～"),
        (-1, "Negative id", "all| Comedy"),
        (LONG_MAX, "Largest id", "Comedy"),
    ],
    "movie_users": [
        (900001, None, None, None, None),
        (900002, "", -1, 0, ""),
        (900003, "F", 1, 1, "0"),
        (-5, "M", 1, 1, ""),
    ],
    "ratings": [
        *[(900001, 900001, 5, 100)] * 3,
        (900001, 900001, 2, 100),
        (900002, 900001, 3, 100),
        (900001, 900002, INT_MAX, -1),
        (900002, 900002, INT_MAX, None),
        (900002, 900003, INT_MIN, 253402300800),
        (900003, 900004, None, 253402300799),
        (1, -1, 3, LONG_MAX),
        (1, LONG_MAX, None, 0),
        (900001, LONG_MAX, 4, 253402300799),
        (None, 900001, 5, 1),
        (900001, None, 5, 1),
        (None, None, None, None),
        (777777, 777777, 0, 1),
        (777777, 900001, 6, 1),
    ],
    "rating_file_lines": [
        (10**12 + 7 * index, *line)
        for index, line in enumerate(
            (name, line) for name, lines in _FILE_LINES.items() for line in lines
        )
    ],
    "trips": [
        *(
            make_trip(f"time{index}", "JC013", f"T{index % 3}", *times)
            for index, times in enumerate(_TIMES)
        ),
        *(
            _make_station_trip(f"number{n}", f"N{n}", "Numbers", text, "0")
            for n, text in enumerate(_NUMBERS + _INVALID_NUMBERS)
        ),
        *(
            _make_station_trip(
                f"spot{index}", f"S{index}", f"Spot {index % 2}", "10", "10"
            )
            for index in range(4)
        ),
        _make_station_trip("alias", "S0", "Spot 1", "10.0", "1e1"),
        _make_station_trip("zero", "Z+", "Zero", "0", "0"),
        _make_station_trip("minus zero", "Z-", "Zero", "-0.0", "-0"),
        _make_station_trip("east", "E", "Date line", "0", "179.999"),
        _make_station_trip("west", "W", "Date line", "0", "-179.999"),
        _make_station_trip("pole a", "P1", "Pole", "90", "0"),
        _make_station_trip("pole b", "P2", "Pole", "90", "120"),
        _make_station_trip("half a", "H", "Half", None, "1"),
        _make_station_trip("half b", "H", "Half", "2", None),
        _make_station_trip("wide a", "U", "\U0001f6b2", "5", "5"),
        _make_station_trip("wide b", "U", "～", "6", "6"),
        *[
            make_trip(
                "twice",
                "",
                " JC013",
                start_station_name='Line\nbreak, "quoted"',
                end_station_name="unknown",
            )
        ]
        * 2,
        make_trip("nameless", "X", "X", start_station_name=None, end_station_name=None),
        make_trip("#nowhere", None, None),
    ],
    "match_stats": [
        *(
            make_match_row("numbers", text, player_dist_walk=text, team_placement=text)
            for text in _NUMBERS + _INVALID_NUMBERS
        ),
        *(
            make_match_row(name, player_dist_walk=walk)
            for name in (None, "", " ")
            for walk in ("0", "4.2E-3", "NaN", None)
        ),
        *(make_match_row("times", date=times[0]) for times in _TIMES),
        *(
            make_match_row("pauses", date=f"2021-12-10 {time}")
            for time in ("10:00:00", "10:30:00", "11:00:01", "11:00:01")
        ),
        *[
            make_match_row(
                "huge",
                str(INT_MAX),
                player_assists=str(INT_MAX),
                team_placement=str(INT_MIN),
                team_id="2",
            )
        ]
        * 4,
        make_match_row('line\r\nbreak, "quoted"', match_id=None),
        make_match_row("unscored", None, team_id="3"),
        (None,) * len(TABLE_SCHEMAS["match_stats"]),
    ],
    "review_lines": [(-index - 1, line) for index, line in enumerate(_REVIEW_LINES)],
    "social_nodes": [
        (name,)
        for name in ("", " ", "\U0001f600", "～", "r1", "r2", "r3", "tail", "alone")
    ],
    "social_edges": [
        *(
            (src, dst, None)
            for src, dst in [
                ("", " "),
                (" ", ""),
                ("\U0001f600", "～"),
                ("alone", "alone"),
            ]
        ),
        *(
            (src, dst, "x")
            for src, dst in [
                ("r1", "r2"),
                ("r2", "r3"),
                ("r3", "r1"),
                ("r3", "tail"),
                ("r1", "r2"),
            ]
        ),
        ("tail", "", "x"),
        ("r1", "stranger", "x"),
        (None, "r1", "x"),
    ],
    "transport_nodes": [
        (name, None, None, None) for name in ("", "i1", "i2", "i3", "alone")
    ],
    "transport_edges": [
        *(
            (src, dst, None, INT_MAX)
            for src, dst in [
                ("", "i1"),
                ("i2", "i1"),
                ("i2", "i3"),
                ("i3", ""),
                ("i1", ""),
            ]
        ),
        *(("i1", "alone", "x", cost) for cost in (0, -1, None)),
        ("i1", "i1", "x", 1),
        ("i1", None, "x", 1),
        ("i1", "stranger", "x", 1),
    ],
}
_KEY_COLUMNS = {
    "ratings": ["user_id", "movie_id"],
    "trips": ["start_station_id", "end_station_id", "end_station_name"],
    "match_stats": ["player_name", "match_id"],
    "review_lines": ["line"],
    "social_edges": ["src", "dst"],
    "transport_edges": ["src", "dst"],
}


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_with_edge_case_rows(source_dir: str, output_dir: Path) -> str:
    """Copy the tables from ``source_dir`` to ``output_dir``, appending the edge-case rows to each."""
    for name, rows in EDGE_CASE_ROWS.items():
        edge_cases = to_arrow_table(name, rows)
        source_table = pq.read_table(f"{source_dir}/{name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for name in TABLE_SCHEMAS:
        pq.write_table(to_arrow_table(name, []), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_with_hot_keys(source_dir: str, output_dir: Path) -> str:
    """Copy the tables with added skew, setting a third of each key column to its most frequent value."""
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        for key_index, column in enumerate(_KEY_COLUMNS.get(name, [])):
            counts = table[column].drop_null().value_counts()
            hot_key = counts.field("values")[counts.field("counts").to_numpy().argmax()]
            skewed_values = pc.if_else(
                np.arange(len(table)) % 3 == key_index % 2, hot_key, table[column]
            )
            table = table.set_column(
                table.column_names.index(column), column, skewed_values
            )
        if name == "trips":
            table = table.set_column(
                0, "ride_id", pa.array(map(str, range(len(table))))
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
