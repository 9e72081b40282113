"""A small synthetic dataset that covers edge cases found in production data.

One user accounts for a third of the ratings, one row has hundreds of duplicates, ids exceed double
precision, every column has nulls, and the raw text lines are deliberately malformed.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from halfstar.sources.tables import SCHEMAS
from tests.helpers import make_arrow_table

LARGE_ID = 2**60
USER_IDS = [*range(-2, 60), LARGE_ID + 1, LARGE_ID + 2]
MOVIE_IDS = [*range(-1, 70), LARGE_ID + 1, LARGE_ID + 2]
GENRES = [
    "Music",
    "Musical",
    "Drama",
    "drama",
    " Drama",
    "Épopée",
    "Sci-Fi (old)",
    "a.*",
    "😀",
    "",
]
NEW_YEARS_EVE_NOON = 1_293_796_800

EDGE_CASE_TITLES = [
    None,
    "",
    "Twin (1990)",
    "Twin (1990)",
    "twin (1990)",
    "\N{IDEOGRAPHIC SPACE}Padded ( 1991 )\N{NO-BREAK SPACE}\t",
    "Range (1995-1999)",
    "Stuck(1990)",
    " (1990)",
    "Future (2031)",
]
EDGE_CASE_RATING_LINES = [
    "",
    " \t",
    "::::::",
    "user::movie::stars::time",
    "1,2,3,4",
    "1::2",
    "1::2:::4::1300000000",
    " 0012 ::+3.0::35e-1::1.3e9\t",
    "7.9::-0.9::.5::5.::extra",
    '"1"::2::NaN::NA',
    "9223372036854775808::2::1e999::2200000000",
    "3::4::3.5::1300000000",
    "3::4::3.7::1300000000",
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "id::name::kinds",
    "5",
    "6::No genres (1999)",
    "7::A::B (1999)::Drama",
    " 8 ::Corrected (2001)::|",
    "900::New (2002)::(no genres listed)",
]


def write_data_folder(data_dir: Path) -> str:
    rng = random.Random(7)
    movies = _movies(rng)
    rating_lines = [
        *map(_format_line, _generate_ratings(rng, 1200)),
        *EDGE_CASE_RATING_LINES,
    ]
    movie_lines = [
        *map(_format_line, movies[:40] + _movies(rng)[35:]),
        *EDGE_CASE_MOVIE_LINES,
    ]
    ratings = _generate_ratings(rng, 1500)
    cold_start_ratings = [(99, 1, 3.0, 0), (1, 99, 3.0, None)]
    tables = {
        "movies": movies,
        "ratings": ratings,
        "test_ratings": [
            *_generate_ratings(rng, 300),
            *ratings[:20],
            *cold_start_ratings,
        ],
        "rating_lines": [
            (n, f"file{n % 3}", line) for n, line in enumerate(rating_lines)
        ],
        "movie_lines": list(enumerate(movie_lines)),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _movies(rng: random.Random) -> list[tuple]:
    titles = EDGE_CASE_TITLES + [
        f"Film {n} ({rng.randint(1940, 2012)})" for n in MOVIE_IDS
    ]
    genres = [None, "(no genres listed)"] + [
        "|".join(rng.choices(GENRES, k=rng.randint(0, 3))) for _ in MOVIE_IDS
    ]
    rng.shuffle(genres)
    return list(
        zip(
            [movie_id for movie_id in MOVIE_IDS if movie_id != 13] + [500],
            titles,
            genres,
        )
    )


def _generate_ratings(rng: random.Random, size: int) -> list[tuple]:
    def generate_row() -> tuple:
        user_id = 0 if rng.random() < 1 / 3 else rng.choice(USER_IDS)
        if rng.random() < 0.05:
            user_id = rng.randint(1000, 9999)
        rating = rng.choice([n / 2 for n in range(1, 11)] * 9 + [0.0, 3.7, 4.25, 8.0])
        ts = NEW_YEARS_EVE_NOON + rng.choice(
            [0, -1, *rng.sample(range(-(10**8), 10**8), 9)]
        )
        values = (user_id, rng.choice(MOVIE_IDS), rating, ts)
        return tuple(None if rng.random() < 0.03 else value for value in values)

    return [generate_row() for _ in range(size)] + [(5, 5, 4.0, NEW_YEARS_EVE_NOON)] * (
        size // 4
    )


def _format_line(row: tuple) -> str:
    return "::".join("" if value is None else str(value) for value in row)
