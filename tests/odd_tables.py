"""Small input tables covering edge cases and dirty data. All rows, including the malformed lines, are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from screenpick.sources.lines import MOVIE_HEADER, RATING_HEADER

GUEST = 0
HIT = 7
BIG_USER = 2**40
BIG_MOVIE = 2**33

# A Sunday evening that also ends a year, so that weeks and years depend on the time zone.
NEW_YEARS_EVE = datetime(2023, 12, 31, 23, 0, tzinfo=UTC)

_RATING_VALUES = [half_stars / 2 for half_stars in range(1, 11)]
_GENRES = ["Action", "Comedy", "Drama", "Horror", "Sci-Fi", "IMAX"]

_EDGE_CASE_MOVIES = [
    (31, None, None),
    (32, "", ""),
    (33, "Twice", "Drama|Drama"),
    (34, "Gaps", "|Comedy||Action|"),
    (35, 'Quoted "Title", The', "comedy|Horror |Children's"),
    (36, "映画", "(no genres listed)"),
    (37, "Big screen", "IMAX"),
    (BIG_MOVIE, "Big id", "Western"),
]
_UNRATED_MOVIES = [
    (50, "New", "Action|Drama"),
    (51, "New", "Drama|Action"),
    (52, "New", "Musical"),
    (53, "New", "|"),
]

_EDGE_CASE_RATING_LINES = [
    "",
    RATING_HEADER,
    "1,2",
    "1;2;3.0;4",
    " 1,2,3.0,4",
    '1,"2,3.0,4',
    "1234567890123456789,2,3.0",
    "١,2,3.0",
    "1,2,",
    "1,2,3.",
    "1,2,.5",
    "1,2,3.3,4",
    "1,2,5.5,4",
    "1,2,0.0,4",
    "1,2,NaN,4",
    "1,2,3.0 ",
    "007,0031,4",
    "2,3,4.50,1700000000,web",
    "2,4,4.5,1700000000000",
    "2,5,0.5,",
    "2,6,5.0,-5",
    "3,999,2.5,0",
    "4,5,1.0," + "x" * 5_000,
]

_EDGE_CASE_MOVIE_LINES = [
    "",
    "60",
    "60,No genres field",
    "m60,Bad id,Drama",
    ",No id,Drama",
    "61,,",
    '62,"",Drama',
    '63,",Drama',
    '64,"A ""quoted"", comma",Action||Action',
    "65,Unquoted, comma,Comedy|",
    '66,Say ""this"",Horror',
    "1,First listing,Western",
    "001,Last listing,War|Drama",
    "33,Twice,Drama",
    "34,Gaps,Action|Comedy",
    "31,,",
    "32,,",
]

_EDGE_CASE_SCORE_LINES = [
    "",
    "1\t2",
    "1:2\t3.0",
    "1 2 3.0",
    "\t2,3.0",
    "1\tm2,3.0",
    "1\t2,",
    "1\t2,NaN",
    "1\t2,-Infinity",
    "1\t2,1e999",
    "1\t2,+3.0",
    "1\t2,3.0d",
    "1\t2,3.0 ",
    "1,3\t1.0E7",
    "001\t004,2e-3,rerun",
    "2\t5,0",
    "2\t6,-12.5",
    "2\t6,-12.5",
    "900\t1,5.0",
    "901\t1,5.0",
    "901\t2,5.0",
]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    movies = [
        (n, f"Movie {n}", "|".join(rng.sample(_GENRES, rng.randint(1, 3))))
        for n in range(1, 31)
    ] + _EDGE_CASE_MOVIES
    movie_ids = [movie[0] for movie in movies] + [999]
    ratings = _generate_ratings(
        rng, [*range(1, 50), BIG_USER], movie_ids, most=18
    ) + _generate_edge_case_ratings(rng, movie_ids)
    updates = (
        _generate_ratings(rng, range(35, 60), [*movie_ids, 50], most=6)
        + rng.sample(ratings, 30)
        + [(2, 1, None, None)]
    )
    rng.shuffle(ratings)
    movie_lines = [
        MOVIE_HEADER,
        *(f"{n},{title},{genres}" for n, title, genres in movies[:26]),
        *_EDGE_CASE_MOVIE_LINES,
    ]
    rating_lines = [
        f"{u},{m},{r},{int(ts.timestamp()) if ts else ''}"
        for u, m, r, ts in ratings[:300]
    ]
    return {
        "ratings": ratings,
        "rating_updates": [(*row, rng.randint(1, 9)) for row in updates],
        "rating_lines": _assign_file_names(rng, rating_lines + _EDGE_CASE_RATING_LINES)
        + [("header only", RATING_HEADER)],
        "content_score_lines": _score_lines(
            rng, movie_ids, lambda: 101 + rng.randint(-9, 9) / 7
        ),
        "collab_score_lines": _score_lines(
            rng, movie_ids, lambda: rng.randint(1, 40) / 2
        ),
        "movies": movies + _UNRATED_MOVIES,
        "movie_lines": rng.sample(list(enumerate(movie_lines)), len(movie_lines)),
        "movie_tags": _generate_tags(rng, movie_ids),
        "movie_links": [(n, f"{n:07d}", n % 4 or None) for n in range(3, 60)],
        "target_users": [
            (user,)
            for user in [
                GUEST,
                1,
                1,
                *range(2, 40, 3),
                70,
                72,
                73,
                74,
                BIG_USER,
                5_000,
                5_001,
            ]
        ],
        "offered_movies": [
            (movie,)
            for movie in [1, 1, *range(2, 38, 2), 31, 50, 53, 801, 999, BIG_MOVIE]
        ],
    }


def _generate_timestamp(rng: random.Random) -> datetime | None:
    offset = timedelta(
        days=rng.choice([-700, -300, 0, 0, 0, 9]), minutes=10 * rng.randint(0, 20)
    )
    return NEW_YEARS_EVE + offset if rng.random() < 0.95 else None


def _generate_ratings(
    rng: random.Random, user_ids, movie_ids: list[int], most: int
) -> list[tuple]:
    """Generate ratings skewed towards the first movies, with duplicate (user, movie) pairs."""
    weights = [8 if index < 6 else 1 for index in range(len(movie_ids))]
    return [
        (
            user,
            movie,
            rng.choice(_RATING_VALUES + _RATING_VALUES[5:]),
            _generate_timestamp(rng),
        )
        for user in user_ids
        for movie in [HIT, *rng.choices(movie_ids, weights, k=rng.randint(1, most))]
    ]


def _generate_edge_case_ratings(
    rng: random.Random, movie_ids: list[int]
) -> list[tuple]:
    now = NEW_YEARS_EVE
    later = NEW_YEARS_EVE + timedelta(days=30)
    guest_ratings = [
        (GUEST, movie, rng.choice(_RATING_VALUES), _generate_timestamp(rng))
        for movie in movie_ids[2:] * 4
    ]
    invalid = [
        (1, HIT, rating, later)
        for rating in (None, float("nan"), float("inf"), 0.0, -1.0, 3.3, 5.5)
    ]
    timestamp_ties = [
        (2, 1, 1.0, later),
        (2, 1, 4.0, later),
        (2, 1, 4.0, later),
        (2, 1, 5.0, None),
    ]
    pre_epoch = [
        (3, 30, 5.0, None),
        (3, 30, 1.0, datetime(1960, 1, 1, 0, 0, 0, 1, tzinfo=UTC)),
    ]
    disconnected = [
        (70, 800, 4.0, now),
        (71, 800, 2.5, now),
        (71, 801, 3.0, now),
        (72, 802, 5.0, None),
    ]
    without_profile = [(73, 31, 4.0, now), (74, 1, None, now)]
    return (
        guest_ratings
        + invalid
        + timestamp_ties
        + pre_epoch
        + disconnected
        + without_profile
    )


def _assign_file_names(rng: random.Random, lines: list[str]) -> list[tuple]:
    return [(rng.choice(["a.csv", "007", "", "_é /=%+.csv"]), line) for line in lines]


def _score_lines(
    rng: random.Random, movie_ids: list[int], generate_score
) -> list[tuple]:
    pairs = [
        (user, movie)
        for user in [*range(12), BIG_USER]
        for movie in rng.choices(movie_ids, k=25)
    ]
    lines = [
        f"{user}\t{movie},{generate_score()}" for user, movie in pairs
    ] + _EDGE_CASE_SCORE_LINES
    return _assign_file_names(rng, rng.sample(lines, len(lines)))


def _generate_tags(rng: random.Random, movie_ids: list[int]) -> list[tuple]:
    tags = [*"abcdefghijkl", "Dark", " dark ", "\tdark", "DÉJÀ", "déjà", "deja", "映画"]
    tags += ['a, "b"', "z" * 3_000, "", " "]
    skewed_movie_ids = movie_ids[:3] * 10 + movie_ids[10:]
    return [
        (
            rng.randint(0, 9),
            rng.choice(skewed_movie_ids),
            rng.choice([*tags, None]),
            _generate_timestamp(rng),
        )
        for _ in range(300)
    ]
