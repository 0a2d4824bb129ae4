"""Genre parsing and the fixed genre vocabulary with its frozen IDF weights."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    log,
    map_from_arrays,
    split,
    try_element_at,
)

# Inverse frequency of each genre in a 40,000-movie catalogue (total movies / movies in the genre).
# Its logarithm is the genre's frozen IDF weight.
GENRE_RARITY = {
    "Action": 7,
    "Adventure": 13,
    "Animation": 24,
    "Children": 21,
    "Comedy": 3,
    "Crime": 10,
    "Documentary": 11,
    "Drama": 2,
    "Fantasy": 20,
    "Film-Noir": 114,
    "Horror": 10,
    "Musical": 37,
    "Mystery": 19,
    "Romance": 7,
    "Sci-Fi": 16,
    "Thriller": 6,
    "War": 27,
    "Western": 41,
    "(no genres listed)": 19,
}
GENRE_VOCABULARY = tuple(GENRE_RARITY)

# Labels that do not describe a movie's content.
NON_GENRE_LABELS = ("IMAX", "(no genres listed)")


def genre_tokens(genres: Column | str) -> Column:
    """Split pipe-delimited genres into non-empty tokens, without normalizing or deduplicating. Null gives an empty array."""
    return array_remove(split(coalesce(genres, lit("")), r"\|"), "")


def vocabulary() -> Column:
    """Return the genre vocabulary as an array column."""
    return genre_tokens(lit("|".join(GENRE_VOCABULARY)))


def frozen_idf(genre: Column | str) -> Column:
    """Return a genre's frozen IDF weight, or 0 for an out-of-vocabulary token."""
    rarity_by_genre = map_from_arrays(vocabulary(), lit(list(GENRE_RARITY.values())))
    return coalesce(log(try_element_at(rarity_by_genre, genre)), lit(0.0))
