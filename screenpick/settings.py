"""Configuration for content-based and hybrid scoring."""

from dataclasses import dataclass
from typing import Literal

from screenpick.functions.ratings import LIKE_THRESHOLD

DEFAULT_TOP_K = 10

# Floating-point sums depend on the order of addition, so they are rounded to these decimal places for ranking.
SCORE_DECIMALS = 6
SIMILARITY_DECIMALS = 9

# MLlib requires an iteration limit. This one is high enough that only the convergence tolerance stops training.
UNTIL_CONVERGED = 2**31 - 1


@dataclass(frozen=True)
class Settings:
    # Ratings at or above this threshold count as likes.
    like_threshold: float = LIKE_THRESHOLD
    # Use the frozen genre weights instead of computing IDF from the current catalogue.
    frozen_weights: bool = False
    # Added to every content score. Does not affect content rankings, but reduces the score's influence on the hybrid.
    offset: float = 101.0
    # "product" multiplies the two scores; "scaled" scales each to [0, 1] per user and averages them.
    # A missing score defaults to 1 for "product", and to 0 after scaling for "scaled".
    blend: Literal["product", "scaled"] = "product"


DEFAULT_SETTINGS = Settings()
FROZEN_WEIGHT_SETTINGS = Settings(frozen_weights=True)
