"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from tidewell.functions.numeric import (
    half_away_cents_mean,
    round_half_away,
    to_cents,
)
from tidewell.functions.random import hashed_uniform
from tidewell.functions.text import (
    WHITE_SPACE,
    first_token,
    is_blank,
    strip_white_space,
    words,
)

__all__ = [
    "WHITE_SPACE",
    "first_token",
    "half_away_cents_mean",
    "hashed_uniform",
    "is_blank",
    "round_half_away",
    "strip_white_space",
    "to_cents",
    "words",
]
