"""Column expressions used by the operators."""

from favorank.functions.ordering import favourite_key, id_text, seeded_tie
from favorank.functions.ratings import (
    invalid_reason,
    is_finite,
    is_on_scale,
    is_positive_valid,
    is_valid,
    parse_rating_text,
    rating_class,
    valid_or_null,
)

__all__ = [
    "favourite_key",
    "id_text",
    "invalid_reason",
    "is_finite",
    "is_on_scale",
    "is_positive_valid",
    "is_valid",
    "parse_rating_text",
    "rating_class",
    "seeded_tie",
    "valid_or_null",
]
