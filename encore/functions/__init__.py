"""Column expressions shared by the operators."""

from encore.functions.columns import (
    canonical_track_id, raw_rating, listen_ratio, damped_popularity, recommended_ids,
    is_wellformed_msid, seeded_hash, seeded_uniform, round_half_up_share, dot_product,
    utc_date, MSID_PATTERN,
)

__all__ = [
    "canonical_track_id", "raw_rating", "listen_ratio", "damped_popularity",
    "recommended_ids", "is_wellformed_msid", "seeded_hash", "seeded_uniform",
    "round_half_up_share", "dot_product", "utc_date", "MSID_PATTERN",
]
