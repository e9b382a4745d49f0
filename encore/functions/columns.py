"""Scalar column expressions. All of them run inside the JVM and whole-stage codegen."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed msid: 36 characters of lower-case hex digits in 8-4-4-4-12 groups.
MSID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_track_id(mbid="recording_mbid", msid="recording_msid") -> Column:
    """The curated mbid when present, else the submitted msid.

    An empty-string mbid counts as present, so it becomes the id.
    """
    return F.coalesce(_col(mbid), _col(msid))


def raw_rating(num_listens="num_listens", total_listens="total_listens") -> Column:
    """Listens of a pair divided by the user's number of distinct tracks (can exceed 1)."""
    return F.try_divide(_col(num_listens).cast("double"), _col(total_listens).cast("double"))


def _beta(beta) -> Column:
    return beta.cast("double") if isinstance(beta, Column) else F.lit(float(beta))


def listen_ratio(num_listens="num_listens", num_unique_users="num_unique_users",
                 beta=10.0) -> Column:
    """Listens per distinct listener, damped by ``beta``; NULL when the divisor is 0.

    ``beta`` (a number or a column) may be negative, so scores can be negative too.
    """
    return F.try_divide(_col(num_listens).cast("double"),
                        _col(num_unique_users).cast("double") + _beta(beta))


def damped_popularity(sum_rating="sum_rating", num_raters="num_raters",
                      beta=60000.0) -> Column:
    """Total scaled rating over raters plus ``beta``; NULL when the divisor is 0."""
    return F.try_divide(_col(sum_rating).cast("double"),
                        _col(num_raters).cast("double") + _beta(beta))


def recommended_ids(recommendations="recommendations", field: str = "item") -> Column:
    """Item ids of an array of (item, score) structs, in list order."""
    return F.transform(_col(recommendations), lambda r: r[field])


def is_wellformed_msid(msid="recording_msid") -> Column:
    """True when the msid is lower-case UUID text with no surrounding white space."""
    return _col(msid).rlike(MSID_PATTERN)


def seeded_hash(seed: int, *cols) -> Column:
    """A 64-bit hash of ``seed`` and the given columns.

    It depends only on the values, never on file layout or partitioning, so any
    recomputation of a task gives the same result.
    """
    return F.xxhash64(F.lit(f"encore-seed:{seed}"), *[_col(c) for c in cols])


def seeded_uniform(seed: int, *cols) -> Column:
    """A pseudo-random double in [0, 1) derived from ``seeded_hash``."""
    return (F.shiftrightunsigned(seeded_hash(seed, *cols), 11).cast("double")
            / F.lit(float(1 << 53)))


def round_half_up_share(fraction: float, n) -> Column:
    """round-half-up(fraction * n) computed in decimal arithmetic, as a long."""
    frac = F.lit(Decimal(repr(float(fraction)))).cast("decimal(20,12)")
    return F.round(frac * _col(n).cast("decimal(20,0)"), 0).cast("long")


def dot_product(a, b) -> Column:
    """Dot product of two float arrays in double precision, summed left to right.

    NULL when either array is NULL or their lengths differ.
    """
    a, b = _col(a), _col(b)
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    total = F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.when(F.size(a) == F.size(b), total)


def utc_date(timestamp) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(_col(timestamp)) / F.lit(86400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
