"""Scalar predicates and conversions that never fail on invalid values, even in ANSI mode.

Columns are passed by name. The expressions use SQL strings because the loader rebuilds them for
every batch, and a SQL string takes one JVM call whereas each Column operator takes several.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive epoch-second bounds for the years 1 to 9999.
MIN_EPOCH_SECOND = -62_135_596_800
MAX_EPOCH_SECOND = 253_402_300_799

SECONDS_PER_DAY = 86_400

# Stores any double from 1 to 5 at full precision, so rating sums can be subtracted exactly.
RATING_DECIMAL_TYPE = "decimal(28,16)"


def is_blank(col_name: str) -> Column:
    """Return true for null, empty or space-only strings."""
    return F.expr(f"coalesce(trim({col_name}) = '', true)")


def is_finite(col_name: str) -> Column:
    """Return false for NaN and infinities. Uses a range check for Parquet predicate pushdown."""
    return F.col(col_name).between(-sys.float_info.max, sys.float_info.max)


def vertex_id(label: str, key_col: str) -> Column:
    """Build a globally unique vertex id from a label and key. Returns null if the key is null."""
    return F.expr(f"concat('{label}:', {key_col})")


def extract_vertex_key(label: str, id_col: str) -> Column:
    """Return the key of a vertex id, or null if its label differs. Keys may contain colons."""
    return F.expr(
        f"if(startswith({id_col}, '{label}:'), substr({id_col}, {len(label) + 2}), NULL)"
    )


def epoch_timestamp(seconds_col: str) -> Column:
    """Convert epoch seconds to a timestamp. Returns null outside the years 1 to 9999."""
    in_range = (
        f"{seconds_col} >= {MIN_EPOCH_SECOND} AND {seconds_col} <= {MAX_EPOCH_SECOND}"
    )
    return F.expr(f"timestamp_seconds(if({in_range}, {seconds_col}, NULL))")


def utc_year(timestamp_col: str) -> Column:
    """Extract the UTC year from a timestamp, regardless of the session time zone."""
    epoch_day = f"int(floor(unix_seconds({timestamp_col}) / {SECONDS_PER_DAY}))"
    return F.expr(f"year(date_from_unix_date({epoch_day}))")


def helpful_vote_ratio(votes_col: str) -> Column:
    """Divide helpful votes by total votes. Returns null if either is missing or the total is 0."""
    return F.expr(f"try_divide(get({votes_col}, 0), get({votes_col}, 1))")


def valid_rating_or_null(rating_col: str) -> Column:
    """Replace ratings outside the range 1 to 5 with null so that aggregates ignore them."""
    return F.expr(f"if({rating_col} >= 1 AND {rating_col} <= 5, {rating_col}, NULL)")


def null_to_zero(column: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(column, F.lit(0))
