"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be shipped to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def fits_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``small`` holds at most ``max_rows`` rows; each task sends only its count."""
    return small.count() <= max_rows


def join_null_safe(left: DataFrame, right: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join on the columns ``on``, which appear once in the result; a null key equals a null key."""
    match = {name: f"_match_{name}" for name in on}
    renamed = right.select(*[F.col(name).alias(match.get(name, name)) for name in right.columns])
    condition = reduce(Column.__and__, [F.col(name).eqNullSafe(F.col(match[name])) for name in on])
    joined = left.join(renamed, condition, how)
    if how == "full_outer":
        joined = joined.withColumns({name: F.coalesce(name, match[name]) for name in on})
    return joined.drop(*match.values())


def join_small(
    large: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    row_bound: int | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``small`` into ``large``, broadcasting it when its size is proven small.

    ``row_bound`` is an upper bound on ``small``'s rows that the caller has
    already established (for example one row per segment, with the segments
    counted); without it, or when it is too loose, the rows are counted
    here.  Beyond ``max_rows`` the join is left to the planner (a shuffled
    join, which adaptive execution may still turn into a broadcast at run
    time).  With ``null_safe``, ``on`` is a list and null keys match.
    """
    proven = row_bound is not None and row_bound <= max_rows
    if proven or fits_broadcast(small, max_rows):
        small = F.broadcast(small)
    if null_safe:
        return join_null_safe(large, small, on, how)
    return large.join(small, on=on, how=how)
