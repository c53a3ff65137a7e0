"""Column expressions and table helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.session import stored

__all__ = ["ascii_lower", "join_groups", "join_side", "let", "row_mark", "stored"]

# Words are runs of anything but these six ASCII white-space characters.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# Most rows that are sent to every executor, after counting them.
BROADCAST_ROWS = 500_000
# Most elements of a list column in such rows: a few hundred MB of pairs of numbers.
BROADCAST_ELEMENTS = 16_000_000

# Groups with more than 1 / HOT_SHARE of all rows are hot; there are fewer than HOT_SHARE of them.
HOT_SHARE = 10_000
HOT_LEAST = 200


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also when ``body`` uses it within lambdas."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def row_mark(id_column: str, *columns: str) -> Column:
    """What tells rows apart for a verdict on ``columns``, also where ids are null or repeated. Rows with an id come first."""
    content = [part for c in columns for part in (F.col(c), F.lit(0))]  # the numbers mark where a null is left out
    return F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.xxhash64(*content).alias("content"))


def join_side(df: DataFrame, rows: int = BROADCAST_ROWS, lists: str | None = None) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``rows`` rows, else as it is.

    With a list column ``lists``, its elements are bounded too. Meant for narrow
    tables that are already stored, so that counting is cheap.
    """
    if lists is None:
        return F.broadcast(df) if df.count() <= rows else df
    n_rows, n_elements = df.agg(F.count(F.lit(1)), F.sum(F.size(lists).cast("long"))).first()
    return F.broadcast(df) if n_rows <= rows and (n_elements or 0) <= BROADCAST_ELEMENTS else df


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` with the columns of their group. ``groups`` has one row per group, and in ``size`` its number of rows.

    The few hot groups are sent to all tasks, so that their many rows stay where they
    are. All others meet their rows by a shuffle. Both tables should be stored, as each is read twice.
    """
    limit = max(HOT_LEAST, (groups.agg(F.sum(size)).first()[0] or 0) // HOT_SHARE)
    hot, others = groups.where(F.col(size) > limit).drop(size), groups.where(F.col(size) <= limit).drop(size)
    spread = rows.join(F.broadcast(hot), keys)
    return spread.unionByName(rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti").join(others, keys))
