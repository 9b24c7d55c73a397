"""Column predicates shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_score(p: Column | str) -> Column:
    """A probability that can be compared: neither NULL nor NaN.

    ``NaN >= 0.3`` is true in Spark, so NaN must be rejected explicitly.
    """
    c = col(p)
    return c.isNotNull() & ~F.isnan(c)


def score_rank_key(p: Column | str) -> Column:
    """The probability with NULL and NaN mapped to NULL, to sort them lowest."""
    c = col(p)
    return F.when(usable_score(c), c)


def non_empty(c: Column | str) -> Column:
    """Not NULL and not the empty string; no trimming, so a single space passes."""
    x = col(c)
    return x.isNotNull() & (x != F.lit(""))


def is_success(status: Column | str) -> Column:
    """A 2xx provider status; NULL (the call raised) is not a success."""
    s = col(status)
    return F.coalesce(s.between(200, 299), F.lit(False))


def is_server_error(status: Column | str) -> Column:
    """A 5xx provider status; NULL is not a server error."""
    s = col(status)
    return F.coalesce(s.between(500, 599), F.lit(False))


def count_where(cond: Column) -> Column:
    """Rows for which ``cond`` is true, as a BIGINT."""
    return F.count_if(cond).cast("bigint")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
