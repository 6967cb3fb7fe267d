"""Bucketing, rounding and label expressions used by the analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def any_flag(*cols: Column | str) -> Column:
    """OR of boolean columns."""
    result = None
    for c in cols:
        result = _col(c) if result is None else result | _col(c)
    return result


def bucket_by_edges(c: Column | str, edges: Sequence[float],
                    labels: Sequence[str]) -> Column:
    """Label half-open bands ``[edge_i, edge_i+1)``.

    ``labels`` has one more entry than ``edges``: the first band is everything
    below the first edge, the last is the catch-all for the rest (NaN too).
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("labels needs exactly one more entry than edges")
    c = _col(c)
    expr = F.when(c < F.lit(float(edges[0])), F.lit(labels[0]))
    for upper, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(c < F.lit(float(upper)), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def bucket_by_width(c: Column | str, width: int) -> tuple[Column, Column]:
    """Start and inclusive end of the fixed-width bucket holding ``c``.

    The start is ``floor(c / width) * width`` as a long; the end is
    ``start + width - 1``.  NULL input gives NULL bounds, and so does a value
    whose bucket does not fit a long.
    """
    c = _col(c)
    inside = F.abs(c) < F.lit(2.0 ** 63 - 2.0 ** 40 - 2 * width)
    start = F.when(inside, F.floor(c / F.lit(float(width))).cast("bigint") * F.lit(int(width)))
    return start, start + F.lit(int(width) - 1)


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round to ``scale`` places, halves away from zero."""
    return F.round(_col(c), scale)


def decimal_text(c: Column | str, scale: int = 2) -> Column:
    """Shortest decimal text, with at least one fractional digit, of a value
    already rounded to ``scale`` places: 2000.0, -16.67, 0.5.  NULL for a value
    of more than 38 digits."""
    fixed = _col(c).try_cast(f"decimal(38,{scale})").cast("string")
    trimmed = F.regexp_replace(fixed, r"0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def signed_label(c: Column | str, prefix: str = "", suffix: str = "",
                 scale: int = 2) -> Column:
    """``prefix`` + sign + value + ``suffix``; '+' only for values above zero.

    ``c`` is a value already rounded to ``scale`` places.  NULL gives NULL.
    """
    c = _col(c)
    sign = F.when(c > 0, F.lit("+")).otherwise(F.lit(""))
    return F.when(c.isNotNull(),
                  F.concat(F.lit(prefix), sign, decimal_text(c, scale), F.lit(suffix)))
