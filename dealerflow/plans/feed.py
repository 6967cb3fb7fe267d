"""Feed work over parsed records: deduplication, latest state, sampling,
re-stamping and price perturbation.

Nothing here collects records to the driver.  Deduplication and the latest
state per listing are grouped aggregates (max of a struct), which Spark
computes partially on every task before the shuffle, so a listing that takes
a large share of all lines is pre-reduced where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerflow.functions.json import utc_text
from dealerflow.schema import SILVER_FIELDS
from dealerflow.sources.feed import parse_records


def line_digest(value: Column) -> Column:
    """SHA-256 of the line text: byte-identical lines share it."""
    return F.sha2(value, 256)


def dedupe_lines(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct line text, from its first arrival.

    ``parsed`` carries ``digest`` (see :func:`line_digest`), ``arrived_at`` and
    ``line_id``; the earliest arrival wins, then the smallest line id.
    """
    rest = [c for c in columns if c not in ("arrived_at", "line_id")]
    first = F.min(F.struct("arrived_at", "line_id", *rest)).alias("_first")
    return parsed.groupBy("digest").agg(first).select(
        *[F.col(f"_first.{c}").alias(c) for c in columns])


DEDUPED_COLUMNS = ["line_id", "arrived_at", "id", "created_at", "price"]


def dedupe_feed(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop redelivered lines (same text), keeping the first arrival."""
    columns = columns or DEDUPED_COLUMNS
    fields = [c for c in columns if c not in ("line_id", "arrived_at")]
    parsed = parse_records(lines.withColumn("digest", line_digest(F.col("value"))), fields,
                           keep=["line_id", "arrived_at", "digest"])
    return dedupe_lines(parsed, columns)


def state_order(created_at: str = "created_at") -> list[Column]:
    """Ordering of a listing's lines: later creation wins (a missing time
    loses to any time), then later arrival, then the greater line id."""
    return [F.col(created_at).isNotNull(), F.col(created_at), F.col("arrived_at"), F.col("line_id")]


CURRENT_COLUMNS = ["id", "line_id", "created_at", "vin", "make", "model", "year", "price",
                   "miles", "city"]


def latest_state(records: DataFrame, carried: list[str]) -> DataFrame:
    """Per listing id, the winning line's fields and the number of lines.

    ``records`` are deduplicated parsed lines; lines without an id are ignored.
    """
    order = state_order()
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          *[F.col(c) for c in carried])).alias("_best")
    agg = (records.where(F.col("id").isNotNull()).groupBy("id")
           .agg(best, F.count(F.lit(1)).alias("line_count")))
    return agg.select("id", *[F.col(f"_best.{c}").alias(c) for c in carried], "line_count")


def current_listings(deduped: DataFrame) -> DataFrame:
    """Each listing's latest state and how many distinct lines it had."""
    carried = [c for c in CURRENT_COLUMNS if c != "id"] + ["arrived_at"]
    out = latest_state(deduped, carried)
    return out.select(*CURRENT_COLUMNS, "line_count")


def records_to_silver(records: DataFrame, created_text: str = "created_text") -> DataFrame:
    """Parsed feed records in the silver listing shape, plus ``line_id``.

    Fields without a counterpart in the feed are NULL; flags default to false;
    the listing date is the date part of the creation text.  Rows missing a
    required value are dropped, as in cleaning.
    """
    mapped = {
        "vin": F.col("vin"),
        "body_type": F.col("body_style"),
        "city": F.col("city"),
        "exterior_color": F.col("exterior_color"),
        "frame_damaged": F.coalesce(F.col("frame_damage"), F.lit(False)),
        "fuel_type": F.col("fuel"),
        "has_accidents": F.coalesce(F.col("accidents"), F.lit(False)),
        "listed_date": F.substring(F.col(created_text), 1, 10),
        "make_name": F.col("make"),
        "mileage": F.col("miles").cast("double"),
        "model_name": F.col("model"),
        "owner_count": F.col("owners").cast("double"),
        "price": F.col("price"),
        "year": F.col("year"),
    }
    cols = [(mapped[n] if n in mapped else F.lit(None)).cast(t).alias(n) for n, t in SILVER_FIELDS]
    out = records.select(*cols, "line_id")
    required = ["vin", "listed_date", "make_name", "mileage", "model_name", "price", "year"]
    cond = F.lit(True)
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return out.where(cond)


def sample_size(seed: int, most: int = 5) -> int:
    """Number of pages a seeded sample takes: 1 to ``most``, fixed by the seed."""
    return 1 + (seed * 2654435761 % 4294967296) % most


def sample_records(records: DataFrame, seed: int = 7, most: int = 5, group: str = "page_id",
                   fields: tuple[str, ...] = ("id", "vin")) -> DataFrame:
    """One record from each of 1 to ``most`` distinct groups, reproducibly.

    Groups holding records are ordered by a seeded hash and the first k kept
    (the limit is the sampling itself; each task keeps only its k best before
    the merge); within each chosen group the record with the smallest seeded
    hash is taken.  The chosen group set has at most ``most`` rows, so it is
    broadcast to the records.
    """
    k = sample_size(seed, most)
    groups = records.select(group).distinct()
    chosen = (groups.withColumn("_h", F.xxhash64(F.lit(seed), F.col(group)))
              .orderBy("_h", group).limit(k).select(group))
    picked = records.join(F.broadcast(chosen), group)
    h = F.xxhash64(F.lit(seed), F.col(group), *[F.col(f) for f in fields])
    best = F.min(F.struct(h.alias("_h"), *[F.col(f) for f in fields])).alias("_b")
    return picked.groupBy(group).agg(best).select(group, *[F.col(f"_b.{f}").alias(f) for f in fields])


def stamp_records(records: DataFrame, at: Column | None = None,
                  field: str = "created_at") -> DataFrame:
    """Replace the creation time by ``at`` (default: now) as
    ``yyyy-MM-dd HH:mm:ss`` UTC text, keeping every other column."""
    at = at if at is not None else F.current_timestamp()
    return records.withColumn(field, utc_text(at))


def price_factor(seed: int, *keys: Column, low: float = 0.95, high: float = 1.05) -> Column:
    """A factor in [low, high] that depends only on the seed and the keys."""
    u = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1_000_001)) / F.lit(1_000_000.0)
    return F.lit(low) + (F.lit(high) - F.lit(low)) * u


def perturb_field(df: DataFrame, column: str, keys: list[str], seed: int = 7,
                  field: str | None = None, low: float = 0.95, high: float = 1.05) -> DataFrame:
    """Scale a number by a reproducible factor in [low, high], rounded half to
    even to a whole number.

    ``column`` is a top-level numeric column, or with ``field`` a struct
    column whose ``field`` is scaled in place (other fields kept; a NULL struct
    stays NULL).  The factor depends only on the seed and ``keys``.
    """
    f = price_factor(seed, *[F.col(k) for k in keys], low=low, high=high)
    if field is None:
        return df.withColumn(column, F.bround(F.col(column) * f, 0))
    target = F.col(column)
    return df.withColumn(column, F.when(target.isNotNull(),
                                        target.withField(field, F.bround(target[field] * f, 0))))


def perturb_prices(records: DataFrame, seed: int = 7, low: float = 0.95,
                   high: float = 1.05) -> DataFrame:
    """Each record's price times a reproducible factor, rounded half to even."""
    out = perturb_field(records.withColumn("new_price", F.col("price")), "new_price",
                        ["page_id", "id"], seed, low=low, high=high)
    return out.select("page_id", "id", "price", "new_price")

def price_moves(deduped: DataFrame) -> DataFrame:
    """Per listing id: distinct lines, first and latest asking price, and the
    lowest and highest price over its lines.

    ``deduped`` are parsed lines after redelivery removal, with created_at,
    arrived_at, line_id and price.  The latest line is the one the current
    state keeps; the first is the earliest creation time (lines without one
    come last), then the earliest arrival.  One grouped aggregate.
    """
    first_key = [F.col("created_at").isNull(), F.col("created_at"), F.col("arrived_at"),
                 F.col("line_id")]
    first = F.min(F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(first_key)],
                           F.col("price"))).alias("_first")
    last = F.max(F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(state_order())],
                          F.col("price"))).alias("_last")
    agg = (deduped.where(F.col("id").isNotNull()).groupBy("id")
           .agg(F.count(F.lit(1)).alias("line_count"), first, last,
                F.min("price").alias("min_price"), F.max("price").alias("max_price")))
    return agg.select("id", "line_count", F.col("_first.price").alias("first_price"),
                      F.col("_last.price").alias("latest_price"), "min_price", "max_price")
