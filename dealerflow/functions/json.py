"""Typed field access on JSON text.

Records are parsed once into a VARIANT value; each field is then read with its
declared JSON type.  A missing field, a JSON null or a value of another JSON
type gives NULL (a number where text is expected stays NULL instead of being
turned into text), so no schema inference or per-row Python is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON kinds a declared field can have, mapped to the variant type names that
# satisfy them and the Spark type the value is read as.
_KINDS = {
    "string": (("STRING",), "string"),
    "int": (("BIGINT",), "int"),
    "bigint": (("BIGINT",), "bigint"),
    "double": (("BIGINT", "DOUBLE", "FLOAT", "DECIMAL"), "double"),
    "boolean": (("BOOLEAN",), "boolean"),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Closes the text to be parsed; no text ends in it by chance.
_END = "end of text 5c1f9e"


def last_key_counts(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let the frame that ``build`` makes accept JSON objects with a repeated key; the last one counts.

    Spark's parser refuses such objects unless a session setting allows them.  A
    frame keeps the setting it was built under, so the session gets its own back.
    ``build`` takes a DataFrame or a session first.
    """
    @wraps(build)
    def allowed(first, *args, **kwargs) -> DataFrame:
        conf, key = getattr(first, "sparkSession", first).conf, "spark.sql.variant.allowDuplicateKeys"
        before = conf.get(key)
        conf.set(key, "true")
        try:
            return build(first, *args, **kwargs)
        finally:
            conf.set(key, before)

    return allowed


def parse_json_text(text: Column | str) -> Column:
    """JSON text as a VARIANT; NULL unless it is one complete value.

    The parser alone stops after the first value and ignores what follows.  So the
    text is parsed as the first of two array elements: trailing text or a second
    value then breaks the whole.  Objects may repeat a key in frames built under
    ``last_key_counts``.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{_END}"]')))
    complete = (F.size(F.try_variant_get(whole, "$", "array<variant>")) == 2) & (F.try_variant_get(whole, "$[1]", "string") == _END)
    return F.when(complete, F.variant_get(whole, "$[0]", "variant"))


def _opens_object(text: Column | str) -> Column:
    return F.coalesce(F.ltrim(_col(text), F.lit(" \t\r\n")).startswith("{"), F.lit(False))


def is_json_object(text: Column | str) -> Column:
    """Whether the text is one complete JSON object (and nothing after it)."""
    return _opens_object(text) & parse_json_text(text).isNotNull()


def with_json_objects(df: DataFrame, text: str, name: str) -> DataFrame:
    """The rows whose ``text`` is one complete JSON object, with it as VARIANT ``name``.

    The value comes out of a one-element array, because the optimizer would
    otherwise push the test for NULL below and parse every text twice.
    """
    parsed = F.array_compact(F.array(parse_json_text(text)))
    return df.where(_opens_object(text)).select("*", F.explode(parsed).alias(name))


def json_kind(v: Column, path: str) -> Column:
    """Variant type name of the value at ``path`` (for example STRING)."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def json_field(v: Column, path: str, kind: str) -> Column:
    """The value at ``path`` of variant ``v`` when its JSON type fits ``kind``."""
    accepted, spark_type = _KINDS[kind]
    found = json_kind(v, path)
    fits = None
    for name in accepted:
        test = found.startswith(name) if name == "DECIMAL" else (found == name)
        fits = test if fits is None else fits | test
    return F.when(fits, F.try_variant_get(v, path, spark_type))


# Fields of a listing record: output column -> (JSON path, kind).
RECORD_FIELDS = {
    "id": ("$.id", "string"),
    "vin": ("$.vin", "string"),
    "created_at": ("$.createdAt", "string"),
    "created_text": ("$.createdAt", "string"),
    "make": ("$.vehicle.make", "string"),
    "model": ("$.vehicle.model", "string"),
    "year": ("$.vehicle.year", "int"),
    "body_style": ("$.vehicle.bodyStyle", "string"),
    "fuel": ("$.vehicle.fuel", "string"),
    "exterior_color": ("$.vehicle.exteriorColor", "string"),
    "price": ("$.retailListing.price", "double"),
    "miles": ("$.retailListing.miles", "bigint"),
    "city": ("$.retailListing.city", "string"),
    "accidents": ("$.history.accidents", "boolean"),
    "frame_damage": ("$.history.frameDamage", "boolean"),
    "owners": ("$.history.owners", "int"),
}


def record_columns(v: Column, names: list[str]) -> list[Column]:
    """Typed record fields of variant ``v``, aliased by their column names."""
    return [json_field(v, *RECORD_FIELDS[name]).alias(name) for name in names]


def utc_timestamp(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as a UTC time, whatever the session
    time zone; other text gives NULL."""
    text = _col(text)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                  F.try_to_timestamp(F.concat(text, F.lit(" +0000")),
                                     F.lit("yyyy-MM-dd HH:mm:ss Z")))


def utc_text(ts: Column | str) -> Column:
    """A timestamp written as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the
    session time zone (``date_format`` alone writes session-zone time)."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), "yyyy-MM-dd HH:mm:ss")


def created_timestamp(text: Column | str) -> Column:
    """A record's ``createdAt`` text as a UTC timestamp."""
    return utc_timestamp(text)
