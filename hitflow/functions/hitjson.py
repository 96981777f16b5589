"""Strict decoding and compact encoding of JSON hits.

A hit travels as a JSON object with the text fields ``app``, ``uri``, ``ip``
and ``timestamp``. Decoding follows the rules of a typed JSON binder:

* the text must be one double-quoted JSON object, optionally preceded by a
  byte-order mark and white space; text after the object is ignored;
* field names match exactly; unknown fields are ignored;
* a field may be absent, null, text, a number or a boolean - numbers and
  booleans become their text; an object or array makes the hit invalid;
* when a key repeats, the last occurrence wins.

Spark's ``from_json`` is lenient where the binder is strict (single quotes,
objects inside text fields), so the fields are parsed as VARIANT: the variant
type tells a real object from a string that only looks like one, and the
corrupt-record column flags anything that is not an object.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIT_FIELDS = ("app", "uri", "ip", "timestamp")
PART_FIELDS = ("uri", "ip", "timestamp")

_CORRUPT = "_corrupt"
_PARSE_SCHEMA = ", ".join(f"{f} VARIANT" for f in HIT_FIELDS) + f", {_CORRUPT} STRING"
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT,
}


# Everything up to the next number outside of strings, and the number. A number before a colon stands
# where a field's name should be; it stays, so that the text stays malformed.
_TO_NUMBER = (r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-]++)*+)'
              r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=\s*+[,}\]])')


def quote_numbers(text: Column) -> Column:
    """Put JSON numbers in quotes, which keeps them as written; what isn't a valid number stays.

    Only a number right after a field's name matters, which few texts have.
    """
    return F.when(text.rlike(r'"\s*:\s*-?[0-9]'), F.regexp_replace(text, _TO_NUMBER, '$1"$2"')).otherwise(text)


def strip_bom(text: Column) -> Column:
    """Text without a leading byte-order mark."""
    return F.regexp_replace(text, "^\\x{FEFF}", "")


def _is_nested(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))


def parse_hit(text: Column) -> Column:
    """Raw parse of JSON text: the four hit fields as VARIANT plus the corrupt-record text."""
    return F.from_json(quote_numbers(strip_bom(text)), _PARSE_SCHEMA, _PARSE_OPTIONS)


def is_hit(j: Column) -> Column:
    """Whether the output of :func:`parse_hit` is a valid hit.

    Null text, malformed JSON, anything but an object, and objects with a
    nested value in one of the four hit fields are not.
    """
    valid = j.isNotNull() & j[_CORRUPT].isNull()
    for f in HIT_FIELDS:
        valid = valid & ~_is_nested(j[f])
    return F.coalesce(valid, F.lit(False))


def hit_from_parse(j: Column, valid: Column) -> Column:
    """``struct<valid, app, uri, ip, timestamp>`` from the output of :func:`parse_hit`; invalid hits have null fields."""
    fields = [F.when(valid, F.variant_get(j[f], "$", "string")).alias(f) for f in HIT_FIELDS]
    return F.struct(valid.alias("valid"), *fields)


def decode_hit(text: Column) -> Column:
    """Decode JSON text into ``struct<valid, app, uri, ip, timestamp>`` in one expression.

    Use :func:`with_hit` on DataFrames that are filtered on the result, so the
    JSON is parsed once per row.
    """
    parsed = parse_hit(text)
    return hit_from_parse(parsed, is_hit(parsed))


def materialize(df: DataFrame, **columns: Column) -> DataFrame:
    """Add the named columns, each evaluated once per row.

    The values come out of a generator, which the optimizer neither inlines
    into later projections nor pushes filters through. Deriving a decoded
    hit, its event time and its quarantine reason step by step this way keeps
    every later expression a reference to an attribute; otherwise pushing a
    filter on the reason below its projections copies the whole derivation,
    JSON parse included, into every place that mentions it.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def with_hit(df: DataFrame, text: str, name: str = "_hit") -> DataFrame:
    """Add column ``name`` holding the decoded hit of column ``text``, parsed and judged once per row."""
    parsed = materialize(df, _parsed=parse_hit(F.col(text)))
    judged = materialize(parsed, _valid=is_hit(F.col("_parsed")))
    hit = hit_from_parse(F.col("_parsed"), F.col("_valid"))
    return materialize(judged, **{name: hit}).drop("_parsed", "_valid")


def encode_full(app="app", uri="uri", ip="ip", timestamp="timestamp") -> Column:
    """Wire value of a full hit: ``{"app","uri","ip","timestamp"}``."""
    return F.to_json(
        F.struct(F.col(app).alias("app"), F.col(uri).alias("uri"), F.col(ip).alias("ip"),
                 F.col(timestamp).alias("timestamp")),
        {"ignoreNullFields": "false"})


def encode_part(uri="uri", ip="ip", timestamp="timestamp") -> Column:
    """Wire value of a part hit: ``{"uri","ip","timestamp"}`` without the app."""
    return F.to_json(
        F.struct(F.col(uri).alias("uri"), F.col(ip).alias("ip"), F.col(timestamp).alias("timestamp")),
        {"ignoreNullFields": "false"})
