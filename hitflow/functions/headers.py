"""Wire headers and the type tag they carry.

A record's payload class travels in the ``__TypeId__`` header; when the
header repeats, the last occurrence counts. Headers are kept as an ordered
array of ``struct<key, value>`` rather than a map, because keys may repeat.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TYPE_HEADER = "__TypeId__"
FULL = "full"
PART = "part"


def _tag_headers(headers: Column) -> Column:
    return F.filter(headers, lambda h: h["key"] == F.lit(TYPE_HEADER))


def type_tag(headers: Column) -> Column:
    """Text of the last ``__TypeId__`` header, null when there is none."""
    return F.try_element_at(_tag_headers(headers), F.lit(-1))["value"].cast("string")


def tag_header_count(headers: Column) -> Column:
    """Number of ``__TypeId__`` headers a record carries."""
    return F.size(_tag_headers(headers))


def tag_headers(type_id: Column) -> Column:
    """Header array holding one ``__TypeId__`` header with the tag's UTF-8 bytes."""
    return F.array(F.struct(F.lit(TYPE_HEADER).alias("key"), F.encode(type_id, "UTF-8").alias("value")))
