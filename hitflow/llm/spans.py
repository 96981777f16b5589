"""Places of consecutive pieces in a text, computed by built-in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int>>"

#: Spans that are put together one by one before they join the others, so that long lists aren't copied for each.
_BLOCK = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time, however often and in whatever lambdas it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def placed(pieces: Column) -> Column:
    """``start, end`` of each piece in an array of ``skipped, size``: the gap before it and its own length."""
    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["skipped"]
        end = start + piece["size"]
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.concat(state["spans"], span).alias("spans"))

    def add(state: Column, block: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
        return once(F.aggregate(block, begin, step), lambda new: F.struct(
            new["at"].alias("at"), F.concat(state["spans"], F.array(new["spans"])).alias("spans")))

    blocks = once(pieces, lambda p: F.transform(F.sequence(F.lit(0), F.floor(F.size(p) / _BLOCK).cast("int")),
                                                lambda block: F.slice(p, block * _BLOCK + 1, _BLOCK)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("spans"))
    return F.aggregate(blocks, start, add, lambda state: F.flatten(state["spans"]))
