"""Conversion of the free-parameter map between the two activity schemas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stringify_map(col: str | Column, mode: str = "entry") -> Column:
    """A ``map<string,string>`` built from a map column; a null map becomes empty.

    ``mode="entry"`` writes every entry ``k -> v`` as key and value ``"k=v"``
    (a null value is written ``null``), which is how the original migration
    stored parameters; entries that render to the same text become one.  ``mode="kv"`` keeps each entry unchanged.
    """
    m = F.col(col) if isinstance(col, str) else col
    empty = F.create_map().cast("map<string,string>")
    if mode == "kv":
        return F.coalesce(m.cast("map<string,string>"), empty)
    if mode != "entry":
        raise ValueError(f"unknown map mode {mode!r}")
    entries = F.transform(
        F.map_entries(m),
        lambda e: F.concat(e["key"].cast("string"), F.lit("="), F.coalesce(e["value"].cast("string"), F.lit("null"))),
    )
    distinct = F.array_distinct(entries)
    return F.coalesce(F.map_from_arrays(distinct, distinct), empty)
