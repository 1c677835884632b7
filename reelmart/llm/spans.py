"""Column expressions for arrays of half-open ``(start, end)`` spans sorted by start."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def covered_length(spans: Column | str) -> Column:
    """Count the positions covered by at least one span."""

    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        total = acc["total"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(total.alias("total"), end.alias("end"))

    initial = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("end"))
    return F.aggregate(spans, initial, add_span)["total"]


def find_gaps(spans: Column, length: Column) -> Column:
    """Return the ``(start, length)`` gaps around disjoint spans within ``[0, length)``."""
    return F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], length),
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
