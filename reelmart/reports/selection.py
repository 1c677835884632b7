"""The dashboard's four filters, with the remaining totals and available options for each."""

import operator
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.aggregates import count_nulls, total
from reelmart.functions.text import contains_ignore_case, split_list


@dataclass(frozen=True)
class Selection:
    """Dashboard filter settings. All are off by default; the date range requires both bounds."""

    enriched_only: bool = False
    first_day: date | None = None
    last_day: date | None = None
    distributor: str | None = None
    genre: str | None = None

    @property
    def by_movie(self) -> bool:
        """Whether any active filter requires movie metadata."""
        return self.enriched_only or self.genre is not None

    def conditions(self) -> dict[str, Column]:
        """Return the predicates by filter name, in application order. Nulls fail a filter."""
        predicates = dict.fromkeys(
            ("enriched", "date_range", "distributor", "genre"), F.lit(True)
        )
        if self.enriched_only:
            predicates["enriched"] = F.col("is_enriched") == 1
        if self.first_day and self.last_day:
            # Valid dates sort lexicographically, and a filter on the raw string is pushed down to Parquet.
            in_range = F.col("date_text").between(
                str(self.first_day), str(self.last_day)
            )
            predicates["date_range"] = in_range & F.isnotnull("date")
        if self.distributor is not None:
            predicates["distributor"] = F.col("distributor") == self.distributor
        if self.genre is not None:
            predicates["genre"] = contains_ignore_case("genre", self.genre)
        return predicates

    def condition(self) -> Column:
        """Return the conjunction of all filter predicates."""
        return reduce(operator.and_, self.conditions().values())

    def cascade(self) -> dict[str, Column]:
        """Return cumulative predicates: ``all``, then each filter ANDed with the preceding ones."""
        steps = {"all": F.lit(True), **self.conditions()}
        return dict(zip(steps, accumulate(steps.values(), operator.and_)))

    def summed(self, daily_df: DataFrame, *extra_group_cols: str) -> DataFrame:
        """Pre-aggregate daily rows into *cells* at the filters' grain, before the metadata join.

        A cell groups rows by title, distributor and whether they fall in the date range. It holds
        the ``records`` count, the earliest ``date``, the ``last_date``, and metrics for whichever
        columns are present.
        """
        in_range = self.conditions()["date_range"]
        revenue_aggs = (
            [total("revenue").alias("revenue")] if "revenue" in daily_df.columns else []
        )
        present_cols = (
            name
            for name in ("revenue", "theaters", "distributor")
            if name in daily_df.columns
        )
        return daily_df.groupBy(
            "title", "distributor", *extra_group_cols, in_range.alias("in_range")
        ).agg(
            F.count("*").alias("records"),
            F.min("date").alias("date"),
            F.max("date").alias("last_date"),
            F.min(F.when(in_range, F.col("date"))).cast("string").alias("date_text"),
            *revenue_aggs,
            *(count_nulls(name).alias(f"missing_{name}") for name in present_cols),
        )


def filter_cascade(cells: DataFrame, selection: Selection) -> DataFrame:
    """Return the record count and revenue left after each filter, in one pass over ``cells``."""
    steps = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(name).alias("filter_name"),
            total(F.when(predicate, F.col("records"))).alias("records"),
            total(F.when(predicate, F.col("revenue"))).alias("revenue"),
        )
        for step, (name, predicate) in enumerate(selection.cascade().items())
    ]
    return cells.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def filter_options(cells: DataFrame, selection: Selection) -> DataFrame:
    """Return each filter's ``(kind, value)`` options after applying the preceding filters."""
    predicates = selection.cascade()
    candidates_df = (
        cells.where(predicates["enriched"])
        .groupBy(
            F.when(predicates["date_range"], F.col("distributor")).alias("distributor"),
            F.when(predicates["distributor"], F.col("genre")).alias("genres"),
        )
        .agg(F.min("date").alias("first"), F.max("last_date").alias("last"))
        .select(
            F.col("first").cast("string").alias("date_min"),
            F.col("last").cast("string").alias("date_max"),
            "distributor",
            F.explode_outer(split_list("genres")).alias("genre"),
        )
        .unpivot([], None, "kind", "value")
        .dropna()
    )
    # Each date bound aggregates to a single value; the other kinds keep every distinct value.
    kind = F.col("kind")
    value_agg = F.when(kind == "date_max", F.max("value")).otherwise(F.min("value"))
    categorical_value = F.when(kind.isin("distributor", "genre"), F.col("value")).alias(
        "listed"
    )
    options_df = candidates_df.groupBy(kind, categorical_value).agg(
        value_agg.alias("value")
    )
    return options_df.select(kind, "value").orderBy(kind, "value")
