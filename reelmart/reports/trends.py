"""Revenue trends in calendar order. The daily report is also valid input for the other reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.aggregates import total
from reelmart.functions.dates import DAY_NAMES, month_name


def daily_revenue(rows: DataFrame) -> DataFrame:
    """Return revenue per valid date. Missing dates are not filled in."""
    by_date = rows.where(F.isnotnull("date")).groupBy("date")
    return by_date.agg(total("revenue").alias("revenue")).orderBy("date")


def monthly_revenue(rows: DataFrame) -> DataFrame:
    """Return revenue per calendar month, with labels such as ``January 2024``."""
    return (
        rows.where(F.isnotnull("date"))
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(total("revenue").alias("revenue"))
        .withColumn("month_name", month_name("month"))
        .withColumn("period", F.concat_ws(" ", "month_name", "year"))
        .select("year", "month", "month_name", "period", "revenue")
        .orderBy("year", "month")
    )


def weekday_revenue(rows: DataFrame) -> DataFrame:
    """Return revenue for all seven days of the week, with null for days that have no rows."""
    weekday = F.weekday("date")
    revenue = F.coalesce("revenue", F.lit(0))
    weekday_structs = [
        F.struct(
            F.lit(index + 1).alias("day_no"),
            F.lit(name).alias("day_of_week"),
            F.sum(F.when(weekday == index, revenue)).alias("revenue"),
        )
        for index, name in enumerate(DAY_NAMES)
    ]
    return rows.agg(F.array(*weekday_structs).alias("days")).select(F.inline("days"))
