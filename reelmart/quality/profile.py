"""Generic data profiling: candidate keys, null counts and type inference."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.functions.aggregates import count_nulls, distinct_sketch
from reelmart.functions.numbers import DIGITS

# Regex for the values each type accepts, ordered from the narrowest type to the widest.
_TYPE_PATTERNS = {
    "bigint": rf"\A-?{DIGITS}\z",
    "double": rf"\A-?{DIGITS}\.[0-9]+\z",
    "string": "",
}


def count_key_occurrences(
    df: DataFrame,
    candidate_keys: Mapping[str, Sequence[str]],
    within: Sequence[str] = (),
) -> DataFrame:
    """Count the occurrences of each candidate key's values in one scan and one shuffle.

    Columns that are not part of a key are null. ``complete`` is true if no key column is null.
    """
    key_columns = list(
        dict.fromkeys(name for key in candidate_keys.values() for name in key)
    )
    key_structs = [
        F.struct(
            F.lit(key_name).alias("key_name"),
            *(
                (F.col(name) if name in key else F.lit(None)).alias(name)
                for name in key_columns
            ),
            F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in key)).alias(
                "complete"
            ),
        )
        for key_name, key in candidate_keys.items()
    ]
    return (
        df.select(*within, F.inline(F.array(*key_structs)))
        .groupBy(*within, "key_name", *key_columns, "complete")
        .agg(F.count("*").alias("occurrences"))
    )


def duplicate_keys(
    df: DataFrame, candidate_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the duplicated values of each candidate key, ignoring those that contain a null."""
    return (
        count_key_occurrences(df, candidate_keys)
        .where("complete AND occurrences > 1")
        .drop("complete")
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact row and null counts and an approximate cardinality per column in one pass."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("records"),
            count_nulls(name).alias("null_count"),
            F.hll_sketch_estimate(distinct_sketch(name)).alias("approx_distinct"),
        )
        for name in columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def infer_types(
    df: DataFrame, group_column: str, declared_schema: StructType
) -> DataFrame:
    """Infer the narrowest type that fits all string values, per group and declared column."""

    def get_max_type_width(name: str) -> Column:
        matches = (F.col(name).rlike(pattern) for pattern in _TYPE_PATTERNS.values())
        return F.max(
            F.coalesce(
                *(F.when(is_match, width) for width, is_match in enumerate(matches))
            )
        )

    inferred_type = F.coalesce(
        F.get(F.lit(list(_TYPE_PATTERNS)), "width"), F.lit("string")
    )
    declared_types = F.map_from_arrays(
        F.lit(declared_schema.names),
        F.lit([field.dataType.simpleString() for field in declared_schema]),
    )
    return (
        df.groupBy(group_column)
        .agg(*(get_max_type_width(name).alias(name) for name in declared_schema.names))
        .unpivot(group_column, declared_schema.names, "column_name", "width")
        .select(
            group_column,
            "column_name",
            inferred_type.alias("inferred_type"),
            (inferred_type == declared_types[F.col("column_name")]).alias(
                "matches_declared"
            ),
        )
    )
