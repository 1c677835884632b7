"""A partition-based edit-distance self-join, using only DataFrame expressions.

Each line is split into ``edits + 1`` segments, so any line within that edit distance contains one
of them unchanged, near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Lines
are indexed by segment and length, and probe that index with the few substrings that can match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.staging import prepare_lookup_table, settle

MAX_EDITS = 30

# Number of leading characters in the prefix bitmask. Affects performance, not the result.
_PREFIX_LENGTH = 16


def edit_join(lines_df: DataFrame, edits: int, skew_limit: int = 32) -> DataFrame:
    """Return ``(earlier, later, distance)`` for id pairs whose lines are at most ``edits`` apart.

    ``lines_df`` must have a unique, orderable ``id`` and a non-null ``line``. A segment shared by
    more than ``skew_limit`` lines is treated as a skewed join key and split further; this affects
    performance, not the result.
    """
    later_df, earlier_df, condition = _prepare_self_join(lines_df, edits, skew_limit)
    distance = banded_distance(F.col("later.line"), F.col("earlier.line"), edits)
    pairs_df = later_df.join(earlier_df, condition).select(
        "earlier.id", "later.id", distance
    )
    return pairs_df.toDF("earlier", "later", "distance").distinct()


def find_near_duplicate_ids(
    lines_df: DataFrame, edits: int, skew_limit: int = 32
) -> DataFrame:
    """Return the distinct ``later`` ids of ``edit_join``, using a semi join to avoid pairing."""
    later_df, earlier_df, condition = _prepare_self_join(lines_df, edits, skew_limit)
    return later_df.join(earlier_df, condition, "left_semi").select("id").distinct()


def banded_distance(a: Column, b: Column, edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``edits + 1``.

    Uses Hyyrö's (2003) diagonal form of Myers' bit-vector algorithm: a machine word holds the
    vertical deltas in a band of ``2 * edits + 1`` cells, and advances one column per character of
    ``b``.
    """
    if not 0 <= edits <= MAX_EDITS:
        raise ValueError(f"edits must be between 0 and {MAX_EDITS}")
    width = 2 * edits + 1
    band_mask = (1 << width) - 1
    top_mask = (1 << edits) - 1
    length_diff = F.length(a) - F.length(b)

    def bit_or(*masks: Column) -> Column:
        return reduce(Column.bitwiseOR, masks)

    def bit_nor(*masks: Column) -> Column:
        return F.bitwise_not(bit_or(*masks)).bitwiseAND(band_mask)

    def make_state(v_pos: Column, v_neg: Column, distance: Column) -> Column:
        return F.struct(
            v_pos.alias("rises"), v_neg.alias("falls"), distance.alias("distance")
        )

    def build_match_masks(padded: Column) -> Column:
        def build_mask(code: Column, column: Column) -> Column:
            match_bits = (
                (padded[column + row] == code).cast("long") for row in range(width)
            )
            return bit_or(
                *(F.shiftleft(bit, row) for row, bit in enumerate(match_bits))
            )

        return F.transform(_code_points(b), build_mask)

    def advance(state: Column, match_mask: Column) -> Column:
        v_pos, v_neg = state["rises"], state["falls"]
        carry = (match_mask.bitwiseAND(v_pos) + v_pos).bitwiseXOR(v_pos)
        diag_zero = bit_or(carry, match_mask, v_neg).bitwiseAND(band_mask)
        h_pos = bit_or(v_neg, bit_nor(diag_zero, v_pos))
        h_neg = diag_zero.bitwiseAND(v_pos)
        shifted = F.shiftright(diag_zero, 1)
        distance = state["distance"] + 1 - F.getbit(diag_zero, state["diagonal"])
        updated = make_state(
            bit_or(h_neg, bit_nor(shifted, h_pos)), shifted.bitwiseAND(h_pos), distance
        )
        return updated.withField("diagonal", state["diagonal"])

    pad = F.array_repeat(F.lit(-1), edits)
    match_masks = F.transform(
        F.array(F.concat(pad, _code_points(a), pad, pad)), build_match_masks
    )[0]
    initial = make_state(
        F.lit(band_mask - top_mask).cast("long"),
        F.lit(top_mask).cast("long"),
        F.abs(length_diff),
    )
    distance = F.aggregate(
        match_masks, initial.withField("diagonal", length_diff + edits), advance
    )["distance"]
    return F.least(F.when(F.abs(length_diff) <= edits, distance), F.lit(edits + 1))


def _prepare_self_join(
    lines_df: DataFrame, edits: int, skew_limit: int
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the index entries aliased as ``later`` and ``earlier``, and their join condition."""
    entries_df = _build_index_entries(lines_df, edits, skew_limit)
    prefix_masks = F.col("earlier.opening"), F.col("later.opening")
    n_shared_bits = F.bit_count(prefix_masks[0].bitwiseAND(prefix_masks[1]))
    is_candidate = (
        (F.col("earlier.id") < F.col("later.id"))
        & (F.col("earlier.indexed") | F.col("later.indexed"))
        & (
            F.bit_count(F.col("earlier.parity").bitwiseXOR(F.col("later.parity")))
            <= 4 * edits
        )
        & (F.greatest(*map(F.bit_count, prefix_masks)) - n_shared_bits <= edits)
    )
    is_match = (
        banded_distance(F.col("later.line"), F.col("earlier.line"), edits) <= edits
    )
    condition = (F.col("earlier.key") == F.col("later.key")) & F.when(
        is_candidate, is_match
    )
    return (
        entries_df.alias("later"),
        entries_df.hint("merge").alias("earlier"),
        condition,
    )


def _build_index_entries(lines_df: DataFrame, edits: int, skew_limit: int) -> DataFrame:
    """Return the segments and probes that share a join key, attaching line text only to those."""
    keys_df = _build_join_keys(lines_df, edits)
    shared_keys_df = prepare_lookup_table(
        keys_df.groupBy("key")
        .agg(F.count("*").alias("lines"), F.bool_or("indexed").alias("indexed"))
        .where(F.col("indexed") & (F.col("lines") > 1))
        .select("key", (F.col("lines") > skew_limit).alias("crowded"))
    )
    candidates_df = settle(
        keys_df.join(shared_keys_df, "key")
        .groupBy("id")
        .agg(F.collect_set(F.struct("key", "indexed", "crowded")).alias("keys"))
    )
    codes = F.col("codes")
    has_skewed_key = F.array_contains("keys.crowded", True)
    sketches_df = settle(
        lines_df.join(candidates_df, "id")
        .withColumn("codes", _code_points(F.col("line")))
        .withColumn("parity", _bigram_parity(codes))
        .withColumn("opening", _prefix_bitmask(codes))
        .withColumn(
            "projections", F.when(has_skewed_key, _projection_hashes(codes, edits))
        )
        .drop("codes")
    )
    subkey = F.explode_outer(F.when(F.col("crowded"), F.col("projections")))
    return (
        sketches_df.select("*", F.inline("keys"))
        .withColumn("part", subkey)
        .select(
            F.xxhash64("key", "part").alias("key"),
            "id",
            "indexed",
            "parity",
            "opening",
            "line",
        )
    )


def _build_join_keys(lines_df: DataFrame, edits: int) -> DataFrame:
    """Build join keys for each line's own segments and for its probe substrings.

    Probes are the substrings that could be a segment of a line of equal or shorter length. At least
    one matching segment has no more edits before it than segments before it, and likewise after
    it, which bounds its shift from both ends.
    """
    probes_sql = ", ".join(
        f"struct({length_diff} AS longer_by, {segment_idx} AS number, {shift} AS shift)"
        for length_diff in range(edits + 1)
        for segment_idx in range(edits + 1)
        for shift in range(-segment_idx, segment_idx + 1)
        if abs(length_diff - shift) <= edits - segment_idx
    )
    length_diff = F.col("longer_by")
    segment_idx = F.col("number")
    shift = F.col("shift")
    length = F.shiftright(F.length("wide"), 2).cast("long") - length_diff
    start, end = (
        F.floor(length * n / (edits + 1)) for n in (segment_idx, segment_idx + 1)
    )
    segment = F.substr(F.col("wide"), 4 * (start + shift) + 1, 4 * (end - start))
    is_indexed = (length_diff == 0) & (shift == 0)
    # UTF-32 is fixed-width, so a substring is located by byte offset without scanning the line.
    return (
        lines_df.select("id", F.encode("line", "UTF-32").alias("wide"))
        .select("*", F.inline(F.expr(f"array({probes_sql})")))
        .where(length >= 0)
        .select(
            "id",
            F.xxhash64(length, segment_idx, segment).alias("key"),
            is_indexed.alias("indexed"),
        )
    )


def _projection_hashes(codes: Column, edits: int) -> Column:
    """Hash the line's projection onto each of ``2 * edits + 1`` character classes.

    An edit affects at most two classes, so matching lines share at least one hash. Lines that only
    share a template rarely do, so these hashes split up the template's skewed join keys.
    """
    n_classes = 2 * edits + 1
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_classes - 1)),
        lambda class_id: F.xxhash64(
            class_id, F.filter(codes, lambda c: c % n_classes == class_id)
        ),
    )


def _bigram_parity(codes: Column) -> Column:
    """Return a bitmask in which each character bigram flips one bit. An edit flips at most four."""
    next_codes = F.slice(codes, 2, F.size(codes))
    one = F.lit(1).cast("long")
    bits = F.zip_with(
        codes, next_codes, lambda a, b: F.call_function("shiftleft", one, F.hash(a, b))
    )
    return F.aggregate(
        bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseXOR(bit)
    )


def _prefix_bitmask(codes: Column) -> Column:
    """Return a bitmask in which each prefix character sets one bit. An edit clears at most one.

    This distinguishes short lines, which have too few bigrams for the parity filter to reject.
    """
    one = F.lit(1).cast("long")
    return F.aggregate(
        F.slice(codes, 1, _PREFIX_LENGTH),
        F.lit(0).cast("long"),
        lambda acc, code: acc.bitwiseOR(F.call_function("shiftleft", one, code)),
    )


def _code_points(line: Column) -> Column:
    characters = F.array_remove(F.split(line, ""), "")
    return F.transform(characters, lambda character: F.ascii(character))
