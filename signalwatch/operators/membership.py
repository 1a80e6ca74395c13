"""Bitmap membership tests against runs of consecutive integers, without shuffling wide rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalwatch.runtime import broadcast_if_small


def split_by_membership(
    df: DataFrame, members_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the semi join and anti join with ``members_df``, whose last column must be an integer.

    Members are packed into 64-bit masks, one per join key, so far more of them fit in a broadcast.
    """
    *group_cols, id_col = members_df.columns
    bucket = F.expr(f"{id_col} >> 6 AS member_stretch")
    bit_position_sql = f"int({id_col} & 63)"
    mask = F.expr(f"bit_or(shiftleft(1L, {bit_position_sql})) AS member_mask")
    masks_df = broadcast_if_small(members_df.groupBy(*group_cols, bucket).agg(mask))
    joined_df = df.select("*", bucket).join(
        masks_df, [*group_cols, "member_stretch"], "left"
    )
    is_member = F.expr(f"bit_get(member_mask, {bit_position_sql}) <=> 1")
    return tuple(
        joined_df.filter(condition).select(*df.columns)
        for condition in (is_member, ~is_member)
    )
