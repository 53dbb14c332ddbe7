"""Top-k per group that stays parallel when one group is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    split_by: str | None = None,
    splits: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a 1-based unique rank.

    With ``split_by``, each group is first cut into ``splits`` sub-groups by a
    hash of that column and the top ``k`` of each sub-group kept; the final
    ranking then sees at most ``k * splits`` rows per group.  The result is
    exact, because every row of a group's top ``k`` is in the top ``k`` of its
    own sub-group.
    """
    groups = [F.col(c) for c in group_cols]
    if split_by is not None:
        sub = F.pmod(F.xxhash64(F.col(split_by)), F.lit(splits))
        w_sub = Window.partitionBy(*groups, sub).orderBy(*order)
        df = df.withColumn("_sub_rank", F.row_number().over(w_sub)).where(F.col("_sub_rank") <= k).drop("_sub_rank")
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
