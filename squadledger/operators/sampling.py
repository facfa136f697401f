"""Deterministic sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadledger.operators.joins import join_lookup
from squadledger.operators.ordering import in_windows, sum_before, sum_of_others
from squadledger.workspace import materialize

_BAND_BITS = 12


def stratified_sample(
    df: DataFrame, stratum: str, id_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each stratum's n rows, with weights that sum to n.

    The rows with the lowest hash of the seed and their unique ID are selected, regardless of input
    order or partitioning. No stratum is fully sorted: hashes are distributed evenly over 4096
    buckets, and the bucket counts determine how many rows to take from each.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, not {one_in}")
    row_hash = F.xxhash64(F.lit(seed), id_col)
    hashed = df.withColumns(
        {"_ticket": row_hash, "_band": F.shiftright(row_hash, 64 - _BAND_BITS)}
    )
    bucket_counts = in_windows(
        hashed.groupBy(stratum, "_band").agg(F.count("*").alias("n_here")),
        [stratum],
        ["_band"],
        n_before=sum_before("n_here"),
        n_elsewhere=sum_of_others("n_here"),
    )
    n_rows = F.col("n_here") + F.col("n_elsewhere")
    sample_size = F.ceil(n_rows / one_in)
    quotas = bucket_counts.select(
        stratum,
        "_band",
        (sample_size - F.col("n_before")).alias("_quota"),
        (n_rows / sample_size).alias("weight"),
    ).filter(F.col("_quota") > 0)

    row_number = F.row_number().over(
        Window.partitionBy(stratum, "_band").orderBy("_ticket", id_col)
    )
    return (
        join_lookup(hashed, materialize(quotas), [stratum, "_band"], "inner")
        .withColumn("_turn", row_number)
        .filter(F.col("_turn") <= F.col("_quota"))
        .select(*df.columns, "weight")
    )
