"""Stratified random sampling with an exact sample size per stratum, without sorting the strata.

Each row gets a deterministic uniform draw, and the k lowest are kept. The k-th lowest of n draws is close to k / n,
so only the few rows in a band around that value are ranked (Meng, "Scalable Simple Random Sampling and Stratified
Sampling", 2013). One pass materializes the rows up to the band's upper bound, and the sample is a filter on those.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from cratecast.functions.draws import SEED, uniform_draw
from cratecast.sources.scratch import materialize
from cratecast.sources.tables import create_small_table

BAND_DEVIATIONS = 6.0


class StratumQuota(NamedTuple):
    """A stratum's target sample size and its number of available rows."""

    keep: int
    available: int


def downsample_strata(
    df: DataFrame,
    is_candidate: Column,
    stratum: str,
    id_columns: Sequence[str],
    quotas: Mapping[int, StratumQuota],
    seed: int = SEED,
) -> DataFrame:
    """Downsample the rows matching `is_candidate` to each stratum's quota, and keep all other rows.

    `id_columns` must uniquely identify the candidates within a stratum. The broadcast tables have one row per quota.
    """
    sort_key = struct(
        uniform_draw("thinning", stratum, *id_columns, seed=seed).alias("draw"),
        *id_columns,
    )
    dropped_strata = [value for value, quota in quotas.items() if quota.keep == 0]
    sampled_quotas = {
        value: quota
        for value, quota in quotas.items()
        if 0 < quota.keep < quota.available
    }
    deviations = BAND_DEVIATIONS
    while True:
        bands = broadcast(
            _build_threshold_bands(df.sparkSession, stratum, sampled_quotas, deviations)
        )
        may_be_kept = coalesce(
            sort_key["draw"] <= col("_high"), ~col(stratum).isin(dropped_strata)
        )
        # Unlike the join, this filter is pushed down, so most rows are dropped before their other columns are computed.
        max_bound = max(
            (_band_bound(quota, deviations) for quota in sampled_quotas.values()),
            default=0.0,
        )
        exceeds_bound = col(stratum).isin([*dropped_strata, *sampled_quotas]) & (
            sort_key["draw"] > max_bound
        )
        prefiltered = df.filter(~is_candidate | ~coalesce(exceeds_bound, lit(False)))
        presampled = materialize(
            prefiltered.join(bands, stratum, "left")
            .filter(~is_candidate | may_be_kept)
            .select(*df.columns)
        )
        cutoffs = _find_sampling_cutoffs(
            presampled.filter(is_candidate).select(stratum, sort_key.alias("ticket")),
            bands,
            stratum,
        )
        cutoff_records = [row.asDict(recursive=True) for row in cutoffs.collect()]
        if len(cutoff_records) == len(sampled_quotas):
            break
        if all(deviations**2 >= quota.available for quota in sampled_quotas.values()):
            raise ValueError("a stratum has fewer distinct rows than its quota states")
        # In the rare case that a cutoff falls outside its band, widen all bands and retry.
        deviations *= 4
    with_cutoffs = presampled.join(
        broadcast(create_small_table(df.sparkSession, cutoff_records, cutoffs.schema)),
        stratum,
        "left",
    )
    return with_cutoffs.filter(
        ~is_candidate | coalesce(sort_key <= col("_last_kept"), lit(True))
    ).select(*df.columns)


def _band_bound(quota: StratumQuota, deviations: float) -> float:
    return (
        quota.keep + deviations * (math.sqrt(quota.keep) + deviations)
    ) / quota.available


def _build_threshold_bands(
    spark: SparkSession,
    stratum: str,
    quotas: Mapping[int, StratumQuota],
    deviations: float,
) -> DataFrame:
    """Build the lower and upper bounds expected to contain each stratum's k-th lowest draw."""
    records = (
        {
            stratum: value,
            "_keep": sample_size,
            "_low": (sample_size - deviations * math.sqrt(sample_size)) / available,
            "_high": _band_bound(StratumQuota(sample_size, available), deviations),
        }
        for value, (sample_size, available) in quotas.items()
    )
    return create_small_table(
        spark, records, f"{stratum} int, _keep bigint, _low double, _high double"
    )


def _find_sampling_cutoffs(
    sort_keys: DataFrame, bands: DataFrame, stratum: str
) -> DataFrame:
    """Find each stratum's k-th lowest sort key, if it is in the band. Keys below the band are counted, not ranked."""
    rank_window = Window.partitionBy(stratum).orderBy(asc_nulls_first("_last_kept"))
    return (
        sort_keys.join(bands, stratum)
        .groupBy(
            stratum,
            "_keep",
            when(col("ticket.draw") >= col("_low"), col("ticket")).alias("_last_kept"),
        )
        .count()
        .withColumn("rank", F.sum("count").over(rank_window))
        .filter((col("rank") == col("_keep")) & col("_last_kept").isNotNull())
        .select(stratum, "_last_kept")
    )
