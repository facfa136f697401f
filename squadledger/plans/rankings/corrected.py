"""Rank clubs by payroll after correcting the errors detected by the data quality jobs."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.money import UNIT_EXPONENTS, total, total_or_zero
from squadledger.operators.cleaning import clean_rows, clean_non_null_rows
from squadledger.operators.joins import join_lookup
from squadledger.operators.ranking import RankSpec, with_ranks
from squadledger.plans.matching.typos import find_club_typos
from squadledger.plans.rankings.spread import find_outliers
from squadledger.schemas import AMOUNT, MERGE_KEY, PLAYER_COLUMNS, TOTAL
from squadledger.sources.tables import read_players
from squadledger.workspace import materialize

_PAYROLL_COMPONENTS = ("listed_payroll", "typo_change", "repeat_change", "unit_change")


def corrected_club_payrolls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank clubs by payroll, with itemized corrections for typos, duplicates and unit errors."""
    return correct_payrolls(clean_rows(read_players(spark, tables_dir)))


def correct_payrolls(roster: DataFrame) -> DataFrame:
    """Reconcile each club's listed and corrected payroll, using cleaned rows that have a salary.

    Corrects misspelled club names, deduplicates to the last row per merge key, then repairs salary
    units. The three adjustments and ``listed_payroll`` sum to ``payroll``. The listed and
    corrected payrolls are ranked separately.
    """
    salaried = materialize(
        clean_non_null_rows(roster, "club", "salary").select("row_id", *PLAYER_COLUMNS)
    )
    typos = _resolve_typo_chains(
        find_club_typos(salaried).select("club", "likely_club")
    )
    mapped = join_lookup(salaried, typos, ["club"])
    deduplicated = materialize(
        mapped.withColumn("club", F.coalesce("likely_club", "club"))
        .groupBy(*MERGE_KEY)
        .agg(
            F.max_by("salary", "row_id").alias("salary"),
            (F.max_by("salary", "row_id") - total("salary")).alias("repeat_change"),
            total(F.when(F.isnotnull("likely_club"), F.col("salary"))).alias(
                "typo_change"
            ),
        )
    )

    salary = F.col("salary")
    entries = mapped.select(
        "club",
        salary.alias("listed_payroll"),
        F.when(F.isnotnull("likely_club"), -salary).alias("typo_change"),
    )
    for adjustments in (
        deduplicated.select("club", "typo_change", "repeat_change"),
        repair_units(deduplicated).select(
            "club", (F.col("repaired") - salary).alias("unit_change")
        ),
    ):
        entries = entries.unionByName(adjustments, allowMissingColumns=True)
    payrolls = entries.groupBy("club").agg(
        *[
            total_or_zero(component).alias(component)
            for component in _PAYROLL_COMPONENTS
        ],
        sum(map(total_or_zero, _PAYROLL_COMPONENTS)).cast(TOTAL).alias("payroll"),
    )
    return with_ranks(
        materialize(payrolls),
        listed_rank=RankSpec("listed_payroll"),
        rank=RankSpec("payroll"),
    )


def _resolve_typo_chains(typos: DataFrame) -> DataFrame:
    """Resolve typo mappings transitively. Club size grows tenfold per hop, ruling out cycles."""
    while True:
        typos = materialize(typos)
        next_hop = join_lookup(
            typos, typos.toDF("likely_club", "meant_club"), ["likely_club"]
        )
        if next_hop.dropna(subset="meant_club").isEmpty():
            return typos
        typos = next_hop.select(
            "club", F.coalesce("meant_club", "likely_club").alias("likely_club")
        )


def repair_units(roster: DataFrame, factor: int = 10) -> DataFrame:
    """Return outliers with a ``repaired`` salary if a unit change puts it near the peer median."""
    peer_median = F.col("peer_median")

    def rescale_if_plausible(exponent: int) -> Column:
        salary = (F.col("salary") * F.lit(Decimal(10) ** exponent)).try_cast(AMOUNT)
        return F.when(
            (salary < peer_median * factor) & (salary * factor > peer_median), salary
        )

    exponents = sorted(
        sign * exponent for exponent in UNIT_EXPONENTS.values() for sign in (1, -1)
    )
    repaired = F.coalesce(*map(rescale_if_plausible, exponents))
    return (
        find_outliers(roster, factor)
        .withColumn("repaired", repaired)
        .dropna(subset="repaired")
    )
