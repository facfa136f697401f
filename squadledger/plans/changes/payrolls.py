"""Month-end club payrolls and restatements caused by late-arriving updates.

Player records are reduced to one row per month with a change instead of being expanded to every
month, so the size of each window partition is bounded by the number of months.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadledger.functions.money import total
from squadledger.functions.times import month_index, month_start
from squadledger.operators.cleaning import clean_rows, clean_non_null_rows
from squadledger.operators.joins import join_lookup
from squadledger.operators.merge import union_roster_and_updates, record_sort_key
from squadledger.operators.reducing import keep_last
from squadledger.schemas import PLAYER_KEY, TOTAL
from squadledger.sources.tables import read_players, read_salary_updates
from squadledger.workspace import materialize


def month_end_payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each club's month-end payroll for every month in which an update was issued."""
    return payroll_by_month(
        clean_rows(read_players(spark, tables_dir)),
        clean_rows(read_salary_updates(spark, tables_dir)),
    )


def payroll_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return corrections to reported month-end payrolls caused by late-arriving updates."""
    return restate_payrolls(
        clean_rows(read_players(spark, tables_dir)),
        clean_rows(read_salary_updates(spark, tables_dir)),
    )


def payroll_by_month(roster: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute headcount and payroll per UTC month and club from cleaned rows with a salary.

    Each change emits a negative delta for the player's previous club and salary and a positive
    delta for the new ones. A club's payroll is the running sum of its deltas.
    """
    updates = clean_non_null_rows(updates, "issued_at", "salary")
    month = month_index("issued_at").alias("month")
    months = [row.month for row in updates.select(month).distinct().collect()]

    # Roster rows have a null month, so they sort before all updates.
    records = union_roster_and_updates(
        clean_non_null_rows(roster, "salary"), updates, "club", "salary"
    )
    monthly_states = keep_last(
        records.select("*", month), [*PLAYER_KEY, "month"], record_sort_key()
    )
    next_change_month = F.lead("month").over(
        Window.partitionBy(*PLAYER_KEY).orderBy("month")
    )
    sign = F.col("sign")
    deltas = (
        monthly_states.withColumn("until", next_change_month)
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .filter((sign == 1) | F.col("until").isNotNull())
        .groupBy(
            "club",
            F.when(sign == 1, F.col("month")).otherwise(F.col("until")).alias("since"),
        )
        .agg(
            F.sum(sign).alias("n_players"),
            F.sum(F.col("salary") * sign).alias("payroll"),
        )
    )

    club_window = Window.partitionBy("club").orderBy("since")
    running_totals = deltas.withColumns(
        {
            "n_players": F.sum("n_players").over(club_window),
            "payroll": F.sum("payroll").over(club_window).cast(TOTAL),
            "until": F.lead("since").over(club_window),
        }
    ).filter(F.col("n_players") > 0)
    covered_months = F.filter(
        F.lit(months).cast("array<int>"),
        lambda m: (m >= F.coalesce("since", m)) & (m < F.coalesce("until", m + 1)),
    )
    return running_totals.withColumn("month", F.explode(covered_months)).select(
        month_start("month").alias("month_start"), "club", "n_players", "payroll"
    )


def restate_payrolls(roster: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the final payroll minus the payroll reported at month end, per UTC month and club.

    Both follow the rules of ``payroll_by_month``, but the reported payroll includes only updates
    received by month end. ``n_restated`` counts the club's players, in either view, whose club or
    salary differs; clubs with none are omitted. Only players with a late update are processed.
    """
    issued_month = month_index("issued_at")
    reported_month = F.greatest(issued_month, month_index("received_at"))
    updates = clean_non_null_rows(updates, "issued_at", "salary").withColumn(
        "reported", reported_month
    )
    roster = clean_non_null_rows(roster, "salary").withColumn(
        "reported", F.lit(None).cast("int")
    )
    late_player_keys = materialize(
        updates.filter(reported_month > issued_month).select(*PLAYER_KEY).distinct()
    )
    records = union_roster_and_updates(roster, updates, "club", "salary", "reported")

    def get_latest_record(view: str) -> Column:
        return F.max(F.when(F.col("view") == view, F.col("record"))).alias(view)

    views = ["reported", "final"]
    player_window = Window.partitionBy(*PLAYER_KEY).orderBy("month")
    record = F.struct(
        record_sort_key().alias("turn"), F.struct("club", "salary").alias("terms")
    )
    # Every update eventually arrives, so each period in which the views differ is bounded.
    restated_periods = (
        join_lookup(records, late_player_keys, PLAYER_KEY, "left_semi")
        .withColumns({"record": record, "final": issued_month})
        .unpivot([*PLAYER_KEY, "record"], views, "view", "month")
        .groupBy(*PLAYER_KEY, "month")
        .agg(*map(get_latest_record, views))
        .select(
            F.sequence("month", F.lead("month").over(player_window) - 1).alias(
                "months"
            ),
            *[F.max(view).over(player_window)["terms"].alias(view) for view in views],
        )
        .filter(~F.equal_null(*views))
    )

    is_same_club = F.col("reported").isNotNull() & F.equal_null(
        "reported.club", "final.club"
    )
    sign = F.when(F.col("view") == "final", 1).otherwise(-1)
    return (
        restated_periods.select(
            F.explode("months").alias("month"), is_same_club.alias("stayed"), *views
        )
        .unpivot(["month", "stayed"], views, "view", "terms")
        .filter(F.col("terms").isNotNull())
        .groupBy(
            month_start("month").alias("month_start"), F.col("terms.club").alias("club")
        )
        .agg(
            F.count_if((sign == 1) | ~F.col("stayed")).alias("n_restated"),
            F.sum(sign).alias("players_change"),
            total(F.col("terms.salary") * sign).alias("payroll_change"),
        )
    )
