"""Read the five input tables, stored as ``<name>.parquet`` files or directories under one path."""

from pyspark.sql import DataFrame, SparkSession

from squadledger import schemas


def _read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[name]).parquet(
        f"{tables_dir}/{name}.parquet"
    )


def table_paths(tables_dir: str) -> list[str]:
    """Return the paths of the input tables."""
    return [f"{tables_dir}/{name}.parquet" for name in schemas.TABLES]


def read_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the base roster. ``row_id`` identifies a record, not a player."""
    return _read_table(spark, tables_dir, "players")


def read_players_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the base roster with all its columns, including any outside the declared schema."""
    return spark.read.parquet(f"{tables_dir}/players.parquet")


def read_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw country-to-continent lookup, including duplicates and stray apostrophes."""
    return _read_table(spark, tables_dir, "countries")


def read_revised_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the later roster export, which has revised salaries and no ids."""
    return _read_table(spark, tables_dir, "revised_players")


def read_salary_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the salary update feed. Redelivered updates appear as exact duplicate rows."""
    return _read_table(spark, tables_dir, "salary_updates")


def read_roster_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the squad lists from clubs and leagues, one unparsed CSV file per row."""
    return _read_table(spark, tables_dir, "roster_files")


def read_all_player_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union the player columns of the roster, the revised export and the update feed."""
    players, revised, updates = (
        read(spark, tables_dir).select(*schemas.PLAYER_COLUMNS)
        for read in (read_players, read_revised_players, read_salary_updates)
    )
    return players.unionByName(revised).unionByName(updates)
