"""Input table schemas, player keys, and cleaned column types."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)

# No source has a player id. The player key is stable across club and value changes, but collides
# for players with the same name and nationality. The merge key distinguishes them, but changes
# whenever one of its attributes does.
PLAYER_KEY = ("player_name", "nationality")
MERGE_KEY = ("player_name", "age", "nationality", "score", "club", "market_value")
LEGACY_MERGE_KEY = (*MERGE_KEY, "continent")

# Blocking key for fuzzy matching: similar names match only within the same nationality and club.
SQUAD_KEY = ("nationality", "club")

# Columns common to all player sources.
PLAYER_COLUMNS = (*MERGE_KEY, "salary")
PLAYER_DETAILS = tuple(name for name in PLAYER_COLUMNS if name not in PLAYER_KEY)

# Maps normalized CSV header labels (lowercase, no whitespace) to those columns.
HEADER_LABELS = {
    "name": "player_name",
    "age": "age",
    "nationality": "nationality",
    "overallscore": "score",
    "club": "club",
    "value": "market_value",
    "salary": "salary",
}


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_FIELDS = dict.fromkeys(PLAYER_COLUMNS, TEXT)
CLEAN_FIELDS = {
    "player_name": TEXT,
    "age": IntegerType(),
    "nationality": TEXT,
    "score": IntegerType(),
    "club": TEXT,
    "market_value": AMOUNT,
    "salary": AMOUNT,
}

PLAYERS = schema_of(row_id=LongType(), **RAW_FIELDS, positions=TEXT, scout_note=TEXT)
COUNTRIES = schema_of(continent=TEXT, country=TEXT)
REVISED_PLAYERS = schema_of(**RAW_FIELDS, continent=TEXT)
SALARY_UPDATES = schema_of(
    update_id=LongType(),
    **RAW_FIELDS,
    issued_at=TimestampType(),
    received_at=TimestampType()
)
ROSTER_FILES = schema_of(
    file_id=LongType(),
    file_name=TEXT,
    has_header=BooleanType(),
    landed_at=TimestampType(),
    csv_text=TEXT,
)
TABLES = {
    "players": PLAYERS,
    "countries": COUNTRIES,
    "revised_players": REVISED_PLAYERS,
    "salary_updates": SALARY_UPDATES,
    "roster_files": ROSTER_FILES,
}

ENRICHED_ROSTER = schema_of(row_id=LongType(), **CLEAN_FIELDS, continent=TEXT)
