"""Build small input tables. All names, clubs and amounts are synthetic test data."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from squadledger.schemas import HEADER_LABELS, TABLES

HEADER = "Name,Age,Nationality,Overall Score,Club,Value,Salary"

_DEFAULT_PLAYER = {
    "player_name": "Ana Bel",
    "age": "24",
    "nationality": "Norland",
    "score": "70",
    "club": "FC Oré",
    "market_value": "€1M",
    "salary": "€5K",
}

# Deliberately malformed values, designed to trigger key collisions, ties and overflows.
_MESSY_VALUES = {
    "player_name": [
        *(
            None,
            "",
            " \t",
            "Ana Bel",
            "ANA  BEL",
            "Ana Bal",
            "Ana Bell",
            "Ana Bel",
            "Ána Bel",
        ),
        *(
            "Bo",
            "B",
            "Bob",
            "Cy, Jr.",
            'Di "Do" Du',
            "Eve🥅",
            "Eve�",
            "Flo",
            "Gus",
            "Hal",
        ),
    ],
    "age": [
        None,
        "",
        "24",
        "24",
        " 2 4\v",
        "31",
        "-1",
        "unknown",
        "0000000024",
        "999999999",
    ],
    "nationality": [
        *(
            None,
            "",
            " ",
            "Norland",
            "Norland",
            " NORLAND",
            "Norlan",
            "Sudavia",
            "São Vel",
        ),
        *("Westmark", "Ostia, Upper", "Vel", "Atlantis"),
    ],
    "score": [None, "70", "70", "70 ", "55", "90", "71+2", "0"],
    "club": [
        *(None, "", " ", "FC Oré", "FC Oré", "fc  oré\r\n", "FC Ore", "FC Orés"),
        *("Rovers", "a\\b"),
    ],
    "market_value": [
        *(
            None,
            "",
            "€1M",
            "€1,000K",
            "€2.5M",
            "€0",
            "-€3K",
            "€5k",
            "N/A",
            "€0.005",
            "1.2.3",
        ),
        *("€9999999999999999.99", "€9999999999999999.98", "€99999999999M"),
    ],
    "salary": [
        *(
            None,
            "",
            "€5K",
            "€5,000",
            "€50K",
            "€500",
            "€0",
            "-€2K",
            "€",
            "EUR 5K",
            "€49,999.99",
        ),
        *("€9999999999999999.99", "-€9999999999999999.99"),
    ],
}
_MESSY_COUNTRIES = [
    *(("EU'", "Norland"), ("EU'", "Norland"), ("AS'", "NORLAND "), ("SA'", "Sudavia")),
    *(
        (" NA'", "São Vel"),
        (None, "Westmark"),
        ("'", "Westmark"),
        ("XX", "Ostia, Upper"),
    ),
    *(
        ("OC'", None),
        (None, None),
        ("SA", " "),
        ("", "Atlantis"),
        ("AF'", "Republic of Velonia"),
    ),
]


def make_timestamp(day=0, **offset):
    """Return a UTC timestamp at the given offset from 2024-01-01."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=day, **offset)


def make_player_fields(**overrides):
    return _DEFAULT_PLAYER | overrides


def make_player_row(row_id, **overrides):
    return make_player_fields(row_id=row_id, **overrides)


def update(update_id, day=0, **overrides):
    timestamps = {
        "issued_at": make_timestamp(day),
        "received_at": make_timestamp(day, hours=1),
    }
    return make_player_fields(update_id=update_id, **timestamps | overrides)


def make_roster_file(file_id, *lines, name="squad.csv", day=0, has_header=True):
    return {
        "file_id": file_id,
        "file_name": name,
        "has_header": has_header,
        "landed_at": make_timestamp(day),
        "csv_text": "\n".join(lines) if lines else None,
    }


def to_arrow(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))


def frame(spark, rows, schema):
    """Create a DataFrame from tuples or dictionaries, given a StructType or DDL string."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def write_tables(folder, **rows):
    """Write all five tables as Parquet, leaving omitted ones empty, and return the directory."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(to_arrow(rows.get(name, []), schema), folder / f"{name}.parquet")
    return str(folder)


def write_text_file(path, *lines):
    """Write lines to a file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def write_report_inputs(folder):
    """Write the CSV inputs for both player reports and return their paths by name."""
    files = {
        "players": [
            HEADER,
            "Ana Bel,24,Norland,70,FC Oré,€2.5M,€5K",
            "Bo,31, NORLAND,80,fc oré,€9M,N/A",
            "Cy,28,Sudavia,90,Rovers,€10M,€40K",
            "Di,19,Atlantis,60,,€1M,€1K",
            ",22,Norland,99,Rovers,€99M,€99K",
        ],
        "countries": ["", "EU',Norland", "SA',Sudavia", "SA',Sudavia"],
        "revised": [
            f"{HEADER},Continent",
            "Ana Bel,24,Norland,70,FC Oré,€2.5M,€8K,EU'",
            "Di,19,Atlantis,60,,€1M,€7K,",
        ],
        "updates": [
            f"update_id,issued_at,{HEADER}",
            "1,2024-03-01T00:00:00Z,ANA BEL,24,Norland,70,FC Oré,€2500K,€30K",
            "2,2024-02-01T00:00:00Z,Ana Bel,24,Norland,70,FC Oré,€2.5M,€20K",
            "3,2024-04-01T00:00:00Z,Cy,28,Sudavia,90,Rovers,€10M,€4k",
            "4,,Di,19,Atlantis,60,,€1M,€7K",
            "5,,Eve,18,Norland,50,Rovers,€100K,€2K",
        ],
    }
    return {
        name: write_text_file(folder / f"{name}.csv", *lines)
        for name, lines in files.items()
    }


def read_rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def make_messy_rows(seed):
    """Generate rows with nulls, blanks, ties and duplicates, skewed so one player has a third."""
    rng = random.Random(seed)

    def random_player():
        sampled = {name: rng.choice(values) for name, values in _MESSY_VALUES.items()}
        override_columns = rng.choice(
            [["salary"], ["player_name", "club", "salary"], list(sampled)]
        )
        return make_player_fields(**{name: sampled[name] for name in override_columns})

    def random_update(update_id):
        issued_at = make_timestamp(
            rng.choice([-31, 0, 0, 30, 31, 91]), seconds=rng.choice([-1, 0, 0, 5, 60])
        )
        delay = timedelta(
            days=rng.choice([-1, 0, 7, 40]), microseconds=rng.choice([0, 1])
        )
        timestamps = {
            "issued_at": rng.choice([issued_at] * 7 + [None]),
            "received_at": issued_at + delay,
        }
        return random_player() | {"update_id": update_id} | timestamps

    def random_csv_line(columns):
        record = random_player()
        fields = [(record.get(name, "9") or "").replace("\r\n", "") for name in columns]
        quoted = ['"' + field.replace('"', '\\"') + '"' for field in fields]
        line = ",".join(
            q if "," in field or '"' in field else field
            for field, q in zip(fields, quoted)
        )
        return rng.choice(
            [line] * 6 + [",".join(quoted), line + ",x", 'Bo,"cut, off', "", " \t"]
        )

    def random_roster_file(file_id):
        labels = HEADER.split(",")
        has_header = rng.random() < 0.7
        if has_header and rng.random() < 0.6:
            labels = rng.sample(
                [*labels, " NAME", "Shirt No", "", '"Club"'], rng.randint(6, 9)
            )
        columns = [
            HEADER_LABELS.get(label.lower().replace(" ", "")) for label in labels
        ]
        lines = [random_csv_line(columns) for _ in range(rng.randint(0, 8))]
        if has_header:
            lines = [
                *rng.choice([[], [""]]),
                ",".join(labels),
                *lines,
                ",".join(labels),
            ]
        text = rng.choice(["", "﻿"]) + rng.choice(["\n", "\r\n"]).join([*lines, ""])
        name = f"squad_{rng.randint(0, 25)}"
        day = rng.randint(0, 3)
        roster_file = make_roster_file(
            file_id, name=name, day=day, has_header=has_header
        )
        return roster_file | {"csv_text": rng.choice([text] * 10 + [None, "", "﻿ \n"])}

    notes = [None, "", ' say "hi", \\ ', "two\nlines\r\n", "🥅"]
    updates = [
        random_update(update_id) for update_id in rng.sample(range(-50, 500), 250)
    ]
    transfer_players = [
        make_player_fields(player_name=f"Mover {n}", club=rng.choice("ABCD"))
        for n in range(40)
    ]
    players = [random_player() for _ in range(300)] + transfer_players
    return {
        "players": [
            record
            | {"row_id": row_id, "positions": "CB RB ", "scout_note": rng.choice(notes)}
            for row_id, record in zip(
                rng.sample(range(-50, 900), len(players)), players
            )
        ],
        "countries": _MESSY_COUNTRIES,
        "revised_players": [
            record | {"continent": rng.choice([None, "", "EU'", "EU'", "AS", " NA'"])}
            for record in [random_player() for _ in range(120)]
            + [player | {"club": rng.choice("ABCDEF")} for player in transfer_players]
        ],
        "salary_updates": updates + rng.choices(updates, k=60),
        "roster_files": [random_roster_file(file_id) for file_id in range(60)],
    }
