"""Test the fuzzy matching jobs against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from operator import itemgetter
from statistics import median_low

import pytest

from squadledger.plans.changes.snapshots import club_transfer_rank
from squadledger.plans.matching.identities import (
    MAX_DRIFT,
    player_identity_clusters,
    player_upsert_by_identity,
)
from squadledger.plans.matching.typos import (
    club_typo_mapping,
    unmatched_update_suggestions,
)
from squadledger.plans.quality.lookup import unmapped_nationalities
from squadledger.plans.rankings.corrected import corrected_club_payrolls
from squadledger.schemas import MERGE_KEY, PLAYER_COLUMNS, PLAYER_KEY
from tests.support.by_hand import (
    amount,
    read_cleaned_rows,
    edits,
    fold,
    group_rows,
    read_continent_lookup,
    update_order,
)
from tests.support.compare import assert_rows, to_multiset, collect_records
from tests.support.tables import make_player_row, read_rows, update, write_tables


def reference_club_typos(clubs):
    counts = Counter(club for club in clubs if club is not None)
    for club, n_rows in counts.items():
        candidates = [
            (-n, c)
            for c, n in counts.items()
            if n >= 10 * n_rows and edits(club, c) == 1
        ]
        if candidates:
            yield club, n_rows, min(candidates)[1], -min(candidates)[0]


def test_club_typo_mapping_matches_reference(spark, tables):
    expected = reference_club_typos(
        fold(row["club"]) for row in read_rows(tables, "players")
    )
    assert_rows(club_typo_mapping(spark, tables), expected)


def test_corrected_payrolls_match_reference(spark, tables):
    roster = [
        r
        for r in read_cleaned_rows(tables, "players")
        if None not in (r["club"], r["salary"])
    ]
    typo_map = {
        club: target
        for club, _, target, _ in reference_club_typos(row["club"] for row in roster)
    }
    while chained := {
        club: typo_map[target]
        for club, target in typo_map.items()
        if target in typo_map
    }:
        typo_map |= chained
    corrected = [
        row | {"club": typo_map.get(row["club"], row["club"])} for row in roster
    ]
    deduped = [
        max(rows, key=itemgetter("row_id"))
        for rows in group_rows(corrected, *MERGE_KEY).values()
    ]
    peers = group_rows(
        [r for r in deduped if r["score"] is not None and r["salary"] > 0], "score"
    )
    medians = {
        score: median_low(row["salary"] for row in rows)
        for score, rows in peers.items()
    }

    def fix_salary_scale(row):
        median = medians.get(row["score"], 0)
        candidates = [
            amount(f"{row['salary'].scaleb(power):f}") for power in (-6, -3, 3, 6)
        ]
        in_range = [
            salary
            for salary in candidates
            if salary and median / 10 < salary < median * 10
        ]
        return row | {"salary": [*in_range, row["salary"]][0]}

    stages = [
        group_rows(rows, "club")
        for rows in (roster, corrected, deduped, map(fix_salary_scale, deduped))
    ]
    totals = {
        c: [sum(row["salary"] for row in stage[c]) for stage in stages]
        for c in stages[0]
    }
    expected = []
    for club, sums in totals.items():
        deltas = [after - before for before, after in pairwise(sums)]
        ranks = [
            1 + sum(other[i] > sums[i] for other in totals.values()) for i in (0, -1)
        ]
        expected.append((club, sums[0], *deltas, sums[-1], *ranks))
    assert_rows(corrected_club_payrolls(spark, tables), expected)


def test_payrolls_resolve_chained_typos_to_canonical_club(spark, tmp_path):
    clubs = ["Rovers"] * 100 + ["Roverz"] * 10 + ["Ruverz"]
    players = [
        make_player_row(n, player_name=f"Player {n}", club=club)
        for n, club in enumerate(clubs)
    ]
    payrolls = corrected_club_payrolls(spark, write_tables(tmp_path, players=players))
    expected = [("rovers", 111 * 5_000), ("roverz", 0), ("ruverz", 0)]
    assert_rows(payrolls.select("club", "payroll"), expected)


def test_unmatched_update_suggestions_match_reference(spark, tables):
    roster = read_cleaned_rows(tables, "players")
    roster_keys = set(group_rows(roster, "player_name", "nationality"))
    squads = group_rows(
        [row for row in roster if row["club"] is not None], "nationality", "club"
    )
    expected = set()
    for row in read_cleaned_rows(tables, "salary_updates"):
        name = row["player_name"]
        if (name, row["nationality"]) not in roster_keys:
            squad = squads[row["nationality"], row["club"]]
            candidates = [
                (edits(name, p["player_name"]), p["row_id"], p["player_name"])
                for p in squad
            ]
            n_edits, row_id, suggestion = min(
                (c for c in candidates if c[0] <= 2), default=(None,) * 3
            )
            expected.add((row["update_id"], name, row_id, suggestion, n_edits))
    assert_rows(unmatched_update_suggestions(spark, tables), expected)


def test_unmapped_nationality_suggestions_match_reference(spark, tables):
    continent_lookup = read_continent_lookup(tables)
    expected = []
    for name, rows in group_rows(
        read_cleaned_rows(tables, "players"), "nationality"
    ).items():
        if name not in continent_lookup:
            values = [
                row["market_value"] for row in rows if row["market_value"] is not None
            ]
            candidates = [
                c
                for c in continent_lookup
                if name and (name in c or edits(name, c) <= 2)
            ]
            best = min(
                candidates,
                key=lambda country: (edits(name, country), country),
                default=None,
            )
            total_value = sum(values) if values else None
            expected.append(
                (name, len(rows), total_value, best, continent_lookup.get(best))
            )
    assert_rows(unmapped_nationalities(spark, tables), expected)


def reference_clusters(records):
    cluster_by_key = {
        key: {key} for key in group_rows(records, "player_name", "nationality")
    }
    for (country, club), rows in group_rows(records, "nationality", "club").items():
        for left, right in combinations({row["player_name"] for row in rows}, 2):
            if club is not None and edits(left, right) == 1:
                merged = cluster_by_key[left, country] | cluster_by_key[right, country]
                cluster_by_key.update(dict.fromkeys(merged, merged))
    return cluster_by_key


def test_identity_clusters_match_reference(spark, tables):
    clusters = reference_clusters(
        read_cleaned_rows(tables, "players", "revised_players", "salary_updates")
    )
    expected = [
        (*key, min(cluster)[0], len(cluster)) for key, cluster in clusters.items()
    ]
    assert_rows(player_identity_clusters(spark, tables), expected)


def test_upsert_does_not_merge_teammates_with_similar_names(spark, tmp_path):
    young = {"age": "19", "score": "60"}
    old = {"age": "33", "score": "90"}
    tables = write_tables(
        tmp_path / "tables",
        players=[
            make_player_row(1, player_name="A. Silva", **young),
            make_player_row(2, player_name="B. Silva", salary="€300K", **old),
        ],
        salary_updates=[
            update(1, player_name="V. Silva", age="34", score="88", salary="€310K"),
            update(2, player_name="C. Silva", age="26", score="75", salary="€40K"),
            update(3, player_name="D. Silva", age=None, score=None, salary="€1K"),
        ],
    )
    players = player_upsert_by_identity(spark, tables, str(tmp_path / "out"))
    assert_rows(
        players.select("player_name", "age", "salary", "outcome"),
        [
            ("a.silva", 19, 5_000, "kept"),
            ("b.silva", 34, 310_000, "updated"),
            ("c.silva", 26, 40_000, "inserted"),
        ],
    )
    ambiguous_df = spark.read.parquet(str(tmp_path / "out/ambiguous"))
    ambiguous_matches = to_multiset(
        ambiguous_df, "update_id", "listed_name", "rival_name"
    )
    assert ambiguous_matches == {(3, "a.silva", "b.silva"): 1}


def test_upsert_resolves_names_to_roster_spelling(spark, tables):
    roster = read_cleaned_rows(tables, "players")
    updates = read_cleaned_rows(tables, "salary_updates")
    roster_keys = set(group_rows(roster, *PLAYER_KEY))
    squads = group_rows(roster, "nationality", "club")

    def is_within_drift(left, right, column, max_drift):
        left, right = ({row[column] for row in rows} - {None} for rows in (left, right))
        if not left or not right:
            return True
        return max(min(left) - max(right), min(right) - max(left)) <= max_drift

    matched_names = defaultdict(set)
    for (name, country, club), update_rows in group_rows(
        updates, *PLAYER_KEY, "club"
    ).items():
        if club is not None and (name, country) not in roster_keys:
            for roster_name, roster_rows in group_rows(
                squads[country, club], "player_name"
            ).items():
                compatible = all(
                    is_within_drift(update_rows, roster_rows, *limit)
                    for limit in MAX_DRIFT.items()
                )
                if compatible and edits(name, roster_name) == 1:
                    matched_names[name, country].add(roster_name)

    resolved_rows = sorted(roster, key=lambda row: row["row_id"])
    for row in sorted(updates, key=update_order):
        names = matched_names[row["player_name"], row["nationality"]] or {
            row["player_name"]
        }
        resolved_rows += [
            row | {"player_name": name} for name in names if len(names) == 1
        ]

    expected = []
    for rows in group_rows(resolved_rows, *PLAYER_KEY).values():
        latest = {
            name: value
            for row in rows
            for name, value in row.items()
            if value is not None
        }
        n_updates = len({row["update_id"] for row in rows if "update_id" in row})
        expected.append((*map(latest.get, PLAYER_COLUMNS), n_updates))
    assert_rows(player_upsert_by_identity(spark, tables).drop("outcome"), expected)


def test_club_transfer_rank_matches_reference_pagerank(spark, tables):
    def read_unambiguous_clubs(table_name):
        players = group_rows(
            read_cleaned_rows(tables, table_name), "player_name", "nationality"
        )
        clubs = {
            key: {row["club"] for row in rows} - {None} for key, rows in players.items()
        }
        return {key: min(names) for key, names in clubs.items() if len(names) == 1}

    old = read_unambiguous_clubs("players")
    new = read_unambiguous_clubs("revised_players")
    transfers = [
        (old[key], new[key]) for key in old.keys() & new.keys() if old[key] != new[key]
    ]
    clubs = {club for transfer in transfers for club in transfer}
    out_degree = Counter(src for src, _ in transfers)
    pagerank = {club: 1 / len(clubs) for club in clubs}
    for _ in range(20):
        dangling_mass = sum(
            value for club, value in pagerank.items() if club not in out_degree
        )
        contributions = {club: dangling_mass / len(clubs) for club in clubs}
        for src, dst in transfers:
            contributions[dst] += pagerank[src] / out_degree[src]
        pagerank = {
            club: 0.15 / len(clubs) + 0.85 * contributions[club] for club in clubs
        }

    ranked = collect_records(club_transfer_rank(spark, tables))
    assert len(ranked) == len(clubs)
    assert {row["club"]: row["pull"] for row in ranked} == pytest.approx(
        pagerank, rel=1e-10
    )
    assert Counter({row["club"]: row["n_in"] for row in ranked}) == Counter(
        dst for _, dst in transfers
    )
