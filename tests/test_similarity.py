"""Test fuzzy joins and clustering on synthetic strings designed to have many near matches."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from squadledger.operators import similarity
from squadledger.operators.graphs import connected_components
from squadledger.operators.reducing import keep_first
from squadledger.operators.similarity import (
    substring_join,
    build_similarity_edges,
    fuzzy_join,
)
from tests.support.by_hand import edits
from tests.support.compare import assert_rows, get_physical_plan
from tests.support.tables import frame


def texts(seed, n_texts):
    """Generate short strings that mostly share a prefix, causing skew on the first segment."""
    rng = random.Random(seed)

    def generate_text():
        suffix = "".join(
            rng.choices("abcdé🥅", k=rng.choice([0, 1, 2, 3, 4, 4, 4, 4, 4, 4]))
        )
        return rng.choice(["fc", "fc", "fc", ""]) + suffix

    return sorted({generate_text() for _ in range(n_texts)})


def misspellings(seed, n_texts):
    """Generate random misspellings of one long name, so skew persists across several splits."""
    rng = random.Random(seed)

    def generate_text():
        chars = list("sportingoré1904")
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                "ort🥅", k=rng.randint(0, 1)
            )
        return "".join(chars)

    return sorted({generate_text() for _ in range(n_texts)})


def column(spark, name, values):
    return frame(spark, [(value,) for value in values], f"{name} string")


def reference_component_roots(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]


@pytest.fixture(autouse=True)
def small_crowds(monkeypatch):
    """Lower the block size threshold so small inputs exercise the large-block code paths."""
    monkeypatch.setattr(similarity, "CROWD_SIZE", 4)


@pytest.mark.parametrize(
    ("make", "n_texts"),
    [(texts, 40), (texts, 700), (misspellings, 250)],
    ids=["sparse", "crowded", "crowded again and again"],
)
@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_join_always_includes_best_match(spark, max_edits, make, n_texts):
    probes = make(1, n_texts)
    targets = make(2, n_texts)
    nearest = {
        probe: min((edits(probe, target), target) for target in targets)
        for probe in probes
    }
    matches = fuzzy_join(
        column(spark, "probe", probes),
        column(spark, "target", targets),
        [],
        max_edits,
        prefer=F.col("target"),
    )
    best_matches = keep_first(matches, ["probe"], F.struct("n_edits", "target"))
    assert_rows(
        best_matches.select("probe", "n_edits", "target"),
        [(probe, *match) for probe, match in nearest.items() if match[0] <= max_edits],
    )


def test_fuzzy_join_without_preference_returns_all_matches(spark):
    probes, targets = texts(4, 200), texts(5, 200)
    input_dfs = column(spark, "probe", probes), column(spark, "target", targets)
    matches = (
        fuzzy_join(*input_dfs, [], max_edits=1, prefer=None)
        .select("probe", "target")
        .distinct()
    )
    assert_rows(matches, [(p, t) for p in probes for t in targets if edits(p, t) <= 1])


def test_similarity_edges_connect_all_near_matches(spark):
    names = texts(3, 150)
    edges = build_similarity_edges(
        column(spark, "name", names), [], "name", max_edits=1
    )
    expected = reference_component_roots(
        pair for pair in combinations(names, 2) if edits(*pair) == 1
    )
    assert_rows(connected_components(edges, "probe", "target"), expected)


@pytest.mark.parametrize(
    "n_targets", [(3, 4, 0), (3, 60, 0)], ids=["small", "one large"]
)
def test_only_large_blocks_are_segmented(spark, n_targets):
    probes = [(club, text) for club in range(3) for text in texts(club, 60)]
    targets = [
        (club, text) for club, n in enumerate(n_targets) for text in texts(club, n)
    ]
    matches = fuzzy_join(
        frame(spark, probes, "club int, probe string"),
        frame(spark, targets, "club int, target string"),
        ["club"],
        max_edits=1,
        prefer=None,
    )
    assert ("Generate" in get_physical_plan(matches)) == (
        max(n_targets) > similarity.CROWD_SIZE
    )
    pairs = [
        (club, p, t, edits(p, t))
        for club, p in probes
        for target_club, t in targets
        if target_club == club
    ]
    assert_rows(
        matches.select("club", "probe", "target", "n_edits").distinct(),
        [pair for pair in pairs if pair[-1] <= 1],
    )


def test_exploded_rows_are_never_broadcast(spark):
    input_dfs = column(spark, "probe", ["rovers"]), column(spark, "target", ["roverz"])
    matches = fuzzy_join(*input_dfs, [], 2, F.col("target")).unionByName(
        substring_join(*input_dfs)
    )
    assert "Broadcast" not in get_physical_plan(matches)


def test_fuzzy_join_matches_edit_anywhere_in_long_string(spark):
    long_text = "".join(random.Random(4).choices("abcdefgh", k=5_000))
    probes = [long_text[:pos] + long_text[pos + 1 :] for pos in (0, 2_500, 4_999)] + [
        long_text[:-2]
    ]
    input_dfs = column(spark, "probe", probes), column(spark, "target", [long_text])
    matches = fuzzy_join(*input_dfs, [], 1, prefer=F.col("target"))
    assert_rows(matches.select("probe").distinct(), [(probe,) for probe in probes[:3]])


def test_substring_join_matches_reference(spark):
    probes = [*texts(5, 60), "republicofv", "republicofx"]
    targets = [*texts(6, 60), "therepublicofvelonia"]
    matches = substring_join(
        column(spark, "probe", probes), column(spark, "target", targets)
    )
    assert_rows(
        matches, [(p, t, edits(p, t)) for p in probes for t in targets if p and p in t]
    )


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = random.Random(7).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *[(900, leaf) for leaf in range(500, 800)],
        (1_000, 1_000),
    ]
    components = connected_components(
        frame(spark, edges, "one int, other int"), "one", "other"
    )
    assert_rows(components, reference_component_roots(edges))
