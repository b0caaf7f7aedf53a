"""Test the chain, graph, Markov and pattern mining operators against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from footfall.operators import markov, patterns
from footfall.operators.chains import traverse_chains
from footfall.operators.graph import (
    connected_components,
    compute_shortest_depths,
    compute_pagerank_scores,
)
from footfall.operators.patterns import mine_frequent_patterns
from footfall.plain_sql import load_statement
from footfall.reports.attribution import markov_attribution
from footfall.reports.product import page_rank
from footfall.scratch import materialize
from footfall.session import (
    CHAIN_LINKS_PER_TASK,
    DENSE_STATES,
    EDGES_PER_TASK,
    create_literal_df,
)
from tests.comparing import collect_sorted_rows, run_duckdb_sql
from tests.made_up import web, write_inputs

EDGE_SCHEMA = "source string, target string"


@pytest.mark.parametrize("links_per_task", [0, 3, 100])
def test_chain_traversal_stops_at_gap_cycle_or_last_link(
    spark, configure, links_per_task
):
    configure(CHAIN_LINKS_PER_TASK.setting, links_per_task)
    paths = {
        "single": [None, None],
        "gap": [None, "a", "b", "unanswered"],
        "loop": [None, "a", "b", "c", "d", "b"],
        "stuck": [None, "a", "a"],
        "long": [None, *map(str, range(16)), None],
    }
    expected = [
        (name, *link, step)
        for name in paths
        for step, link in enumerate(pairwise(paths[name]), 1)
    ]
    unreachable_links = [
        ("long", "stray", "5"),
        ("no start", "a", "b"),
        ("no start", "b", None),
    ]
    rows = [row[:3] for row in expected] + unreachable_links
    links_df = create_literal_df(
        spark, rows, "name string, cursor string, next_cursor string"
    )
    assert Counter(collect_sorted_rows(traverse_chains(links_df, ["name"]))) == Counter(
        expected
    )


@pytest.mark.parametrize("edges_per_task", [0, 30, 1000])
def test_connected_components_on_path_and_star_graphs(
    spark, as_if_large, configure, edges_per_task
):
    configure(EDGES_PER_TASK.setting, edges_per_task)
    chain = [f"c{n}" for n in range(150)]
    spokes = [f"s{n}" for n in range(150)]
    edges = [*pairwise(chain), *(("", spoke) for spoke in spokes)]
    edges += [("x", "y"), ("y", "x"), ("z", "z")]
    components = defaultdict(set)
    for node, component in connected_components(
        create_literal_df(spark, edges, EDGE_SCHEMA)
    ).collect():
        components[component].add(node)
    assert sorted(components.values(), key=len) == [
        {"x", "y"},
        set(chain),
        {"", *spokes},
    ]


def test_shortest_depths_respect_edge_direction_on_long_path(spark):
    path = [f"{n:02}" for n in range(20)]
    edges = [*pairwise(path), ("19", "00"), ("outside", "03"), ("00", "+"), ("+", "02")]
    start_nodes_df = create_literal_df(spark, [("00",)], "node string")
    expected = {node: (n, path[n - 1]) for n, node in enumerate(path)}
    expected |= {"00": (0, None), "+": (1, "00"), "02": (2, "+")}
    result_df = compute_shortest_depths(
        create_literal_df(spark, edges, EDGE_SCHEMA), start_nodes_df
    )
    assert {row.node: (row.depth, row.via) for row in result_df.collect()} == expected


def solve_page_rank(nodes, edge_weights):
    transition_matrix = np.array(
        [[edge_weights.get((a, b), 0) for b in nodes] for a in nodes], float
    )
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, np.full(len(nodes), 0.15)
    )
    return dict(zip(nodes, scores / len(nodes)))


def test_page_rank_on_edge_case_page_views(spark, awkward, as_if_large):
    views = collect_sorted_rows(
        run_duckdb_sql(load_statement("page_views"), awkward), "moved_from", "page_path"
    )
    view_counts = Counter(path for _, path in views)
    actual = page_rank(spark, awkward).toArrow()
    assert dict(collect_sorted_rows(actual, "page_path", "views")) == view_counts
    expected = solve_page_rank(list(view_counts), Counter(views))
    assert dict(collect_sorted_rows(actual, "page_path", "score")) == pytest.approx(
        expected, rel=1e-7
    )


@pytest.mark.parametrize(
    "moves", [{}, {("a", "b"): 1, ("b", "a"): 2, ("", "a"): 1, ("", "c"): 3}]
)
def test_page_rank_converges_on_slow_mixing_graphs(spark, moves):
    nodes = ["", "a", "b", "c"]
    edges_df = create_literal_df(
        spark, [(*edge, n) for edge, n in moves.items()], f"{EDGE_SCHEMA}, weight long"
    )
    result_df = compute_pagerank_scores(
        create_literal_df(spark, zip(nodes), "node string"), edges_df
    )
    assert dict(result_df.collect()) == pytest.approx(
        solve_page_rank(nodes, moves), rel=1e-7
    )


def solve_conversion_probability(journeys, removed_source=None):
    """Compute conversion probability from scratch, dropping transitions out of `removed_source`."""
    counts = Counter(
        transition for journey in journeys for transition in pairwise(journey)
    )
    states = list({state for journey in journeys for state in journey})
    transition_matrix = np.array(
        [[counts[a, b] * (a != removed_source) for b in states] for a in states], float
    )
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)
    expected_visits = np.linalg.inv(np.eye(len(states)) - transition_matrix)
    return expected_visits[states.index(("start",)), states.index(("converted",))]


@pytest.mark.parametrize("dense_states", [100, 8, 3])
def test_markov_attribution(spark, awkward, configure, dense_states):
    configure(DENSE_STATES.setting, dense_states)
    sql = f"""
        SELECT list(utm_source ORDER BY created_at, id, utm_source), converted_at IS NOT NULL
        FROM ({load_statement("parsed_web")})
        LEFT JOIN (SELECT user_id, min(created_at) AS converted_at
                   FROM ({load_statement("landed_events")})
                   WHERE event_type = 'purchase' GROUP BY user_id) USING (user_id)
        WHERE user_id IS NOT NULL AND utm_source IS NOT NULL
          AND coalesce(created_at <= converted_at, true)
        GROUP BY user_id, converted_at"""
    journeys = [
        [("start",), *sources, ("converted",) if converted else ("lost",)]
        for sources, converted in collect_sorted_rows(run_duckdb_sql(sql, awkward))
    ]
    user_counts = Counter(
        source for journey in journeys for source in set(journey[1:-1])
    )
    removal_effects = {
        s: 1
        - solve_conversion_probability(journeys, s)
        / solve_conversion_probability(journeys)
        for s in user_counts
    }
    credit_scale = sum(journey[-1] == ("converted",) for journey in journeys) / sum(
        removal_effects.values()
    )
    assert len(user_counts) > 8
    actual = markov_attribution(spark, awkward).collect()
    assert {source: tuple(metrics) for source, *metrics in actual} == {
        source: pytest.approx(
            (user_counts[source], effect, effect * credit_scale), abs=1e-9
        )
        for source, effect in removal_effects.items()
    }


def test_materialized_rows_scale_linearly_on_long_sparse_chain(
    spark, configure, monkeypatch
):
    configure(DENSE_STATES.setting, 50)
    chain = [markov.START, *(f"s{n:05}" for n in range(20_000)), markov.CONVERTED]
    row_counts = []

    def materialize_and_count(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(markov, "materialize", materialize_and_count)
    transitions_df = create_literal_df(
        spark, [(*edge, 1) for edge in pairwise(chain)], f"{EDGE_SCHEMA}, weight long"
    )
    result_df = markov.compute_state_conversion_probabilities(
        materialize(transitions_df)
    )
    assert collect_sorted_rows(result_df) == [(state, 1.0) for state in chain[1:-1]]
    assert max(row_counts) < len(chain)


def test_markov_attribution_without_conversions(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, web_events=[web("a", "2021-05-01", "u", "?utm_source=s")]
    )
    assert collect_sorted_rows(markov_attribution(spark, data_dir)) == [
        ("s", 1, None, None)
    ]


def test_frequent_patterns(spark, as_if_large):
    rng = random.Random(4)
    sequences = [
        rng.choices(["a", "a", "b", "", f"rare{n}"], k=1 + n % 7) for n in range(29)
    ]
    sequences.append(list("ab" * 12 + "c"))
    rows = [
        (n, time, item)
        for n, items in enumerate(sequences)
        for time, item in enumerate(items)
    ]
    support_counts = Counter(
        pattern
        for items in sequences
        for size in (2, 3, 4)
        for pattern in set(combinations(items, size))
    )
    steps_df = create_literal_df(spark, rows, "sequence int, time int, kind string")
    assert collect_sorted_rows(
        mine_frequent_patterns(steps_df, ["sequence"], ["time"], "kind", 0.1)
    ) == sorted(
        (">".join(pattern), len(pattern), n, n / 30)
        for pattern, n in support_counts.items()
        if n >= 3
    )


def make_steps_df(spark, sequences):
    rows = [
        (n, time, item)
        for n, items in enumerate(sequences)
        for time, item in enumerate(items)
    ]
    random.Random(0).shuffle(rows)
    return create_literal_df(spark, rows, "sequence int, time int, kind string")


def mine_patterns_by_brute_force(sequences, least):
    support_counts = Counter(
        pattern
        for items in sequences
        for size in (2, 3, 4)
        for pattern in set(combinations(items, size))
        if None not in pattern
    )
    return sorted(
        (">".join(pattern), len(pattern), n, n / len(sequences))
        for pattern, n in support_counts.items()
        if n >= least
    )


def test_finds_all_patterns_in_long_sequences(spark, as_if_large, configure):
    configure("spark.footfall.itemsPerRow", 6)
    rng = random.Random(5)
    item_types = ["a", "b", "c", "", None]
    lengths = [*range(1, 30), 70]
    sequences = [
        rng.choices(item_types, [12, 6, 2, 1, 1], k=length) for length in lengths
    ]
    sequences += [*sequences[3:9], ["a"] * 9, list("aaabbbb"), [None], [None] * 9]
    result_df = mine_frequent_patterns(
        make_steps_df(spark, sequences), ["sequence"], ["time"], "kind", 0.05
    )
    assert collect_sorted_rows(result_df) == mine_patterns_by_brute_force(
        sequences, least=2
    )


def test_counts_patterns_without_materializing_or_shuffling_matches(
    spark, configure, monkeypatch, capsys
):
    # The frequent patterns fit under this broadcast threshold; a table with per-sequence rows does not.
    configure("spark.sql.autoBroadcastJoinThreshold", 20_000)
    rng, row_counts = random.Random(6), []
    sequences = [rng.choices("abcdef", k=12) for _ in range(2000)]

    def materialize_and_count(df):
        df.explain()
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(patterns, "materialize", materialize_and_count)
    steps_df = materialize(make_steps_df(spark, sequences))
    result_df = mine_frequent_patterns(steps_df, ["sequence"], ["time"], "kind", 0.1)
    assert collect_sorted_rows(result_df) == mine_patterns_by_brute_force(
        sequences, least=200
    )
    assert sum(row_counts) < steps_df.count()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" not in plans and "ShuffledHashJoin" not in plans
