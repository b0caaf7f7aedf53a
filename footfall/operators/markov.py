"""Removal effects in a first-order Markov model of journeys (Anderl et al., 2016).

Removing a state loses exactly the conversions of the journeys that visit it. Let V(a, b) be the
expected number of visits to b starting from a:

    P - P(without s) = Pr[enter s] * Pr[convert from s] = V(start, s) / V(s, s) * V(s, converted)

Solving the chain once therefore gives every removal effect. Only a bounded core of the most
frequent states is solved as a dense matrix. The long tail of rare states is eliminated with sparse
joins and then recovered from the core solution, which is exact (a Schur complement).

Sparse matrices are DataFrames with `source`, `target` and `weight` columns.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.groups import union_all
from footfall.operators.skew import lookup
from footfall.scratch import materialize
from footfall.session import DENSE_STATES, create_literal_df

START = "start"
CONVERTED = "converted"
LOST = "lost"
_SENTINEL_STATES = (START, CONVERTED, LOST)

# Convergence threshold: tail paths are extended until no probability exceeds this value.
_PROBABILITY_EPSILON = 1e-15


def compute_state_conversion_probabilities(transition_counts: DataFrame) -> DataFrame:
    """Compute the probability (`chance`) that a journey visits each `state` and converts.

    The `weight` column of `transition_counts` holds the observed number of transitions between
    states, including those from `START` and those to `CONVERTED` and `LOST`.
    """
    spark = transition_counts.sparkSession
    max_states = DENSE_STATES.of(transition_counts.sparkSession)
    out_weights = transition_counts.groupBy("source").agg(
        F.sum("weight").alias("total")
    )
    transitions = lookup(transition_counts, out_weights, ["source"]).selectExpr(
        "source", "target", "weight / total AS weight"
    )
    ranked_states = out_weights.filter(F.col("source") != START).orderBy(
        F.desc("total"), "source"
    )
    top_states = [row.source for row in ranked_states.take(max_states + 1)]
    if len(top_states) > max_states:
        return _solve_with_long_tail(
            materialize(transitions), [*_SENTINEL_STATES, *top_states[:max_states]]
        )

    states = [*_SENTINEL_STATES, *top_states]
    visits = _compute_fundamental_matrix(transitions, states)
    probabilities = (
        visits[states.index(START)]
        / visits.diagonal()
        * visits[:, states.index(CONVERTED)]
    )
    rows = zip(top_states, probabilities[len(_SENTINEL_STATES) :].tolist(), strict=True)
    return create_literal_df(spark, rows, "state string, chance double")


def _compute_fundamental_matrix(
    transitions: DataFrame, states: Sequence[str]
) -> np.ndarray:
    """Compute expected visit counts for a bounded list of states from all their transitions."""
    edges = transitions.toArrow()
    state_names = pa.array(states)
    rows, columns = (
        pc.index_in(edges[name], state_names).to_numpy()
        for name in ("source", "target")
    )
    coefficients = np.eye(len(states))
    coefficients[rows, columns] -= edges["weight"].to_numpy()
    return np.linalg.inv(coefficients)


def _solve_with_long_tail(
    transitions: DataFrame, core_states: Sequence[str]
) -> DataFrame:
    from_core = F.col("source").isin(core_states)
    to_core = F.col("target").isin(core_states)
    identity = transitions.selectExpr(
        "source", "source AS target", "1D AS weight"
    ).distinct()
    core_to_tail = transitions.filter(from_core & ~to_core)
    tail_to_core = transitions.filter(~from_core & to_core)

    # Compute tail-to-core hitting probabilities and expected tail visits after each core state.
    tail_to_tail = transitions.filter(~from_core & ~to_core)
    *powers, highest_power = _compute_matrix_powers(tail_to_tail)
    exit_probs, tail_visits = tail_to_core, core_to_tail
    for power in powers:
        exit_probs = materialize(
            _total(exit_probs, _multiply_matrices(power, exit_probs))
        )
        tail_visits = materialize(
            _total(tail_visits, _multiply_matrices(tail_visits, power))
        )
    exit_probs, tail_visits = (
        df.union(identity.filter(from_core)) for df in (exit_probs, tail_visits)
    )

    reduced = _total(
        transitions.filter(from_core & to_core),
        _multiply_matrices(core_to_tail, exit_probs),
    )
    fundamental = _compute_fundamental_matrix(reduced, core_states)
    state_names = pa.array(core_states)
    rows, columns = fundamental.nonzero()
    coords = {"source": state_names.take(rows), "target": state_names.take(columns)}
    core_visits = materialize(
        transitions.sparkSession.createDataFrame(
            pa.table(coords | {"weight": fundamental[rows, columns]})
        )
    )

    visits_from_start = _multiply_matrices(
        core_visits.filter(F.col("source") == START), tail_visits
    )
    conversion_probs = _multiply_matrices(
        exit_probs, core_visits.filter(F.col("target") == CONVERTED)
    )
    revisits_via_core = (
        exit_probs.toDF("state", "source", "out")
        .join(tail_visits.toDF("target", "state", "back"), "state")
        .transform(lookup, core_visits, ["source", "target"])
        .selectExpr(
            "state AS source", "state AS target", "out * weight * back AS weight"
        )
    )
    revisits = _total(
        identity.filter(~from_core),
        _compute_expected_revisits(tail_to_tail, highest_power),
        revisits_via_core,
    )
    return (
        visits_from_start.selectExpr("target AS state", "weight AS visits")
        .join(revisits.selectExpr("source AS state", "weight AS revisits"), "state")
        .join(
            conversion_probs.selectExpr("source AS state", "weight AS converts"),
            "state",
            "left",
        )
        .filter(F.col("state") != START)
        .selectExpr("state", "visits / revisits * coalesce(converts, 0) AS chance")
    )


def _compute_matrix_powers(transitions: DataFrame) -> list[DataFrame]:
    """Return matrix powers 1, 2, 4, ..., ending with the first whose entries are all negligible."""
    powers = [transitions]
    while not powers[-1].filter(f"weight > {_PROBABILITY_EPSILON}").isEmpty():
        powers.append(materialize(_multiply_matrices(powers[-1], powers[-1])))
    return powers


def _compute_expected_revisits(
    transitions: DataFrame, highest_power: DataFrame
) -> DataFrame:
    """Compute the expected number of returns to each state using only `transitions`.

    A state on a cycle starts and ends paths of any length, so it is both a source and a target in
    `highest_power`. Paths are summed only over such states, which avoids work for acyclic chains.
    """
    cycle_candidates = materialize(
        highest_power.select("source").intersect(highest_power.select("target"))
    )
    for endpoint in ("source", "target"):
        transitions = lookup(
            transitions, cycle_candidates.toDF(endpoint), [endpoint], "left_semi"
        )
    paths = transitions = materialize(transitions.select("source", "target", "weight"))
    for power in _compute_matrix_powers(transitions)[:-1]:
        paths = materialize(_total(paths, _multiply_matrices(power, paths)))
    return paths.filter("source = target")


def _multiply_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    paths = lookup(
        left.toDF("source", "via", "a"), right.toDF("via", "target", "b"), ["via"]
    )
    return _total(paths.selectExpr("source", "target", "a * b AS weight"))


def _total(*matrices: DataFrame) -> DataFrame:
    return (
        union_all(*matrices)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
