"""Markov chain projection using sparse matrix-vector products."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.numbers import total
from linetally.sources.scratch import materialize, scratch_scope


def project_chain(
    initial: DataFrame, transitions: DataFrame, n_steps: int
) -> DataFrame:
    """Return ``(step, state, mass)`` for every known bigint state at steps 0 through ``n_steps``.

    ``initial`` has rows ``(state, mass)``, which are summed per state. ``transitions`` has rows
    ``(state, next_state, share)``; mass sent to a null ``next_state`` exits the chain. A state with
    no outgoing transitions is absorbing.
    """
    non_exits = transitions.dropna(subset="next_state")
    state_dfs = [
        initial,
        transitions.select("state", "share"),
        non_exits.select(F.col("next_state").alias("state")),
    ]
    # Give every state a self-loop holding its initial mass. Its weight is 0 if the state has outgoing transitions.
    self_loops = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            state_dfs,
        )
        .groupBy("state")
        .agg(
            total("mass").cast("double").alias("mass"),
            (F.count("share") == 0).cast("double").alias("share"),
        )
        .withColumn("next_state", F.col("state"))
    )
    incoming_mass = F.sum(F.col("mass") * F.col("share")).alias("mass")
    with scratch_scope(initial.sparkSession) as persist_result:
        edges = materialize(non_exits.unionByName(self_loops, allowMissingColumns=True))
        history = [edges.select("state", "mass").dropna()]
        for _ in range(n_steps):
            # Both sides are materialized, so AQE can split the skewed partition of a state with many transitions.
            flows = edges.drop("mass").join(history[-1], "state")
            history.append(
                materialize(
                    flows.groupBy(F.col("next_state").alias("state")).agg(incoming_mass)
                )
            )
        step_dfs = [
            masses.select(F.lit(step).alias("step"), "state", "mass")
            for step, masses in enumerate(history)
        ]
        return persist_result(reduce(DataFrame.unionByName, step_dfs))
