"""Current client state and history, derived from change events (movements): sign-ups, updates and cancellations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.operators.ordered import (
    OrderedGroups,
    lead_value,
    range_partition_groups,
    lag_value,
    running_sum,
)
from linetally.sources.schemas import CLIENT_ATTRIBUTES, LOCATION_COLUMNS

SIGN_UP = "alta"
CHANGE = "modificacion"
CANCELLATION = "baja"


def movement_rejection_reason() -> Column:
    """Return the reason a movement fails validation, or null if it is valid."""
    return (
        F.when(F.col("id_cliente").isNull(), "no_client")
        .when(F.col("momento").isNull(), "no_moment")
        .when(F.col("operacion").isin(SIGN_UP, CHANGE, CANCELLATION), None)
        .otherwise("bad_operation")
    )


def is_usable_movement() -> Column:
    return movement_rejection_reason().isNull()


def is_sign_up() -> Column:
    return F.col("operacion") == SIGN_UP


def is_cancellation() -> Column:
    return F.col("operacion") == CANCELLATION


def latest_movements(movements: DataFrame) -> DataFrame:
    """Return the attributes from each client's latest valid movement, with a ``cancelled`` flag."""
    state = F.struct(*CLIENT_ATTRIBUTES, is_cancellation().alias("cancelled"))
    latest = F.max_by(state, F.struct("momento", "id_movimiento")).alias("last")
    return (
        movements.where(is_usable_movement())
        .groupBy("id_cliente")
        .agg(latest)
        .select("id_cliente", "last.*")
    )


def current_clients(clients: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the current client snapshot, upserting sign-ups and updates and removing cancelled clients."""
    latest = latest_movements(movements)
    upserts = latest.where(~F.col("cancelled")).drop("cancelled")
    return clients.join(latest, "id_cliente", "left_anti").unionByName(upserts)


def daily_states(movements: DataFrame) -> DataFrame:
    """Return the end-of-day state for each client and ``fecha`` with a valid movement.

    The state column, ``moved``, is a struct of ``client_state`` (``active`` or ``cancelled``) and the
    location columns (null if cancelled). Timestamp ties are broken by the higher movement id.
    """
    is_cancelled = is_cancellation()
    state = F.struct(
        F.when(is_cancelled, "cancelled").otherwise("active").alias("client_state"),
        *[F.when(~is_cancelled, F.col(name)).alias(name) for name in LOCATION_COLUMNS],
    )
    return (
        movements.where(is_usable_movement())
        .groupBy("id_cliente", F.col("momento").cast("date").alias("fecha"))
        .agg(F.max_by(state, F.struct("momento", "id_movimiento")).alias("moved"))
    )


def client_versions(clients: DataFrame, movements: DataFrame) -> DataFrame:
    """Build the SCD Type 2 client history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    The initial record from ``clients`` has a null ``valid_from``, meaning no lower bound. No-op movements
    do not create a version; a cancellation closes the current version without opening a new one.
    """
    history, unchanged_clients = _entry_history(clients, movements)
    is_active = F.col("entry").isNotNull()
    changes = history.where(
        ~F.col("entry").eqNullSafe(F.col("before.entry"))
    ).with_columns(
        version_no=running_sum(is_active.cast("int")), valid_to=lead_value("momento")
    )
    versions = changes.rows.where(is_active).select(
        "id_cliente",
        F.col("version_no").cast("int"),
        "entry.*",
        F.col("momento").alias("valid_from"),
        "valid_to",
    )
    return versions.unionByName(
        unchanged_clients.withColumn("version_no", F.lit(1)), allowMissingColumns=True
    )


def client_tenures(clients: DataFrame, movements: DataFrame) -> DataFrame:
    """Return each client's continuous active periods, with the initial ``edad`` and ``began``/``ended`` timestamps.

    ``began`` is null for a tenure that starts with the initial snapshot, and ``ended`` is null for an ongoing one.
    """
    history, unchanged_clients = _entry_history(clients, movements)
    transitions = history.where(
        F.isnull("entry") != F.isnull("before.entry")
    ).with_columns(ended=lead_value("momento"))
    activations = transitions.rows.dropna(subset="entry")
    tenures = activations.select(
        "id_cliente", "entry.edad", F.col("momento").alias("began"), "ended"
    )
    return tenures.unionByName(
        unchanged_clients.select("id_cliente", "edad"), allowMissingColumns=True
    )


def _entry_history(
    clients: DataFrame, movements: DataFrame
) -> tuple[OrderedGroups, DataFrame]:
    """Return the time-ordered history of clients with valid movements, and the remaining clients.

    ``entry`` holds the client's attributes (null while inactive), and ``before`` holds the previous row's
    timestamp and ``entry``.
    """
    entry = F.struct(*CLIENT_ATTRIBUTES)
    valid_movements = movements.where(is_usable_movement())
    events = valid_movements.groupBy("id_cliente", "momento").agg(
        F.max_by(F.when(~is_cancellation(), entry), "id_movimiento").alias("entry")
    )
    changed_ids = valid_movements.select("id_cliente").distinct()
    initial = clients.join(changed_ids, "id_cliente", "left_semi").select(
        "id_cliente", entry.alias("entry")
    )
    history = range_partition_groups(
        events.unionByName(initial, allowMissingColumns=True),
        ["id_cliente"],
        ["momento"],
    )
    unchanged_clients = clients.join(changed_ids, "id_cliente", "left_anti")
    return (
        history.with_columns(before=lag_value(F.struct("momento", "entry"))),
        unchanged_clients,
    )
