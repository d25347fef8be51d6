"""Per-identity streaming state, kept in Spark's state store so that a batch accesses only its own keys.

No watermark is set, because late rows must not be dropped. Each task pre-aggregates its rows before they reach the
state store, so even a hot key with a third of all rows sends only a few rows per task.
"""

import json
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadworthy.functions.identity import HAS_IDENTITY, IDENTITY_COLUMNS
from roadworthy.functions.sql import names
from roadworthy.operators.frames import aggregate, with_exprs
from roadworthy.operators.responses import RESPONSE_ORDER

# In a streaming query, current_timestamp() is constant within a batch and unchanged when that batch is replayed.
_BATCH_TIME = "unix_micros(current_timestamp())"

_ORDER_COLUMNS = ["micros", "response_id"]
_STATE_SCHEMA = "micros bigint, response_id bigint, details string"


def stream_latest_responses(responses: DataFrame) -> DataFrame:
    """Emit the responses that become their identity's latest in each batch. Late and duplicate responses emit no row."""
    timestamped = with_exprs(responses.where(HAS_IDENTITY), arrived=_BATCH_TIME)
    order_sql = names(RESPONSE_ORDER)
    latest_expr = f"max_by(struct({names(IDENTITY_COLUMNS)}, {order_sql}, body, arrived), struct({order_sql}, -arrived))"
    latest_by_identity = aggregate(
        timestamped, IDENTITY_COLUMNS, latest=latest_expr, touched="max(arrived)"
    )
    return (
        latest_by_identity.where("latest.arrived = touched")
        .select("latest.*")
        .drop("arrived")
    )


def get_previous_latest(
    responses: DataFrame, detail_columns: Sequence[str]
) -> DataFrame:
    """For each identity in a batch, return its latest response from before that batch, including ``detail_columns``."""
    serialised = responses.selectExpr(
        f"to_json(array({names(IDENTITY_COLUMNS)})) AS identity",
        "unix_micros(fetched_at) AS micros",
        "response_id",
        f"to_json(struct({names(detail_columns)})) AS details",
    )
    reduced = serialised.mapInPandas(_keep_latest_per_identity, serialised.schema)
    # Spark converts each column to pandas separately for every group, so pass each row as a single string.
    order_sql = ", ".join(
        f"coalesce(CAST({name} AS string), 'NaN')" for name in _ORDER_COLUMNS
    )
    by_identity = reduced.selectExpr(
        "identity", f"concat_ws(' ', {order_sql}, details) AS text"
    ).groupBy("identity")
    previous = by_identity.applyInPandasWithState(
        _update_latest_state,
        serialised.schema,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    identity_exprs = (
        f"from_json(identity, 'array<string>')[{i}] AS {name}"
        for i, name in enumerate(IDENTITY_COLUMNS)
    )
    deserialised = previous.withColumn(
        "details", F.from_json("details", responses.select(*detail_columns).schema)
    )
    return deserialised.selectExpr(
        "timestamp_micros(micros) AS fetched_at",
        "response_id",
        *identity_exprs,
        "details.*",
    )


def get_adjacent_first_arrivals(df: DataFrame, bucket_expr: str) -> DataFrame:
    """For each row in a batch, return the same identity's first-arriving row in that row's time bucket and in each
    adjacent bucket, whether it arrived in this batch or an earlier one."""
    timestamped = df.selectExpr(
        *IDENTITY_COLUMNS,
        f"{bucket_expr} AS own_slot",
        f"struct({_BATCH_TIME} AS arrived, *) AS row",
    )
    exploded = with_exprs(
        timestamped, slot="explode(sequence(own_slot - 1, own_slot + 1))"
    )
    first_by_bucket = aggregate(
        exploded,
        [*IDENTITY_COLUMNS, "slot"],
        first="min(IF(slot = own_slot, row, NULL))",
    )
    return first_by_bucket.where("first IS NOT NULL").select("first.*").drop("arrived")


def _keep_latest_per_identity(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (
        pdf.sort_values(_ORDER_COLUMNS).drop_duplicates("identity", keep="last")
        for pdf in frames
    )


def _update_latest_state(
    key: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = [tuple(state.get)] if state.exists else []
    state.update(
        max(
            [
                *previous,
                *(
                    _parse_state_record(text)
                    for pdf in frames
                    for _, text in pdf.to_numpy()
                ),
            ]
        )
    )
    if previous:
        yield pd.DataFrame(
            [(*key, *previous[0])], columns=["identity", *_ORDER_COLUMNS, "details"]
        )


def _parse_state_record(text: str) -> tuple:
    micros, response_id, details = text.split(" ", 2)
    return json.loads(micros), json.loads(response_id), details
