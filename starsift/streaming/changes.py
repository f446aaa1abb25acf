"""Convert a stream of versioned rows into a change feed of the latest row per key."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def latest_changes(stream: DataFrame, key_col: str, version_col: str) -> DataFrame:
    """Emit the new ``row`` and the ``replaced`` row, if any, for each key that gets a newer version in a batch.

    The state store keeps one row per key, so the cost of a batch depends on its size, not on the stream's age.
    Stale and duplicate versions are dropped. Write the result in update mode.
    """

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Keep the latest row per key in each batch, to reduce shuffle volume for hot keys."""
        return (
            batch.sort_values("version").drop_duplicates("key", keep="last")
            for batch in batches
        )

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_version, row = max(
            pair
            for batch in batches
            for pair in zip(batch["version"].tolist(), batch["row"])
        )
        stored_version, stored_row = state.getOption or (None, None)
        if stored_version is None or latest_version > stored_version:
            state.update((latest_version, row))
            yield pd.DataFrame({"row": [row], "replaced": [stored_row]})

    encoded = stream.select(
        key_col, F.col(version_col).cast("long"), F.to_json(F.struct("*"))
    ).toDF("key", "version", "row")
    changes = (
        encoded.mapInPandas(deduplicate_batches, encoded.schema)
        .groupBy("key")
        .applyInPandasWithState(
            update_state,
            "row STRING, replaced STRING",
            "version BIGINT, row STRING",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return changes.select(
        *(F.from_json(name, stream.schema).alias(name) for name in changes.columns)
    )
