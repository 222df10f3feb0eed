"""Compute deltas to the current brewery counts from a stream of records.

The state holds the latest record per brewery. Each micro-batch updates only the state of its own
breweries and produces -1 and +1 deltas only where the type or city changed. Breweries with adjacent
IDs share a state row, so Python is called once per block of IDs rather than once per brewery.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kegstack.operators.snapshots import filter_with_brewery_id

COUNT_DELTAS_SCHEMA = "type string, city string, breweries bigint"

_BLOCK_BITS = 10
_STATE_SCHEMA = (
    "brewery_ids array<bigint>, times array<bigint>, record_ids array<bigint>, "
    "types array<string>, cities array<string>"
)


def compute_count_deltas(records: DataFrame) -> DataFrame:
    """Return ``breweries`` count deltas by ``type`` and ``city``, to be summed downstream."""
    columns = ("brewery_id", "time", "record_id", "type", "city")
    sort_key, group_key = slice(1, 3), slice(3, 5)

    def keep_latest_per_brewery(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(
                [("time", "descending"), ("record_id", "descending")]
            )
            ids = sorted_batch["brewery_id"].to_numpy()
            yield sorted_batch.take(np.unique(ids, return_index=True)[1])

    def update_state(
        block_key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_by_id = (
            {record[0]: record for record in zip(*state.get)} if state.exists else {}
        )
        deltas = Counter()
        for pdf in pdfs:
            for record in zip(*(pdf[name].tolist() for name in columns)):
                previous = latest_by_id.get(record[0])
                if previous is None or previous[sort_key] < record[sort_key]:
                    latest_by_id[record[0]] = record
                    deltas[record[group_key]] += 1
                    if previous:
                        deltas[previous[group_key]] -= 1
        state.update(tuple(map(list, zip(*latest_by_id.values()))))
        rows = [
            (type_, city, n)
            for (type_, city), n in deltas.items()
            if n and city is not None
        ]
        if rows:
            yield pd.DataFrame(rows, columns=["type", "city", "breweries"])

    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    keyed_df = (
        filter_with_brewery_id(records)
        .withColumn("time", F.timestamp_diff("MICROSECOND", epoch, "snapshot_at"))
        .select(*columns, F.shiftright("brewery_id", _BLOCK_BITS).alias("block"))
    )
    # Deduplicate map-side to limit skew; otherwise one task would get all records for a hot key.
    return (
        keyed_df.mapInArrow(keep_latest_per_brewery, keyed_df.schema)
        .groupBy("block")
        .applyInPandasWithState(
            update_state,
            COUNT_DELTAS_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
