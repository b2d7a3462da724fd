"""How late each message of a live stream is against those before it in its topic partition.

The state of a topic partition is two numbers: the latest ingestion time and the last
offset so far.  They last from one micro-batch to the next and over restarts.  A
micro-batch's messages of one topic partition are put in order by one task,
which holds three numbers a message.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridtally.operators.arrivals import PARTITION, window_start

_LATENESS = "seq long, topic string, kafka_offset long, ingest_us long, late_by_us long"


def _lateness(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    latest, last = state.get if state.exists else (np.iinfo(np.int64).min // 2, -1)
    messages = pd.concat([batch[["seq", "kafka_offset", "ingest_us"]] for batch in batches])
    messages = messages[messages["kafka_offset"] > last].drop_duplicates("kafka_offset").sort_values("kafka_offset")
    if len(messages):
        times = messages["ingest_us"].to_numpy()
        so_far = np.maximum.accumulate(np.append(latest, times))
        state.update((int(so_far[-1]), int(messages["kafka_offset"].iloc[-1])))
        yield messages.assign(topic=key[0], late_by_us=np.maximum(so_far[:-1] - times, 0))


def live_lateness(messages: DataFrame) -> DataFrame:
    """``seq, topic, kafka_offset, ingest_ts, window_start, late_by_us`` of a stream of messages.

    Offsets must come in order from one micro-batch to the next, as a broker
    delivers them.  A message at an offset that has already been passed is a
    repeated delivery and gives no row.
    """
    late = (messages.select("seq", *PARTITION, "kafka_offset", F.unix_micros("ingest_ts").alias("ingest_us"))
            .groupBy(*PARTITION).applyInPandasWithState(
                _lateness, _LATENESS, "latest_us long, last_offset long", "append", GroupStateTimeout.NoTimeout))
    ingest_ts = F.timestamp_micros("ingest_us")
    return late.select("seq", "topic", "kafka_offset", ingest_ts.alias("ingest_ts"),
                       window_start(ingest_ts).alias("window_start"), "late_by_us")
