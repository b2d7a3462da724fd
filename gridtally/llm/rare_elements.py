"""Keys that tell apart texts with much in common, such as pages of one template.

All elements have one order, from rare to frequent.  Two texts of at least a given
similarity share one of the first few elements of each, whatever the order is.  Pages
that share less than that have only their own matter there, and so no key in common.

Texts that are already in one class need no key to meet.  Elements that only one class has
therefore come first and give no keys, so a large class of near copies adds next to none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

#: Elements are counted by slot, so that the counts have a fixed size however many elements there
#: are.  Those that share a slot look more frequent than they are, which costs time but no pair.
SLOTS = 1 << 20


def _slots(elements: np.ndarray) -> np.ndarray:
    return (elements.view(np.uint64) >> np.uint64(20)) % np.uint64(SLOTS)


def _count_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen = np.zeros(SLOTS, np.int64)
    low, high = np.full(SLOTS, np.iinfo(np.int64).max), np.full(SLOTS, np.iinfo(np.int64).min)
    for batch in batches:
        for class_id, elements in zip(batch["class_id"], batch["elements"]):
            slots = _slots(elements)
            np.add.at(seen, slots, 1)
            low[slots] = np.minimum(low[slots], class_id)
            high[slots] = np.maximum(high[slots], class_id)
    used = np.flatnonzero(seen)
    yield pd.DataFrame({"slot": used, "seen": seen[used], "low": low[used], "high": high[used]})


def rarest(elements: np.ndarray, seen: np.ndarray, similarity: float) -> np.ndarray:
    """The rare elements of which a text shares one with every text at least this similar.

    ``seen`` has the number of texts for each slot, or 1 if they are all in one class.  Such
    elements are left out.
    """
    size = len(elements)
    counts = seen[_slots(elements)]
    first = np.lexsort((elements, counts))[:size - math.ceil(similarity * size - 1e-9) + 1]
    return elements[first[counts[first] > 1]]


def rare_keys(spark: SparkSession, texts: DataFrame, similarity: float) -> DataFrame:
    """``id, class_id, key`` for ``texts`` (id, class_id, elements), each element occurring once in a text.

    Every two texts of different classes that share at least ``similarity`` of their elements
    have a key in common.  Texts without elements have none.
    """
    counted = (texts.select("class_id", "elements")
               .mapInPandas(_count_slots, "slot long, seen long, low long, high long").groupBy("slot")
               .agg(F.when(F.min("low") < F.max("high"), F.sum("seen")).otherwise(1).alias("seen")).toArrow())
    seen = np.zeros(SLOTS, np.int64)
    seen[counted["slot"].to_numpy()] = counted["seen"].to_numpy()
    shared = spark.sparkContext.broadcast(seen)

    @F.pandas_udf(ArrayType(LongType()))
    def keys(elements: pd.Series) -> pd.Series:
        return pd.Series([rarest(e, shared.value, similarity) for e in elements])

    return texts.select("id", "class_id", F.explode(keys("elements")).alias("key"))
