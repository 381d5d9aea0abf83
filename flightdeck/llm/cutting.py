"""Remove numbered parts, such as lines or sentences, from texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def without_parts(documents: DataFrame, text: str, part_starts: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Cut the parts in ``gone`` (ranges, first and last) out of each text and count them in ``removed``.

    ``part_starts`` finds where the parts of a text begin in its UTF-8 bytes.
    If the last part goes, the line feed before it goes too.
    """
    names = [c for c in documents.columns if c not in ("gone", "removed", text)]
    schema = StructType([documents.schema[c] for c in names] + [StructField(text, StringType()), StructField("removed", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for value, gone in zip(batch.column(len(names)), batch.column(len(names) + 1)):
                value, removed = value.as_py(), 0
                if gone.is_valid and value:
                    data = np.frombuffer(value.encode(), dtype=np.uint8)
                    starts = np.append(part_starts(data), len(data))
                    cut = np.zeros(len(starts), dtype=np.int64)
                    ranges = gone.as_py()
                    np.add.at(cut, [r["first"] for r in ranges], 1)
                    np.add.at(cut, [r["last"] + 1 for r in ranges], -1)
                    drop = np.cumsum(cut)[:-1] > 0
                    removed = int(drop.sum())
                    kept = data[np.repeat(~drop, np.diff(starts))].tobytes().decode()
                    value = kept[:-1] if kept.endswith("\n") and not value.endswith("\n") else kept
                texts.append(value)
                counts.append(removed)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], pa.array(texts, pa.string()), pa.array(counts, pa.int64())], names=schema.fieldNames())

    return documents.select(*names, F.col(text).cast("string"), "gone").mapInArrow(run, schema)
