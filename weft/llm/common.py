"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.session import new_output_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and read it back.

    Used where several later steps read the same intermediate rows. The table lies on shared
    storage, so a lost executor costs at most the tasks it was running.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_of(id_column: str, folds: int) -> Column:
    """The fold (0 to ``folds - 1``) of a row: CRC-32 of its id written as text."""
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(folds))


def unit_hash(*columns: Column | str, seed: int = 0) -> Column:
    """A repeatable pseudo-random number strictly between 0 and 1, from a hash of ``columns``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def utf8_batches(batches: Iterator[pa.RecordBatch], column: str
                 ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each Arrow batch with the bytes of its text column and the ``n + 1`` offsets into them
    (a null text has no bytes). The bytes are Arrow's own buffer, not a copy."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
        _, ends, data = texts.buffers()
        offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        yield batch, raw, offsets
