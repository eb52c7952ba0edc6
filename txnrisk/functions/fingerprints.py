"""16-byte row fingerprints for detecting duplicates without shuffling wide rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def _null_flags(value: Column, data_type: DataType) -> Iterator[Column]:
    yield value.isNull()
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _null_flags(value[field.name], field.dataType)


def fingerprint(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes that are equal for rows in the same ``groupBy(*columns)`` group.

    Among a trillion distinct rows, the probability of a collision on both is about 1e-15.
    """
    values = [F.col(name) for name in columns]
    # xxhash64 skips nulls, so hash null flags as well to capture their positions.
    types = (field.dataType for field in df.select(*values).schema)
    inputs = values + [
        flag for pair in zip(values, types) for flag in _null_flags(*pair)
    ]
    return [
        F.xxhash64(*inputs).alias("hash_1"),
        F.xxhash64(*reversed(inputs)).alias("hash_2"),
    ]
