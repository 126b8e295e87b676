"""Column functions that run a Python function on each row in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from marquee.session import new_run_dir


def row_function(function: Callable, kind: pa.DataType) -> Callable[..., Column]:
    """A column function giving `function(*values)` for each row.

    Where `kind` is a struct, the function returns a tuple of its fields in order.
    """

    def batch(*values: pa.Array) -> pa.Array:
        rows = [function(*row) for row in zip(*(v.to_pylist() for v in values), strict=True)]
        if not pa.types.is_struct(kind):
            return pa.array(rows, kind)
        fields = [kind.field(i) for i in range(kind.num_fields)]
        columns = list(zip(*rows, strict=True)) or [[] for _ in fields]
        return pa.StructArray.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], fields=fields
        )

    return F.arrow_udf(batch, from_arrow_type(kind))


def rows_function(function: Callable, kind: pa.StructType) -> Callable[..., Column]:
    """A column function giving an array of structs for each row.

    The function returns one NumPy array for each field of `kind`, all of one length.
    """
    fields = [kind.field(i) for i in range(kind.num_fields)]

    def batch(*values: pa.Array) -> pa.Array:
        found = [function(*row) for row in zip(*(v.to_pylist() for v in values), strict=True)]
        offsets = np.concatenate(([0], np.cumsum([len(f[0]) for f in found]))).astype(np.int32)
        joined = [np.concatenate(c) for c in zip(*found, strict=True)] or [[] for _ in fields]
        columns = [pa.array(c, f.type) for c, f in zip(joined, fields, strict=True)]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, fields=fields))

    return F.arrow_udf(batch, from_arrow_type(pa.list_(kind)))


def utf8(name: str = "text") -> Column:
    """A text column as its UTF-8 bytes."""
    return F.col(name).cast("string").cast("binary")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written as Parquet to the cluster's shared checkpoint folder and read back.

    Later steps then read the files instead of repeating the work, also after
    executors were lost.
    """
    spark: SparkSession = frame.sparkSession
    folder = new_run_dir(spark, name)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
