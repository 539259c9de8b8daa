"""Expressions that read MLlib vectors without leaving the JVM.

An MLlib vector column is stored as ``struct<type, size, indices, values>``, whose
fields can be read once the column is unwrapped.  This keeps sparse vectors sparse: a
3,000-bucket vector with 40 entries yields 40 rows when
exploded, not 3,000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsflow.functions.text import col_of

def vector_parts(vector: str | Column) -> Column:
    """The vector as ``struct<type, size, indices, values>``; dense vectors get indices 0..size-1."""
    s = F.unwrap_udt(col_of(vector))
    dense = s["type"] == 1
    # A dense vector is stored without a size: its length is that of its values.
    size = F.when(dense, F.size(s["values"])).otherwise(s["size"])
    indices = F.when(dense, F.sequence(F.lit(0), F.size(s["values"]) - 1)).otherwise(s["indices"])
    return F.struct(size.alias("size"), indices.alias("indices"), s["values"].alias("values"))


def vector_entries(vector: str | Column, index_name: str = "bucket", value_name: str = "value") -> Column:
    """Stored entries of a vector as ``array<struct<index, value>>``, zeros kept."""
    p = vector_parts(vector)
    return F.arrays_zip(p["indices"].alias(index_name), p["values"].alias(value_name))


def vector_max(vector: str | Column) -> Column:
    """Largest element of a probability vector."""
    return F.array_max(vector_parts(vector)["values"])


def vector_at(vector: str | Column, index: int) -> Column:
    """Element ``index`` of a dense vector (probabilities are dense)."""
    from pyspark.ml.functions import vector_to_array

    return F.get(vector_to_array(col_of(vector)), index)
