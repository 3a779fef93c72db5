"""How the operators attach results to a caller's rows."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hearthline.functions.evaluation import expand_struct_once
from hearthline.functions.names import quoted
from hearthline.llm.arrays import slice_by_weight
from hearthline.operators.joins import join_lookup
from hearthline.workspace import Materialized

CHUNK_BYTES = 512 << 10
MIN_ROW_BYTES = 256

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_MAX_BROADCAST_BYTES = 16 << 20


def to_valid_utf8(column: str) -> Column:
    """A column as text, with any bytes that are not UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(col(quoted(column)).cast("string"))


def row_key(id_column: str, text_column: str) -> Column:
    """128 bits that find a row again even if its id is null or repeated. Equal rows share them."""
    return F.struct(
        xxhash64(quoted(id_column)).alias("id_hash"),
        xxhash64(quoted(text_column)).alias("text_hash"),
    )


def look_up(
    facts: DataFrame,
    lookup: DataFrame | Materialized,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """``join_lookup`` with a broadcast limit that leaves executors room for batches of text."""
    keys = [on] if isinstance(on, str) else on
    return join_lookup(facts, lookup, keys, how, _MAX_BROADCAST_BYTES)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark hand Python 8 MB of rows at a time, unless the session sets a size itself."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut texts or lists into runs of whole rows, which bounds working memory."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slice_by_weight(
        np.maximum(measure(values).fill_null(0).to_numpy(), MIN_ROW_BYTES), chunk_bytes
    )


def add_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Mapping[str, Any]],
    fields: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` derives from chunks of ``source``, without a shuffle.

    Args:
        df: Any rows. Columns named like the new ones are replaced.
        source: A text or array expression over them.
        compute: Gives, for an Arrow array of source values, one array for each field.
        fields: The new columns, as DDL.
        chunk_bytes: How much to pass to ``compute`` at once. A longer value is passed whole.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(fields)
    struct = to_arrow_type(schema)

    def apply(values: pa.Array) -> pa.Array:
        parts = [pa.array([], struct)]
        for rows in chunks(values, chunk_bytes):
            found = compute(values[rows])
            columns = [pa.array(found[field.name], field.type) for field in struct]
            parts.append(pa.StructArray.from_arrays(columns, fields=list(struct)))
        return pa.concat_arrays(parts)

    apply.__name__ = compute.__name__
    replaced = {name.lower() for name in schema.names}
    kept = [quoted(name) for name in df.columns if name.lower() not in replaced]
    return df.select(*kept, expand_struct_once(arrow_udf(apply, schema)(source)))
