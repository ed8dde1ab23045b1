"""Text expressions and Arrow batch helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WHITE_SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"

# Target bytes of text per slice processed in Python. A longer text is never split.
_SLICE_BYTES = 256 * 1024


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Build a non-null 16-byte key from the hashes of ``doc_id`` and ``text``."""
    hashes = [
        F.lpad(F.hex(F.xxhash64(value)), 16, "0")
        for value in (F.col("doc_id"), null_to_empty("text"))
    ]
    return F.unhex(F.concat(*hashes)).alias("document_key")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row regardless of optimizer rewrites."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def slice_batches(
    batches: Iterable[pa.RecordBatch], text: str
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices that each contain a few hundred kilobytes of the ``text`` column."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[text]).fill_null(0).to_numpy()
        )
        slice_starts = np.flatnonzero(
            np.diff(cumulative_bytes // _SLICE_BYTES, prepend=-1)
        ).tolist()
        for start, stop in zip(slice_starts, [*slice_starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def map_texts(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., tuple],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols`` and replace them with its output. The first must be a text column."""
    output_schema = ddl_to_arrow_schema(output_ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_cols[0]):
            results = to_record_batch(
                list(map(func, *(batch[name].to_pylist() for name in input_cols))),
                output_schema,
            )
            passthrough = batch.drop_columns(input_cols)
            yield pa.record_batch(
                passthrough.columns + results.columns,
                passthrough.schema.names + output_schema.names,
            )

    return df.mapInArrow(
        map_batches,
        StructType(
            df.drop(*input_cols).schema.fields + StructType.fromDDL(output_ddl).fields
        ),
    )
