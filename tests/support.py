"""Helpers for building small test inputs and comparing results."""

import contextlib
import datetime
import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtide.definitions import prepend_views
from jobtide.session import build_session, get_local_settings
from jobtide.sources.datasets import TABLE_SCHEMAS

START_TIME = datetime.datetime(2024, 12, 1, tzinfo=datetime.UTC)


def create_local_session(temp_dir: Path) -> SparkSession:
    config_overrides = {
        # Disable the optimising JIT compiler: its overhead outweighs the gain on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.checkpoint.dir": str(temp_dir / "shared"),
    }
    spark = build_session(
        "jobtide-tests", get_local_settings(cores=3) | config_overrides
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(minutes: float) -> datetime.datetime:
    return START_TIME + datetime.timedelta(minutes=minutes)


def make_feed_record(
    offset: int, value: Mapping | str | None, partition: int = 0, minute: float = 0
) -> dict:
    """Build a feed record. Mappings are serialised as JSON; other values are passed through unchanged."""
    payload = json.dumps(value) if isinstance(value, Mapping) else value
    return {
        "msg_value": payload,
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": at(minute),
    }


def event(
    event_id: int,
    user_id: int | None,
    link: str | None,
    reaction: str | None,
    minute: float = 0,
) -> dict:
    timestamps = {"event_time": at(minute), "received_time": at(minute)}
    return {
        "event_id": event_id,
        "user_id": user_id,
        "job_link": link,
        "reaction": reaction,
        **timestamps,
    }


def make_skill_rows(skills_by_link: Mapping[str, Iterable[str]]) -> list[dict]:
    return [
        {"job_link": link, "job_skills": ", ".join(skills)}
        for link, skills in skills_by_link.items()
    ]


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def frame(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table as Parquet and return the directory. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def query_arrow_table(data_dir: str, statement: str) -> pa.Table:
    """Run a self-contained DuckDB statement against the tables in `data_dir` and return an Arrow table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return pa.table(connection.sql(statement))


def query_rows(data_dir: str, statement: str) -> list[tuple]:
    """Return the sorted rows of a DuckDB statement, which may reference the library's shared views."""
    return collect_sorted_rows(query_arrow_table(data_dir, prepend_views(statement)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in a deterministic order, nulls first, with timestamps in UTC."""
    return sort_rows(zip(*(column.to_pylist() for column in _to_arrow(result).columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def group_by_first_column(rows: Iterable[tuple]) -> dict:
    """Group rows by their first column, keeping the remaining columns as the values."""
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row[1:])
    return groups


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    actual = _to_arrow(result)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily set Spark configs. They are unset on exit, so only use keys the session leaves at their defaults."""
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        name = str(arrow_type)
        return next(
            (family for family in ("timestamp", "string") if family in name), name
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]
