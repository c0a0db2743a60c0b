"""Helpers for building small tables and comparing results. All IDs, names and texts in the tests are synthetic."""

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pollmood import schemas

LEXICON = [
    ("good", "polar", 70),
    ("great", "polar", 80),
    ("bad", "polar", -70),
    ("okay", "polar", 5),
    ("naïve", "polar", -30),
    ("very", "intensifier", 130),
    ("slightly", "intensifier", 50),
    ("not", "negator", 0),
    ("isn't", "negator", 0),
]


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: StructType, records) -> pa.Table:
    row_dicts = [
        (
            record
            if isinstance(record, dict)
            else dict(zip(schema.names, record, strict=True))
        )
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def table(spark, schema: StructType | str, records) -> DataFrame:
    """Create a DataFrame from tuples or dicts (missing keys become null). `schema` may be an input table name."""
    if isinstance(schema, str):
        schema = schemas.TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def _sort_key(value):
    if isinstance(value, tuple | list):
        return 1, [_sort_key(item) for item in value]
    return (
        (0, 0)
        if value is None
        else (1, round(value + math.pi, 7) if isinstance(value, float) else value)
    )


def sort_records(records) -> list:
    """Sort records with nulls first, ignoring floating-point noise."""
    return sorted(records, key=_sort_key)


def _to_sorted_tuples(arrow_table: pa.Table) -> list[tuple]:
    return sort_records(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def evaluate(spark, column_fn, arg_types: str, inputs) -> list:
    """Apply a column function to each input, which is a single value or a tuple matching `arg_types`."""
    names = [f"arg{i}" for i, _ in enumerate(arg_types.split(","))]
    schema = "place int, " + ", ".join(
        f"{name} {dtype}"
        for name, dtype in zip(names, arg_types.split(","), strict=True)
    )
    df = table(
        spark,
        schema,
        [(i, *(args if len(names) > 1 else [args])) for i, args in enumerate(inputs)],
    )
    return [
        result
        for _, result in rows(
            df.select("place", column_fn(*(df[name] for name in names)).alias("result"))
        )
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return actual == expected


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicate counts, within floating-point tolerance."""
    actual, expected = (
        rows(side) if isinstance(side, DataFrame) else sort_records(side)
        for side in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected, strict=False) if not _values_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first is {mismatches[0][0]}, expected {mismatches[0][1]}"
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_sorted_tuples(run_sql(sql, data_dir))


@contextmanager
def running(spark, queries, data_dir: str):
    """Submit the queries to a thread pool and yield a dict mapping each query to a future of its Arrow table."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }
    finally:
        pool.shutdown(cancel_futures=True)


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    tz_naive_fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in actual.schema
    ]
    assert [(name, dtype.id) for name, dtype in tz_naive_fields] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert_rows_equal(
        _to_sorted_tuples(actual.cast(pa.schema(tz_naive_fields))),
        _to_sorted_tuples(expected),
    )


def write_files(root: Path, files: dict[str, str]) -> str:
    """Write UTF-8 files under `root` without newline translation, and return the root path."""
    root.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


@contextmanager
def unreadable(files):
    """Temporarily overwrite the files with null bytes so that any attempt to parse them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


@contextmanager
def listings():
    """Track file listings by yielding a list that records each path passed to `DataFrameReader.load` or `.text`."""
    listed_paths = []

    def make_spy(read_method):
        def record_and_read(reader, paths, *args, **options):
            listed_paths.extend([paths] if isinstance(paths, str) else paths)
            return read_method(reader, paths, *args, **options)

        return record_and_read

    with patch.multiple(
        DataFrameReader,
        load=make_spy(DataFrameReader.load),
        text=make_spy(DataFrameReader.text),
    ):
        yield listed_paths


def count_tasks(spark, action) -> int:
    """Run the action and return the number of Spark tasks it completed."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        tracker.getStageInfo(stage_id).numCompletedTasks for stage_id in stage_ids
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
