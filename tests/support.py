"""Helpers for building test tables and comparing results. All people, cards and passports in the tests are synthetic."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cardwatch.schemas import EXTRACT_SCHEMAS, OPEN_END_DATE
from cardwatch.sources.literals import create_local_df

DAY = date(2021, 3, 1)


def march(day: int) -> date:
    return date(2021, 3, day)


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp, using `DAY` as the date if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"{DAY} {text}")


def make_transaction(
    time,
    amt=100,
    result=1,
    card="card",
    kind="PAYMENT",
    terminal="north",
    trans_id=None,
) -> tuple:
    amount = None if amt is None else Decimal(amt)
    return (
        trans_id or f"{card} {time} {amt}",
        time and parse_timestamp(time),
        card,
        kind,
        amount,
        result,
        terminal,
    )


def make_raw_transaction(
    trans_id,
    feed_date=DAY,
    time="2021-03-01 10:00:00",
    amt="1,00",
    card="card",
    result="SUCCESS",
):
    return trans_id, time, amt, card, "PAYMENT", result, "north", feed_date


def version(
    terminal, city, first=date(2020, 1, 1), last=OPEN_END_DATE, deleted=0
) -> tuple:
    return terminal, "POS", city, "street", deleted, first, last


def make_raw_terminal(terminal, city, feed_date=DAY) -> tuple:
    return terminal, "POS", city, "street", feed_date


def table(spark: SparkSession, table_name: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, EXTRACT_SCHEMAS[table_name])


def write_part(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    schema = to_arrow_schema(EXTRACT_SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_extract(
    directory: Path, rows_by_table: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write a Parquet extract and return its path. Omitted tables are written empty."""
    for table_name in EXTRACT_SCHEMAS:
        write_part(
            directory / f"{table_name}.parquet" / "part.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(directory)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count occurrences of each row for order-insensitive comparison, rounding floats to 9 decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def run_sql(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against an extract and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in EXTRACT_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> int:
    """Assert that `result` has the same columns and rows as the reference query, and return the row count."""
    columns, rows = run_sql(data_dir, sql)
    assert result.columns == columns, f"{result.columns} instead of {columns}"
    actual = to_multiset(result)
    expected = to_multiset(rows)
    assert (
        actual == expected
    ), f"missing {list(expected - actual)[:5]}, unexpected {list(actual - expected)[:5]}"
    return len(rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
