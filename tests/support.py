"""Test helpers for building small input tables and comparing results."""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from twinshelf.operators.matching import MATCH_TABLE_COLUMNS
from twinshelf.plans.statements import build_statement
from twinshelf.settings import EMBEDDING_DIM
from twinshelf.sources.tables import SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def day(offset: float) -> datetime:
    """Return the timestamp `offset` days after 2024-01-31, so day 1 is February 1."""
    return datetime(2024, 1, 31) + timedelta(days=offset)


def vector_at_angle(degrees: float, plane: int = 0, length: float = 1) -> list[float]:
    """Build a vector at the given angle in one of several orthogonal planes.

    Cosine similarity is the cosine of the angle difference within a plane, and 0 across planes.
    """
    vector = [0.0] * EMBEDDING_DIM
    vector[2 * plane] = length * math.cos(math.radians(degrees))
    vector[2 * plane + 1] = length * math.sin(math.radians(degrees))
    return vector


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Write rows as one Parquet file with the schema of an input table."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(", "))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    # Spark ignores files prefixed with an underscore, so a running stream never reads a partially written file.
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        temp_path,
    )
    temp_path.rename(path)


def read_rows(folder: str, table: str) -> list[tuple]:
    """Read the rows of an input table as tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each input table as an appendable Parquet directory. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(
            folder / f"{table}.parquet" / "part-0.parquet", table, tables.get(table, ())
        )
    return str(folder)


def run_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables in `folder` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.register(table, pq.read_table(f"{folder}/{table}.parquet"))
        result = conn.sql(query)
        return result.columns, result.fetchall()


def run_reference_query(folder: str, name: str) -> list[tuple]:
    """Run the named reference SQL statement and return its rows."""
    return run_sql(folder, build_statement(name))[1]


def collect_warehouse_rows(df: DataFrame) -> list[tuple]:
    """Collect a warehouse table, dropping `categorized_at` and restoring the partition column's position."""
    is_match_table = set(df.columns) == set(MATCH_TABLE_COLUMNS)
    return (
        df.select(*MATCH_TABLE_COLUMNS) if is_match_table else df.drop("categorized_at")
    ).collect()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    ordered: bool = False,
) -> None:
    """Assert that the rows are equal, allowing a small tolerance for floating-point values."""
    actual = [
        tuple(row)
        for row in (actual.collect() if isinstance(actual, DataFrame) else actual)
    ]
    expected = [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def brute_force_cosines(vectors: Iterable[tuple]) -> dict[tuple[int, int], float]:
    """Compute the cosine similarity of every LEFT/RIGHT pair from (retailer, product ID, vector) rows."""
    unit_vectors = {"LEFT": {}, "RIGHT": {}}
    for retailer, product_id, vector in vectors:
        vector = np.array(vector, dtype=np.float32).astype(np.float64)
        unit_vectors[retailer][product_id] = vector / np.linalg.norm(vector)
    return {
        (a, b): round(float(u @ v), 9)
        for a, u in unit_vectors["LEFT"].items()
        for b, v in unit_vectors["RIGHT"].items()
    }


def brute_force_ranked_matches(
    cosines: dict[tuple[int, int], float], min_similarity: float, cap: int | None = None
) -> list[tuple]:
    """Rank matches by brute force and return (left ID, right ID, similarity, rank) rows."""
    rows, ranks = [], {}
    for (left, right), similarity in sorted(
        cosines.items(), key=lambda item: (-item[1], item[0])
    ):
        ranks[left] = ranks.get(left, 0) + 1
        if similarity >= min_similarity and ranks[left] <= (cap or math.inf):
            rows.append((left, right, similarity, ranks[left]))
    return rows


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def simulate_shuffle_loss(spark: SparkSession) -> None:
    """Unregister all shuffle outputs to simulate executor loss."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run an action and sum `shuffleWriteBytes`, `shuffleWriteRecords` and `inputRecords` across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker, totals = sc.statusTracker(), Counter()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for metric in ("shuffleWriteBytes", "shuffleWriteRecords", "inputRecords"):
            totals[metric] += getattr(stage, metric)()
    return totals


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    return repr([value for value in row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
