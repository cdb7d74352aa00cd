"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from datetime import UTC, datetime
from importlib import import_module
from importlib.util import find_spec
from itertools import takewhile
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldtally.operators import joins
from fieldtally.plans import Plan
from fieldtally.schemas import INPUT_TABLES, LISTING_PAGES, LISTINGS, Table
from fieldtally.sources.warehouse import StoredTable, Warehouse

JSON_COLUMNS = ("raw_json", "ofvs")


def at(text: str) -> datetime:
    """Parse a string such as `2025-11-09 10:30` as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def document(
    obs_id: int,
    updated: str | None,
    login="ana",
    taxon=1,
    day: str | None = None,
    **fields,
) -> dict:
    """Build an observation payload as returned by the API."""
    return {
        "id": obs_id,
        "updated_at": updated,
        "user": {"login": login},
        "taxon": {"id": taxon},
        "observed_on_details": {"date": day},
        **fields,
    }


def page(page_id: int, *results, fetched="2025-12-01", project=None) -> dict:
    """Build a landed page row whose JSON body contains the given results."""
    return raw_page(page_id, json.dumps({"results": results}), fetched, project)


def raw_page(
    page_id: int, body: str | None, fetched="2025-12-01", project=None
) -> dict:
    """Build a landed page row with an arbitrary body."""
    return {
        "page_id": page_id,
        "fetched_at": at(fetched),
        "project_slug": project,
        "body": body,
    }


def listing(listing_id: int, started: str, per_page: int = 2, **scope) -> dict:
    """Build a listing row representing an API request for all records in a scope."""
    return {
        "listing_id": listing_id,
        "started_at": at(started),
        "per_page": per_page,
        **scope,
    }


def sighting(
    obs_id: int, login: str | None = "ana", taxon: int | None = 1, **columns
) -> dict:
    """Build a row for the observations table."""
    id_columns = {"inat_obs_id": obs_id, "user_login": login, "taxon_id": taxon}
    return {**id_columns, "raw_json": "{}", **columns}


class Contest:
    """Test harness with a directory of input tables to populate and a warehouse that reads them."""

    def __init__(self, spark: SparkSession, base_dir: Path) -> None:
        self.spark = spark
        self.folder = str(base_dir / "inputs")
        self.warehouse = Warehouse(spark, self.folder, str(base_dir / "warehouse"))
        for table in INPUT_TABLES:
            self.path(table).mkdir(parents=True)

    def path(self, table: Table) -> Path:
        return Path(self.folder) / f"{table.name}.parquet"

    def add(self, table: Table, rows: Iterable[Mapping | tuple]) -> DataFrame:
        """Append rows as a new Parquet file and return the full table. Omitted columns are null."""
        records = [
            row if isinstance(row, Mapping) else dict(zip(table.columns, row))
            for row in rows
        ]
        schema = to_arrow_schema(StructType.fromDDL(table.ddl))
        table_dir = self.path(table)
        table_dir.mkdir(exist_ok=True)
        filename = f"{len(list(table_dir.iterdir())):04d}.parquet"
        # Write to a hidden file, then rename, so a running stream never reads a partial file.
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_dir / f".{filename}"
        )
        (table_dir / f".{filename}").rename(table_dir / filename)
        return self.spark.read.schema(table.ddl).parquet(str(table_dir))

    def add_listing(self, request: Mapping, *pages: list | str | None) -> None:
        """Append a listing and its pages. Each page is a list of IDs, a raw body, or None if missing."""
        page_rows = [
            {
                "page_id": 1_000 * request["listing_id"] + page_no,
                "listing_id": request["listing_id"],
                "page_no": page_no,
                "fetched_at": request["started_at"],
                "body": (
                    content
                    if isinstance(content, str)
                    else page(0, *({"id": n} for n in content))["body"]
                ),
            }
            for page_no, content in enumerate(pages, 1)
            if content is not None
        ]
        self.add(LISTINGS, [request])
        self.add(LISTING_PAGES, page_rows)

    def run(self, plan: Plan, *args, **kwargs) -> DataFrame:
        return plan(self.spark, self.folder, *args, **kwargs)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def large_input_plans(spark: SparkSession):
    """Disable partition coalescing and broadcast joins so small inputs are planned like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides), patch.object(joins, "MAX_BROADCAST_BYTES", 0):
        yield


def run_with_shuffle_loss(
    spark: SparkSession,
    job: Callable[[], DataFrame],
    seconds: float,
    num_losses: int = 4,
) -> pa.Table:
    """Run a job, dropping all shuffle output at regular intervals during its first `seconds`."""
    spark_env = spark.sparkContext._jsc.sc().env()
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(lambda: job().toArrow())
        for _ in range(num_losses):
            wait([future], timeout=seconds / num_losses)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return future.result()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving order, with timestamps as UTC datetimes."""
    return df.toArrow().to_pylist()


def collect_ordered(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [
        tuple(row.values())
        for row in collect_records(df.select(*columns) if columns else df)
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Return the result of `collect_ordered`, sorted with nulls last."""
    return sorted(
        collect_ordered(df, *columns), key=lambda row: [(v is None, v) for v in row]
    )


def read_last_written(table: StoredTable) -> DataFrame:
    """Read only the rows written by the table's latest version."""
    latest_version_dir = max(Path(table.folder).iterdir())
    version_df = table.spark.read.schema(table.layout.ddl).parquet(
        str(latest_version_dir)
    )
    return version_df.select(*table.layout.columns)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    query_execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )


def measure_shuffles(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute a DataFrame and return the column names and row count of each shuffle."""

    def iter_shuffles(node) -> Iterator:
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            yield list(node.schema().fieldNames()), records_written
        if node_type == "AdaptiveSparkPlanExec":
            yield from iter_shuffles(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from iter_shuffles(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffles(node.children().apply(i))

    df.collect()
    return list(iter_shuffles(df._jdf.queryExecution().executedPlan()))


def count_shuffled_rows(df: DataFrame, column: str | None = None) -> int:
    """Execute a DataFrame and count shuffled rows, optionally only in shuffles containing `column`."""
    return sum(
        count for columns, count in measure_shuffles(df) if column in (None, *columns)
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return total shuffle write bytes across all stages, including streaming stages."""
    return sum(stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, job))


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total number of rows read by its Parquet scans."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, job))


def measure_peak_task_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the largest per-task sum of peak execution memory and memory spill."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    task_bytes = []
    for stage in _run_and_get_stages(spark, job):
        tasks = status_store.taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        ).iterator()
        while tasks.hasNext():
            metrics = tasks.next().taskMetrics().get()
            task_bytes.append(
                metrics.peakExecutionMemory() + metrics.memoryBytesSpilled()
            )
    return max(task_bytes)


def _run_and_get_stages(spark: SparkSession, job: Callable[[], object]) -> Iterator:
    sc = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway

    def iter_stages_latest_first() -> Iterator:
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = gateway.new_array(gateway.jvm.double, 0)
        stages = (
            sc.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_latest_first()), -1)
    job()
    return takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages_latest_first()
    )


def get_reference_sql(plan: Plan) -> str | None:
    """Return the DuckDB reference query for a plan, or None if it has none."""
    module_name = f"{plan.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), plan.__name__.upper(), None
    )


def run_sql(input_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against a directory of input tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(input_dir) / f"{table.name}.parquet"
            files = [
                str(file)
                for file in (path.glob("*.parquet") if path.is_dir() else [path])
            ]
            if files:
                connection.execute(
                    f"CREATE VIEW {table.name} AS FROM read_parquet({files})"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, input_dir: str | Path, sql: str) -> None:
    """Assert that a DataFrame matches the result of running `sql` against the input tables."""
    assert_same_rows(df.toArrow(), run_sql(input_dir, sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert _normalize_type(actual.schema) == _normalize_type(expected.schema)
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows such as {list(unexpected)[:2]}; "
        f"{missing.total()} missing rows such as {list(missing)[:2]}"
    )


def to_multiset(table: pa.Table) -> Counter:
    """Convert rows to a multiset, parsing JSON columns and rounding floats to 12 significant digits."""
    columns = []
    for field, column in zip(table.schema, table.columns):
        if pa.types.is_timestamp(field.type):
            column = column.cast(pa.int64())
        values = column.to_pylist()
        if field.name in JSON_COLUMNS and pa.types.is_string(field.type):
            values = map(_parsed, values)
        columns.append(map(_hashable, values))
    return Counter(zip(*columns))


def _parsed(text: str | None):
    try:
        return text and json.loads(text)
    except ValueError:
        return text


def _hashable(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, dict):
        return tuple((key, _hashable(item)) for key, item in sorted(value.items()))
    return tuple(map(_hashable, value)) if isinstance(value, list) else value


def _normalize_type(data_type):
    if isinstance(data_type, pa.Schema | pa.StructType):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)
