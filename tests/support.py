"""Test data builders and result comparison helpers. All orders in the tests are synthetic."""

import csv
import io
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.schema import DELIVERY_SCHEMA, EXPORT_SCHEMA, FEED_SCHEMA, ORDER_COLUMNS
from ordermill.sources.archive import TABLE_SCHEMAS

FEED_START = datetime(2025, 4, 1)
HEADER = ",".join(ORDER_COLUMNS)

# At 1,000 stages Spark evicts 10% from its status store: skipped stages first, regardless of age,
# then the oldest. Below this limit, only stages that did no work can be missing.
MAX_RETAINED_STAGES = 800


def make_order(order_id="1", **values):
    """Build a valid raw order row, overriding the defaults with ``values``."""
    defaults = {
        "customer_id": "C-1",
        "country": "US",
        "order_date": "2025-03-04",
        "amount": "10.00",
        "status": "PAID",
    }
    return {"order_id": order_id, **defaults, **values}


def make_message(message_id, hours, order_id="1", **values):
    """Build a valid feed message sent ``hours`` hours after ``FEED_START``."""
    sent_at = FEED_START + timedelta(hours=hours)
    return {
        "message_id": message_id,
        "sent_at": sent_at,
        **make_order(order_id, **values),
    }


def add_row_seq(rows):
    """Add a 1-based ``row_seq`` to each row that doesn't already have one."""
    return [{"row_seq": seq, **row} for seq, row in enumerate(rows, start=1)]


def to_csv_text(rows, columns=ORDER_COLUMNS, **dialect):
    buffer = io.StringIO()
    dialect.setdefault("lineterminator", "\n")
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def write_text(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def read_csv_folder(folder):
    """Read records from a folder's CSV part files in filename order, without Spark."""
    records = []
    for path in sorted(Path(folder).glob("part-*")):
        with open(path, newline="", encoding="utf-8") as file:
            records.extend(csv.DictReader(file))
    return records


def write_parquet(folder, rows, schema, files=3):
    """Write dicts or tuples round-robin to Parquet files so Spark reads them in multiple tasks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    folder.mkdir(parents=True, exist_ok=True)
    part_offset = len(list(folder.iterdir()))
    for index in range(files):
        table = pa.Table.from_pylist(rows[index::files], arrow_schema)
        pq.write_table(table, folder / f"part-{part_offset + index}.parquet")
    return str(folder)


def write_archive(folder, **rows_by_table):
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", rows_by_table.get(name, []), schema)
    return str(folder)


class DataFrameFactory:
    """Creates Parquet-backed DataFrames from Python rows."""

    def __init__(self, spark, folder):
        self.spark = spark
        self._folders = (folder / str(index) for index in count())

    def of(self, rows, schema):
        path = write_parquet(next(self._folders), rows, schema)
        return self.spark.read.schema(schema).parquet(path)

    def export(self, rows):
        return self.of(add_row_seq(rows), EXPORT_SCHEMA)

    def feed(self, messages):
        return self.of(messages, FEED_SCHEMA)

    def deliveries(self, texts_by_name):
        return self.of(texts_by_name.items(), DELIVERY_SCHEMA)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted for deterministic comparison."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected_df.collect())


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_as_dict(df, key_col, value_col):
    pairs = df.select(key_col, value_col).collect()
    assert len(pairs) == len({row[0] for row in pairs}), f"{key_col} is not unique"
    return dict(pairs)


def run_sql(archive_dir, query):
    """Run a DuckDB query over views of the archive's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(archive_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        Counter(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stage_figures(spark, *metrics):
    """Yield a function that returns the requested Spark metrics for each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = f"stages-{uuid4().hex}"
    jvm_sc = sc._jsc.sc()

    def get_stage_metrics(stage_id):
        try:
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            if "No stage with id" not in str(error):
                raise
            return (0,) * len(metrics)
        return tuple(getattr(stage, metric)() for metric in metrics)

    def collect_metrics():
        jvm_sc.listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
        assert len(stage_ids) < MAX_RETAINED_STAGES
        return list(map(get_stage_metrics, stage_ids))

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield collect_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@contextmanager
def total_of(spark, *metrics):
    """Yield a function that sums the metrics from :func:`stage_figures` across all stages."""
    with stage_figures(spark, *metrics) as collect_metrics:
        yield lambda: sum(map(sum, collect_metrics()))


def track_rows_read(spark):
    """Return a context manager yielding a function that counts rows read from files in the block."""
    return total_of(spark, "inputRecords")


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(target, method, call=1):
    """Patch a method to raise :class:`SimulatedCrash` instead of running on call number ``call``."""
    original_method = getattr(target, method)
    call_counter = count(1)

    def crash_or_delegate(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original_method(*args, **kwargs)

    setattr(target, method, crash_or_delegate)
    try:
        yield
    finally:
        delattr(target, method)
