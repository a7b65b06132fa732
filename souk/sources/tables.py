"""Typed scans of the snapshot tables and the call log.

``load_tables`` checks each file's schema against the declaration (names and
types, extra or missing columns included) and fails naming the table, then
reads it with the declared schema so Catalyst can push filters and prune
columns into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from souk.sources.schemas import ALL_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A table file does not carry its declared columns and types."""


class Tables:
    """The bundle of typed table DataFrames, by table name."""

    def __init__(self, frames: dict[str, DataFrame]):
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        try:
            return self.__dict__["_frames"][name]
        except KeyError:
            raise AttributeError(name) from None

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]

    def __contains__(self, name: str) -> bool:
        return name in self._frames

    def names(self) -> list[str]:
        return list(self._frames)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped, for chaining writers."""
        return Tables({**self._frames, **frames})


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def _file_per_schema(spark: SparkSession, files: list[str]) -> list[str]:
    """One file for each different schema among the footers of ``files``, which are read in tasks.

    A file in a store that only Spark can open counts as different from all others.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_pylist()
            yield pa.record_batch([pa.array([_footer(name) for name in names]), pa.array(names)], ["footer", "file"])

    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 200))
    footers = listed.mapInArrow(read, "footer string, file string")
    return [r.file for r in footers.groupBy("footer").agg(F.min("file").alias("file")).collect()]


def _footer(file: str) -> str:
    try:
        store, path = fs.FileSystem.from_uri(file)
        with store.open_input_file(path) as source:
            footer = pq.read_metadata(source)
    except (OSError, ValueError, NotImplementedError):
        return file
    columns = [(c.path, c.physical_type, str(c.logical_type), c.converted_type, c.max_definition_level,
                c.max_repetition_level) for c in map(footer.schema.column, range(footer.num_columns))]
    return repr((columns, (footer.metadata or {}).get(b"org.apache.spark.sql.parquet.row.metadata")))


def validate_table(spark: SparkSession, location: str, name: str) -> None:
    """Fail, naming the table, when any file's columns or types differ from the declaration."""
    declared = SCHEMAS[name]

    def check(found: StructType) -> None:
        if _shape(found) != _shape(declared):
            raise SchemaMismatch(
                f"table {name}: file schema {found.simpleString()} differs from declared {declared.simpleString()}"
            )

    table = spark.read.parquet(location)
    check(table.schema)
    files = table.inputFiles()
    if len(files) > 1:
        for file in _file_per_schema(spark, files):
            check(spark.read.option("basePath", location).parquet(unquote(file)).schema)


def read_table(spark: SparkSession, path: str, name: str, validate: bool = True) -> DataFrame:
    """Read one table with its declared schema, failing on a schema difference."""
    location = table_path(path, name)
    if validate:
        validate_table(spark, location, name)
    return spark.read.schema(SCHEMAS[name]).parquet(location)


def load_tables(
    spark: SparkSession, path: str, names: Iterable[str] | None = None, validate: bool = True
) -> Tables:
    """Typed DataFrames for the given tables (all snapshot tables and the log by default)."""
    wanted = list(names) if names is not None else ALL_TABLES
    return Tables({name: read_table(spark, path, name, validate) for name in wanted})


def table_row_counts(t: Tables) -> DataFrame:
    """One row per table: its name and its row count, copies included."""
    parts = [
        t[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name in t.names()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", count(*)::BIGINT AS rows FROM {name}" for name in ALL_TABLES
)
