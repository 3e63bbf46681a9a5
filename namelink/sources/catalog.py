"""Catalog tables with atomic overwrites, row counts recorded on write, and completeness checks on read.

Each table version is written to a new directory before the catalog entry is updated to point to it. A job that fails
mid-write leaves the previous version readable, and a job can read the table it is overwriting. A manifest next to the
version directories lets later applications find the table even with an in-memory catalog. This module never deletes
data: directories not referenced by the latest manifest can be cleaned up by standard retention policies.
"""

import json
import logging
import uuid
import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from namelink.sources import storage
from namelink.sources.state import StateFolder

log = logging.getLogger(__name__)

# Table properties for the written row count and a checksum of the schema, file format and bucket spec.
ROWS_PROPERTY = "namelink.rows"
_LAYOUT_PROPERTY = "namelink.layout"

# ORC's default dictionary implementation is a search tree, which is slow for high-cardinality name columns.
_WRITE_OPTIONS = {"orc.dictionary.implementation": "hash"}

# Hadoop's staging directory for job output that is not yet fully committed.
_UNCOMMITTED_FOLDER = "_temporary"


@dataclass(frozen=True)
class Table:
    """A fully written table. `summary` is set only if its files are unchanged since `overwrite_table` wrote them."""

    rows: DataFrame
    location: str | None
    properties: Mapping[str, str]
    summary: Mapping | None

    def n_rows(self) -> int:
        """Return the row count, using the stored count to avoid a scan if the table is unchanged."""
        return (
            self.rows.count()
            if self.summary is None
            else int(self.properties[ROWS_PROPERTY])
        )


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a database located at `folder` if it does not already exist."""
    location = _to_sql_literal(storage.make_folder(spark, folder))
    _run_sql(
        spark,
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION {location}",
        name,
    )


def overwrite_table(
    df: DataFrame,
    table: str,
    file_format: str = "parquet",
    buckets: tuple[int, str] | None = None,
    properties: Mapping[str, str] | None = None,
    summarize: Callable[[DataFrame], Mapping] = lambda _: {},
) -> DataFrame:
    """Overwrite a catalog table, log its row count, and return the stored table.

    `buckets` is a tuple of the bucket count and the column to bucket and sort by. `summarize` is called with the
    written data, and its result is committed together with that data.
    """
    spark = df.sparkSession
    state_folder = _get_state_folder(df.sparkSession, table)
    part = state_folder.new_part()
    metrics = Observation()
    location = f"{state_folder.path}/{part}"
    layout = f"({df.schema.toNullable().toDDL()}) USING {file_format}"
    # Rebalance so that a skewed bucket can be written by multiple tasks.
    output_df = df.hint("rebalance", *buckets) if buckets else df
    writer = (
        output_df.observe(metrics, F.count("*").alias("n_rows"))
        .write.format(file_format)
        .options(**_WRITE_OPTIONS)
    )
    if buckets:
        layout += " CLUSTERED BY ({1}) SORTED BY ({1}) INTO {0} BUCKETS".format(
            *buckets
        )
        # Bucketed writes require a catalog table. An explicit path makes it external, so dropping it keeps the files.
        staging_table = f"{''.join(table.rpartition('.')[:2])}draft_{uuid.uuid4().hex}"
        writer.bucketBy(*buckets).sortBy(buckets[1]).saveAsTable(
            staging_table, path=location
        )
        _run_sql(spark, "DROP TABLE IDENTIFIER(:name)", staging_table)
    else:
        writer.save(location)
    n_rows = metrics.get["n_rows"]
    internal_properties = {
        ROWS_PROPERTY: str(n_rows),
        _LAYOUT_PROPERTY: str(zlib.crc32(layout.encode())),
    }
    manifest = {
        "part": part,
        "layout": layout,
        "properties": {**(properties or {}), **internal_properties},
        "n_bytes": storage.get_size_and_mtime(spark, location)[0],
        "summary": summarize(spark.read.load(location, file_format, df.schema)),
    }
    state_folder.commit(manifest)
    _enter(spark, table, location, manifest)
    log.info("Wrote %d rows to %s", n_rows, table)
    return spark.table(table)


def find_table(spark: SparkSession, table: str) -> Table | None:
    """Look up a catalog table or view, or a table from an earlier application. Return None if missing or incomplete.

    A table is incomplete if its directory is missing or contains uncommitted job output, or if its row count is below
    its `namelink.rows` property. Compacting, relocating or appending to a table is safe.
    """
    location = (
        _get_table_location(spark, table) if spark.catalog.tableExists(table) else None
    )
    state_folder = _get_state_folder(spark, table)
    manifest = state_folder.manifest()
    latest_path = manifest and f"{state_folder.path}/{manifest['part']}"
    is_versioned = (
        location.startswith(f"{state_folder.path}/")
        if location
        else not spark.catalog.tableExists(table)
    )
    if manifest and is_versioned:
        if not storage.exists(spark, latest_path):
            return None
        if (
            location != latest_path
            or not manifest["properties"].items()
            <= _get_table_properties(spark, table).items()
        ):
            _enter(spark, table, location := latest_path, manifest)
        if storage.get_size_and_mtime(spark, latest_path)[0] == manifest["n_bytes"]:
            return Table(
                spark.table(table),
                latest_path,
                manifest["properties"],
                manifest["summary"],
            )
    elif not spark.catalog.tableExists(table):
        return None

    if location and (
        not storage.exists(spark, location)
        or storage.exists(spark, f"{location}/{_UNCOMMITTED_FOLDER}")
    ):
        return None
    spark.catalog.refreshTable(table)
    df = spark.table(table)
    properties = _get_table_properties(spark, table)
    if ROWS_PROPERTY in properties and df.count() < int(properties[ROWS_PROPERTY]):
        return None
    return Table(df, location, properties, None)


def open_table(spark: SparkSession, table: str) -> Table:
    """Like `find_table`, but raise `FileNotFoundError` if the table is missing or incomplete."""
    catalog_table = find_table(spark, table)
    if catalog_table is None:
        raise FileNotFoundError(f"The table {table} is missing or incompletely written")
    return catalog_table


def _get_state_folder(spark: SparkSession, table: str) -> StateFolder:
    """Return the folder holding a table's versions, creating its database at the default location if needed."""
    database, _, table_name = table.rpartition(".")
    if database and not spark.catalog.databaseExists(database):
        _run_sql(spark, "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", database)
    db_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    db_uri = db_uri or f"{spark.conf.get('spark.sql.warehouse.dir')}/{database}"
    return StateFolder(
        spark,
        storage.qualify_path(
            spark, f"{unquote(db_uri)}/{table_name.strip('`').lower()}.versions"
        ),
    )


def _enter(spark: SparkSession, table: str, location: str, manifest: dict) -> None:
    """Register a committed table version in the catalog. If interrupted, `find_table` retries the registration."""
    new_props = manifest["properties"]
    props_sql = ", ".join(
        f"{_to_sql_literal(key)} = {_to_sql_literal(value)}"
        for key, value in new_props.items()
    )
    current_props = (
        _get_table_properties(spark, table) if spark.catalog.tableExists(table) else {}
    )
    if current_props.get(_LAYOUT_PROPERTY) == new_props[_LAYOUT_PROPERTY]:
        _run_sql(
            spark,
            f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {_to_sql_literal(location)}",
            table,
        )
        _run_sql(
            spark,
            f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ({props_sql})",
            table,
        )
    else:
        _run_sql(spark, "DROP TABLE IF EXISTS IDENTIFIER(:name)", table)
        definition = f"{manifest['layout']} LOCATION {_to_sql_literal(location)} TBLPROPERTIES ({props_sql})"
        _run_sql(spark, f"CREATE TABLE IDENTIFIER(:name) {definition}", table)


def _get_table_location(spark: SparkSession, table: str) -> str | None:
    """Return a table's storage location, or None for a view."""
    details = [
        row[:2]
        for row in _run_sql(
            spark, "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", table
        ).collect()
    ]
    keys = [key for key, _ in details]
    heading = "# Detailed Table Information"
    location = (
        dict(details[keys.index(heading) :]).get("Location")
        if heading in keys
        else None
    )
    return location and storage.qualify_path(spark, location)


def _get_table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return dict(
        _run_sql(spark, "SHOW TBLPROPERTIES IDENTIFIER(:name)", table).collect()
    )


def _run_sql(spark: SparkSession, statement: str, name: str) -> DataFrame:
    return spark.sql(statement, args={"name": name})


def _to_sql_literal(text: str) -> str:
    return "'{}'".format(json.dumps(text, ensure_ascii=False)[1:-1].replace("'", "\\'"))
