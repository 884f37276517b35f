"""Register stored tables in the Spark catalog so that any SQL client can query them.

Each table version is registered as an external table over its folders, and a view with the table's name points
to the latest one. Replacing the view is atomic, so the table is always available and no data is copied.
"""

import re

from pyspark.sql import SparkSession

from edumart.functions.casts import quoted
from edumart.storage.changes import TOMBSTONE_COLUMN
from edumart.storage.files import Folder
from edumart.storage.versions import Version

# Retain the previous version as well, for clients that are still resolving the view.
RETAINED_CATALOG_VERSIONS = 2


def publish_to_catalog(root: Folder, version: Version) -> None:
    """Point the `sql_name` view at `version`. Does nothing if the database is not in the session's catalog."""
    spark, (database, table_name) = root.spark, version.sql_name
    if not spark.catalog.databaseExists(quoted(database)):
        return
    view = f"{quoted(database)}.{quoted(table_name)}"
    if version.schema is None:
        spark.sql(f"DROP VIEW IF EXISTS {view}")
    else:
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {_statement(root, version)}")
    _unregister_old_versions(
        spark,
        quoted(database),
        table_name,
        kept=RETAINED_CATALOG_VERSIONS if version.schema else 0,
    )


def _statement(root: Folder, version: Version) -> str:
    """Register the version's snapshot if needed and return a query that applies its pending change sets in order."""
    database, table_name = version.sql_name
    snapshot = f"{quoted(database)}.{quoted(f'{table_name}_version_{version.number}')}"
    if version.folders:
        if not root.spark.catalog.tableExists(snapshot):
            version.layout.declare(snapshot, root, version.folders, version.schema)
        statement = f"SELECT * FROM {snapshot}"
    else:
        null_columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in version.schema
        )
        statement = f"SELECT {', '.join(null_columns)} WHERE false"

    columns = ", ".join(map(quoted, version.schema.names))
    join_condition = " AND ".join(
        f"stored.{key} <=> changed.{key}" for key in map(quoted, version.change_keys)
    )
    for change_set in (
        f"parquet.{quoted((root / folder).path)}" for folder in version.change_sets
    ):
        statement = (
            f"SELECT {columns} FROM ({statement}) AS stored ANTI JOIN {change_set} AS changed ON {join_condition} "
            f"UNION ALL SELECT {columns} FROM {change_set} WHERE {TOMBSTONE_COLUMN} IS NOT TRUE"
        )
    return statement


def _unregister_old_versions(
    spark: SparkSession, database: str, table_name: str, kept: int
) -> None:
    """Drop all but the latest `kept` snapshots from the catalog. They are external tables, so their files remain."""
    snapshots = {
        int(match[1]): table.name
        for table in spark.catalog.listTables(database, f"{table_name}_version_*")
        if table.tableType == "EXTERNAL"
        and (match := re.fullmatch(rf"(?i){table_name}_version_(\d+)", table.name))
    }
    for version_number in sorted(snapshots, reverse=True)[kept:]:
        spark.sql(f"DROP TABLE {database}.{quoted(snapshots[version_number])}")
