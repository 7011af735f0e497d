"""Read a table maintained by a streaming job: its latest snapshot plus the changes from later micro-batches.

Snapshots and changes are plain Parquet folders, named by version: the number of batches processed.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crmweave.operators.upsert import apply_deltas
from crmweave.sources.storage import Folder

CHANGES, SNAPSHOT = "changes", "snapshot"

_METADATA_FILE = "_table.json"


def write_table_metadata(folder: Folder, keys: list[str], schema: StructType) -> None:
    """Store a table's keys and schema in its folder so that readers need not supply them."""
    folder.write_text(
        _METADATA_FILE, json.dumps({"keys": keys, "schema": schema.jsonValue()})
    )


def part_name(version: int, part_type: str) -> str:
    """Return the name of the snapshot or changes entry for a version."""
    return f"{version:010d}.{part_type}"


def list_version_parts(
    folder: Folder, version: int | None = None
) -> tuple[list[str], list[str]]:
    """List the most recent snapshot, if any, and subsequent changes as of ``version`` (default: latest)."""
    snapshot, changes = [], []
    for entry in folder.names():
        entry_version, _, part_type = entry.removesuffix(".parquet").partition(".")
        if entry_version.isdigit() and (
            version is None or int(entry_version) <= version
        ):
            snapshot, changes = (
                ([entry], [])
                if part_type == SNAPSHOT
                else (snapshot, [*changes, entry])
            )
    return snapshot, changes


def read_version(
    spark: SparkSession, path: str, version: int | None = None
) -> DataFrame:
    """Read the table as of ``version`` (default: latest)."""
    folder = Folder(spark, path)
    metadata = json.loads(folder.read_text(_METADATA_FILE))
    keys = metadata["keys"]
    reader = spark.read.schema(StructType.fromJson(metadata["schema"]))
    snapshot, changes = list_version_parts(folder, version)
    if not snapshot + changes:
        return reader.parquet().limit(0)
    return apply_deltas(
        [reader.parquet(folder / entry) for entry in snapshot + changes], keys
    )
