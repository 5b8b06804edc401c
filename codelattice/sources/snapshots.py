"""Versioned snapshots for fully overwritten outputs: reports, lists, models and tables.

Each write adds a numbered version to the output folder, and the highest version is current.
Readers therefore never see a partial write, a failed job leaves the previous version intact,
and a job can overwrite a table it is reading.
"""

import re

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from codelattice.sources.filesystem import Folder

_VERSION_PATTERN = re.compile(r"v\d{8}")

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False, "timeZone": "UTC"},
    # Follow RFC 4180 so commas, quotes, line breaks and whitespace in file names round-trip.
    "csv": {
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timeZone": "UTC",
    },
}


def list_versions(folder: Folder) -> list[str]:
    """Return all version names, oldest first."""
    return list(filter(_VERSION_PATTERN.fullmatch, folder.names()))


def get_current_version(folder: Folder) -> str | None:
    """Return the current version name, or None if nothing has been written."""
    return max(list_versions(folder), default=None)


def get_current_path(folder: Folder) -> str:
    """Return the path of the current version."""
    version = get_current_version(folder)
    if version is None:
        raise FileNotFoundError(f"nothing has been written to {folder.path}")
    return (folder / version).path


def _get_next_version(folder: Folder) -> str:
    current = get_current_version(folder)
    return f"v{int(current[1:]) + 1 if current else 1:08d}"


def write_snapshot(
    df: DataFrame, folder: Folder, file_format: str = "parquet", **options: str
) -> DataFrame:
    """Write ``df`` as a new version and return a DataFrame backed by the written files."""
    writer = df.write.format(file_format).options(
        **_FORMAT_OPTIONS[file_format], **options
    )
    folder.add(_get_next_version(folder), writer.save)
    return read_snapshot(folder, df.schema, file_format)


def read_snapshot(
    folder: Folder, schema: StructType | str, file_format: str = "parquet"
) -> DataFrame:
    """Read the current version with an explicit schema."""
    reader = folder.spark.read.format(file_format).options(
        **_FORMAT_OPTIONS[file_format]
    )
    return reader.schema(schema).load(get_current_path(folder))


def save_model(model: MLWritable, folder: Folder) -> None:
    """Save a fitted Spark ML model as a new version."""
    folder.add(_get_next_version(folder), model.save)
