"""Column expressions for slash-separated file paths and AST node paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_slashes(path: Column | str) -> Column:
    """Replace backslashes with forward slashes."""
    return F.replace(path, F.lit("\\"), F.lit("/"))


def segments(path: Column | str) -> Column:
    """Split a path into segments. Sorting by them puts a folder before its longer-named siblings."""
    return F.split(path, "/")


def first_segment(path: Column | str) -> Column:
    """Return the segment before the first slash (the package, for a file path)."""
    return F.substring_index(path, "/", 1)


def last_segment(path: Column | str) -> Column:
    """Return the segment after the last slash (the file name, for a file path)."""
    return F.substring_index(path, "/", -1)


def leading_segments(path: Column | str, count: Column) -> Column:
    """Truncate a path to its first ``count`` segments; null if ``count`` is null."""
    return F.call_function("substring_index", path, F.lit("/"), count)


def ancestor_folders(path: Column | str) -> Column:
    """Return all ancestor folders of a file, starting with the root (the empty string)."""
    depths = F.sequence(F.lit(0), F.size(segments(path)) - 1)
    return F.array_distinct(
        F.transform(depths, lambda depth: leading_segments(path, depth))
    )
