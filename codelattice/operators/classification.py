"""Classify Python files as source, test, setup or auto-generated."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codelattice.functions.evaluation import evaluate_once
from codelattice.functions.paths import last_segment
from codelattice.functions.text import count_lf_lines, source_text

CATEGORIES = ("source", "test", "setup", "auto-generated")

# Path patterns and header markers that exclude a file from parsing.
GENERATED_FOLDERS = ("build", "dist")
GENERATED_FOLDER_SUFFIX = ".egg-info"
GENERATED_MARKERS = ("auto-generated", "autogenerated", "do not edit", "do not modify")
HEADER_LINES = 10
SETUP_NAMES = ("setup.py", "conftest.py", "__init__.py")
TEST_FOLDERS = ("test", "tests")
TEST_PREFIX = "test_"

RULES = (
    "generated_path",
    "generated_header",
    "setup_name",
    "test_folder",
    "test_prefix",
)


def _alternation_pattern(literals: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, literals))


def _rule_flags() -> dict[str, Column]:
    path = F.col("file_path")
    file_name = F.lower(last_segment(path))
    header = F.lower(F.substring_index("text", "\n", HEADER_LINES))
    generated_pattern = f"(^|/)({_alternation_pattern(GENERATED_FOLDERS)})/|{re.escape(GENERATED_FOLDER_SUFFIX)}/"
    return {
        "generated_path": path.rlike(generated_pattern),
        "generated_header": F.coalesce(
            header.rlike(_alternation_pattern(GENERATED_MARKERS)), F.lit(False)
        ),
        "setup_name": file_name.isin(*SETUP_NAMES),
        "test_folder": F.lower(path).rlike(
            f"(^|/)({_alternation_pattern(TEST_FOLDERS)})/"
        ),
        "test_prefix": file_name.startswith(TEST_PREFIX),
    }


def is_python_file() -> Column:
    """Check whether ``file_path`` ends in ``.py`` (case-sensitive)."""
    return F.col("file_path").endswith(".py")


def with_text(files: DataFrame) -> DataFrame:
    """Add decoded ``text`` and raw ``size_bytes``, which are null and -1 if content is null."""
    size = F.coalesce(F.length("content"), F.lit(-1)).cast("bigint")
    text = evaluate_once(source_text(F.col("content")))
    return files.withColumn("size_bytes", size).withColumn("text", text)


def python_files(checkout: DataFrame) -> DataFrame:
    """Return the Python files with their text, size, ``num_lines``, rule flags and ``category``."""
    category = F.expr("""
        CASE WHEN generated_path OR generated_header THEN 'auto-generated'
             WHEN setup_name THEN 'setup'
             WHEN test_folder OR test_prefix THEN 'test'
             ELSE 'source' END
        """)
    num_lines = F.coalesce(count_lf_lines(F.col("text")), F.lit(-1))
    return (
        with_text(checkout.filter(is_python_file()))
        .withColumns(_rule_flags())
        .withColumns({"category": category, "num_lines": num_lines})
    )


def source_files(checkout: DataFrame) -> DataFrame:
    """Return the files to parse in a full run. Files excluded by path are never decoded."""
    return python_files(checkout).filter(" AND ".join(f"NOT {rule}" for rule in RULES))
