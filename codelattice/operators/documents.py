"""Deduplicate metadata store exports, which may contain multiple documents per file."""

from pyspark.sql import Column, DataFrame

from codelattice.operators.keyed import latest_per_key


def get_latest_documents(documents: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest document per file by ``processed_at``, then highest ``doc_id``."""
    valid_documents = documents.filter("file_path IS NOT NULL")
    return latest_per_key(
        valid_documents, ["file_path"], ["processed_at", "doc_id"], *aggregates
    )
