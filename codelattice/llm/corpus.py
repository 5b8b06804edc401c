"""Corpus table readers and the input cleaning rules shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.operators.keyed import latest_per_key
from codelattice.session import ensure_min_parallelism


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return ensure_min_parallelism(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the web pages table: ``page_id``, ``url`` and ``html``."""
    return ensure_min_parallelism(
        read_corpus_table(spark, data_dir, "pages"), "page_id"
    )


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per id, for operators that reference rows by id.

    Rows with a null id are dropped. Among rows with the same id, the one with the greatest
    ``content`` is kept, with the other columns as tiebreakers. The initial check for duplicates
    shuffles only the ids.
    """
    df = df.filter(F.col(key).isNotNull())
    if not df.groupBy(key).count().filter("count > 1").count():
        return df
    row_struct = F.struct("*")
    packed_df = df.select(
        key, content, F.to_json(row_struct).alias("tie"), row_struct.alias("row")
    )
    return latest_per_key(packed_df, [key], [content, "tie"]).select("row.*")


def prepare_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, then apply ``deduplicate_by_id`` and ``sanitize_text``."""
    texts_df = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("bigint"), "text")
    )
    return texts_df.withColumn("text", sanitize_text())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name
