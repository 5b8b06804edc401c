"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and interleave.

Each stage consumes the full output of the previous one. Exact deduplication also drops rows with
a null ID and keeps one row per ID. Null and blank texts count as duplicates of each other. Extra
columns pass through regardless of name, except that the final stage overwrites any that collide
with its schedule columns. Empty input produces an empty mixture.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.llm.corpus import (
    deduplicate_by_id,
    read_corpus_table,
    unique_column_name,
)
from codelattice.llm.decontamination import with_benchmark_leaks
from codelattice.llm.exact_dedup import find_exact_duplicates
from codelattice.llm.jaccard_join import find_similar_groups
from codelattice.llm.mixing import mix_sources
from codelattice.llm.toxicity import (
    TOXICITY_THRESHOLD,
    train_toxicity_model,
    training_labels,
)
from codelattice.operators.keyed import broadcast_if_small
from codelattice.session import checkpoint_with_count, ensure_min_parallelism
from codelattice.sources.filesystem import resolve_output_folder, scratch_folder


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    ids, count = checkpoint_with_count(excluded_docs.select("doc_id"))
    return docs.join(broadcast_if_small(ids, count), "doc_id", "left_anti").to(
        docs.schema
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model on labelled documents and drop any document it scores as toxic."""
    docs, score_col = ensure_min_parallelism(docs, "doc_id"), unique_column_name(
        docs, "score"
    )
    model = train_toxicity_model(docs, training_labels(spark, sf_dir))
    return (
        model.score(docs, score_col)
        .filter(F.col(score_col) < TOXICITY_THRESHOLD)
        .drop(score_col)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (first on ties)."""
    return _exclude_documents(
        deduplicate_by_id(docs), find_exact_duplicates(docs).filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates."""
    groups = find_similar_groups(ensure_min_parallelism(docs, "doc_id"))
    return _exclude_documents(docs, groups.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs, leaks_col = ensure_min_parallelism(docs, "doc_id"), unique_column_name(
        docs, "leaks"
    )
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return (
        with_benchmark_leaks(docs, benchmark, column=leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document its positions in a mixture that upsamples small sources."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.stage_and_release(stage(spark, docs, sf_dir))
        return resolve_output_folder(spark).stage_and_release(
            final_stage(spark, docs, sf_dir)
        )
