"""Toxicity scoring with gradient-boosted trees and isotonic calibration.

Training first builds a lexicon of words and stems that are much more likely in toxic texts.
To prevent label leakage, the texts are split into folds and each text's features are computed
with the out-of-fold lexicon. The trees are trained on all folds but one, and the remaining fold
is used to calibrate their output into a probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codelattice.llm.arrays import to_list_array, text_slices
from codelattice.llm.corpus import read_corpus_table, read_documents, sanitize_text
from codelattice.llm.toxicity_features import (
    EVIDENCE_TIERS,
    FEATURES,
    Lexicon,
    encode_terms,
    extract_text_features,
    deobfuscate_words,
)
from codelattice.operators.keyed import broadcast_if_small
from codelattice.session import checkpoint, checkpoint_with_metrics
from codelattice.sources.filesystem import scratch_folder

TOXICITY_THRESHOLD = 0.5

_NUM_FOLDS = 5
_CALIBRATION_FOLD = 0
_FOLD_LABEL_COLUMNS = [
    f"{label}_{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
]
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class TrainingSettings:
    """Training limits and model hyperparameters.

    :param max_examples: maximum number of labelled documents to train on, sampled by a hash of
        their ids. Scoring always covers every text in full.
    :param max_terms: maximum number of words and stems in the lexicon, which is sent to every task.
    :param min_gain: minimum reduction in squared error per split, to avoid splitting on label noise.
    """

    max_examples: int = 40_000
    max_terms: int = 20_000
    trees: int = 20
    depth: int = 3
    step_size: float = 0.2
    min_leaf: int = 4
    min_gain: float = 16.0


def _feature_vector(
    lexicons: Sequence[Lexicon], text: Column, lexicon_index: Column
) -> Column:
    """Build each text's feature vector using the lexicon at ``lexicon_index``."""

    def featurize(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        features = np.zeros((len(texts), len(FEATURES)))
        for index, lexicon in enumerate(lexicons):
            row_indices = np.flatnonzero(lexicon_indices.to_numpy() == index)
            selected_texts = (
                texts if len(row_indices) == len(texts) else texts.take(row_indices)
            )
            for chunk in text_slices(selected_texts):
                features[row_indices[chunk]] = extract_text_features(
                    selected_texts[chunk], lexicon
                )
        return to_list_array(
            features.ravel(), np.arange(len(features) + 1) * len(FEATURES)
        )

    return array_to_vector(F.arrow_udf(featurize, "array<double>")(text, lexicon_index))


def _with_margin(gbt_model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return gbt_model.transform(df).withColumn(
        "margin", vector_to_array("probability")[1]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity scorer. Falls back to ``base_rate`` if the training data lacks either class."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that each row's ``text`` is toxic, without a shuffle.

        The score uses the full text and no other column; null is treated as empty. All rows and other
        columns are preserved, regardless of id. An existing ``output_col`` is replaced.
        """
        if self.trees is None:
            return documents.withColumn(output_col, F.lit(self.base_rate))
        features = _feature_vector([self.lexicon], sanitize_text(), F.lit(0))
        featurized = documents.drop(output_col).select(
            F.struct("*").alias("row"), features.alias("features")
        )
        scored = self.calibration.transform(_with_margin(self.trees, featurized))
        return scored.select("row.*", F.col("calibrated").alias(output_col))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each term, by fold and label."""
    for batch in batches:
        for chunk in text_slices(batch["text"], max_bytes=2 << 20):
            words = deobfuscate_words(batch["text"][chunk])[0]
            terms = encode_terms(words)
            fold_labels = batch["cell"][chunk].to_numpy()
            doc_indices = np.broadcast_to(words.owners, terms.shape)[terms != 0]
            vocab, term_indices = np.unique(terms[terms != 0], return_inverse=True)
            pairs = np.sort(term_indices * len(fold_labels) + doc_indices)
            term_indices, doc_indices = np.divmod(
                pairs[np.diff(pairs, prepend=-1) > 0], len(fold_labels)
            )
            bin_indices = fold_labels[doc_indices] * len(vocab) + term_indices
            counts = np.bincount(
                bin_indices, minlength=len(_FOLD_LABEL_COLUMNS) * len(vocab)
            )
            yield pa.record_batch(
                [vocab, *np.split(counts, len(_FOLD_LABEL_COLUMNS))],
                ["term", *_FOLD_LABEL_COLUMNS],
            )


def _learn_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon built from all folds.

    A term's evidence is the log-likelihood ratio of its toxic rate against the base rate over all
    terms. Its rate must also be at least halfway from the base rate to 1, or frequent words would
    pass by chance.
    """
    schema = ", ".join(f"{name} bigint" for name in ("term", *_FOLD_LABEL_COLUMNS))
    term_counts = (
        examples.selectExpr("text", "2 * fold + label AS cell")
        .mapInArrow(_count_terms, schema)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in _FOLD_LABEL_COLUMNS))
        .withColumn("clean", sum(map(F.col, _FOLD_LABEL_COLUMNS[::2])))
        .withColumn("toxic", sum(map(F.col, _FOLD_LABEL_COLUMNS[1::2])))
    )
    term_counts, base_rate = checkpoint_with_metrics(
        term_counts,
        "(coalesce(sum(toxic), 0) + 1) / (coalesce(sum(clean + toxic), 0) + 2)",
    )
    stack_rows = [
        f"{fold}, clean - clean_{fold}, toxic - toxic_{fold}"
        for fold in range(_NUM_FOLDS)
    ]
    stack_rows.append(f"{_NUM_FOLDS}, clean, toxic")
    clean, toxic = F.col("clean"), F.col("toxic")
    toxic_rate = F.try_divide(toxic, clean + toxic)
    evidence = toxic * F.ln(toxic_rate / base_rate) + F.zeroifnull(
        clean * F.ln((1 - toxic_rate) / (1 - base_rate))
    )
    rank_window = Window.partitionBy("view").orderBy(F.desc("evidence"), "term")
    top_terms = (
        term_counts.filter("toxic > 1")
        .selectExpr(
            "term",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (view, clean, toxic)",
        )
        .filter(
            (toxic > 1)
            & (toxic_rate >= (1 + base_rate) / 2)
            & (evidence >= EVIDENCE_TIERS[0])
        )
        .select("view", "term", evidence.cast("float").alias("evidence"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= max_terms)
        .toArrow()
    )
    lexicon_ids, terms, weights = (
        top_terms[name].to_numpy() for name in ("view", "term", "evidence")
    )
    return [
        Lexicon(terms[lexicon_ids == index], weights[lexicon_ids == index])
        for index in range(len(stack_rows))
    ]


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labels_by_doc = labels.filter(
        "doc_id IS NOT NULL AND int(toxic) IN (0, 1)"
    ).groupBy("doc_id")
    sample = (
        labels_by_doc.agg(F.expr("max(int(toxic)) AS label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    labelled = texts.join(broadcast_if_small(sample, max_examples), "doc_id")
    # Deduplicate texts, or every rare word in a repeated text would look predictive.
    deduplicated = labelled.select("text", "label").distinct()
    return deduplicated.withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS))
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null labels and labels of unknown documents are ignored. A document with both labels is toxic.
    """
    spark = documents.sparkSession
    with scratch_folder(spark) as scratch:
        examples = scratch.stage_and_release(
            _sample_examples(documents, labels, settings.max_examples)
        )
        is_train = F.col("fold") != _CALIBRATION_FOLD
        num_examples, base_rate, num_classes = examples.agg(
            F.count("*"),
            F.avg("label"),
            F.size(F.collect_set(F.when(is_train, F.col("label")))),
        ).first()
        if num_classes < 2:
            return ToxicityModel(base_rate or 0.0)
        *fold_lexicons, lexicon = _learn_lexicons(examples, settings.max_terms)
        features = _feature_vector(fold_lexicons, F.col("text"), F.col("fold")).alias(
            "features"
        )
        featurized = checkpoint(examples.select("label", "fold", features))

    # Boosting runs many short jobs, so coalesce to avoid the overhead of many small tasks.
    featurized = featurized.coalesce(1 + num_examples // _EXAMPLES_PER_TASK)
    gbt_model = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.step_size,
        minInstancesPerNode=settings.min_leaf,
        minInfoGain=settings.min_gain / num_examples,
        maxBins=256,
        checkpointInterval=-1,
        seed=0,
    ).fit(featurized.filter(is_train))
    calibration_set = _with_margin(gbt_model, featurized.filter(~is_train)).selectExpr(
        "margin", "double(label)"
    )
    # Add (0, 0) and (1, 1) so the curve still increases if the calibration fold lacks a class.
    endpoints = spark.range(2, numPartitions=1).selectExpr(
        "double(id) AS margin", "double(id) AS label"
    )
    isotonic = IsotonicRegression(featuresCol="margin", predictionCol="calibrated")
    return ToxicityModel(
        base_rate, lexicon, gbt_model, isotonic.fit(calibration_set.union(endpoints))
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% of ids held out for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the documents that are not held out."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    model = train_toxicity_model(documents, training_labels(spark, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(documents).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
