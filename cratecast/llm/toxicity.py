"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon used for the density features is built from the labelled texts, so it covers the same languages.
Training features use leave-one-out counts; otherwise target leakage would make the trees overfit to rare words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    greatest,
    left,
    lit,
    pmod,
    struct,
    when,
)

from cratecast.functions.draws import SEED, uniform_draw
from cratecast.llm.batches import (
    MEGABYTE,
    Batches,
    split_batches,
    to_list_array,
    columns_to_numpy,
)
from cratecast.llm.corpus import (
    text_or_empty,
    repartition_if_small,
    select_text_columns,
    with_columns_evaluated_once,
)
from cratecast.llm.hyperminhash import hash_shingles
from cratecast.llm.toxicity_features import (
    STEM_LENGTHS,
    STRENGTH_TIERS,
    WHOLE_WORD,
    Lexicon,
    TokenizedTexts,
    wilson_lower_bound,
)
from cratecast.sources.scratch import checkpoint, materialize

MAX_EXAMPLES = 30_000
MAX_TERMS = 100_000
CALIBRATION_FRACTION = 0.3
EXAMPLES_PER_TASK = 10_000
# Shingle size in words. Texts with the same minimum shingle hash are treated as duplicates.
DEDUP_SHINGLE_WORDS = 12
CHUNK_BYTES = 4 * MEGABYTE


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If the training data lacks either class, `trees` is None and every score is `prior`."""

    lexicon: Lexicon
    prior: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> ToxicityModel:
        """Train on at most `max_examples` of the `documents` (`doc_id`, `text`) that have `labels` (`doc_id`, `toxic`).

        Documents are sampled by a hash of the id. Null labels are ignored, and a document is toxic if any of its
        labels is 1. Exact and near duplicates count once, so that a heavily duplicated text does not skew the lexicon.
        """
        examples = _select_training_examples(documents, labels, max_examples)
        lexicon = _build_lexicon(examples)
        features_df = materialize(_with_features(examples, lexicon))
        is_calibration = (
            uniform_draw("toxicity calibration", "doc_id") < CALIBRATION_FRACTION
        )
        counts = {
            (split, label): count
            for split, label, count in features_df.groupBy(is_calibration, "label")
            .count()
            .collect()
        }
        total = sum(counts.values())
        prior = sum(count * label for (_, label), count in counts.items()) / max(
            total, 1
        )
        if prior in (0, 1):
            return cls(lexicon, prior)

        # Partition and sort deterministically so that the trees do not depend on the input partitioning.
        num_partitions = total // EXAMPLES_PER_TASK + 1
        df = features_df.repartitionById(
            num_partitions, pmod(F.hash("doc_id"), lit(num_partitions))
        ).sortWithinPartitions("doc_id")
        df = checkpoint(df.withColumn("features", array_to_vector("features")))
        # With very few labels a split may lack a class; in that case use all rows for both training and calibration.
        train_df, calibration_df = (
            (df.filter(~is_calibration), df.filter(is_calibration))
            if len(counts) == 4
            else (df, df)
        )
        trees = GBTClassifier(
            maxIter=20, maxDepth=3, stepSize=0.2, maxBins=64, seed=SEED
        ).fit(train_df)
        isotonic = IsotonicRegression(
            featuresCol="rawPrediction", featureIndex=1, predictionCol="score"
        )
        return cls(lexicon, prior, trees, isotonic.fit(trees.transform(calibration_df)))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability that `text` is toxic, for each row. Scoring needs no shuffle.

        The score depends only on the text, and null text is treated as empty. Duplicate rows and rows with a null id
        are scored too. Texts are never truncated, other columns are ignored, and empty input gives empty output.
        """
        texts = select_text_columns(documents)
        if self.trees is None:
            return texts.select("doc_id", lit(float(self.prior)).alias("score"))
        return self._with_score(
            _with_features(repartition_if_small(texts), self.lexicon)
        ).select("doc_id", "score")

    def keep_below(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the rows whose `score` is below `threshold`, preserving all input columns.

        Rows are scored and filtered in a single pass, so no join is needed and ids are not used.
        """
        if self.trees is None:
            return documents.filter(lit(self.prior < threshold))
        df = repartition_if_small(documents).select(
            struct("*").alias("row"), text_or_empty("text")
        )
        features_df = with_columns_evaluated_once(
            df, features=_text_features_column("text", self.lexicon)
        )
        return (
            self._with_score(features_df)
            .filter(col("score") < threshold)
            .select("row.*")
        )

    def _with_score(self, features_df: DataFrame) -> DataFrame:
        vectors_df = features_df.withColumn("features", array_to_vector("features"))
        return self.calibration.transform(self.trees.transform(vectors_df))


def _select_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most `max_examples` labelled documents and return their `text` and `label`, deduplicated per label."""
    texts = select_text_columns(documents)
    label = (F.max(col("toxic").cast("int")) == 1).cast("int").alias("label")
    doc_labels = labels.groupBy("doc_id").agg(label).dropna()
    matched_labels = doc_labels.join(texts.select("doc_id"), "doc_id", "semi")
    sample = matched_labels.orderBy(
        uniform_draw("toxicity sample", "doc_id"), "doc_id"
    ).limit(max_examples)
    labelled_df = materialize(
        repartition_if_small(texts).join(broadcast(sample), "doc_id")
    )
    dedup_keys = labelled_df.mapInArrow(
        _compute_dedup_keys, "doc_id long, label int, family long"
    )
    canonical_ids = materialize(
        dedup_keys.groupBy("family", "label").agg(F.min("doc_id").alias("doc_id"))
    )
    return labelled_df.join(broadcast(canonical_ids), "doc_id", "semi")


def _build_lexicon(examples: DataFrame) -> Lexicon:
    """Build a lexicon of up to MAX_TERMS terms that are most strongly associated with toxic texts."""
    batch_counts = examples.mapInArrow(
        _count_words, "word string, toxic long, clean long"
    )
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    word_counts = (
        batch_counts.groupBy("word")
        .agg(*sums)
        .withColumn("length", explode(lit([WHOLE_WORD, *STEM_LENGTHS])))
    )
    term = when(col("length") == WHOLE_WORD, col("word")).otherwise(
        left("word", "length")
    )
    max_strength = wilson_lower_bound(col("toxic"), greatest(col("clean") - 1, lit(0)))
    toxic_terms = (
        word_counts.groupBy(term.alias("term"), "length")
        .agg(*sums)
        .filter(max_strength >= STRENGTH_TIERS[0])
    )
    top_terms = (
        toxic_terms.orderBy(max_strength.desc(), "term", "length")
        .limit(MAX_TERMS)
        .toArrow()
    )
    return Lexicon(
        top_terms["term"].combine_chunks(),
        *columns_to_numpy(top_terms, "length", "toxic", "clean"),
    )


def _with_features(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the `text` column with a `features` column."""
    schema = (
        texts.drop("text")
        .withColumn("features", lit(None).cast("array<double>"))
        .schema
    )
    return texts.mapInArrow(partial(_extract_features, lexicon), schema)


def _text_features_column(text_col: str, lexicon: Lexicon) -> Column:
    """Compute the features of a text column with an Arrow UDF. Other columns stay in the JVM and can have any type."""

    def featurize(texts: pa.Array) -> pa.Array:
        return pa.concat_batches(
            _extract_features(lexicon, [pa.record_batch({"text": texts})])
        )["features"]

    return arrow_udf(featurize, "array<double>")(text_col)


def _compute_dedup_keys(batches: Batches) -> Batches:
    for chunk in split_batches(batches, MEGABYTE):
        hashes, offsets = hash_shingles(chunk["text"], DEDUP_SHINGLE_WORDS)
        min_hashes = np.where(
            np.diff(offsets), np.append(hashes.view(np.int64), 0)[offsets[:-1]], 0
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "label": chunk["label"], "family": min_hashes}
        )


def _count_words(batches: Batches) -> Batches:
    for chunk in split_batches(batches, CHUNK_BYTES):
        yield TokenizedTexts(chunk["text"]).word_counts(chunk["label"].to_numpy())


def _extract_features(lexicon: Lexicon, batches: Batches) -> Batches:
    for chunk in split_batches(batches, CHUNK_BYTES):
        labels = chunk["label"].to_numpy() if "label" in chunk.schema.names else None
        features = TokenizedTexts(chunk["text"]).features(lexicon, labels)
        feature_lists = to_list_array(
            features.ravel(), np.arange(len(chunk) + 1) * features.shape[1]
        )
        yield chunk.drop_columns("text").append_column("features", feature_lists)
