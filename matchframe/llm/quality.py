"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

The CRF uses features of each line and its two neighbours. A document's score is the length-weighted
mean of its lines' forward-backward marginals: the expected fraction of its characters in good
lines. The score depends only on the text.

A null or empty text is scored as one empty line. Every input row produces one output row, even with
a null or duplicate id, and empty input gives an empty result. Long texts are scored in full,
without truncation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.batches import limit_arrow_batch_size, map_batches
from matchframe.llm.crf import LinearChainCRF, add_neighbour_features
from matchframe.llm.documents import doc_id, sanitise_text
from matchframe.llm.line_features import FEATURES, LineBatch
from matchframe.llm.staging import stage

QUALITY_THRESHOLD = 0.7
MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_LINES = 150_000

_REGULARISATION = 0.1
_CONFIDENT_LOG_ODDS = 20.0


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> LinearChainCRF:
    """Fit the CRF to document-level (doc_id, quality) labels.

    Training uses a sample of whole documents, selected in id hash order and limited by
    `max_documents` and `max_lines`. Labels other than 0 and 1, and labels for unknown or null ids,
    are ignored; conflicting labels resolve to 0. If the sample has no bad documents, the model
    accepts every text.
    """
    valid_labels = labels.where(F.col("quality").isin(0, 1)).select(doc_id(), "quality")
    sampled_labels = (
        valid_labels.join(documents.select(doc_id()), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    texts = documents.select(doc_id(), sanitise_text().alias("text"))
    sample = texts.join(F.broadcast(sampled_labels), "doc_id")
    sample = sample.select(
        F.xxhash64("doc_id", "text").alias("draw"), "quality", "text"
    )

    def extract_features(batch):
        lines = LineBatch.of(batch["text"].to_pylist())
        offsets = pa.array(
            np.append(0, np.cumsum(lines.per_text)) * len(FEATURES), pa.int32()
        )
        features = pa.ListArray.from_arrays(offsets, lines.features.ravel())
        yield batch["draw"], batch["quality"], lines.per_text, features

    schema = "draw long, quality int, n_lines long, features array<double>"
    with stage(map_batches(sample, extract_features, schema)) as featurised:
        examples = _collect_training_sample(featurised, max_documents, max_lines)

    line_counts = examples["n_lines"].to_numpy()
    quality = examples["quality"].to_numpy()
    if quality.all():
        return LinearChainCRF(
            np.append(np.zeros(3 * len(FEATURES)), _CONFIDENT_LOG_ODDS), 0.0
        )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    return _fit_line_model(
        features.reshape(-1, len(FEATURES)),
        np.repeat(quality, line_counts),
        line_counts,
    )


def _fit_line_model(
    features: np.ndarray, weak_labels: np.ndarray, line_counts: np.ndarray
) -> LinearChainCRF:
    """Fit a line-level CRF using document labels as weak labels.

    Bad documents also contain good lines, such as licence text, so a line is relabelled as good if
    a single-line model predicts it to be. Documents are concatenated in pairs; otherwise the CRF
    would never see a label transition and would learn a majority vote instead of per-line labels.
    """
    ones = np.ones(len(features), int)
    with_bias = np.column_stack([features, ones])
    is_good = (
        LinearChainCRF.fit(with_bias, weak_labels, ones, _REGULARISATION).marginals(
            with_bias, ones
        )
        > 0.5
    )
    chain_lengths = np.add.reduceat(line_counts, np.arange(0, len(line_counts), 2))
    return LinearChainCRF.fit(
        add_neighbour_features(features, chain_lengths),
        weak_labels | is_good,
        chain_lengths,
        _REGULARISATION,
    )


def _collect_training_sample(
    featurised: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    eligible = featurised.where(featurised["n_lines"] <= max_lines).dropDuplicates(
        ["draw"]
    )
    sizes = (
        eligible.select("draw", "n_lines")
        .orderBy("draw")
        .limit(max_documents)
        .toArrow()
    )
    draws = sizes["draw"].to_numpy()[
        np.cumsum(sizes["n_lines"].to_numpy()) <= max_lines
    ]
    in_sample = F.col("draw") <= int(draws[-1]) if len(draws) else F.lit(False)
    return eligible.where(in_sample).toArrow().sort_by("draw")


def score_documents(
    documents: DataFrame, model: LinearChainCRF, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return each row's doc_id, score, line_scores (per-line marginals) and predicted (0 or 1)."""

    def score_batch(batch):
        yield batch["doc_id"], *_score_texts(batch["text"], model)

    texts = documents.select(doc_id(), sanitise_text().alias("text"))
    scores = map_batches(
        texts, score_batch, "doc_id long, score double, line_scores array<double>"
    )
    return scores.withColumn("predicted", (scores["score"] >= threshold).cast("int"))


def drop_low_quality_documents(
    documents: DataFrame, model: LinearChainCRF, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter to the rows that score at least `threshold`, without a shuffle."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_score_texts(texts, model)[0])

    limit_arrow_batch_size(documents.sparkSession)
    return documents.where(score(sanitise_text()) >= threshold)


def _score_texts(
    texts: pa.Array, model: LinearChainCRF
) -> tuple[np.ndarray, pa.ListArray]:
    lines = LineBatch.of(texts.to_pylist())
    line_scores = model.marginals(
        add_neighbour_features(lines.features, lines.per_text), lines.per_text
    )
    offsets = np.append(0, np.cumsum(lines.per_text))
    good_chars, total_chars = np.add.reduceat(
        [line_scores * lines.lengths, lines.lengths], offsets[:-1], axis=1
    )
    return good_chars / total_chars, pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), line_scores
    )
