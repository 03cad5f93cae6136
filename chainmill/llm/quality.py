"""Document quality classification with co-training (Blum and Mitchell, 1998).

One classifier uses a document's content and another its page metadata. Both are first trained on
labelled documents. In each round, both score the unlabelled corpus, and where only one is confident,
its prediction becomes a pseudo-label for the other. Finally, the two are calibrated and combined on
held-out labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmill.llm import arrays, quality_views
from chainmill.llm.jobs import Batches, map_batches, save, text_or_empty
from chainmill.shipping import ship_package

VIEW_WIDTHS = {"content": quality_views.CONTENT_WIDTH, "page": quality_views.PAGE_WIDTH}

# L2 regularization strength for each view.
_RIDGE = {"content": 0.01, "page": 0.3}
_CALIBRATION_MODULUS = 4
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training parameters. The limits on training set size also bound memory use.

    At most ``max_labelled`` labelled documents are sampled by id hash; the rest are treated as
    unlabelled. Each of the ``rounds`` adds at most ``exchanged_per_round`` pseudo-labels, weighted
    by ``pseudo_weight`` relative to a true label. A view is confident when its predicted class has
    a probability of at least ``confidence``.
    """

    max_labelled: int = 12_000
    rounds: int = 3
    exchanged_per_round: int = 1_000
    confidence: float = 0.95
    pseudo_weight: float = 0.3
    seed: int = 0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_logits(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return features @ weights[:-1] + weights[-1]


def _fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit weights and intercept by damped Newton steps, with an L2 penalty centred on ``prior``."""
    design_matrix = np.hstack([features, np.ones((len(features), 1))])

    def compute_loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        log_loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + ridge / 2 * np.sum((weights - prior) ** 2)

    weights, best_loss = prior, compute_loss(prior)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ weights)
        gradient = (sample_weights * (probs - targets)) @ design_matrix + ridge * (
            weights - prior
        )
        scaled_design = (
            design_matrix * np.sqrt(sample_weights * probs * (1 - probs))[:, None]
        )
        step = np.linalg.solve(
            scaled_design.T @ scaled_design + ridge * np.eye(len(prior)), gradient
        )
        while (new_loss := compute_loss(weights - step)) > best_loss and np.abs(
            step
        ).max() > 1e-9:
            step /= 2
        weights, improvement, best_loss = weights - step, best_loss - new_loss, new_loss
        if improvement < 1e-3:
            break
    return weights


def _decode_features(rows: pa.RecordBatch | pa.Table, view: str) -> np.ndarray:
    return (
        arrays.get_bytes_and_offsets(rows[view])[0].reshape(-1, VIEW_WIDTHS[view]) / 255
    )


@dataclass(frozen=True)
class QualityModel:
    """Calibrated weights per view, ensemble weights, and the pseudo-label count per round."""

    metadata_cols: tuple[str, ...]
    weights: dict[str, np.ndarray]
    combination: np.ndarray
    exchanged: tuple[int, ...]

    def log_odds(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return the calibrated logits, with one column per view."""
        columns = [
            _compute_logits(_decode_features(rows, view), self.weights[view])
            for view in VIEW_WIDTHS
        ]
        return np.stack(columns, axis=1)


def _fit_quality_model(
    labelled: pa.Table,
    pseudo_labels: list[pa.Table],
    metadata_cols: Sequence[str],
    pseudo_weight: float,
) -> QualityModel:
    """Fit each view on the training split and its pseudo-labels, then calibrate on the holdout."""
    held_out = np.arange(1, len(labelled) + 1) % _CALIBRATION_MODULUS == 0
    train_set = labelled.filter(~held_out)
    calibration_set = labelled.filter(held_out)
    # Platt's smoothed targets prevent overconfidence when the classes are perfectly separable.
    is_positive = calibration_set["label"].to_numpy() == 1
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )

    def calibrate(logits: np.ndarray, prior: list[float]) -> np.ndarray:
        return _fit_logistic(
            logits, targets, np.ones(len(targets)), np.array(prior), ridge=1.0
        )

    weights, calibrated_logits = {}, []
    for view, width in VIEW_WIDTHS.items():
        examples = [
            train_set,
            *(
                table.filter(table["pupil"].to_numpy() == view)
                for table in pseudo_labels
            ),
        ]
        labels = np.concatenate([table["label"].to_numpy() for table in examples])
        sample_weights = np.where(
            np.arange(len(labels)) < len(train_set), 1.0, pseudo_weight
        )
        features = np.concatenate([_decode_features(table, view) for table in examples])
        raw_weights = _fit_logistic(
            features, labels, sample_weights, np.zeros(width + 1), _RIDGE[view]
        )
        logits = _compute_logits(_decode_features(calibration_set, view), raw_weights)
        slope, intercept = calibrate(logits[:, None], [1.0, 0.0])
        weights[view] = slope * raw_weights + np.append(np.zeros(width), intercept)
        calibrated_logits.append(slope * logits + intercept)
    ensemble_weights = calibrate(np.stack(calibrated_logits, axis=1), [0.5, 0.5, 0.0])
    return QualityModel(
        tuple(metadata_cols), weights, ensemble_weights, tuple(map(len, pseudo_labels))
    )


def _hash_metadata(metadata_cols: Sequence[str]) -> Column:
    hashes = [
        F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in metadata_cols
    ]
    return F.array(*hashes).cast("array<long>").alias("tags")


def _extract_views(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = arrays.WordBatch(chunk["text"])
    row_offsets = np.arange(len(chunk) + 1)
    return pa.record_batch(
        {
            "content": arrays.to_binary_array(
                quality_views.extract_content_features(words), row_offsets
            ),
            "page": arrays.to_binary_array(
                quality_views.extract_page_features(words, chunk["tags"]), row_offsets
            ),
            "has_words": words.counts > 0,
        }
    )


def _featurize_batches(batches: Batches) -> Batches:
    for chunk in arrays.iter_text_chunks(batches):
        features = _extract_views(chunk).append_column("label", chunk["label"])
        yield features.filter(features["has_words"]).drop_columns("has_words")


def _sample_pseudo_labels(
    unlabelled: DataFrame, model: QualityModel, config: CoTrainingConfig
) -> pa.Table:
    """Sample documents where exactly one view is confident, to train the other view (``pupil``).

    A quality issue may be visible in only one view. A negative pseudo-label is therefore always
    eligible, but a positive one is dropped if the other view predicts negative.
    """
    logit_threshold = np.log(config.confidence / (1 - config.confidence))

    def generate_candidates(batches: Batches) -> Batches:
        for batch in batches:
            logits = model.log_odds(batch)
            is_confident = np.abs(logits) >= logit_threshold
            target_views = pa.array(list(VIEW_WIDTHS)).take(is_confident.argmin(axis=1))
            labels = ((logits * is_confident).sum(axis=1) > 0).astype(np.int32)
            labelled_batch = batch.append_column("pupil", target_views).append_column(
                "label", pa.array(labels)
            )
            overrides_negative = (labels == 1) & (logits.min(axis=1) <= 0)
            yield labelled_batch.filter(
                (is_confident.sum(axis=1) == 1) & ~overrides_negative
            )

    candidates = map_batches(
        unlabelled,
        generate_candidates,
        "content binary, page binary, pupil string, label int",
    )
    sample_key = F.xxhash64(
        F.lit(config.seed), F.lit(len(model.exchanged)), *VIEW_WIDTHS
    )
    return candidates.orderBy(sample_key).limit(config.exchanged_per_round).toArrow()


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    *,
    metadata_cols: Sequence[str] = ("source", "lang"),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train a quality model on ``labels`` (1 for good, 0 for bad) and the unlabelled documents.

    Null, invalid, conflicting and unmatched labels are ignored, as are blank texts. Null metadata
    is treated as its own category, and documents are not deduplicated. With no labels, the model
    scores every non-blank text 0.5.
    """
    doc_id = F.col(id_col).alias("id")
    texts = docs.select(
        doc_id, text_or_empty(text_col).alias("text"), _hash_metadata(metadata_cols)
    )
    sampled_labels = (
        labels.select(doc_id, F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(texts.select("id"), "id", "left_semi")
        .orderBy(F.xxhash64(F.lit(config.seed), "id"))
        .limit(config.max_labelled)
    )
    with_labels = texts.join(F.broadcast(sampled_labels), "id", "left").select(
        "text", "tags", "label"
    )
    features = save(
        map_batches(
            with_labels, _featurize_batches, "content binary, page binary, label int"
        )
    )
    labelled = (
        features.rows.filter("label IS NOT NULL")
        .orderBy(F.xxhash64(F.lit(config.seed), *VIEW_WIDTHS), "label")
        .limit(config.max_labelled)
        .toArrow()
        .sort_by("label")
    )
    unlabelled = features.rows.filter("label IS NULL").select(*VIEW_WIDTHS)

    pseudo_labels: list[pa.Table] = []
    model = _fit_quality_model(
        labelled, pseudo_labels, metadata_cols, config.pseudo_weight
    )
    while len(pseudo_labels) < config.rounds and len(
        new_labels := _sample_pseudo_labels(unlabelled, model, config)
    ):
        pseudo_labels.append(new_labels)
        model = _fit_quality_model(
            labelled, pseudo_labels, metadata_cols, config.pseudo_weight
        )
    features.discard()
    return model


def _predict_scores(docs: DataFrame, model: QualityModel, text_col: str) -> Column:
    score_cols = [*(f"{view}_score" for view in VIEW_WIDTHS), "score"]

    def score(texts: pa.Array, tags: pa.Array) -> pa.Array:
        chunk_scores = [np.empty((0, len(score_cols)))]
        for chunk in arrays.iter_text_chunks(
            [pa.record_batch({"text": texts, "tags": tags})]
        ):
            features = _extract_views(chunk)
            logits = model.log_odds(features)
            probs = _sigmoid(
                np.column_stack([logits, _compute_logits(logits, model.combination)])
            )
            chunk_scores.append(
                probs * features["has_words"].to_numpy(zero_copy_only=False)[:, None]
            )
        return pa.StructArray.from_arrays(
            list(np.concatenate(chunk_scores).T), score_cols
        )

    ship_package(docs.sparkSession)
    schema = ", ".join(f"{name} double" for name in score_cols)
    return F.arrow_udf(score, schema)(
        text_or_empty(text_col), _hash_metadata(model.metadata_cols)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``content_score``, ``page_score`` and combined ``score`` for each input row.

    Each score is the probability that the whole document is good; null or blank texts score 0.
    Ids are passed through unchanged, so they may be null or duplicated.
    Long texts are not truncated, other columns are ignored, and an empty input returns no rows.
    """
    scored = docs.select(
        F.col(id_col).alias("id"),
        _predict_scores(docs, model, text_col).alias("scores"),
    )
    return scored.select(F.col("id").alias(id_col), "scores.*")


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows that score at least ``threshold``, with all their columns. Requires no shuffle."""
    return docs.filter(_predict_scores(docs, model, text_col)["score"] >= threshold)
