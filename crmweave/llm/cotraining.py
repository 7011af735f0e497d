"""Semi-supervised quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic regression model uses document content, and another uses only metadata and layout. In each
round both score all unlabelled documents, and each is refitted with the other's most confident predictions
as pseudo-labels. These are down-weighted by the teacher's confidence and by how much worse it performs than
the student on held-out labels. Finally, a small third model combines the calibrated log odds.
"""

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, xxhash64

from crmweave.functions.sql import array_of, literal, quoted
from crmweave.llm.batches import (
    Batches,
    Columns,
    BatchTransform,
    get_byte_buffer,
    with_batch_columns,
    map_tasks,
    lengths_to_offsets,
)
from crmweave.llm.documents import TEXT, Words, select_texts
from crmweave.operators.frames import aggregate, with_columns, select_columns, union_all
from crmweave.operators.keyed import top_n_per_key
from crmweave.sources.storage import (
    free_materialized,
    materialize,
    materialize_measured,
)

logger = logging.getLogger(__name__)

VIEWS = ("content", "metadata")

_ROW_KEY = ["doc_id", "text_hash"]

_BYTE_COUNT = f"(octet_length({TEXT}) + 1)"
_LINE_COUNT = f"({_BYTE_COUNT} - octet_length(replace({TEXT}, '\\n')))"

# Features for the metadata view: a page's origin, reported size and layout.
# Each is a SQL expression treated as a categorical feature.
PAGE_METADATA = (
    "lang",
    "source",
    "floor(log2(greatest(n_chars, 1)))",
    f"floor(2 * log2({_BYTE_COUNT} / {_LINE_COUNT}))",
    f"floor(50 * octet_length(replace({TEXT}, ' ')) / {_BYTE_COUNT})",
)

# Features are stored sparsely, 32 bits each: a bucket index and a quantized value in [0, 1].
_VALUE_BITS = 10
_MAX_QUANTIZED_VALUE = (1 << _VALUE_BITS) - 1
_NUM_BUCKETS = 1 << (32 - _VALUE_BITS)

# L2 penalty per view. Categorical features are sparse, so they need stronger regularization.
_L2_PENALTIES = {"content": 0.03, "metadata": 3.0}

# Every Nth labelled document of each class is held out for calibration.
_CALIBRATION_STEP = 4


def _pack_features(
    rows: np.ndarray, buckets: np.ndarray, values: np.ndarray | float, texts: int
) -> pa.Array:
    """Pack the features of each text into a single binary value."""
    features = buckets.astype(np.uint32) << _VALUE_BITS | np.rint(
        _MAX_QUANTIZED_VALUE * values
    ).astype(np.uint32)
    offsets = features.itemsize * lengths_to_offsets(np.bincount(rows, minlength=texts))
    buffers = map(pa.py_buffer, (offsets, features[np.argsort(rows, kind="stable")]))
    return pa.Array.from_buffers(pa.large_binary(), texts, [None, *buffers]).cast(
        pa.binary()
    )


def _extract_features(batch: pa.RecordBatch) -> Columns:
    """Extract features for both views. Bytes and text statistics have reserved buckets; words hash to the rest."""
    num_texts, words, (data, offsets) = (
        len(batch),
        Words.of(batch["text"]),
        get_byte_buffer(batch["text"]),
    )
    num_words = words.lengths.clip(min=1)
    num_bytes = np.diff(offsets)
    is_repeat = (np.diff(words.codes) == 0) & (np.diff(words.rows) == 0)
    byte_counts = np.bincount(
        np.repeat(np.arange(num_texts) * 256, num_bytes) + data,
        minlength=num_texts * 256,
    )
    rows, codes, counts = words.bags()
    dense = np.column_stack(
        [
            np.sqrt(
                byte_counts.reshape(num_texts, 256) / num_bytes.clip(min=1)[:, None]
            ),
            np.bincount(rows, minlength=num_texts) / num_words,
            np.bincount(words.rows[1:][is_repeat], minlength=num_texts) / num_words,
            np.tanh(np.log(num_words) / 10),
        ]
    )
    buckets = np.empty(len(words.vocabulary), np.int64)
    buckets[words.codes] = dense.shape[1] + words.hashes() % (
        _NUM_BUCKETS - dense.shape[1]
    )
    hashed = (rows, buckets[codes], np.sqrt(counts / num_words[rows]))
    content = map(np.concatenate, zip((*dense.nonzero(), dense[dense != 0]), hashed))
    categories = batch["categories"]
    metadata = (
        pc.list_parent_indices(categories).to_numpy(),
        categories.flatten().to_numpy(),
        1.0,
    )
    return {
        view: _pack_features(*features, num_texts)
        for view, features in zip(VIEWS, (content, metadata))
    }


def _with_view_features(
    docs: DataFrame, metadata: Sequence[str], *extra_columns: str
) -> DataFrame:
    categories = (
        f"pmod(xxhash64({index}, {expr}), {_NUM_BUCKETS})"
        for index, expr in enumerate(metadata)
    )
    texts = select_texts(
        with_columns(docs, categories=array_of(categories)),
        "categories",
        *extra_columns,
    )
    return with_batch_columns(
        texts,
        lambda: _extract_features,
        "content binary, metadata binary",
        ["text", "categories"],
    )


@dataclass(frozen=True)
class _Sparse:
    """Sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, packed: pa.Array) -> "_Sparse":
        """Unpack features into a matrix with one row per document and one column per bucket."""
        data, offsets = get_byte_buffer(packed)
        features = data.view(np.uint32)
        rows = np.repeat(np.arange(len(packed)), np.diff(offsets) // features.itemsize)
        return cls(
            rows,
            features >> _VALUE_BITS,
            (features & _MAX_QUANTIZED_VALUE) / _MAX_QUANTIZED_VALUE,
            (len(packed), _NUM_BUCKETS),
        )

    def narrowed(self) -> tuple[np.ndarray, "_Sparse"]:
        """Return the indices of the non-empty columns and the matrix restricted to them."""
        is_used = np.zeros(self.shape[1], bool)
        is_used[self.columns] = True
        used_columns = np.flatnonzero(is_used)
        new_indices = np.cumsum(is_used) - 1
        return used_columns, _Sparse(
            self.rows,
            new_indices[self.columns],
            self.values,
            (self.shape[0], len(used_columns)),
        )

    def transpose(self) -> "_Sparse":
        """Return the transposed matrix."""
        return _Sparse(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        products = vector.take(self.columns)
        products *= self.values
        return np.bincount(self.rows, products, self.shape[0])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, to a relative residual norm of 0.1."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    error = initial_error = np.sum(rhs**2)
    while error > initial_error / 100:
        matvec_result = matvec(direction)
        step_size = error / np.sum(direction * matvec_result)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_result
        prev_error, error = error, np.sum(residual**2)
        direction = residual + error / prev_error * direction
    return solution


def _log_loss(
    logits: np.ndarray | float, targets: np.ndarray, sample_weights: np.ndarray
) -> float:
    return np.sum(sample_weights * (np.logaddexp(0, logits) - targets * logits))


@dataclass(frozen=True)
class _Logistic:
    """Logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray | _Sparse,
        targets: np.ndarray,
        sample_weights: np.ndarray,
        penalty: float,
        initial_model: "_Logistic | None" = None,
    ) -> "_Logistic":
        """Minimize the weighted log loss with an L2 penalty, using damped Newton steps."""
        ridge = np.append(np.full(features.shape[1], penalty), 1e-3)
        weights = (
            np.append(initial_model.weights, initial_model.bias)
            if initial_model
            else np.zeros_like(ridge)
        )

        def matvec(weights: np.ndarray) -> np.ndarray:
            return features @ weights[:-1] + weights[-1]

        def rmatvec(errors: np.ndarray) -> np.ndarray:
            return np.append(features.transpose() @ errors, errors.sum())

        def compute_loss(weights: np.ndarray) -> float:
            logits = matvec(weights)
            return (
                _log_loss(logits, targets, sample_weights)
                + np.sum(ridge * weights**2) / 2
            )

        while True:
            probs = (1 + np.tanh(matvec(weights) / 2)) / 2
            gradient = rmatvec(sample_weights * (probs - targets)) + ridge * weights
            curvature = sample_weights * probs * (1 - probs)
            step = _solve_conjugate_gradient(
                lambda v: rmatvec(curvature * matvec(v)) + ridge * v, gradient
            )
            prev_loss = compute_loss(weights)
            while (new_loss := compute_loss(weights - step)) > prev_loss:
                step /= 2
            weights -= step
            if prev_loss - new_loss < 1e-4:
                return cls(weights[:-1], float(weights[-1]))

    def log_odds(self, features: np.ndarray | _Sparse) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        return features @ self.weights + self.bias

    @classmethod
    def calibration(
        cls, logits: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> "_Logistic":
        """Fit Platt scaling on held-out rows, with one scale per column of ``logits`` and a shared intercept.

        Targets are smoothed as in Platt (1999). Scales are regularized so that a small calibration set
        cannot amplify a view's noise into overconfident predictions.
        """
        positives = sample_weights @ labels
        negatives = sample_weights @ (1 - labels)
        return cls.fit(
            logits,
            np.where(
                labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
            ),
            sample_weights,
            penalty=1.0,
        )


@dataclass(frozen=True)
class _ViewModel:
    """Compact form of a view's model for serialization, with weights only for the ``buckets`` seen in training.

    ``scale`` and ``shift`` calibrate its log odds, and ``loss`` is the calibrated log loss on the calibration set.
    """

    buckets: np.ndarray
    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0
    loss: float = 0.0

    def uncalibrated(self, buckets: np.ndarray | slice) -> _Logistic:
        """Return the uncalibrated model over the given buckets, with zero weight for unseen ones."""
        weights = np.zeros(_NUM_BUCKETS)
        weights[self.buckets] = self.weights
        return _Logistic(weights[buckets], self.bias)

    def expanded(self) -> _Logistic:
        """Return the calibrated model with a dense weight vector over all buckets."""
        raw = self.uncalibrated(slice(None))
        return _Logistic(
            np.multiply(raw.weights, self.scale, out=raw.weights),
            raw.bias * self.scale + self.shift,
        )


def _predict_log_odds(
    models: Mapping[str, _ViewModel], examples: pa.Table
) -> np.ndarray:
    features = {view: _Sparse.of(examples[view].combine_chunks()) for view in models}
    return np.column_stack(
        [model.expanded().log_odds(features[view]) for view, model in models.items()]
    )


def _get_labels_and_counts(
    examples: pa.Table, weight_column: str
) -> tuple[np.ndarray, np.ndarray]:
    return examples["label"].to_numpy(), examples[weight_column].to_numpy()


def _fit_view(
    view: str, training: pa.Table, calibration: pa.Table, previous: _ViewModel | None
) -> _ViewModel:
    """Fit and calibrate a view's model, warm-starting from ``previous`` since a few new examples change it little."""
    buckets, features = _Sparse.of(training[view].combine_chunks()).narrowed()
    initial_model = previous and previous.uncalibrated(buckets)
    raw = _Logistic.fit(
        features,
        *_get_labels_and_counts(training, "trust"),
        _L2_PENALTIES[view],
        initial_model,
    )
    logits = _predict_log_odds(
        {view: _ViewModel(buckets, raw.weights, raw.bias)}, calibration
    )
    labels, sample_weights = _get_labels_and_counts(calibration, "stands_for")
    platt = _Logistic.calibration(logits, labels, sample_weights)
    loss = _log_loss(platt.log_odds(logits), labels, sample_weights)
    return _ViewModel(
        buckets, raw.weights, raw.bias, platt.weights[0], platt.bias, loss
    )


def _with_log_odds(
    featurized: DataFrame, models: Mapping[str, _ViewModel]
) -> DataFrame:
    """Replace each view's features with its predicted log odds."""

    def build_scorer() -> BatchTransform:
        expanded = {view: model.expanded() for view, model in models.items()}
        return lambda batch: {
            f"{view}_odds": expanded[view].log_odds(_Sparse.of(batch[view]))
            for view in expanded
        }

    return with_batch_columns(
        featurized, build_scorer, "content_odds double, metadata_odds double", VIEWS
    )


def _sample_labels(
    labels: DataFrame, docs: DataFrame, label: str, max_samples: int
) -> tuple[DataFrame, Sequence[int]]:
    """Return a stratified sample of up to ``max_samples`` labelled ids, and the usable label count per class.

    Ids with conflicting labels are dropped. Each class is sampled by hash and may fill half of the sample, so a
    rare class is included in full. ``stands_for`` is the sample weight: the inverse of the class's sampling rate.
    """
    valid = select_columns(labels, "doc_id", label=f"int({quoted(label)})").filter(
        "label IN (0, 1)"
    )
    consistent = aggregate(
        valid, ["doc_id"], label="min(label)", other="max(label)"
    ).filter("label = other")
    usable, class_sizes = materialize_measured(
        consistent.join(select_columns(docs, "doc_id").distinct(), "doc_id"),
        bad="count_if(label = 0)",
        good="count_if(label = 1)",
    )
    class_samples = []
    for class_label, size in enumerate(class_sizes):
        quota = min(
            size, max(max_samples // 2, max_samples - class_sizes[1 - class_label])
        )
        class_sample = (
            usable.filter(f"label = {class_label}")
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(quota)
        )
        class_samples.append(
            select_columns(
                class_sample,
                "doc_id",
                "label",
                stands_for=literal(size / max(quota, 1)),
            )
        )
    sample = materialize(union_all(class_samples))
    free_materialized(usable)
    return broadcast(sample), class_sizes


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: Mapping[str, _ViewModel],
    confidence: float,
    quotas: Sequence[int],
) -> DataFrame:
    """Select each ``teacher`` view's most confident predictions, up to each class's quota, with a ``trust`` weight.

    Only ids and log odds are ranked. The few selected rows are broadcast to join their features back in.
    """
    scored = materialize(_with_log_odds(unlabelled, models))
    candidates = []
    for view, (class_label, quota) in product(VIEWS, enumerate(quotas)):
        predictions = select_columns(
            scored,
            *_ROW_KEY,
            teacher=literal(view),
            label=str(class_label),
            odds=f"{2 * class_label - 1} * {view}_odds",
        )
        confident = predictions.filter(
            f"odds > 0 AND 1 / (1 + exp(-odds)) >= {literal(float(confidence))}"
        )
        top_predictions = confident.orderBy(desc("odds"), *_ROW_KEY).limit(quota)
        teacher_weight = (
            min(model.loss for model in models.values()) / models[view].loss
        ) ** 2
        candidates.append(
            with_columns(
                top_predictions, trust=f"{literal(teacher_weight)} * tanh(odds / 2)"
            )
        )
    pseudo_labels = materialize(union_all(candidates).distinct())
    free_materialized(scored)
    return unlabelled.join(broadcast(pseudo_labels), _ROW_KEY).dropDuplicates(
        [*_ROW_KEY, "teacher"]
    )


def _fit_models(
    batches: Batches, previous: Mapping[str, _ViewModel]
) -> Iterator[Columns]:
    """Fit each view on the labels and the other view's pseudo-labels, and then the model that combines them."""
    examples = pa.Table.from_batches(batches).sort_by(
        [(name, "ascending") for name in _ROW_KEY]
    )
    labelled = examples.filter(pc.field("teacher").is_null())
    labels = labelled["label"].to_numpy()
    is_held_out = (
        np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))
        % _CALIBRATION_STEP
        == 1
    )
    training = labelled.filter(~is_held_out)
    calibration = labelled.filter(is_held_out)
    pseudo_labels = {
        view: examples.filter(pc.field("teacher") != view) for view in VIEWS
    }
    models = {
        view: _fit_view(
            view,
            pa.concat_tables([training, pseudo_labels[view]]),
            calibration,
            previous.get(view),
        )
        for view in VIEWS
    }
    ensemble = _Logistic.calibration(
        _predict_log_odds(models, calibration),
        *_get_labels_and_counts(calibration, "stands_for"),
    )
    for name, model in (
        models
        | {"both": _ViewModel(np.arange(len(VIEWS)), ensemble.weights, ensemble.bias)}
    ).items():
        row = vars(model) | {"name": name, "lessons": len(pseudo_labels.get(name, ()))}
        row |= {
            "buckets": model.buckets.astype(np.int32),
            "weights": model.weights.astype(np.float32),
        }
        yield {column: [value] for column, value in row.items()}


def _fit(
    examples: DataFrame, previous: Mapping[str, _ViewModel]
) -> tuple[dict[str, _ViewModel], _ViewModel]:
    """Fit the calibrated view models and their ensemble in a single task, from a bounded set of examples."""
    single_partition = select_columns(
        examples, *_ROW_KEY, *VIEWS, "label", "teacher", "trust", "stands_for"
    ).repartition(1)
    scalar_fields = "bias double, scale double, shift double, loss double"
    schema = f"name string, buckets array<int>, weights array<float>, {scalar_fields}, lessons long"
    fitted = map_tasks(
        single_partition, partial(_fit_models, previous=previous), schema
    ).toArrow()
    models = {}
    for name, buckets, weights, *scalars, num_pseudo_labels in zip(
        fitted["name"].to_pylist(), *fitted.columns[1:]
    ):
        models[name] = _ViewModel(
            buckets.values.to_numpy(),
            weights.values.to_numpy(),
            *(x.as_py() for x in scalars),
        )
        if name in VIEWS:
            logger.info(
                "the %s view learns from %d pseudo-labels",
                name,
                num_pseudo_labels.as_py(),
            )
    ensemble = models.pop("both")
    return models, ensemble


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    labelled_docs: DataFrame | None = None,
    label: str = "quality",
    metadata: Sequence[str] = PAGE_METADATA,
    max_labelled: int = 16_000,
    rounds: int = 3,
    per_round: int = 300,
    confidence: float = 0.95,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's probability of being high quality, per view and combined (``score``), and a ``kept`` flag.

    ``labels`` has a ``doc_id`` and a ``label`` column of 0 or 1; null and conflicting labels are ignored.
    Labelled texts are looked up in ``labelled_docs``, which defaults to ``docs``. At most ``max_labelled``
    are used, sampled by hash within each class; calibration reweights them to the true class ratio.
    In round r, each view produces up to r * ``per_round`` pseudo-labels of at least ``confidence``, in that
    ratio, reselected from all other documents. Only the features of these bounded sets are sent to the single
    task that fits the models. Each distinct word and category is hashed to one of about four million buckets per view.

    Null text is treated as empty, texts are never truncated, and a null metadata value is its own category.
    Extra columns not referenced by ``metadata`` are ignored, regardless of name. Duplicate rows get equal
    scores, a score equal to ``threshold`` is kept, and empty input produces an empty result. Training is skipped
    only if a class has fewer than two labelled documents, in which case scores are null and all rows are kept.
    """
    if max_labelled < 4:
        raise ValueError("max_labelled must leave room for two documents of each class")
    source_docs = docs if labelled_docs is None else labelled_docs
    sample, class_sizes = _sample_labels(labels, source_docs, label, max_labelled)
    if min(class_sizes) < 2:
        logger.warning(
            "too few labelled documents of one class; all documents are kept"
        )
        null_scores = dict.fromkeys(
            ("content_score", "metadata_score", "score"), "double(NULL)"
        )
        return select_columns(select_texts(docs), *_ROW_KEY, **null_scores, kept="true")

    labelled = _with_view_features(
        source_docs.drop("label", "stands_for").join(sample, "doc_id"),
        metadata,
        "label",
        "stands_for",
    )
    deduplicated = top_n_per_key(
        labelled, ["doc_id"], "text_hash, metadata", 1, "place"
    )
    examples = materialize(
        with_columns(deduplicated, teacher="string(NULL)", trust="1D")
    )
    featurized = materialize(_with_view_features(docs, metadata))
    unlabelled = featurized.filter("doc_id IS NOT NULL").join(
        sample, "doc_id", "left_anti"
    )
    models, ensemble = _fit(examples, {})
    for quota in range(per_round, per_round * rounds + 1, per_round):
        class_quotas = [
            math.ceil(quota * size / sum(class_sizes)) for size in class_sizes
        ]
        models, ensemble = _fit(
            union_all(
                [
                    examples,
                    _select_pseudo_labels(unlabelled, models, confidence, class_quotas),
                ]
            ),
            models,
        )
    free_materialized(examples)
    logit_exprs = {f"{view}_score": f"{view}_odds" for view in VIEWS}
    weighted_terms = (
        f"{literal(weight)} * {view}_odds"
        for view, weight in zip(VIEWS, ensemble.weights.tolist())
    )
    logit_exprs["score"] = " + ".join([literal(ensemble.bias), *weighted_terms])
    prob_exprs = {
        name: f"1 / (1 + exp(-({expr})))" for name, expr in logit_exprs.items()
    }
    scored = select_columns(_with_log_odds(featurized, models), *_ROW_KEY, **prob_exprs)
    return with_columns(scored, kept=f"score >= {literal(float(threshold))}")
