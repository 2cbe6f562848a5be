"""A document classifier trained by co-training.

Two views describe a document: its text (words, and how lines, symbols and
repetition look) and its page data (language, source, stated length), which is
never read from the text.  One classifier per view learns from the labelled
documents.  Then, in each round, every document of the corpus that one view is
sure of counts as an example for the other.  Tasks label the documents and count
their features, so the rounds use all documents whatever their number, and only
sums per feature leave the tasks.

How sure a view may be is measured on labelled documents that neither has seen;
on these the views are also combined in the end, and every document is scored.

Poor quality and toxicity show in different features, and a few toxic words in a
long, well-written text would drown in one common verdict.  So each has its own
pair of classifiers, and a document is good when it passes both.

Only the labelled documents used for fitting are a bounded sample; the bound is a parameter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briefkit.llm.common import corpus_table, small_batches, split_words

WORD_BITS = 18
PAGE_SLOTS = 1 << 12
SLOTS = (1 << WORD_BITS, PAGE_SLOTS)
PAGE_DATA = ("lang", "source", "n_chars")
ADDED = ("text_score", "page_score", "score", "kept")
_STEPS = np.array([0, .01, .02, .05, .1, .15, .2, .3, .4, .5, .6, .7, .8, .9, .95, 1, 1.5, 2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 14, 17, 20])

Features = tuple[np.ndarray, np.ndarray]  # where each document's features begin (and the end), and their numbers


@dataclass(frozen=True)
class Training:
    """The bound of labelled documents used for fitting, and how co-training runs."""

    labelled: int = 8_000
    rounds: int = 2
    confidence: float = 0.98
    keep: float = 0.3  # a clean document is worth more than a caught bad one


@dataclass(frozen=True)
class View:
    """One description's answer: feature weights learned from true labels and, later,
    from the other view's labels, and how the two are combined."""

    weights: tuple[np.ndarray, ...]
    mix: np.ndarray

    def logit(self, part: Features) -> np.ndarray:
        return _inputs([_logit(part, weights) for weights in self.weights]) @ self.mix


@dataclass(frozen=True)
class Model:
    """Both views of one question: is the quality good, or is the text harmless?"""

    views: tuple[View, View]
    mix: np.ndarray  # intercept, weight of the text view, weight of the page view


def _slot(text: str, slots: int) -> int:
    return xxhash.xxh64_intdigest(text) % slots


def features(batch: pa.RecordBatch) -> tuple[Features, Features]:
    """Present features of the text and of the page data."""
    texts = pc.fill_null(batch.column("text"), "")
    offsets, words = split_words(texts, lower=True)
    rows, counts = len(texts), np.diff(offsets)
    coded = words.dictionary_encode()
    plain = pc.utf8_trim(coded.dictionary, ".,;:!?\"'()").to_pylist()
    # Two features per word: itself, and its beginning, which inflected and compound forms share.
    slots = np.array([(_slot(word, SLOTS[0]), _slot("^" + word[:5], SLOTS[0])) for word in plain], np.int64).reshape(-1, 2)
    owner = np.repeat(np.arange(rows, dtype=np.int64), counts)
    present = np.unique((owner << 32) + coded.indices.to_numpy().astype(np.int64))
    distinct = np.bincount(present >> 32, minlength=rows)
    ends = 2 * np.concatenate([[0], np.cumsum(distinct)])

    def share(part: pa.Array) -> np.ndarray:
        return part.to_numpy(zero_copy_only=False).astype(np.float64) / np.maximum(counts, 1)

    shape = {"length": np.log2(1 + counts), "distinct": distinct / np.maximum(counts, 1), "lines": share(pc.count_substring(texts, "\n")),
             "symbols": share(pc.count_substring_regex(texts, r"[#*$%&|<>]")), "marks": share(pc.count_substring_regex(texts, r"[,.;:!?]")),
             "letters": share(pc.utf8_length(texts))}
    looks = np.array([[_slot(f"{name} {step}", SLOTS[0]) for step in np.searchsorted(_STEPS, values, "right").tolist()]
                      for name, values in shape.items()], np.int64)
    text = (ends + len(looks) * np.arange(rows + 1),
            np.insert(slots[present & 0xFFFFFFFF].ravel(), np.repeat(ends[1:], len(looks)), looks.T.ravel()))

    data = [[_page_value(value) for value in batch.column(name).to_pylist()] for name in PAGE_DATA if name in batch.schema.names]
    facts = [[_slot(f"{at}={value}", SLOTS[1]) for value in values] for at, values in enumerate(data)]
    facts += [[_slot(f"{at}={value} & {other}", SLOTS[1]) for value, other in zip(values, data[at - 1])] for at, values in enumerate(data)]
    return text, (len(facts) * np.arange(rows + 1), np.array(facts, np.int64).reshape(-1, rows).T.ravel())


def _page_value(value) -> str:
    """Numbers by magnitude, in quarter powers of two."""
    return f"{round(4 * np.log2(1 + abs(value)))}" if isinstance(value, int | float) else str(value)


def _sums(view: tuple[np.ndarray, np.ndarray], weights: np.ndarray) -> np.ndarray:
    offsets, slots = view
    return np.diff(np.concatenate([[0], np.cumsum(weights[slots])])[offsets])


def _odds(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def fit_view(view: tuple[np.ndarray, np.ndarray], target: np.ndarray, use: np.ndarray, slots: int,
             telling: float = 4.0, steps: int = 150) -> np.ndarray:
    """Logistic regression on present features; the last weight is the intercept.

    Only features whose share differs between the classes by ``telling`` standard
    errors are used: among many rare words, chance alone would fit any sample.
    Rows of both classes weigh the same in sum.
    """
    offsets, numbers = view
    owner = np.repeat(np.arange(len(target)), np.diff(offsets))
    taken = use[owner]
    owner, numbers = owner[taken], numbers[taken]
    good, bad = max((use & target).sum(), 1), max((use & ~target).sum(), 1)
    in_good, in_bad = (np.bincount(numbers[target[owner] == side], minlength=slots) for side in (True, False))
    error = np.sqrt((in_good + in_bad + 1) / (good + bad) * (1 / good + 1 / bad))
    chosen = np.abs(in_good / good - in_bad / bad) > telling * error
    owner, numbers = owner[chosen[numbers]], numbers[chosen[numbers]]
    balance = np.where(target, 1 / max(target[use].sum(), 1), 1 / max((~target[use]).sum(), 1)) * use / 2
    weights, speed = np.zeros(slots + 1), np.full(slots + 1, 1e-8)
    for _ in range(steps):
        logits = np.bincount(owner, weights[numbers], len(target)) + weights[-1]
        error = (_odds(logits) - target) * balance
        slope = np.append(np.bincount(numbers, error[owner], slots), error.sum()) + 1e-5 * weights
        speed += slope ** 2
        weights -= 0.2 * slope / np.sqrt(speed)
    return weights


def _logit(view: tuple[np.ndarray, np.ndarray], weights: np.ndarray) -> np.ndarray:
    return _sums(view, weights) + weights[-1]


def _inputs(logits: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.ones(len(logits[0])), *(np.clip(part, -8, 8) for part in logits)], 1)


def calibrate(logits: list[np.ndarray], target: np.ndarray) -> np.ndarray:
    """Intercept and weights that turn ``logits`` into true chances: a small
    logistic regression, fitted by short Newton steps and drawn towards the mean."""
    both = _inputs(logits)
    prior = np.array([0, *[1 / len(logits)] * len(logits)])
    mix = prior
    for _ in range(60):
        guess = _odds(both @ mix)
        curve = (both * (guess * (1 - guess))[:, None]).T @ both + 1e-2 * np.eye(len(mix))
        step = np.linalg.solve(curve, both.T @ (guess - target) + 1e-2 * (mix - prior))
        mix = mix - step / max(np.linalg.norm(step), 1)  # full steps overshoot where the classes hardly overlap
    return mix


def label_counts(docs: DataFrame, models: list[Model], confidence: float) -> DataFrame:
    """``(question, view, slot, good, bad)``: for every question and view, how many
    documents have a feature among those that the other view is sure are good
    or bad.  The slot after the last one counts the documents themselves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {(q, v): np.zeros((2, SLOTS[v] + 1), np.int64) for q in range(len(models)) for v in (0, 1)}
        for batch in small_batches(batches):
            parts = features(batch)
            for question, model in enumerate(models):
                for teacher, learner in ((0, 1), (1, 0)):
                    good = _odds(model.views[teacher].logit(parts[teacher]))
                    offsets, numbers = parts[learner]
                    for side, sure in enumerate((good >= confidence, good <= 1 - confidence)):
                        total = sums[question, learner][side]
                        total[:-1] += np.bincount(numbers[np.repeat(sure, np.diff(offsets))], minlength=SLOTS[learner])
                        total[-1] += sure.sum()
        for (question, view), (good, bad) in sums.items():
            slots = np.flatnonzero(good + bad)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(slots), question, np.int32)), pa.array(np.full(len(slots), view, np.int32)),
                 pa.array(slots.astype(np.int32)), pa.array(good[slots]), pa.array(bad[slots])], ["question", "view", "slot", "good", "bad"])

    return (docs.select("text", *(name for name in PAGE_DATA if name in docs.columns))
            .mapInArrow(run, "question int, view int, slot int, good bigint, bad bigint")
            .groupBy("question", "view", "slot").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")))


def feature_odds(good: np.ndarray, bad: np.ndarray, telling: float = 4.0) -> np.ndarray:
    """Weights from the numbers of good and bad documents with each feature, where the
    last entry counts all of them.  Features that chance could explain weigh nothing."""
    all_good, all_bad = good[-1], bad[-1]
    if not all_good or not all_bad:
        return np.zeros(len(good))
    error = np.sqrt((good + bad + 1) / (all_good + all_bad) * (1 / all_good + 1 / all_bad))
    weights = np.log((good + 0.5) / (all_good + 1)) - np.log((bad + 0.5) / (all_bad + 1))
    weights[np.abs(good / all_good - bad / all_bad) <= telling * error] = 0
    weights[-1] = 0
    return weights


def _view(part: Features, weights: list[np.ndarray], target: np.ndarray, spare: np.ndarray) -> View:
    """Weights of the same scale, combined as the ``spare`` documents show."""
    scaled = []
    for one in weights:
        spread = np.std(_logit(part, one)[spare])
        scaled.append(one * (2 / spread) if spread > 1e-6 else one)
    return View(tuple(scaled), calibrate([_logit(part, one)[spare] for one in scaled], target[spare]))


def draw_sample(docs: DataFrame, labels: DataFrame, how: Training) -> DataFrame:
    """Labelled documents for fitting, drawn by a hash of the id, with ``good`` and ``harmless``."""
    marked = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.min((F.col("quality") == 1).cast("int")).alias("good"),
                   F.min((F.coalesce("toxic", F.lit(0)) == 0).cast("int")).alias("harmless")))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    below = place < F.lit(int(how.labelled / max(marked.count(), 1) * (1 << 20)))
    return (docs.select("doc_id", "text", *(name for name in PAGE_DATA if name in docs.columns)).where("doc_id is not null").where(below)
            .join(marked.where(below), "doc_id"))


def train(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> list[Model]:
    """Models of quality and of harmlessness; none without labelled documents."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            parts = [[part.astype(np.int32) for part in np.split(slots, offsets[1:-1])] for offsets, slots in features(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(batch.column(name).cast(pa.int32()) for name in ("good", "harmless")),
                 *(pa.array(part, pa.list_(pa.int32())) for part in parts)], ["doc_id", "good", "harmless", "text", "page"])

    rows = (draw_sample(docs, labels, how).mapInArrow(describe, "doc_id bigint, good int, harmless int, text array<int>, page array<int>")
            .toArrow().combine_chunks().sort_by("doc_id"))
    if not rows.num_rows:
        return []
    parts = [(np.concatenate([[0], np.cumsum(pc.list_value_length(rows[name]).to_numpy())]),
              pc.list_flatten(rows[name]).to_numpy().astype(np.int64)) for name in ("text", "page")]
    spare = np.random.default_rng(4).permutation(rows.num_rows) < max(rows.num_rows // 4, 1)
    used = ~spare if rows.num_rows >= 8 else np.ones(rows.num_rows, bool)
    targets = [rows[name].to_numpy() == 1 for name in ("good", "harmless")]
    fitted = [[fit_view(part, target, used, slots) for part, slots in zip(parts, SLOTS)] for target in targets]
    taught = [[[], []], [[], []]]
    for round_ in range(how.rounds + 1):
        models = []
        for target, own, learned in zip(targets, fitted, taught):
            views = tuple(_view(part, [one, *more], target, spare) for part, one, more in zip(parts, own, learned))
            models.append(Model(views, calibrate([view.logit(part)[spare] for view, part in zip(views, parts)], target[spare])))
        if round_ < how.rounds:
            counts = label_counts(docs, models, how.confidence).toArrow()
            keys, numbers = (np.stack([counts[name].to_numpy() for name in names]) for names in (("question", "view", "slot"), ("good", "bad")))
            for question in (0, 1):
                for view in (0, 1):
                    mine = (keys[0] == question) & (keys[1] == view)
                    sums = np.zeros((2, SLOTS[view] + 1))
                    sums[:, keys[2][mine]] = numbers[:, mine]
                    taught[question][view] = [feature_odds(*sums)]
    return models


def score_documents(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> DataFrame:
    """``docs`` with ``text_score``, ``page_score``, ``score`` (each the chance that the
    document is good: of quality and not toxic) and ``kept``.

    NULL texts count as empty; NULL language, source and length are values of
    their own, and columns of page data that ``docs`` lacks are left out.
    Documents without an id are scored but never used as labelled examples.
    Repeated rows get equal scores.  Without labels everything scores 0.5 and is
    kept.  Columns of the names added here are replaced; an empty table gives an empty result.
    """
    docs = docs.drop(*ADDED)
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels, how))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in small_batches(batches):
            scores = np.full((3, batch.num_rows), 1.0 if models else 0.5)
            if models:
                parts = features(batch)
                for model in models:
                    logits = [view.logit(part) for view, part in zip(model.views, parts)]
                    scores *= _odds(np.stack([*logits, _inputs(logits) @ model.mix]))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, scores), pa.array(scores[2] >= how.keep)],
                                             [*batch.schema.names, *ADDED])

    fields = [f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema]
    return docs.mapInArrow(run, ", ".join([*fields, "text_score double, page_score double, score double, kept boolean"]))


def classified_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of every document."""
    return (score_documents(corpus_table(spark, tables, "documents"), corpus_table(spark, tables, "labels"))
            .select("doc_id", *ADDED))
