"""Log-probabilities of texts under a log-bilinear language model.

The model predicts a word from the two words before it: each context word has a
vector, and their sum is compared with the word's own vector. The most frequent
words, up to ``FREQUENT``, have vectors of their own. The others share one place,
and the model multiplies that place's probability by the word's smoothed share
of all such words.

Words are dealt into classes by frequency. A word's probability is that of its
class times that of the word within the class, so exact normalization compares a
context with a few hundred vectors and not with all of them. The vectors are
trained by noise-contrastive estimation on every word of the training texts.
Each task trains on its own texts, and after each round the results are averaged.

Word counts cover every training text. The most frequent words are looked up
inside the scoring tasks, from a table of fixed size; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm.tables import slices, stage
from ridecast.llm.words import as_long, word_codes
from ridecast.session import ship_package

END = np.uint64(0)
FREQUENT = 1 << 17
WIDTH = 16
NOISE = 8
DRAWS = 32
STEP = 2048
RATE = 0.15
LONGEST = 5  # of a vector; a context's two then give scores below 50, whose exponentials single precision holds
ROUNDS = 4
TASK_WORDS = 4_000_000

PART_SCHEMA = ("row_id bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_counts double, "
               "log_model double, rare array<bigint>")


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word codes of every text, each text closed by ``END``, and the texts' bounds."""
    codes, bounds = word_codes(texts)
    return np.insert(codes, bounds[1:], END), bounds + np.arange(len(bounds))


def count_words(docs: DataFrame) -> DataFrame:
    """``word, uses`` over all of ``docs``: a row per distinct word code, and one for the text ends."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, uses = np.unique(text_tokens(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(as_long(words)), pa.array(uses.astype(np.int64))], ["word", "uses"])

    return docs.select("text").mapInArrow(count, "word bigint, uses bigint").groupBy("word").agg(F.sum("uses").alias("uses"))


class Vocabulary:
    """The most frequent words with their counts and places; place 0 is the text end, the last one all other words."""

    def __init__(self, words: np.ndarray, uses: np.ndarray, n_uses: int):
        ranked = np.argsort(words != END, kind="stable")  # the text end comes first
        places = np.empty(len(words), np.int64)
        places[ranked] = np.arange(len(words))
        self.shares = np.append(uses[ranked], n_uses - uses.sum()) + 1.0
        self.shares /= self.shares.sum()
        order = np.argsort(words)
        self.words, self.uses, self.places = words[order], uses[order], places[order]

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and model place of each token; a count of 0 marks a word that isn't here."""
        if not len(self.words):
            return np.zeros(len(tokens), np.int64), np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        here = self.words[at] == tokens
        return np.where(here, self.uses[at], 0), np.where(here, self.places[at], len(self.words))


def contexts(places: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places two before and one before each token; a text begins after two text ends (place 0)."""
    one, two = np.zeros_like(places), np.zeros_like(places)
    one[1:], two[2:] = places[:-1], places[:-2]
    first = bounds[:-1]
    one[first] = two[first] = 0
    second = first + 1
    two[second[second < len(places)]] = 0
    return two, one


class LogBilinear:
    """The vectors of all places: as far and near context, as predicted word, and those of the word classes.

    They are rows of one matrix, ``vectors``. ``shares`` has the share of every
    place; its logarithm is the place's bias, so untrained vectors of zero give
    exactly these shares.
    """

    def __init__(self, shares: np.ndarray, seed: int = 5):
        self.size = len(shares)
        self.shares = shares
        # small classes for frequent words, which are looked up most; none has much over twice the average size
        reach = np.cumsum(np.sqrt(shares) / np.sqrt(shares).sum() + 1 / self.size) / 2
        self.groups = np.unique((reach * np.sqrt(self.size) * 0.75).astype(np.int64), return_inverse=True)[1]
        self.classes = int(self.groups.max()) + 1
        self.starts = np.searchsorted(self.groups, np.arange(self.classes + 1))
        self.class_shares = np.add.reduceat(shares, self.starts[:-1])
        self.vectors = np.random.default_rng(seed).normal(0, 0.1, (3 * self.size + self.classes, WIDTH)).astype(np.float32)

    def log_shares(self, far: np.ndarray, near: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The log10 probability of each place after its context."""
        group = self.groups[places]
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(self.classes + 1))
        guess = np.ones((len(places), WIDTH + 1), np.float32)  # the last column takes the bias
        guess[:, :WIDTH] = self.vectors[far[order]] + self.vectors[self.size + near[order]]
        found = np.zeros(len(places))

        def add(begin: int, end: int, first: int, shares: np.ndarray, chosen: np.ndarray) -> None:
            vectors = np.vstack([self.vectors[first:first + len(shares)].T, np.log(shares).astype(np.float32)])
            ones = np.ones(len(shares), np.float32)
            step = max(1, (1 << 17) // len(shares))
            for at in range(begin, end, step):
                part = slice(at, min(at + step, end))
                scores = guess[part] @ vectors
                found[part] += scores[np.arange(len(scores)), chosen[part]]
                found[part] -= np.log(np.exp(scores, out=scores) @ ones)

        add(0, len(places), 3 * self.size, self.class_shares, group[order])
        chosen = places[order] - self.starts[group[order]]
        for k in np.flatnonzero(np.diff(cuts)):
            low, high = self.starts[k:k + 2]
            add(cuts[k], cuts[k + 1], 2 * self.size + low, self.shares[low:high], chosen)
        out = np.empty(len(places))
        out[order] = found / np.log(10)
        return out


class Trainer:
    """Trains a copy of a model's vectors, with a step size of its own for each."""

    def __init__(self, model: LogBilinear, seed: int):
        self.model, self.vectors = model, model.vectors.copy()
        self.spread = np.ones(len(self.vectors), np.float32)
        self.uses = np.zeros(len(self.vectors), np.int64)
        self.random = np.random.default_rng(seed)
        self.kinds = [(2 * model.size, np.cumsum(model.shares)), (3 * model.size, np.cumsum(model.class_shares))]

    def _move(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        slopes, rows = np.add.reduceat(slopes[order], first, axis=0), rows[first]
        self.spread[rows] += np.einsum("ij,ij->i", slopes, slopes) / WIDTH
        self.vectors[rows] += RATE * slopes / np.sqrt(self.spread[rows])[:, None]

    def learn(self, far: np.ndarray, near: np.ndarray, places: np.ndarray) -> None:
        """Tell each place and its class from noise, drawn by their shares and common to a step's words.

        A place's bias equals the logarithm of its share, so both drop out of the comparison.
        """
        near = near + self.model.size
        targets = [places + self.kinds[0][0], self.model.groups[places] + self.kinds[1][0]]
        for rows in (far, near, *targets):
            self.uses += np.bincount(rows, minlength=len(self.uses))
        order = self.random.permutation(len(places))
        for at in range(0, len(order), STEP):
            part = order[at:at + STEP]
            guess = self.vectors[far[part]] + self.vectors[near[part]]
            back = np.zeros_like(guess)
            moves = []
            for (first, shares), target in zip(self.kinds, targets, strict=True):
                noise = first + np.minimum(np.searchsorted(shares, self.random.random(DRAWS)), len(shares) - 1)
                real, false = self.vectors[target[part]], self.vectors[noise]
                up = 1 / (1 + np.exp(np.einsum("ij,ij->i", guess, real))[:, None] / np.float32(NOISE))
                down = np.float32(-NOISE / DRAWS) / (1 + np.float32(NOISE) * np.exp(-(guess @ false.T)))
                back += up * real + down @ false
                moves.append((np.concatenate([target[part], noise]), np.concatenate([up * guess, down.T @ guess])))
            moves += [(far[part], back), (near[part], back)]
            self._move(*(np.concatenate(both) for both in zip(*moves, strict=True)))


def fit_log_bilinear(docs: DataFrame, vocabulary: Vocabulary, n_uses: int, passes: int = 1) -> LogBilinear:
    """Train on all of ``docs``, which hold ``n_uses`` tokens, ``passes`` times.

    A pass has ``ROUNDS`` rounds. Each takes its share of the texts, dealt by their hash, and
    starts from the average of the round before, where a vector counts by its uses in each task.
    The number of tasks follows the amount of text, so a task takes as long on a large corpus and
    a lost one is soon repeated.
    """
    spark = docs.sparkSession
    model = LogBilinear(vocabulary.shares)
    parts = [f"v{k}" for k in range(WIDTH)]
    tasks = -(-n_uses // (ROUNDS * TASK_WORDS)) or 1
    for turn in range(passes * ROUNDS):
        texts = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn % ROUNDS).coalesce(tasks)
        shared = spark.sparkContext.broadcast((vocabulary, model))

        def train(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            words, start = shared.value
            trainer = Trainer(start, turn)
            for batch in slices(batches, "text"):
                tokens, bounds = text_tokens(batch.column("text"))
                places = words.look_up(tokens)[1]
                trainer.learn(*contexts(places, bounds), places)
            used = np.flatnonzero(trainer.uses)
            for at in range(0, len(used), 1 << 14):
                rows = used[at:at + (1 << 14)]
                sums = trainer.vectors[rows] * trainer.uses[rows, None].astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(trainer.uses[rows]), *(pa.array(sums[:, k]) for k in range(WIDTH))], ["row", "uses", *parts])

        trained = texts.mapInArrow(train, "row bigint, uses bigint, " + ", ".join(f"{part} float" for part in parts))
        means = trained.groupBy("row").agg(*((F.sum(part) / F.sum("uses")).cast("float").alias(part) for part in parts)).toArrow()
        vectors = np.stack([means.column(part).to_numpy() for part in parts], axis=1)
        vectors *= np.minimum(1, LONGEST / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))
        model.vectors[means.column("row").to_numpy()] = vectors
        shared.unpersist()
    return model


def score_texts(docs: DataFrame, held_out: Column, passes: int = 1) -> DataFrame:
    """Score every whole text after learning from the rows where ``held_out`` is false.

    The model goes through the training texts ``passes`` times; small collections need several.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``
    with a row per row of ``docs`` (``doc_id, text``). Every text ends with an end
    token, so a null or empty one has a single token. ``n_known`` counts the tokens
    that occur in the training texts and ``train_tokens`` all tokens there.
    ``base_score`` is the log10 probability under smoothed word shares, and
    ``score`` the model's.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    training = docs.where(~F.col("held_out"))
    counts = stage(count_words(training), "word-counts")
    n_words, n_uses = counts.agg(F.count("*"), F.coalesce(F.sum("uses"), F.lit(0))).first()
    top = counts.orderBy(F.desc("uses"), "word").limit(FREQUENT).toArrow()
    words, uses = top.column("word").to_numpy().view(np.uint64), top.column("uses").to_numpy()
    vocabulary = Vocabulary(words, uses, n_uses)
    shared = spark.sparkContext.broadcast((vocabulary, fit_log_bilinear(training, vocabulary, n_uses, passes)))
    log_others = float(np.log10(n_uses - int(uses.sum()) + n_words - len(words) + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_id = TaskContext.get().partitionId() << 40
        vocabulary, model = shared.value
        for batch in slices(batches, "text"):
            tokens, bounds = text_tokens(batch.column("text"))
            found, places = vocabulary.look_up(tokens)
            log_counts = np.log10(found + 1)
            first = bounds[:-1]
            rare = found == 0
            log_model = model.log_shares(*contexts(places, bounds), places) - np.where(rare, log_others, 0)
            cuts = np.concatenate([[0], np.cumsum(np.add.reduceat(rare, first, dtype=np.int64))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row_id, row_id + len(first))), batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(bounds)),
                 pa.array(np.add.reduceat(~rare, first, dtype=np.int64)), pa.array(np.add.reduceat(log_counts, first)),
                 pa.array(np.add.reduceat(log_model, first)), pa.ListArray.from_arrays(pa.array(cuts), pa.array(as_long(tokens[rare])))],
                ["row_id", "doc_id", "held_out", "n_tokens", "n_known", "log_counts", "log_model", "rare"])
            row_id += len(first)

    parts = stage(docs.mapInArrow(score, PART_SCHEMA), "text-scores")
    rare = parts.select(F.col("row_id").alias("rare_id"), F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("rare_id").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("uses") + 1)).alias("more_log"))
    more = F.coalesce("more_log", F.lit(0.0))
    return parts.drop("rare").join(rare, F.col("row_id") == F.col("rare_id"), "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n_uses).cast("long").alias("train_tokens"),
        (F.col("log_counts") + more - F.col("n_tokens") * float(np.log10(n_uses + n_words + 1))).alias("base_score"),
        (F.col("log_model") + more).alias("score"))
