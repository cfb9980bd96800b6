"""Language of texts, word by word, with a conditional random field.

A text may switch languages, so the model labels words, and the learned
transitions say how often a language goes on. A word's features are its letter
groups of three and five bytes, those at its ends being its affixes, and its
entry in the lexicon. A text's language is the one with the largest share of
its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm import crf
from ridecast.llm.tables import slices
from ridecast.llm.words import IS_SPACE, text_bytes, word_pieces
from ridecast.session import ship_package

UNKNOWN = "und"
TABLE = 1 << 16
PASSAGE = 128
FIT_ROWS = 400
FIT_CHARS = 400

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER[IS_SPACE] = 0


def word_features(piece: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of each word of a piece of text, and where each word's features begin."""
    low = np.zeros(len(piece) + 4, np.uint64)
    low[2:-2] = _LOWER[piece]
    live = low[2:-2] > 0
    begins = np.zeros(len(piece), bool)
    begins[starts] = True
    before, after = low[1:-3] * ~begins, low[3:-1] * ~np.append(begins[1:], True)
    far_before = np.where(before > 0, low[:-4] * ~np.insert(begins[:-1], 0, True), 0).astype(np.uint64)
    far_after = np.where(after > 0, low[4:] * ~np.append(begins[2:], [True, True])[:len(piece)], 0).astype(np.uint64)
    three = before << np.uint64(16) | low[2:-2] << np.uint64(8) | after
    five = three | far_before << np.uint64(24) | far_after << np.uint64(32)
    out = np.zeros((len(piece), 2), np.int64)
    for k, codes in enumerate((three, five)):
        rows = (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64) % (TABLE - 1) + 1
        out[:, k] = np.where(live, rows + k * TABLE, 0)  # row 0 stands for no feature
    here = np.arange(len(piece))
    place = (here - np.maximum.accumulate(np.where(begins, here, 0))).astype(np.uint64)
    whole = np.add.reduceat(low[2:-2] * (place * np.uint64(2) + np.uint64(1)) * (place + np.uint64(0x9E3779B1)), starts)
    lexicon = (whole * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64) % TABLE + 2 * TABLE
    flat = out.ravel()
    return np.insert(flat, starts * 2, lexicon), np.append(starts * 2 + np.arange(len(starts)), len(flat) + len(starts))


def passages(first_words: np.ndarray, n_words: int) -> np.ndarray:
    """Bounds of the word sequences to label: texts, cut after every 128 words."""
    cuts = np.unique(np.concatenate([[0], first_words, [n_words]]))
    sizes = np.diff(cuts)
    pieces = -(-sizes // PASSAGE)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.append(np.repeat(cuts[:-1], pieces) + place * PASSAGE, n_words)


def labelled_rows(docs: DataFrame, rows: int = FIT_ROWS, chars: int = FIT_CHARS) -> list[tuple[str, str]]:
    """About ``rows`` passages of up to ``chars`` characters for each language, picked by hash from all of ``docs``."""
    docs = docs.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    shares = docs.groupBy("lang").agg((F.lit(rows) * 1_000_000 / F.count("*")).alias("share"))
    number = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - chars, F.lit(1))).cast("int") + 1
    picked = docs.join(F.broadcast(shares), "lang").where(number < F.col("share"))
    return sorted((r[0], r[1]) for r in picked.select("lang", F.substring("text", start, F.lit(chars))).collect())


def fit_languages(rows: list[tuple[str, str]], seed: int = 11) -> tuple[list[str], crf.Chain]:
    """Learn from (language, text) rows. Texts are spliced into code-switched sequences so that transitions can be learned."""
    languages = sorted({lang for lang, _ in rows})
    order = np.random.default_rng(seed).permutation(len(rows))
    texts, tags = [rows[i][1] for i in order], np.array([languages.index(rows[i][0]) for i in order])
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    features, cuts, labels, words = [], [0], [], 0
    for begin, piece, starts in word_pieces(data, offsets):
        if len(starts):
            found, ends = word_features(piece, starts)
            features.append(found)
            cuts.extend(ends[1:] + cuts[-1])
            labels.append(tags[np.searchsorted(offsets, starts + begin, "right") - 1])
            words += len(starts)
    if not words:
        return languages, crf.Chain(np.zeros((3 * TABLE, len(languages))), np.zeros((len(languages),) * 2))
    bounds = passages(np.zeros(0, np.int64), words)
    chain = crf.fit(np.concatenate(features), np.array(cuts), bounds, np.concatenate(labels), 3 * TABLE, len(languages), rounds=25)
    chain.weights[0] = 0
    return languages, chain


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of every text: ``doc_id, lang_pred, score`` with a row per row of ``docs``.

    ``labelled`` (``doc_id, text, lang``) is what the model learns from, by a
    bounded number of passages for each language. ``score`` is the mean
    probability of the predicted language over the text's words. A text that is
    null or has no letters is ``und`` with score 0, and so is every text if
    nothing is labelled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    languages, chain = fit_languages(labelled_rows(labelled))
    chain.weights = chain.weights.astype(np.float32)
    model = spark.sparkContext.broadcast(chain)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = model.value
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            data, offsets = text_bytes(texts)
            shares = np.zeros((len(texts), max(len(languages), 1)))
            for begin, piece, starts in word_pieces(data, offsets) if languages else ():
                if not len(starts):
                    continue
                owner = np.searchsorted(offsets, starts + begin, "right") - 1
                bounds = passages(np.flatnonzero(np.diff(owner)) + 1, len(starts))
                found, _ = chain.marginals(chain.emissions(*word_features(piece, starts)), bounds)
                for k in range(len(languages)):
                    shares[:, k] += np.bincount(owner, found[:, k], len(texts))
            best = shares.argmax(axis=1)
            score = shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-9)
            known = [bool(total) and any(map(str.isalpha, text or "")) for total, text in zip(shares.sum(axis=1), texts.to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], pa.string()),
                 pa.array(np.where(known, np.minimum(score, 1.0), 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the rows whose id falls into one of ``folds`` hash folds; a null id falls into none."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))
