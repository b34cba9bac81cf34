"""Language identification with a linear-chain conditional random field.

Every word gets a language from its affixes, character n-grams and the word itself,
and from the words around it through learned transitions, so text that
switches languages is labelled word by word.  A document's language is the one with
the largest share of its words by the probabilities of the forward-backward algorithm.
"""

from __future__ import annotations

import types
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from seqferry.llm.columns import free_name

UNKNOWN = "und"
BUCKETS = 1 << 16  # of hashed features
# Words remembered per task with their scores, and words labelled at once; fewer with over MANY languages, as each word has a score for every one.
REMEMBERED_WORDS, AT_ONCE, MANY = 300_000, 100_000, 16
TRAINED_SCORES = 8_000_000  # scores of words held at once in training


@dataclass
class LanguageModel:
    """Feature weights (BUCKETS x languages) and transition scores (from, to)."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of many words: word numbers, features, and which words have letters (others have no features).

    A word's features are the word itself, its n-grams of 2 and 3 characters with the word's ends, and affixes of 3 and 4.
    """
    bare = [w.lower().strip("\"'.,;:!?()[]{}*#$%&-_/\\<>") for w in words]
    letters = np.array([w.isalpha() or any(map(str.isalpha, w)) for w in bare], bool)
    kept = np.flatnonzero(letters)
    codes = np.frombuffer("".join([f"\x02{bare[i]}\x03" for i in kept]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.array([len(bare[i]) + 2 for i in kept], np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    of = np.repeat(np.arange(len(kept)), sizes)
    place = np.arange(len(codes)) - starts[of]
    numbers, found = [], []
    gram = codes * np.uint64(0x9E3779B97F4A7C15)
    for n in (2, 3, 4, 5):
        gram = (gram[:-1] ^ (gram[:-1] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + codes[n - 1 :]
        left = sizes[of[: len(gram)]] - place[: len(gram)] - n  # characters of the word after the n-gram
        at = np.flatnonzero((left >= 0) if n < 4 else (left == 0) | (left > 0) & (place[: len(gram)] == 0))
        numbers.append(of[at])
        found.append(gram[at] + np.uint64(n))
    if len(kept):
        numbers.append(np.arange(len(kept)))
        found.append(np.add.reduceat(codes * np.power(np.uint64(0x94D049BB133111EB), place.astype(np.uint64)), starts))
    buckets = [((f ^ (f >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).astype(np.int64) for f in found]
    return kept[np.concatenate(numbers)], np.concatenate(buckets), letters


def _word_scores(weights: np.ndarray, numbers: np.ndarray, features: np.ndarray, words: int) -> np.ndarray:
    return np.stack([np.bincount(numbers, weights[:, k][features], words) for k in range(weights.shape[1])], axis=1)


def _sum_rows(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of rows; a group may be empty."""
    totals = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0, dtype=np.float64)])
    ends = np.cumsum(counts)
    return totals[ends] - totals[ends - counts]


def forward_backward(emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray, pairs: bool = False):
    """Label probabilities of every word in chains that follow each other; with `pairs`, also the expected transitions.

    All chains advance together, one word a step.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    local = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    move = np.exp(transitions - transitions.max())
    ahead, behind = local.copy(), np.ones_like(local)
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps + 1), side="left")  # chains longer than t words
    if steps:
        first = starts[: active[0]]
        ahead[first] /= ahead[first].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        at = starts[: active[t]] + t
        now = (ahead[at - 1] @ move) * local[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros_like(transitions)
    for t in range(steps - 2, -1, -1):
        at = starts[: active[t + 1]] + t
        coming = local[at + 1] * behind[at + 1]
        now = coming @ move.T
        if pairs:
            both = (ahead[at] * now).sum(axis=1, keepdims=True)
            expected += move * ((ahead[at] / both).T @ coming)
        behind[at] = now / now.sum(axis=1, keepdims=True)
    chances = ahead * behind
    chances /= chances.sum(axis=1, keepdims=True)
    return (chances, expected) if pairs else chances


def fit_language_model(texts: list[str], labels: list[str], rounds: int = 25, words_each: int = 100, seed: int = 5) -> LanguageModel:
    """Fits weights and transitions by gradient ascent (Adam) on the likelihood of labelled words.

    Training chains are stretches of 4 to 24 words from random documents, set
    one after the other, so that transitions between languages are learned too.
    """
    languages = sorted(set(labels))
    n = len(languages)
    if not n:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0)))
    random = np.random.default_rng(seed)
    stretches = []
    for text, label in zip(texts, labels, strict=True):
        words = [w for w in text.split() if any(map(str.isalpha, w))]
        # Spread over the whole document, not its beginning.
        places = random.integers(0, max(1, len(words)), size=max(1, words_each // 14))
        stretches += [(words[p : p + int(random.integers(4, 25))], languages.index(label)) for p in places]
    stretches = [s for s in stretches if s[0]]
    random.shuffle(stretches)
    index: dict[str, int] = {}
    words = np.array([index.setdefault(w, len(index)) for part, _ in stretches for w in part], np.int64)
    truth = np.array([label for part, label in stretches for _ in part], np.int64)
    if not len(words):
        return LanguageModel(languages, np.zeros((BUCKETS, n), np.float32), np.zeros((n, n)))
    chain = 6
    sizes = np.array([len(part) for part, _ in stretches])
    lengths = np.add.reduceat(sizes, np.arange(0, len(sizes), chain))
    vocabulary, ends, parts = list(index), np.cumsum(lengths), []
    part_of = (ends - 1) * n // TRAINED_SCORES
    for part in np.unique(part_of):
        mine = lengths[part_of == part]
        last = ends[part_of == part][-1]
        place = slice(last - mine.sum(), last)
        used, numbers = np.unique(words[place], return_inverse=True)
        parts.append((numbers, truth[place], mine, len(used), *word_features([vocabulary[i] for i in used])[:2]))
    inside = np.ones(len(words) - 1, bool)
    inside[np.cumsum(lengths)[:-1] - 1] = False
    seen_moves = np.zeros((n, n))
    np.add.at(seen_moves, (truth[:-1][inside], truth[1:][inside]), 1)
    weights, transitions = np.zeros((BUCKETS, n)), np.zeros((n, n))
    state = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(transitions), np.zeros_like(transitions)]
    for step in range(1, rounds + 1):
        slope, moves = -0.1 * weights, seen_moves - 0.1 * transitions
        for numbers, labelled, mine, count, of_word, features in parts:
            scores = _word_scores(weights, of_word, features, count)
            chances, expected = forward_backward(scores[numbers], transitions, mine, pairs=True)
            missing = -chances
            missing[np.arange(len(numbers)), labelled] += 1
            for k in range(n):
                slope[:, k] += np.bincount(features, np.bincount(numbers, missing[:, k], count)[of_word], BUCKETS)
            moves -= expected
        for values, gradient, mean, square in ((weights, slope, *state[:2]), (transitions, moves, *state[2:])):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            values += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def train_on(docs: DataFrame, per_language: int = 300, in_all: int = 6_000) -> LanguageModel:
    """Fits a model to about `per_language` labelled documents of each language.

    With many languages each one gives fewer documents, so that they come to about `in_all`, but
    every language gives at least one.  The sample is drawn by a hash of doc_id at a rate that
    comes from the languages' counts over all documents, and no language gives more than twice its number.
    Time and memory of training grow with the number of languages.
    """
    draw = F.pmod(F.xxhash64(F.lit(29), F.col("doc_id").cast("long")), F.lit(1_000_000))
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text", draw.alias("draw"))
    counts = labelled.groupBy("lang").agg(F.count("*").alias("documents"), F.min("draw").alias("least")).collect()
    if not counts:
        return fit_language_model([], [])
    each = max(1, min(per_language, in_all // len(counts)))
    below = [(r["lang"], max(1e6 * each / r["documents"], r["least"] + 1.0)) for r in counts]
    drawn = labelled.join(F.broadcast(docs.sparkSession.createDataFrame(below, "lang string, below double")), "lang").where("draw < below")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id", "text"))
    rows = drawn.withColumn("place", place).where(F.col("place") <= 2 * each).collect()
    rows.sort(key=lambda r: (r["lang"], r["doc_id"] is None, r["doc_id"], r["text"]))
    return fit_language_model([r["text"] for r in rows], [r["lang"] for r in rows])


def _words_at_once(words: int, model: LanguageModel) -> int:
    return max(1, words * MANY // max(MANY, len(model.languages)))


def _scorer(model: LanguageModel):
    """A function from words to their numbers and scores, which it remembers; number 0 stands for all words without letters."""
    kept, numbers = types.SimpleNamespace(scores=None, used=0), {}
    remembered, at_once = _words_at_once(REMEMBERED_WORDS, model), _words_at_once(AT_ONCE, model)

    def score(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if kept.scores is None or kept.used > remembered:
            numbers.clear()
            kept.scores = np.zeros((remembered + at_once + 1, len(model.languages)), np.float32)
            kept.used = 1
        found = list(map(numbers.get, words))
        if None in found:
            new = list(set(words).difference(numbers))
            if kept.used + len(new) > len(kept.scores):  # a long text can have more words than there is room for
                kept.scores = np.concatenate([kept.scores[: kept.used], np.zeros((len(new), len(model.languages)), np.float32)])
            for start in range(0, len(new), at_once):
                part = new[start : start + at_once]
                of_word, features, letters = word_features(part)
                sums = _word_scores(model.weights, of_word, features, len(part))
                with_letters = np.flatnonzero(letters)
                kept.scores[kept.used : kept.used + len(with_letters)] = sums[with_letters]
                numbers.update(dict.fromkeys(part, 0))
                numbers.update((part[i], kept.used + k) for k, i in enumerate(with_letters))
                kept.used += len(with_letters)
            found = list(map(numbers.__getitem__, words))
        found = np.array(found, np.int64)
        return found, kept.scores[found]

    return score


def label_texts(texts: list[str | None], model: LanguageModel, score=None) -> list[tuple[str, float]]:
    """Language and its share of the words for each text; the lines of a text are chains of their own.

    `score` is a scorer of the model that already knows words of earlier texts.
    """
    score, at_once = score or _scorer(model), _words_at_once(AT_ONCE, model)
    out: list[tuple[str, float]] = []
    words: list[str] = []
    lines: list[int] = []
    per_text: list[int] = []

    def flush() -> None:
        if not words:
            out.extend([(UNKNOWN, 0.0)] * len(per_text))
        else:
            numbers, emissions = score(words)
            chances = forward_backward(emissions, model.transitions, np.array(lines)) * (numbers > 0)[:, None]
            counts = np.array(per_text)
            shares, letters = _sum_rows(chances, counts), _sum_rows((numbers > 0)[:, None], counts)[:, 0]
            for share, count in zip(shares, letters, strict=True):
                best = int(np.argmax(share))
                out.append((model.languages[best], float(min(1.0, share[best] / count))) if count >= 1 else (UNKNOWN, 0.0))
        for held in (words, lines, per_text):
            held.clear()

    if not model.languages:
        return [(UNKNOWN, 0.0)] * len(texts)
    for text in texts:
        before = len(words)
        for line in (text or "").split("\n"):
            if found := line.split():
                words += found
                lines.append(len(found))
        per_text.append(len(words) - before)
        if len(words) >= at_once // 2:
            flush()
    flush()
    return out


def add_language(docs: DataFrame, model: LanguageModel, prediction: str = "lang_pred", score: str = "score", without: tuple[str, ...] = ()) -> DataFrame:
    """`docs` with the predicted language of every whole text and the share of its words (0 to 1) that speaks for it.

    `und` and 0 for a null text or one without letters.  Columns named in `without` are left out of
    the result.  Nothing is shuffled; repeated rows are labelled alike.
    """
    kept = [f for f in docs.schema.fields if f.name not in without]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_words = _scorer(model)
        for batch in batches:
            labels = label_texts(batch["text"].to_pylist(), model, score_words)
            columns = [batch[f.name] for f in kept] + [pa.array([x[0] for x in labels], pa.string()), pa.array([x[1] for x in labels], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*[f.name for f in kept], prediction, score])

    return docs.mapInArrow(label, StructType([*kept, StructField(prediction, StringType()), StructField(score, DoubleType())]))


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` without the rows whose text has no language: null, empty or without any letter.

    All other texts stay, also if the model knows no language or one that is itself called `und`.
    """
    if not model.languages:  # one language for all words, so that letters alone decide
        model = LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros((1, 1)))
    prediction, score = free_name(docs, "lang_pred"), free_name(docs, "score")
    return add_language(docs, model, prediction, score).where(F.col(score) > 0).select(*docs.columns)
