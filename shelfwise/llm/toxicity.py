"""Toxicity scores from a subsequence string kernel.

Two words are alike by the subsequences of four letters that they share, where
one letter may be left out in between at a discount and the word's edges count
as letters.  ``idxiot`` and ``i-d-i-o-t`` so stay close to ``idiot``.  A support vector machine separates insulting words
from others by their kernel with a few landmark words (Nystroem's method).  Its
decision is linear in the subsequences' weights, so it is folded into a table
with one weight per subsequence, and whole texts are scored by looking up that
table with array operations.  A sentence is as toxic as its worst word, and a
text as its worst sentence.

Labels are known for documents only.  Insults are the words that stand in many
different contexts in the toxic ones and in few or none in the others; a text
that was copied many times repeats its contexts and so proves nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.store import small_or_shuffled, stored
from shelfwise.llm.words import SLICE_BYTES, parts_of, text_slices

# Labelled documents of each class that the classifier learns from, at most.
TRAINING_DOCUMENTS = 4000
# Insults and other words that it learns from, and those used as landmarks.
TRAINING_WORDS = 1000
LANDMARKS = 400
# Least evidence (log-likelihood ratio) for a word to count as an insult.
EVIDENCE = 20.0
# Discount for a letter that is left out, and the places of a subsequence's letters.
DECAY = 0.6
PLACES = [(0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4)]
LETTERS = 32
BREAK, DROPPED = 0, 255


def _letter_table() -> np.ndarray:
    """Letter classes of code points: 1-26 for a-z, 27-31 for all other letters, a
    break for white space; the rest is left out."""
    table = np.full(0x3000, DROPPED, np.uint8)
    for code in range(len(table)):
        character = chr(code)
        small = character.lower()
        if character.isspace():
            table[code] = BREAK
        elif "a" <= small <= "z":
            table[code] = ord(small[0]) - 96
        elif character.isalpha():
            table[code] = 27 + ord(small[0]) % 5
    return table


_LETTER = _letter_table()


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter classes of UTF-8 texts, with one break around every word, and the
    place of the break before each text."""
    text = data.tobytes().decode("utf-8", "replace")
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = np.where(codes < len(_LETTER), _LETTER[np.minimum(codes, len(_LETTER) - 1)], np.uint8(31))
    begun = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]  # code points
    starts = np.concatenate(([0], np.cumsum(found != DROPPED)))[begun]
    found = np.insert(found[found != DROPPED], starts, BREAK)
    starts = starts + np.arange(len(starts))
    kept = np.ones(len(found), bool)
    kept[1:] = (found[1:] != BREAK) | (found[:-1] != BREAK)
    return found[kept], (np.cumsum(kept) - 1)[starts[:-1]]


def _subsequences(letters: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Per pattern, the code of the subsequence at every place (0 where a word
    ends before) and its discount."""
    n = len(letters)
    breaks = letters == BREAK
    word = np.cumsum(breaks, dtype=np.int32)
    within = word - breaks  # a break also ends the word before it
    wide = letters.astype(np.int32)
    for places in PLACES:
        codes = np.zeros(n, np.int32)
        m = n - places[-1]
        if m > 0:
            code = wide[:m]
            for place in places[1:]:
                code = code * LETTERS + wide[place : place + m]
            codes[:m] = np.where(within[places[-1] :] == word[:m], code, 0)
        yield codes, DECAY ** (places[-1] - 3)


def _word_sums(letters: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word: the weighted sum of its subsequences divided by its norm,
    and the place of the break before it."""
    breaks = np.flatnonzero(letters == BREAK)
    if len(breaks) < 2:
        return np.zeros(0, np.float32), breaks[:0]
    total = np.zeros(len(letters), np.float32)
    for codes, discount in _subsequences(letters):
        total += weights[codes] * np.float32(discount)
    return np.add.reduceat(total, breaks)[:-1] / _norms(np.diff(breaks) + 1), breaks[:-1]


def _norms(lengths: np.ndarray) -> np.ndarray:
    """The kernel norm of a word with all subsequences different, by its length
    with both edges."""
    squares = sum(np.maximum(lengths - places[-1], 0) * DECAY ** (2 * places[-1] - 6) for places in PLACES)
    return np.sqrt(np.maximum(squares, 1)).astype(np.float32)


def _word_codes(word: str) -> tuple[np.ndarray, np.ndarray]:
    """The codes of a word's subsequences and their normed weights."""
    data = np.frombuffer(word.encode(), np.uint8)
    letters, _ = _letters(data, np.array([0, len(data)]))
    codes, weights = zip(*((c[c > 0], np.full(np.count_nonzero(c), w)) for c, w in _subsequences(letters)), strict=True)
    return np.concatenate(codes), np.concatenate(weights) / _norms(np.array([len(letters)]))[0]


def _word_rows(words: list[str], columns: np.ndarray) -> np.ndarray:
    """A row per word with the weights of the subsequences in ``columns``."""
    rows = np.zeros((len(words), len(columns)), np.float32)
    for row, word in zip(rows, words, strict=True):
        codes, weights = _word_codes(word)
        places = np.minimum(np.searchsorted(columns, codes), len(columns) - 1)
        known = columns[places] == codes
        np.add.at(row, places[known], weights[known])
    return rows


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-2) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by Newton's steps.
    ``y`` is 1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        active = y * (x @ weights) < 1
        held = x[active] * cost[active, None]
        bend = held.T @ x[active] + ridge * np.eye(len(weights))
        new = np.linalg.solve(bend, held.T @ y[active])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights[:-1], float(weights[-1])


@dataclass
class ToxicityModel:
    """Weight of each subsequence, and the logistic curve from the worst word's
    value to a probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def worst_words(self, texts: pa.Array) -> np.ndarray:
        """The highest decision value of any word of each text; that of a word
        without subsequences for texts without words."""
        out = [np.zeros(0, np.float32)]
        for _, data, offsets in text_slices(texts):
            parts = list(parts_of(data)) if len(offsets) == 2 and len(data) > 2 * SLICE_BYTES else []
            if len(parts) > 1:  # each is judged like a text of its own
                values = [self.worst_words(pa.array([part.tobytes().decode()])) for part in parts]
                out.append(np.concatenate(values).max(keepdims=True))
                continue
            letters, begun = _letters(data, offsets)
            values, starts = _word_sums(letters, self.weights)
            worst = np.zeros(len(begun), np.float32)
            if len(starts):
                np.maximum.at(worst, np.searchsorted(begun, starts, "right") - 1, values)
            out.append(worst + np.float32(self.bias))
        return np.concatenate(out)

    def probabilities(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst.astype(np.float64) + self.shift, -30, 30)))


def fit_words(insults: list[str], others: list[str], landmarks: int = LANDMARKS) -> ToxicityModel:
    """Train the machine to tell ``insults`` from ``others``.

    Half of the landmarks are insults, the rest are taken evenly from the others.
    Every insult also counts with a letter inserted, so that a disguised one
    still gets a positive value.
    """
    disguised = [word[: len(word) // 2] + "x" + word[len(word) // 2 :] for word in insults if len(word) > 3]
    chosen = insults[: landmarks // 2] + others[:: -(-2 * len(others) // landmarks)]
    columns = np.unique(np.concatenate([_word_codes(word)[0] for word in chosen]))
    if not len(columns):
        return ToxicityModel(np.zeros(LETTERS**4, np.float32), -1.0)
    rows, marks = _word_rows(insults + disguised + others, columns), _word_rows(chosen, columns)
    y = np.repeat([1.0, -1.0], [len(insults) + len(disguised), len(others)])
    cost = np.where(y > 0, 1 / (y > 0).sum(), 1 / (y < 0).sum()) * 1000
    values, vectors = np.linalg.eigh(marks @ marks.T)
    good = values > 1e-3
    project = vectors[:, good] / np.sqrt(values[good])
    found, bias = _svm(rows @ marks.T @ project, y, cost)
    weights = np.zeros(LETTERS**4, np.float32)
    weights[columns] = marks.T @ (project @ found)
    return ToxicityModel(weights, bias)


def _fit_curve(values: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best."""
    x = np.stack([values, np.ones(len(values))], axis=1)
    found = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = x.T @ (importance * (p - labels)) + [1e-2 * found[0], 0]
        bend = (x.T * (importance * p * (1 - p))) @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        found -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(found[0]), float(found[1])


def _word_evidence(sample: DataFrame) -> DataFrame:
    """``(word, toxic, clean)``: in how many different contexts each word of the
    labelled texts stands, by label.  A context is the next word."""
    words = F.filter(F.split(F.lower(F.translate("text", "\t\n\r", "   ")), " "), lambda w: w != "")
    pairs = F.arrays_zip(words.alias("word"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("next"))
    each = sample.select("toxic", F.explode(pairs).alias("pair")).select(
        "toxic", F.substring("pair.word", 1, 40).alias("word"), F.xxhash64("pair.next").alias("next")
    )
    return (
        each.distinct()
        .groupBy("word")
        .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") != 1).alias("clean"))
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    documents: int = TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks as toxic (1) or not.

    At most ``documents`` of each class are used, chosen by a hash of the id; the
    scores are scaled to the share of toxic ones among all labels.  Rows without
    a label are ignored.  Without examples of both classes, all texts get that
    share as their score.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    counts = dict(known.groupBy("toxic").count().collect())
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    share = (toxic + 1) / (toxic + clean + 2)
    flat = ToxicityModel(np.zeros(LETTERS**4, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    if not toxic or not clean:
        return flat
    order = [F.xxhash64("id"), F.col("id")]
    parts = [known.filter(F.col("toxic") == label).orderBy(*order).limit(documents) for label in (0, 1)]
    chosen = stored(parts[0].union(parts[1]), "labelled")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = stored(texts.join(small_or_shuffled(chosen), "id"), "labelled_texts")

    words = stored(_word_evidence(sample), "labelled_words")
    sums = words.agg(F.sum("toxic"), F.sum("clean")).first()
    if not sums[0] or not sums[1]:
        return flat
    expected = (F.col("toxic") + F.col("clean")) * (sums[0] / (sums[0] + sums[1]))
    surplus = F.col("toxic") * F.log(F.col("toxic") / expected)
    insulting = (F.col("toxic") > 0) & (F.col("toxic") > 9 * F.col("clean")) & (2 * surplus > EVIDENCE)
    found = words.filter(insulting).orderBy(F.desc("toxic"), "word").limit(TRAINING_WORDS)
    insults = [row["word"] for row in found.collect()]
    common = words.filter("clean > 0 AND toxic < 3 * clean")
    others = [row["word"] for row in common.orderBy(F.desc("clean"), "word").limit(TRAINING_WORDS).collect()]
    if not insults or not others:
        return flat
    for _ in range(3):
        model = fit_words(insults, others)
        # Learn from the other words that it takes for insults most.
        score = F.arrow_udf(lambda column: pa.array(model.worst_words(column)), "float")
        hardest = common.select("word", score("word").alias("value")).orderBy(F.desc("value"), "word")
        others = list(dict.fromkeys(others + [row["word"] for row in hardest.limit(TRAINING_WORDS // 4).collect()]))
    model = fit_words(insults, others)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worst = pa.array(model.worst_words(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), worst], ["toxic", "worst"])

    seen = sample.select("toxic", "text").mapInArrow(judged, "toxic int, worst float").toPandas()
    y = seen["toxic"].to_numpy(np.float64)
    importance = np.where(y > 0, toxic / max(1, y.sum()), clean / max(1, (1 - y).sum()))
    importance *= len(y) / importance.sum()
    model.slope, model.shift = _fit_curve(seen["worst"].to_numpy(np.float64), y, importance)
    return model


def _scored(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = model.value.probabilities(model.value.worst_words(batch.column(1)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)``: the probability that each text is toxic.

    Only the text counts.  Null and empty texts, and those without letters, get
    the score of a harmless word.  Repeated texts have equal scores.
    """
    spark: SparkSession = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    rows = docs.select(docs[id_col].cast("long"), docs[text_col])
    return rows.mapInArrow(partial(_scored, model=shared), f"`{id_col}` long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; all
    columns stay, and the table isn't shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(texts):
        return pa.array(shared.value.probabilities(shared.value.worst_words(texts)))

    return docs.filter(F.arrow_udf(scores, "double")(docs[text_col]) < threshold)
