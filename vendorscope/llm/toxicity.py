"""Tags toxic words with a linear-chain conditional random field and scores documents by them.

Training needs only documents labelled toxic or clean.  Word stems that mark toxic
documents become a lexicon with levels of evidence, and the tokens of labelled
documents get labels from it: toxic if listed and in a toxic document.  The field
has two states, a transition table and one score per level.  Forward-backward
gives each token's probability of being toxic.  A document's score is a logistic
function of how surely any of its tokens is toxic, fitted to the same labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from vendorscope.llm.batches import arrow_schema, rows_of, to_batch
from vendorscope.session import cut_lineage

#: Labelled documents that training reads at most; they are chosen by hash.
TRAINING_DOCUMENTS = 12_000
#: Windows of tokens that the field is fitted on at most.
TRAINING_WINDOWS = 20_000
WINDOW = 128
STEM_LENGTHS = (4, 5)
#: Log-likelihood ratio that a stem's link with toxic documents must reach.
LEAST_EVIDENCE = 20.0
#: Ratios of a stem's share of toxic to its share of clean documents that start levels 1, 2 and 3.
LEVEL_RATIOS = (8.0, 40.0, 200.0)
#: A word that starts like a listed one is still harmless if it was seen in so many documents and is not listed itself.
KNOWN_DOCUMENTS = 5

SCORES = "doc_id long, score double, spans array<struct<start: int, length: int>>"

_WORD = re.compile(r"\w+")


def stems(word: str) -> set[str]:
    """The word and its beginnings."""
    return {word, *(word[:n] for n in STEM_LENGTHS if len(word) >= n)}


class ToxicTagger:
    """A lexicon of stems with their levels, and the field's scores as one transfer matrix per level."""

    def __init__(self, lexicon: dict[str, int], transfer: np.ndarray | None = None):
        self.lexicon = lexicon
        self.heads = {stem[: STEM_LENGTHS[0]] for stem in lexicon}
        self.intercept, self.slope = 0.0, 1.0
        if transfer is not None:
            self.use(transfer)

    def use(self, transfer: np.ndarray) -> None:
        self.transfer = transfer
        self.runs = {0: np.eye(2)}

    def run(self, length: int) -> np.ndarray:
        """Transfer over ``length`` unlisted words, by repeated squaring; its scale does not matter."""
        if length not in self.runs:
            half = self.run(length // 2)
            whole = half @ half @ self.transfer[0] if length % 2 else half @ half
            self.runs[length] = whole / whole.sum()
        return self.runs[length]

    def level(self, word: str) -> int:
        """Evidence of the word itself if training knows it, else of its beginnings."""
        own = self.lexicon.get(word)
        return max((self.lexicon.get(stem, 0) for stem in stems(word)), default=0) if own is None else own

    def listed(self, text: str) -> tuple[list[tuple[int, int]], int]:
        """Place and level of each listed word, and the number of words."""
        cut, words = STEM_LENGTHS[0], list(map(str.lower, _WORD.findall(text)))
        maybe = [(place, self.level(word)) for place, word in enumerate(words) if word[:cut] in self.heads]
        return [(place, level) for place, level in maybe if level], len(words)

    def marginals(self, listed: list[tuple[int, int]], n_words: int) -> np.ndarray:
        """Probability of being toxic of each listed word; runs of unlisted words are powers of one matrix."""
        places = [-1, *(place for place, _ in listed), n_words]
        gaps = [self.run(b - a - 1) for a, b in zip(places, places[1:])]
        forward, state = [], np.array([0.5, 0.5])
        for gap, (_, level) in zip(gaps, listed):
            state = state @ gap @ self.transfer[level]
            state /= state.sum()
            forward.append(state)
        backward, state = [], gaps[-1] @ np.ones(2)
        for gap, (_, level) in zip(gaps[-2::-1], listed[::-1]):
            backward.append(state / state.sum())
            state = gap @ self.transfer[level] @ backward[-1]
        joint = np.array(forward) * np.array(backward[::-1])
        return joint[:, 1] / joint.sum(axis=1)

    def evidence(self, toxic: np.ndarray) -> float:
        """Minus the logarithm of the chance that no word is toxic."""
        return float(-np.log(1 - np.minimum(toxic, 1 - 1e-6)).sum())

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int]]]:
        """Document score and the ``(start, length)`` in characters of each word tagged toxic."""
        listed, n_words = self.listed(text or "")
        if not listed:
            return 0.0, []
        toxic = self.marginals(listed, n_words)
        tagged = {place for (place, _), p in zip(listed, toxic) if p >= 0.5}
        spans = [m.span() for place, m in enumerate(_WORD.finditer(text)) if place in tagged] if tagged else []
        odds = self.intercept + self.slope * self.evidence(toxic)
        return float(1 / (1 + np.exp(-np.clip(odds, -50, 50)))), [(start, end - start) for start, end in spans]


def fit_logistic(x: np.ndarray, labels: np.ndarray, steps: int = 30) -> tuple[float, float]:
    """Intercept and slope of a slightly penalised logistic regression, by Newton's method."""
    rows, theta = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ theta, -50, 50)))
        curvature = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(2)
        theta += np.linalg.solve(curvature, rows.T @ (labels - chance) - 0.1 * theta)
    return float(theta[0]), float(theta[1])


def fit_field(levels: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 150) -> np.ndarray:
    """Transfer matrices by level that make the labels of the windows likely.

    ``levels`` and ``labels`` have a window per row.  Gradient ascent on the
    penalised log-likelihood; the gradient is observed minus expected counts of
    each transition and of toxic tokens per level.
    """
    n_levels, total = len(LEVEL_RATIOS) + 1, weights.sum() * levels.shape[1]
    theta = np.zeros(4 + n_levels)

    def transfer(theta: np.ndarray) -> np.ndarray:
        emission = np.stack([np.zeros(n_levels), theta[4:]], axis=1)
        return np.exp(theta[:4].reshape(2, 2)[None] + emission[:, None, :])

    before = np.column_stack([np.full(len(labels), -1), labels[:, :-1]])
    observed = np.array(
        [(weights[:, None] * ((before == a) & (labels == b))).sum() for a in (0, 1) for b in (0, 1)]
        + [(weights[:, None] * ((levels == level) & (labels == 1))).sum() for level in range(n_levels)]
    )
    speed = np.zeros_like(theta)
    scale = np.zeros_like(theta)
    for step in range(1, steps + 1):
        matrices = transfer(theta)
        forward = [np.full((len(levels), 2), 0.5)]
        for at in range(levels.shape[1]):
            state = np.einsum("na,nab->nb", forward[-1], matrices[levels[:, at]])
            forward.append(state / state.sum(axis=1, keepdims=True))
        expected, state = np.zeros_like(theta), np.ones((len(levels), 2))
        for at in range(levels.shape[1] - 1, -1, -1):
            pair = forward[at][:, :, None] * matrices[levels[:, at]] * state[:, None, :]
            pair *= (weights / pair.sum(axis=(1, 2)))[:, None, None]
            if at:
                expected[:4] += pair.sum(axis=0).ravel()
            expected[4:] += np.bincount(levels[:, at], pair[:, :, 1].sum(axis=1), n_levels)
            state = np.einsum("nab,nb->na", matrices[levels[:, at]], state)
            state /= state.sum(axis=1, keepdims=True)
        gradient = (observed - expected - 0.1 * theta) / total
        speed = 0.9 * speed + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        theta += 0.4 / (1 + step / 15) * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-9)
    return transfer(theta)


def train_tagger(docs: DataFrame, labels: DataFrame) -> ToxicTagger:
    """Fit a tagger on at most TRAINING_DOCUMENTS of the rows of ``labels`` (doc_id, toxic).

    Documents with the same set of stems are copies of one text and count once, or
    the words of a much-copied document would look toxic.  Copies labelled both
    ways count once each way.  Null texts are passed over; without a word in any labelled text, or
    without both labels, the tagger scores every text 0.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    sample = cut_lineage(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = set(map(str.lower, _WORD.findall(text)))
                rows.append((toxic, sorted(words), sorted(set().union(*map(stems, words)) - words)))
            yield pd.DataFrame(rows, columns=["toxic", "words", "stems"])

    # Whole words are kept apart from beginnings, since a beginning can itself be a word.
    distinct = sample.mapInPandas(describe, "toxic int, words array<string>, stems array<string>").distinct().persist()
    n_toxic, n_clean = distinct.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not n_toxic or not n_clean:
        return ToxicTagger({}, np.ones((len(LEVEL_RATIOS) + 1, 2, 2)))
    forms = F.concat("words", "stems")
    counts = distinct.select("toxic", F.explode(forms).alias("stem")).groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )
    share = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    fit = lambda seen, n: F.when(seen > 0, seen * F.log(seen / (share * n))).otherwise(0.0)
    evidence = 2 * (fit(F.col("toxic"), n_toxic) + fit(F.col("clean"), n_clean))
    ratio = ((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("clean") + 0.5) / (n_clean + 1))
    kept = counts.where((evidence >= LEAST_EVIDENCE) & (ratio >= LEVEL_RATIOS[0])).select("stem", ratio.alias("ratio"))
    lexicon = {row.stem: int(np.searchsorted(LEVEL_RATIOS, row.ratio, side="right")) for row in kept.collect()}
    heads = sorted({stem[:n] for stem in lexicon for n in STEM_LENGTHS if stem[:n] in lexicon})
    if heads:
        seen = distinct.select(F.explode("words").alias("word")).groupBy("word").count()
        alike = F.reduce(F.array(*[F.left("word", F.lit(n)).isin(heads) for n in STEM_LENGTHS]), F.lit(False), lambda a, b: a | b)
        harmless = seen.where(alike & (F.col("count") >= KNOWN_DOCUMENTS) & ~F.col("word").isin(heads))
        lexicon = {row.word: 0 for row in harmless.collect()} | lexicon  # words that share a listed beginning
    distinct.unpersist()
    tagger = ToxicTagger(lexicon)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                listed, n_words = tagger.listed(text)
                levels = np.zeros(-(-n_words // WINDOW) * WINDOW, dtype=np.uint8)
                for place, level in listed:
                    levels[place] = level
                rows += [(toxic, row.tobytes()) for row in levels.reshape(-1, WINDOW)]
            yield pd.DataFrame(rows, columns=["toxic", "levels"])

    counted = sample.mapInPandas(windows, "toxic int, levels binary").groupBy("toxic", "levels").count()
    fitted = counted.orderBy(F.xxhash64("levels"), "toxic").limit(TRAINING_WINDOWS).toPandas()
    if fitted.empty:  # the labelled texts hold no word
        return ToxicTagger({}, np.ones((len(LEVEL_RATIOS) + 1, 2, 2)))
    levels = np.stack([np.frombuffer(bytes(row), dtype=np.uint8) for row in fitted["levels"]]).astype(int)
    labels = (levels > 0) & (fitted["toxic"].to_numpy()[:, None] == 1)
    tagger.use(fit_field(levels, labels.astype(int), fitted["count"].to_numpy(dtype=float)))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = ((tagger.listed(text), toxic) for text, toxic in zip(batch["text"], batch["toxic"]))
            rows = [(tagger.evidence(tagger.marginals(*own)), toxic) for own, toxic in found if own[0]]
            yield pd.DataFrame(rows, columns=["evidence", "toxic"])

    weighed = sample.mapInPandas(weigh, "evidence double, toxic int").toPandas()
    tagger.intercept, tagger.slope = fit_logistic(weighed["evidence"].to_numpy(), weighed["toxic"].to_numpy())
    return tagger


def text_score(spark: SparkSession, text: str, tagger: ToxicTagger) -> Column:
    """Document score of a text column; null and empty texts score 0."""
    shared = spark.sparkContext.broadcast(tagger)  # a few thousand stems at most

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(value)[0] for value in texts], dtype="float64")

    return score(text)


def score_documents(docs: DataFrame, tagger: ToxicTagger) -> DataFrame:
    """``doc_id, score, spans`` of every row; null and empty texts score 0 and have no spans."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)  # a few thousand stems at most

    schema = arrow_schema(SCORES)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in rows_of([batch]):
                chance, spans = shared.value.score(text)
                rows.append((doc_id, chance, [{"start": start, "length": length} for start, length in spans]))
            yield to_batch(rows, schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, SCORES)


def held_out(folds: int = 5) -> Column:
    """Documents that training never sees: those whose id's checksum is divisible by ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scored = score_documents(docs, train_tagger(docs, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )
