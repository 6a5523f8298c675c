"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  A
word's probability is the sum over all ways to cut it into pieces, which a
forward pass computes; a text's is the product over its words.  The probabilities
come from expectation-maximisation over the words of labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorscope.llm.batches import arrow_schema, to_batch
from vendorscope.llm.tokens import tokenizer_file
from vendorscope.session import cut_lineage

#: About so many labelled documents of each language are trained on, or all if it has fewer; they are chosen by hash.
TRAINING_DOCUMENTS = 8_000
ROUNDS = 2
#: Training learns from words of at most so many characters; longer ones are still scored whole.
LONGEST_TRAINING_WORD = 38
UNKNOWN_CHARACTER = 1e-7
WORD_START = "▁"
NO_LANGUAGE = "und"
PREDICTIONS = "doc_id long, lang_pred string, score double"

_WORD = re.compile(r"[^\W\d_]+")


def vocabulary(path: str) -> list[str]:
    """The pieces of a sentencepiece model that can lie inside a word, sorted, in lower case."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p == WORD_START or p.lstrip(WORD_START).isalpha())


class PieceModel:
    """Piece probabilities by language: a row per piece, a column per language."""

    def __init__(self, pieces: list[str], languages: list[str], cached_words: int = 600_000):
        # Row 0 stands for text that is no piece, row 1 for a character without a piece.
        self.row = {piece: i for i, piece in enumerate(pieces, 2)}
        self.longest_piece = max(map(len, pieces), default=1)
        self.languages = languages
        self.use(np.full((len(pieces), len(languages)), 1 / len(pieces)))
        self.prior = np.zeros(len(languages))
        self.cached_words = cached_words

    def use(self, probabilities: np.ndarray) -> None:
        n = len(self.languages)
        self.table = np.vstack([np.zeros(n), np.full(n, UNKNOWN_CHARACTER), probabilities])
        self.place: dict[str, int] = {}
        self.scores = np.empty((0, n))

    def _lattice(self, words: list[str]) -> Iterator[dict[int, np.ndarray]]:
        """For each end in words of one length, the starts from which a piece leads there, with their table rows."""
        look_up = self.row.get
        for end in range(1, len(words[0]) + 1):
            rows = {end - 1: np.array([look_up(word[end - 1 : end], 1) for word in words])}
            for start in range(max(0, end - self.longest_piece), end - 1):
                found = [look_up(word[start:end], 0) for word in words]
                if any(found):
                    rows[start] = np.array(found)
            yield rows

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language.

        Sums that grow small are scaled up together, so words of any length keep their
        value; only the sums that a piece can still reach back to are held.
        """
        out = np.empty((len(words), len(self.languages)))
        for places in _by_length(words):
            sums = {0: np.ones((len(places), len(self.languages)))}
            shift = np.zeros_like(sums[0])
            for end, starts in enumerate(self._lattice([WORD_START + words[i] for i in places]), 1):
                sums[end] = sum(sums[start] * self.table[rows] for start, rows in starts.items())
                sums.pop(end - self.longest_piece, None)
                if end % 8 == 0:
                    scale = np.where(sums[end] < 1e-100, 1e100, 1.0)
                    shift -= np.log(scale)
                    sums = {place: own * scale for place, own in sums.items()}
            out[places] = np.log(sums[end]) + shift
        return out

    def expected_pieces(self, words: list[str], counts: np.ndarray, language: int) -> np.ndarray:
        """How often each piece is used, averaged over the segmentations of the words of one language."""
        used = np.zeros(len(self.table))
        for places in _by_length(words):
            marked = [WORD_START + words[i] for i in places]
            length, lattice = len(marked[0]), [{}, *self._lattice(marked)]
            before = [np.ones(len(places))]
            for starts in lattice[1:]:
                before.append(sum(before[start] * self.table[rows, language] for start, rows in starts.items()))
            after = [np.zeros(len(places)) for _ in range(length)] + [counts[places] / before[-1]]
            for end in range(length, 0, -1):
                for start, rows in lattice[end].items():
                    through = self.table[rows, language] * after[end]
                    after[start] += through
                    used += np.bincount(rows, before[start] * through, len(used))
        return used[2:]

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """Most likely language of each text and its probability; ``und`` and 0 without a letter."""
        found = [list(map(str.lower, _WORD.findall(text or ""))) for text in texts]
        if len(self.place) > self.cached_words:
            self.place, self.scores = {}, self.scores[:0]
        new = list(set().union(*found) - self.place.keys())
        if new:
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            self.scores = np.vstack([self.scores, self.word_scores(new)])
        for words in found:
            if not any(map(str.isalpha, "".join(words))) or not self.languages:
                yield NO_LANGUAGE, 0.0
                continue
            total = self.prior + self.scores[list(map(self.place.__getitem__, words))].sum(axis=0)
            chances = np.exp(total - total.max())
            yield self.languages[int(total.argmax())], float(1 / chances.sum())


def _by_length(words: list[str]) -> list[np.ndarray]:
    places = defaultdict(list)
    for place, word in enumerate(words):
        places[len(word)].append(place)
    return [np.array(group) for group in places.values()]


def train_model(docs: DataFrame, vocabulary_path: str) -> PieceModel:
    """Fit a model on about TRAINING_DOCUMENTS rows of ``docs`` (doc_id, text, lang) of each language.

    A language with fewer rows is trained on all of them, so none is left out.
    Rows without a text or language are passed over.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    documents = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}  # one row per language
    pieces, languages = vocabulary(vocabulary_path), sorted(documents)
    model = PieceModel(pieces, languages)
    if not languages:
        return model

    share = F.create_map(*[F.lit(x) for lang, n in documents.items() for x in (lang, TRAINING_DOCUMENTS / n)])
    sample = known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 32)) < share[F.col("lang")] * (1 << 32))

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                words = map(str.lower, _WORD.findall(text))
                counts[lang].update(word for word in words if len(word) <= LONGEST_TRAINING_WORD)
        rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
        yield pd.DataFrame(rows, columns=["lang", "word", "n"])

    words = sample.mapInPandas(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = cut_lineage(words)

    for _ in range(ROUNDS):
        def use_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for lang, own in batch.groupby("lang"):
                    used = model.expected_pieces(own["word"].tolist(), own["n"].to_numpy(float), languages.index(lang))
                    seen = np.flatnonzero(used)
                    yield pd.DataFrame({"lang": lang, "piece": seen, "used": used[seen]})

        used = words.mapInPandas(use_pieces, "lang string, piece int, used double")
        totals = used.groupBy("lang", "piece").agg(F.sum("used").alias("used")).toPandas()  # bounded by the vocabulary
        counts = np.full((len(pieces), len(languages)), 0.1)
        counts[totals["piece"], [languages.index(lang) for lang in totals["lang"]]] += totals["used"]
        model.use(counts / counts.sum(axis=0))
    shares = np.array([documents[lang] for lang in languages], dtype=float)
    model.prior = np.log(shares / shares.sum())
    return model


def identify_languages(docs: DataFrame, model: PieceModel, documents_at_once: int = 500) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row; texts without a letter, null included, are ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is set by the vocabulary

    schema = arrow_schema(PREDICTIONS)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, documents_at_once):
                ids, texts = (column.to_pylist() for column in batch.slice(at, documents_at_once).columns)
                yield to_batch([(doc_id, *found) for doc_id, found in zip(ids, shared.value.predict(texts))], schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(predict, PREDICTIONS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_model(docs.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
