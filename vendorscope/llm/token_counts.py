"""Counts the tokens of whole texts with a finite-state transducer compiled from a byte-pair vocabulary.

A transducer reads a piece symbol by symbol.  Every transition carries how the number of
tokens changes, so the sum along the way is the count of what was read so far, however
long the piece is.  A state holds what later merges can depend on: each place from where
a vocabulary entry could still continue, with the token that ends there.  States are
compiled when a text first needs them.

Texts are cut where the splitter of the tokenizer starts afresh whatever came before.
The state map of such a chunk is the same for every entry state, so the maps of a whole
batch compose by one prefix sum of their counts.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vendorscope.llm.tokens import WordReader, tokenizer_file

_ROOT, _NO_TOKEN = 0, -1


class PieceTransducer:
    """Counts the tokens that byte-pair merges make of one piece.

    ``vocabulary`` maps spelled tokens to ids, ``merges`` lists pairs of them, the first to
    merge first.  The compiled states are dropped once there are ``max_states``, which
    costs time but changes no count.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], max_states: int = 150_000):
        self._rank: dict[tuple[int, int], int] = {}
        self._made_of: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            self._rank.setdefault(pair, rank)
            if self._made_of.setdefault(vocabulary[left + right], (rank, *pair)) != (rank, *pair):
                raise ValueError(f"two merges make {left + right!r}")
        # A tree of all tokens that merges can make; each node knows the token that ends there.
        self._children: list[dict[str, int]] = [{}]
        self._token = [_NO_TOKEN]
        for spelled, number in vocabulary.items():
            if len(spelled) == 1 or number in self._made_of:
                self._add(spelled, number)
        self._neighbours: dict[tuple[int, int], bool] = {}
        self._max_states = max_states
        self._restart()

    def _add(self, spelled: str, number: int) -> None:
        node = _ROOT
        for symbol in spelled:
            if symbol not in self._children[node]:
                self._children[node][symbol] = len(self._children)
                self._children.append({})
                self._token.append(_NO_TOKEN)
            node = self._children[node][symbol]
        self._token[node] = number

    def _restart(self) -> None:
        start = ((_ROOT, _NO_TOKEN, 0),)
        self._states = [start]
        self._numbers = {start: 0}
        self._transitions: list[dict[str, tuple[int, int]]] = [{}]

    def count(self, piece: str) -> int:
        """Tokens of a piece, spelled as the vocabulary does."""
        if len(self._states) >= self._max_states:
            self._restart()
        state = total = 0
        for symbol in piece:
            state, change = self._transitions[state].get(symbol) or self._compile(state, symbol)
            total += change
        return total

    def _compile(self, state: int, symbol: str) -> tuple[int, int]:
        """Add the transition of ``state`` on ``symbol``: the next state and the change of the count."""
        reached = [
            (self._children[node][symbol], before, count)
            for node, before, count in self._states[state]
            if symbol in self._children[node]
        ]
        # Exactly one token can end here next to the tokens before it.
        token, change = next(
            (self._token[node], count + 1)
            for node, before, count in reached
            if self._token[node] != _NO_TOKEN and self._may_follow(before, self._token[node])
        )
        open_places = tuple((node, before, count - change) for node, before, count in reached if self._children[node])
        places = (*open_places, (_ROOT, token, 0))
        if places not in self._numbers:
            self._numbers[places] = len(self._states)
            self._states.append(places)
            self._transitions.append({})
        self._transitions[state][symbol] = self._numbers[places], change
        return self._numbers[places], change

    def _may_follow(self, left: int, right: int) -> bool:
        if left == _NO_TOKEN:
            return True
        if (left, right) not in self._neighbours:
            if len(self._neighbours) >= 4 * self._max_states:
                self._neighbours.clear()
            self._neighbours[left, right] = self._stay_apart(left, right)
        return self._neighbours[left, right]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins two tokens while they are being made.

        Takes their merges back, the latest first, and looks at the parts that then touch.
        These would join if their merge came before ``deadline``, when one of them
        is used up.  Of equal merges the left one comes first.
        """
        deadline = len(self._rank) + 1
        while self._rank.get((left, right), deadline) >= deadline:
            left_rank, _, left_end = self._made_of.get(left, (-1, 0, 0))
            right_rank, right_start, _ = self._made_of.get(right, (-1, 0, 0))
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                left, deadline = left_end, left_rank
            else:
                right, deadline = right_start, right_rank + 1
        return False


class TokenCounter(WordReader):
    """Counts the tokens of texts as the tokenizers library gives them, special strings included."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        if model.get("end_of_word_suffix") or model.get("continuing_subword_prefix"):
            raise ValueError("vocabularies that mark the place of a token in its word are not supported")
        self._transducer = PieceTransducer(model["vocab"], [tuple(pair) for pair in model["merges"]])
        super().__init__(path)

    def _read_pieces(self, pieces: list[str]) -> int:
        return sum(map(self._transducer.count, pieces))

    def _read_special(self, number: int) -> int:
        return 1

    def count(self, texts: Iterable[str | None]) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        chunks: list[int] = []
        ends = [0]
        for text in texts:
            chunks.extend(self.read(text))
            ends.append(len(chunks))
        return np.diff(np.concatenate([[0], np.cumsum(chunks, dtype=np.int64)])[ends])


@functools.lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """One counter per Python worker and file, kept between tasks."""
    return TokenCounter(path)


def token_count(text: "str | Column", tokenizer: str) -> Column:
    """Number of tokens of each text, without begin or end tokens; null and empty texts have none."""

    @F.pandas_udf(LongType())
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(token_counter(tokenizer).count(texts))

    return count(text)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
