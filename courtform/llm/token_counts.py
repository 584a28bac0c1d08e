"""Count greedy WordPiece tokens in linear time without materializing them.

Longest-match-first tokenization usually rescans a word after every token. The automaton of Song et
al. (2021, "Fast WordPiece Tokenization") reads each character once: when the vocabulary trie has no
matching edge, a failure link skips the tokens that greedy matching would have emitted. In this
implementation, each link stores only the number of those tokens.
"""

from collections import deque
from collections.abc import Collection
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from courtform.llm.batches import map_words, python_values
from courtform.llm.corpus import valid_utf8_text, unused_column_name

CONTINUATION = "##"

_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
# Split on whitespace and treat each punctuation mark or ASCII symbol as a separate word.
_WORD_PATTERN = r"[^\s\p{P}!-/:-@\[-`{-~]+|\S"


def read_word_pieces(path: str) -> list[str]:
    """Load a WordPiece vocabulary from a file of one piece per line or a SentencePiece ``.model``.

    For a model, pieces with the word-start marker become word-initial pieces and the rest become
    continuation pieces. Single characters are used as both.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    vocab = set()
    for id_ in range(len(model)):
        piece = model.id_to_piece(id_)
        stripped = piece.removeprefix("▁")
        is_special = (
            model.is_control(id_) or model.is_unknown(id_) or model.is_byte(id_)
        )
        if (
            is_special
            or not stripped
            or "▁" in stripped
            or stripped.startswith(CONTINUATION)
        ):
            continue
        if stripped != piece or len(stripped) == 1:
            vocab.add(stripped)
        if stripped == piece:
            vocab.add(CONTINUATION + stripped)
    return sorted(vocab)


class WordPieceAutomaton:
    """A trie of word-initial and continuation pieces, with failure links and failure pop counts."""

    _START, _CONTINUE, _STUCK = 0, 1, -1

    def __init__(self, vocab: Collection[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocab}
        self._fail = [self._STUCK] * len(self._edges)
        self._popped = [0] * len(self._edges)

        queue = deque([self._START, self._CONTINUE])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._fail[node], self._popped[node] = self._CONTINUE, 1
                    continue
                link = self._fail[parent]
                pop_count = self._popped[parent]
                while link != self._STUCK and character not in self._edges[link]:
                    link, pop_count = self._fail[link], pop_count + self._popped[link]
                if link != self._STUCK:
                    self._fail[node], self._popped[node] = (
                        self._edges[link][character],
                        pop_count,
                    )

    def count(self, word: str) -> int:
        """Return the number of tokens in ``word``, or 0 if greedy matching fails."""
        edges = self._edges
        fail = self._fail
        pop_counts = self._popped
        node, num_tokens = self._START, 0
        for character in word:
            while character not in edges[node]:
                node, num_tokens = fail[node], num_tokens + pop_counts[node]
                if node == self._STUCK:
                    return 0
            node = edges[node][character]
        while node not in (self._CONTINUE, self._STUCK):
            node, num_tokens = fail[node], num_tokens + pop_counts[node]
        return num_tokens if node == self._CONTINUE else 0

    def _insert(self, piece: str) -> int:
        stripped = piece.removeprefix(CONTINUATION) or piece
        node = self._START if stripped == piece else self._CONTINUE
        for character in stripped:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node


def count_tokens(documents: DataFrame, vocab: Collection[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``, computed over each row's full text.

    A word that cannot be tokenized with ``vocab`` counts as one unknown token. Words are never
    truncated, and matching is case-sensitive. Null or empty text gives counts of 0. Rows are
    processed independently, without a shuffle. Existing columns with the three output names are
    overwritten. Empty input produces empty output.
    """
    automaton = WordPieceAutomaton(vocab)
    word_regex = regex.compile(_WORD_PATTERN)

    def count_tokens_per_word(chunks: pa.Array) -> pa.Array:
        count = automaton.count
        find_words = word_regex.findall
        counts = [
            list(map(count, find_words(chunk))) for chunk in python_values(chunks)
        ]
        return pa.array(counts, pa.large_list(pa.int32()))

    @arrow_udf(", ".join(f"{name} long" for name in _COUNT_COLUMNS))
    def count_tokens_per_text(texts: pa.Array) -> pa.Array:
        tokens_per_word = map_words(texts, count_tokens_per_word)
        offsets = tokens_per_word.offsets.to_numpy()
        counts = tokens_per_word.values.to_numpy()
        num_known, num_unknown = (
            np.diff(np.r_[0, n.cumsum()][offsets]) for n in (counts, counts == 0)
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), num_known + num_unknown, num_unknown], _COUNT_COLUMNS
        )

    counts_col = unused_column_name(documents, "counted")
    output_cols = {name: col(counts_col)[name] for name in _COUNT_COLUMNS}
    with_counts = documents.withColumn(
        counts_col, count_tokens_per_text(valid_utf8_text())
    )
    return with_counts.withColumns(output_cols).drop(counts_col)
