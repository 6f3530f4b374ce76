"""Count greedy WordPiece tokens in linear time, without materializing them.

Longest-match-first tokenization normally backtracks. LinMaxMatch (Song et al., 2021) avoids this:
each node of the vocabulary trie stores the tokens to emit when the next character has no edge
(failure pops) and the node where matching resumes (failure link). Counting only needs the number of
those tokens.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor

from cardlake.llm.batches import TokenizedTexts, make_text_udf

CONTINUATION_PREFIX = "##"

_WORD_START, _INSIDE_WORD, _NO_NODE = 0, 1, -1
_SENTENCEPIECE_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# Unicode punctuation, and every ASCII symbol.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


def read_word_pieces(path: str | Path) -> list[str]:
    """Read a vocabulary in which continuation pieces start with `CONTINUATION_PREFIX`.

    The file either lists one piece per line or is a SentencePiece `.model`. In a model, pieces with
    the word-start marker begin words, the others continue them, and single characters may do both.
    """
    if Path(path).suffix != ".model":
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=str(path))
    pieces = set()
    for piece_id in range(len(model)):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        text = piece.removeprefix(_SENTENCEPIECE_WORD_START)
        if text != piece or len(text) == 1:
            pieces.add(text)
        if text == piece or len(text) == 1:
            pieces.add(CONTINUATION_PREFIX + text)
    return sorted(pieces - {""})


class WordPieceAutomaton:
    """A WordPiece trie with failure links and the number of failure pops for each link."""

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._links = [_NO_NODE] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                if node in terminal_nodes:
                    self._links[node], self._pops[node] = _INSIDE_WORD, 1
                else:
                    self._links[node], self._pops[node] = self._fall_back(
                        parent, character
                    )
                queue.append(node)

    def count(self, word: str) -> int:
        """Count the tokens in a non-empty word, or return 0 if greedy tokenization fails."""
        edges = self._edges
        node = _WORD_START
        n_tokens = 0
        for character in word:
            if (child := edges[node].get(character)) is None:
                child, n_popped = self._fall_back(node, character)
                if child == _NO_NODE:
                    return 0
                n_tokens += n_popped
            node = child
        while node > _INSIDE_WORD:
            node, n_tokens = self._links[node], n_tokens + self._pops[node]
        return n_tokens if node == _INSIDE_WORD else 0

    def _insert(self, piece: str) -> int:
        text = piece.removeprefix(CONTINUATION_PREFIX) or piece
        node = _WORD_START if text == piece else _INSIDE_WORD
        for character in text:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fall_back(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until `character` matches; return the next node and the pop count."""
        n_popped = 0
        while True:
            node, n_popped = self._links[node], n_popped + self._pops[node]
            if node == _NO_NODE:
                return _NO_NODE, 0
            if character in self._edges[node]:
                return self._edges[node][character], n_popped


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add or replace the `n_words`, `n_tokens` and `n_unknown` counts for each `text`.

    Words are split on whitespace, and each punctuation mark is a word. A word that cannot be
    tokenized counts as one unknown token; there is no word length limit. Null and empty texts have
    counts of 0. Rows are processed independently, with no shuffle.
    """
    automaton = WordPieceAutomaton(vocabulary)

    def count_segment(segment: str) -> tuple[int, int, int]:
        token_counts = list(
            map(
                automaton.count,
                [segment] if segment.isalnum() else _WORD_PATTERN.findall(segment),
            )
        )
        n_unknown = token_counts.count(0)
        return len(token_counts), sum(token_counts) + n_unknown, n_unknown

    def count_batch(texts: pa.Array) -> pa.Array:
        segments = TokenizedTexts(texts)
        counts = [
            count_segment(segment)
            for segment in segments.distinct.to_numpy(zero_copy_only=False)
        ]
        totals = [segments.total(column).astype(np.int64) for column in zip(*counts)]
        return pa.StructArray.from_arrays(totals, _COUNT_COLUMNS)

    schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    counts = make_text_udf(count_batch, schema)(make_valid_utf8("text"))
    return docs.withColumns({name: counts[name] for name in _COUNT_COLUMNS})
