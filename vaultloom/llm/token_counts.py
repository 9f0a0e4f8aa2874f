"""Count greedy longest-match WordPiece tokens in linear time, without materializing the tokens.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021), but stores only the
length of each node's list of failure pops.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from vaultloom.llm.arrays import row_sums, to_struct_array
from vaultloom.llm.frames import apply_text_udf, make_text_udf
from vaultloom.llm.words import NON_SPACE, TokenizedTexts

CONTINUATION_PREFIX = "##"

# As in BERT, split on whitespace and treat each punctuation mark as a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = rf"[{_PUNCTUATION}]|[^{_PUNCTUATION}\p{{White_Space}}]+"
_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_DEAD_END = -1
_WORD_CACHE_SIZE = 1 << 18


def load_word_piece_vocabulary(path: str) -> list[str]:
    """Load a local SentencePiece model's vocabulary in WordPiece format, excluding special tokens."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in special_checks)
    ]
    word_pieces = (
        piece[1:] if piece.startswith("▁") else CONTINUATION_PREFIX + piece
        for piece in pieces
    )
    return list(
        dict.fromkeys(piece for piece in word_pieces if piece and "▁" not in piece)
    )


def build_automaton(
    vocabulary: Iterable[str],
) -> tuple[list[dict[str, int]], list[int], list[int]]:
    """Build the vocabulary trie and return each node's edges, failure link and failure pop count.

    When no edge matches the next character, greedy matching would emit the popped tokens and follow
    the failure link to the node for the remaining suffix.
    """
    edges: list[dict[str, int]] = [{}, {}]
    terminal_nodes = set()
    for piece in vocabulary:
        node = (
            _CONTINUATION_ROOT if piece.startswith(CONTINUATION_PREFIX) else _WORD_ROOT
        )
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            node = edges[node].setdefault(character, len(edges))
            if node == len(edges):
                edges.append({})
        terminal_nodes.add(node)

    failure_links = [_DEAD_END] * len(edges)
    pop_counts = [0] * len(edges)
    queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
    while queue:
        parent = queue.popleft()
        for character, node in edges[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = _CONTINUATION_ROOT, 1
                continue
            link = failure_links[parent]
            pop_count = pop_counts[parent]
            while link != _DEAD_END and character not in edges[link]:
                link, pop_count = failure_links[link], pop_count + pop_counts[link]
            if link != _DEAD_END:
                failure_links[node], pop_counts[node] = (
                    edges[link][character],
                    pop_count,
                )
    return edges, failure_links, pop_counts


def count_pieces(
    word: str,
    edges: list[dict[str, int]],
    failure_links: list[int],
    pop_counts: list[int],
) -> int:
    """Return the number of pieces in a word, or zero if greedy matching cannot tokenize it."""
    node, count = _WORD_ROOT, 0
    for character in word:
        while character not in edges[node]:
            node, count = failure_links[node], count + pop_counts[node]
            if node == _DEAD_END:
                return 0
        node = edges[node][character]
    while node != _CONTINUATION_ROOT:
        node, count = failure_links[node], count + pop_counts[node]
        if node == _DEAD_END:
            return 0
    return count


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row, without a shuffle.

    Continuation pieces start with ``##`` in ``vocabulary``. Matching is case-sensitive and word length
    is unlimited. A word that cannot be tokenized counts as one unknown token. Null or blank text yields
    zero counts. Each row is counted independently, including duplicates and rows with a null ``doc_id``.
    """
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(
        build_automaton(vocabulary)
    )

    def make_counter() -> Callable[[pa.Array], pa.Array]:
        split_words = regex.compile(_WORD_PATTERN).findall
        automaton = broadcast_automaton.value

        @lru_cache(_WORD_CACHE_SIZE)
        def count_chunk(chunk: bytes) -> tuple[int, int, int]:
            counts = [
                count_pieces(word, *automaton)
                for word in split_words(chunk.decode(errors="replace"))
            ]
            n_unknown = counts.count(0)
            return len(counts), sum(counts) + n_unknown, n_unknown

        def count_batch(texts: pa.Array) -> pa.Array:
            chunks = TokenizedTexts(texts, NON_SPACE)
            unique_chunks, indices = chunks.distinct()
            chunk_counts = np.array(
                list(map(count_chunk, unique_chunks)), np.int64
            ).reshape(-1, 3)
            n_words, n_tokens, n_unknown = row_sums(
                chunk_counts[indices], chunks.offsets
            ).T
            return to_struct_array(
                n_words=n_words, n_tokens=n_tokens, n_unknown=n_unknown
            )

        return count_batch

    return apply_text_udf(
        docs,
        make_text_udf(
            make_counter, "n_words BIGINT, n_tokens BIGINT, n_unknown BIGINT"
        ),
    )
