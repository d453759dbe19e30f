"""Token counting with a unigram model, using a trie to memoize Viterbi scores.

The best segmentation of a prefix does not depend on what follows it, so the distinct pre-tokens
of each partition are inserted into a trie. Each node's forward score is computed once, on creation,
and a pre-token's terminal node stores its token count. A text's count is the sum over its
pre-tokens. Building a trie per task is cheaper than shuffling words to share one.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from stocktrace.llm.core.arrays import sum_segments
from stocktrace.llm.core.batches import Columns, map_partitions, slice_text_batches
from stocktrace.llm.core.documents import select_keyed_texts
from stocktrace.llm.core.words import SPACE, flatten_texts, to_binary_array

_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces and their natural log probabilities.

    A piece must not contain a newline, or a space after a non-space character, because
    pre-tokenization splits the text at those positions.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = True
    """If true, an unknown character counts as one token per UTF-8 byte, otherwise as one token."""

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """The pieces of a SentencePiece model file. Its normalisation rules are not applied.

        A unigram model has probabilities. A BPE model only ranks its pieces, so they get those
        of Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        piece_ids = range(model.vocab_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * harmonic)
                for rank, piece in enumerate(scores, 1)
            }
        return cls(scores, any(map(model.is_byte, piece_ids)))


class PrefixTrie:
    """Character trie of pre-tokens that caches the best score and token count of each prefix."""

    def __init__(self, vocabulary: Vocabulary):
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown = min(vocabulary.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        # Index every suffix of each piece so the backward search can stop early.
        suffixes = (
            piece[start:]
            for piece in vocabulary.scores
            for start in range(1, len(piece))
        )
        self._endings = {**dict.fromkeys(suffixes, -math.inf), **vocabulary.scores}
        self.clear()

    def __len__(self) -> int:
        return len(self.scores)

    def clear(self) -> None:
        """Remove all nodes except the root."""
        self._children: dict[int, int] = {}
        self.scores = array("d", [0.0])
        self.counts = array("q", [0])

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token and return its terminal node. Only new nodes are scored."""
        children = self._children
        suffixes = self._endings
        scores = self.scores
        counts = self.counts
        node, path = 0, [0]
        for end, char in enumerate(pre_token, 1):
            edge = node << 21 | ord(char)
            if (child := children.get(edge)) is None:
                best_score, count = -math.inf, 0
                if suffixes.get(char, best_score) == best_score:
                    n_tokens = (
                        len(char.encode(errors="replace")) if self._byte_fallback else 1
                    )
                    best_score = scores[node] + self._unknown
                    count = counts[node] + n_tokens
                for start in range(end - 1, -1, -1):
                    if (piece_score := suffixes.get(pre_token[start:end])) is None:
                        break
                    if (score := scores[path[start]] + piece_score) >= best_score:
                        best_score, count = score, counts[path[start]] + 1
                child = children[edge] = len(scores)
                scores.append(best_score)
                counts.append(count)
            path.append(node := child)
        return node


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, max_nodes: int = 600_000
) -> DataFrame:
    """Compute ``n_tokens`` and natural ``log_probability`` for each text's best segmentation.

    Also returns ``doc_id``, ``n_bytes`` and ``n_pre_tokens``. A space is prepended to each text.
    Ties between equally probable segmentations are broken by the longest final piece. The trie is
    reset once it exceeds ``max_nodes``, which bounds memory without affecting results.

    Null and empty texts have zero tokens. Texts and pre-tokens are never truncated. Rows are
    counted independently, even if they share an id. Empty input returns no rows.
    """
    return map_partitions(
        select_keyed_texts(docs).drop("version"),
        partial(_count_batch_tokens, vocabulary=vocabulary, max_nodes=max_nodes),
        "doc_id long, n_bytes long, n_pre_tokens long, n_tokens long, log_probability double",
    )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before runs of spaces and around newlines. Return pre-tokens and per-text counts."""
    buffer, offsets = flatten_texts(
        pc.replace_substring(texts, _SPACE_MARK, " "), prefix=b" "
    )
    data = np.frombuffer(buffer, np.uint8)
    is_space = data == SPACE
    is_newline = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (is_space[1:] & ~is_space[:-1]) | is_newline[1:] | is_newline[:-1]
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return to_binary_array(data, bounds), np.diff(np.searchsorted(bounds, offsets))


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, max_nodes: int
) -> Iterator[Columns]:
    trie = PrefixTrie(vocabulary)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        if len(trie) > max_nodes:
            trie.clear()
        pre_tokens, lengths = _pre_tokenize(batch["text"])
        encoded = pre_tokens.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        terminal_nodes = (
            trie.insert(raw.decode(errors="surrogateescape")) for raw in distinct
        )
        nodes = np.fromiter(terminal_nodes, np.int64)[encoded.indices.to_numpy()]
        sums = (
            sum_segments(np.array(arr)[nodes], lengths)
            for arr in (trie.counts, trie.scores)
        )
        n_bytes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield [
            batch["doc_id"],
            n_bytes,
            *(np.where(n_bytes, arr, 0) for arr in (lengths, *sums)),
        ]
