"""Number of word pieces in a text by longest match, without building the pieces.

A trie of the vocabulary carries, for each node, a failure link and the number
of pieces that are complete once matching cannot go on there. A word is then
read once, byte by byte, never going back, and only numbers are added.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.llm.packing import CACHED_WORDS, LONGEST_CACHED, byte_letters
from loam.llm.texts import mapped


class PieceCounter(dict):
    """Pieces per word; a dictionary that counts each word when it is first asked for.

    Pieces that start a word begin with a space in the vocabulary. A word with
    a byte that no piece covers is one unknown piece.
    """

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self.step: dict[int, int] = {}
        self.fail, self.popped = [-1], [0]
        whole, children = [False], [[]]
        for piece in pieces:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self.step:
                    self.step[key] = len(whole)
                    children[node].append((byte, len(whole)))
                    whole.append(False)
                    children.append([])
                node = self.step[key]
            whole[node] = node > 0
        self.fail += [-1] * (len(whole) - 1)
        self.popped += [0] * (len(whole) - 1)
        level = [0]
        while level:
            for node in level:
                for byte, child in children[node]:
                    if whole[child]:
                        self.fail[child], self.popped[child] = 0, 1
                    else:
                        self.fail[child], self.popped[child] = self._fall(node, byte)
            level = [child for node in level for _, child in children[node]]

    def _fall(self, node: int, byte: int) -> tuple[int, int]:
        """Where matching goes on with ``byte`` after failing at ``node``, and the pieces done."""
        count = 0
        while True:
            count += self.popped[node]
            node = self.fail[node]
            if node < 0:
                return -1, 0
            if (found := self.step.get(node << 8 | byte)) is not None:
                return found, count

    def __missing__(self, word: str) -> int:
        n = self.count(b" " + word.encode("utf-8", "replace"))
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = n
        return n

    def count(self, data: bytes) -> int:
        node = total = 0
        for byte in data:
            onward = self.step.get(node << 8 | byte)
            if onward is None:
                onward, done = self._fall(node, byte)
                if onward < 0:
                    return 1
                total += done
            node = onward
        while node > 0:
            total += self.popped[node]
            node = self.fail[node]
        return total if node == 0 else 1


@lru_cache(maxsize=2)
def piece_counter(tokenizer_json: str) -> PieceCounter:
    """One automaton per worker process and vocabulary."""
    letters = byte_letters()
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    return PieceCounter(bytes(letters[c] for c in piece) for piece in vocabulary
                        if all(c in letters for c in piece))


def token_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_tokens.

    Words stand between white space. ``tokenizer_json`` is the content of a
    byte-level tokenizer file, of which the vocabulary is used. Null and empty
    texts have no words. Other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_counter(tokenizer_json)
        for batch in batches:
            words, tokens = [], []
            for text in batch["text"]:
                own = (text.as_py() or "").split()
                words.append(len(own))
                tokens.append(sum([pieces[word] for word in own]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    return mapped(read, count, "doc_id long, n_words long, n_tokens long")
