"""Token counts of texts under greedy longest-match word pieces, without making the pieces.

The vocabulary becomes a trie whose nodes have failure links: where no child fits the next
byte, the link leads to the node of what remains after the pieces that greedy matching would
cut off, and the node says how many these are.  A word takes steps in proportion to its
length, however its pieces fall.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.batches import text_slices, word_codes


class LongestMatch:
    """Counts the pieces of a word; every byte that occurs must be a piece itself."""

    def __init__(self, pieces: Iterable[bytes]):
        self.child: dict[int, int] = {}  # by node * 256 + byte
        ends, edges = [False], []
        for piece in pieces:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self.child:
                    self.child[key] = len(ends)
                    edges.append((node, byte, len(ends)))
                    ends.append(False)
                node = self.child[key]
            ends[node] = True
        self.link, self.popped = [-1] * len(ends), [0] * len(ends)
        depth = [0] * len(ends)
        for parent, _, node in edges:  # a parent is made before its children
            depth[node] = depth[parent] + 1
        for parent, byte, node in sorted(edges, key=lambda e: depth[e[2]]):
            if ends[node]:
                self.link[node], self.popped[node] = 0, 1
                continue
            count, at = self.popped[parent], self.link[parent]
            while at >= 0 and at << 8 | byte not in self.child:
                count, at = count + self.popped[at], self.link[at]
            if at >= 0:
                self.link[node], self.popped[node] = self.child[at << 8 | byte], count

    def count(self, word: bytes) -> int:
        """The number of pieces; a ValueError if no pieces make up the word."""
        node = total = 0
        for byte in word:
            while (down := self.child.get(node << 8 | byte)) is None:
                total, node = total + self.popped[node], self.link[node]
                if node < 0:
                    raise ValueError(f"no piece begins with byte {byte}")
            node = down
        while node > 0:
            total, node = total + self.popped[node], self.link[node]
        if node < 0:
            raise ValueError("the word ends inside a piece")
        return total


def byte_pieces(ranks: str) -> list[bytes]:
    """The tokens of a file with one base64 token and its rank on each line."""
    with open(ranks, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines]


def count_tokens(docs: DataFrame, ranks: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` for each row of ``docs``.

    A word is matched with a blank before it, as byte-level vocabularies store the beginnings
    of words.  Null and white-space texts have no words and no tokens.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = LongestMatch(byte_pieces(ranks))
        for batch in (part for whole in batches for part in text_slices(whole)):
            codes, at, known = word_codes(batch.column(1), lower=False)
            sizes = np.fromiter((match.count(b" " + w.encode()) for w in known.to_numpy(zero_copy_only=False)),
                                np.int64, len(known))
            upto = np.concatenate([[0], np.cumsum(sizes[codes])])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(at)), pa.array(np.diff(upto[at]))],
                                             ["doc_id", "n_words", "n_tokens"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        count, f"doc_id {kind}, n_words bigint, n_tokens bigint")
