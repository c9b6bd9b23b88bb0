"""Best-fit packing of tokenized documents into sequences of a fixed length.

Documents become pieces of at most one sequence length.  The pieces are dealt to packing
groups, and each group is packed online in bounded space: a fixed number of bins is open,
a bitset says which amounts of free space they have, a piece goes where it leaves the
least, and when a new bin is needed with all open, the fullest closes.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.batches import text_slices
from stockyard.session import scratch_dir

# A blank here, inside white space, may belong to a token with its neighbours.
INNER_BLANK = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ] ([\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]|$)"
# How byte-level vocabularies of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A text that says this gets the one id after the vocabulary's last, as public tokenizers give it.
END_OF_TEXT = "<|endoftext|>"
PIECES = "doc_id {id}, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"


class WordTokenizer:
    """Token ids of many texts by a byte-level vocabulary, each distinct word done once.

    ``ranks`` is a file with one base64 token and its rank on each line.  Such a tokenizer
    begins a new token at every blank after a non-blank, so a text's ids are those of its
    words, each with the blank before it.  Texts with a blank inside longer white space, or
    with the token that ends a text, are encoded whole.  The word cache is emptied when full, which costs time only.
    """

    def __init__(self, ranks: str, cache_size: int = 1_000_000):
        import tiktoken

        with open(ranks, "rb") as lines:
            tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={END_OF_TEXT: len(tokens)})
        self.cache: dict[str, bytes] = {}
        self.cache_size = cache_size

    def _word_ids(self, words: pa.Array) -> list[bytes]:
        """The ids of each word with a blank before it."""
        names = words.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.cache.get, names))
        missing = [i for i, x in enumerate(found) if x is None]
        letters = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        if len(self.cache) + len(missing) > self.cache_size:
            self.cache.clear()
        one, any_ = self.encoding._encode_single_piece, self.encoding.encode_ordinary  # a word of letters isn't split
        for i in missing:
            name = names[i]
            ids = (one if letters[i] else any_)(" " + name)
            found[i] = self.cache[name] = array("i", ids).tobytes()
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's begin (and the last ends)."""
        whole = pc.or_(pc.match_substring_regex(texts, INNER_BLANK), pc.match_substring(texts, END_OF_TEXT))
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        first = np.asarray(split.offsets)[:-1] - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        heads = pc.if_else(whole, texts, pc.list_element(split, 0)).to_pylist()
        parts = self._word_ids(coded.dictionary)
        codes = np.array(coded.indices)
        codes[first] = len(parts) + np.arange(len(texts))
        parts += [array("i", self.encoding.encode(x, allowed_special="all")).tobytes() for x in heads]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        ids, begins = np.frombuffer(b"".join(parts), np.int32), np.cumsum(sizes) - sizes
        n = sizes[codes]
        ends = np.cumsum(n)
        total = int(ends[-1]) if len(n) else 0
        flat = ids[np.repeat(begins[codes] - (ends - n), n) + np.arange(total)]
        return flat, np.append((ends - n)[first], total)


def token_pieces(docs: DataFrame, ranks: str, length: int = 1024, end_id: int = 2, text: str = "text",
                 doc_id: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Each document's ids and ``end_id``, cut if they are more than ``length``.

    All pieces but a document's first are full.  Null is the empty text, whose only id is
    ``end_id``.  ``ids_crc32`` is taken over little-endian unsigned 32-bit ids; ``ids`` is null
    unless ``with_ids``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(ranks)
        for batch in (part for whole in batches for part in text_slices(whole)):
            flat, at = words.encode(pc.fill_null(batch.column(1), ""))
            rows, ids = [], []
            for doc, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                own = np.append(flat[a:b], np.int32(end_id))
                edges = [0, *range(len(own) % length or length, len(own) + 1, length)]
                for k, (i, j) in enumerate(zip(edges[:-1], edges[1:])):
                    rows.append((doc, k, i, j - i, zlib.crc32(own[i:j])))
                    ids.append(own[i:j] if with_ids else None)
            table = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(table[0])), pa.array(table[1].astype(np.int32)),
                                              *map(pa.array, table[2:]), pa.array(ids, pa.list_(pa.int32()))],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    schema = PIECES.format(id=docs.schema[doc_id].dataType.simpleString())
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, schema)


class OpenBins:
    """The open bins of one packing group; ``place`` gives a piece's bin and its place there."""

    def __init__(self, length: int, most: int):
        self.length, self.most, self.count, self.made = length, most, 0, 0
        self.with_free: list[list[int]] = [[] for _ in range(length + 1)]
        self.free = 0  # bit f: some open bin has f places left

    def _take(self, free: int) -> int:
        stack = self.with_free[free]
        found = stack.pop()
        if not stack:
            self.free ^= 1 << free
        self.count -= 1
        return found

    def place(self, size: int) -> tuple[int, int]:
        fitting = self.free >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            at = self._take(free)
        else:
            if self.count == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            at, free = self.made, self.length
            self.made += 1
        left = free - size
        if left:
            self.with_free[left].append(at)
            self.free |= 1 << left
            self.count += 1
        return at, self.length - free


def pack(pieces: DataFrame, length: int = 1024, open_bins: int = 250_000, group_pieces: int = 250_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences hold at most ``length`` tokens.

    Every sequence is filled without gaps from 0.  A group has about ``group_pieces`` pieces,
    so the sequences left part-filled at its end are few among its own, and memory is bounded
    by the open bins.  Long pieces come first, which leaves the short ones to fill the gaps; the
    order is fixed, so a repeated task packs alike.  With far fewer open bins than pieces in a
    group, bins would close before the short pieces come: shuffle the pieces instead.
    """
    spark = pieces.sparkSession
    at = f"{scratch_dir(spark, 'pack')}/pieces"
    pieces.write.parquet(at)
    pieces = spark.read.parquet(at)
    groups = -(-pieces.count() // group_pieces) or 1

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, base = OpenBins(length, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = np.array([bins.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(placed[:, 0] + base), pa.array(placed[:, 1])],
                                             [*batch.schema.names, "sequence_id", "offset"])

    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.repartition(groups, order).sortWithinPartitions(F.desc("length"), order, "doc_id", "piece")
            .mapInArrow(fill, f"{schema}, sequence_id bigint, offset bigint"))
