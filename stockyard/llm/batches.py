"""Words of many texts at once, for Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES = 8 << 20


def text_slices(batch: pa.RecordBatch, text: int = 1, most: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``most`` bytes of text; a longer text is alone in its slice."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0)))
    at = 0
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, end - at)
        at = end


def word_codes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The texts' words in order as numbers of distinct words, where each text's begin (and the
    last ends), and the distinct words.  Null has no words; only A-Z change case."""
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    at = np.asarray(split.offsets).astype(np.int64)
    at -= at[0]
    coded = split.flatten().dictionary_encode()
    codes = np.asarray(coded.indices).astype(np.int64)
    empty = np.asarray(pc.equal(texts, ""))
    if empty.any():  # an empty text splits into one empty word
        codes = np.delete(codes, at[:-1][empty])
        at -= np.concatenate([[0], np.cumsum(empty)])
    return codes, at, coded.dictionary
