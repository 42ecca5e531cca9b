"""Count the tokens of texts of any length with the ``tokenizers`` library.

Texts up to a chunk's length are encoded whole. A longer one is encoded in
chunks that overlap, so that memory stays bounded. Two neighbouring chunks are
spliced at a position in their overlap that is a token edge in both and at
which any encoding of the text has an edge: before a single space, or where a
letter meets a digit or a full-width mark. An overlap without such a position
is widened until it has one.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: No split rule of the usual byte-pair vocabularies joins what stands on both sides of these positions, and no normal form does.
_EDGE = regex.compile(r"(?<=\S)(?= \S)|(?<=\p{L})(?=[0-9、。，！？])")

Spans = tuple[np.ndarray, np.ndarray]


def common_edge(text: str, left: Spans, start: int, right: Spans, middle: int, end: int) -> int | None:
    """The first position from ``middle + 1`` to ``end`` at which ``left`` and ``right`` can be spliced.

    They are the tokens' starts and ends in the chunks that begin at ``start`` and ``middle``.
    """
    for found in _EDGE.finditer(text, middle + 1, end):
        at = found.start()
        if not any(((starts < at - first) & (ends > at - first)).any() for (starts, ends), first in ((left, start), (right, middle))):
            return at
    return None


def count_in_chunks(text: str, encode: Callable[[str], Spans], size: int, overlap: int) -> int:
    """How many tokens ``text`` has, encoding about ``size`` characters at a time."""
    total, counted, start, end = 0, 0, 0, min(size, len(text))  # tokens before `counted` are in the total
    left = encode(text[:end])
    while end < len(text):
        middle = end - overlap
        right = encode(text[middle : end + size])
        cut = common_edge(text, left, start, right, middle, end)
        while cut is None and end < len(text):
            end = min(len(text), end + 2 * (end - middle))
            left, right = encode(text[start:end]), encode(text[middle : end + size])
            cut = common_edge(text, left, start, right, middle, end)
        if cut is None:
            break
        total += int(((left[0] >= counted - start) & (left[0] < cut - start)).sum())
        left, counted, start, end = right, cut, middle, min(len(text), end + size)
    return total + int((left[0] >= counted - start).sum())


def count_tokens(docs: DataFrame, tokenizer_file: str, *, text: str = "text", count: str = "n_tokens", size: int = 1 << 15, overlap: int = 1 << 9) -> DataFrame:
    """``docs`` with the number of tokens of each whole text.

    Counts are those of the tokenizer file without added special tokens;
    special strings inside a text count as the library treats them by default.
    A null or empty text has none. Repeated rows stay repeated, an empty table
    gives an empty result, and an existing column named ``count`` is replaced.
    """
    if not 0 < overlap < size:
        raise ValueError("overlap must be between 0 and size")
    with open(tokenizer_file, encoding="utf-8") as file:
        stored = docs.sparkSession.sparkContext.broadcast(file.read())  # the vocabulary, a few MB

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(stored.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if any(_EDGE.search(t.content) for t in tokenizer.get_added_tokens_decoder().values()):
            raise ValueError("a special token holds a position at which texts are cut")

        def spans(piece: str) -> Spans:
            offsets = np.array(tokenizer.encode(piece, add_special_tokens=False).offsets, dtype=np.int64).reshape(-1, 2)
            return offsets[:, 0], offsets[:, 1]

        for texts in batches:
            lengths = texts.str.len().fillna(0)
            found = np.zeros(len(texts), dtype=np.int64)
            short = np.flatnonzero((lengths > 0) & (lengths <= size))
            for at in range(0, len(short), 32):
                some = short[at : at + 32]
                found[some] = [len(e) for e in tokenizer.encode_batch_fast(texts.iloc[some].tolist(), add_special_tokens=False)]
            for at in np.flatnonzero(lengths > size):
                found[at] = count_in_chunks(texts.iloc[at], spans, size, overlap)
            yield pd.Series(found)

    return docs.withColumn(count, counts(F.col(text)))
