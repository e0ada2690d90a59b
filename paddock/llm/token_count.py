"""Token counts of whole texts under a published vocabulary.

Words recur, so where a tokenizer splits texts at white space before anything
else, ordinary texts are counted word by word from a bounded memory of words
already encoded; with other tokenizers they are encoded whole.  A huge text is encoded in overlapping chunks with offsets.  Two neighbouring
encodings are spliced at a word inside their overlap at which both start a token and from
which they agree up to the overlap's last full word; where they don't, the
overlap is widened.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HUGE_CHARS = 65_536
OVERLAP_CHARS = 256
REMEMBERED_WORDS = 1_500_000
#: White space on which every word ends for the tokenizer as well.
_BREAK = re.compile(r"[ \t\n\r\f\v]")


@lru_cache(maxsize=2)
def _word_counter(path: str) -> WordCounter:
    """One memory of words per Python worker, kept from task to task."""
    return WordCounter(_tokenizer(path))


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


def counts_by_word(tokenizer) -> bool:
    """Whether the tokenizer drops white space first, so that the tokens of a text are those of its words."""
    probe = "One two  three\tfour\n five"
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str(probe) if tokenizer.pre_tokenizer else [(probe, (0, len(probe)))]
    return not any(_BREAK.search(probe[a:b]) for _, (a, b) in pieces)


class WordCounter:
    """Token counts of texts as the sum over their words, each encoded once while it is remembered."""

    def __init__(self, tokenizer, remember: int = REMEMBERED_WORDS):
        self.tokenizer, self.remember, self.known = tokenizer, remember, {}
        self.by_word = counts_by_word(tokenizer)

    def __call__(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return [len(found) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        split = [text.encode().split() for text in texts]
        fresh = list({w for words in split for w in words}.difference(self.known))
        if len(self.known) + len(fresh) > self.remember:
            self.known = {}
            fresh = list({w for words in split for w in words})
        for i in range(0, len(fresh), 10_000):
            part = fresh[i:i + 10_000]
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.known.update(zip(part, map(len, encoded)))
        count = self.known.__getitem__
        return [sum(map(count, words)) for words in split]


def spliced_count(tokenizer, text: str, chunk: int = HUGE_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of one huge text from overlapping chunks, equal to encoding it whole.

    If no stable boundary lies in an overlap, as in a text without white space,
    the overlap doubles until it covers the chunk, and then the chunk itself.
    """
    def encoded(a: int, b: int):
        return tokenizer.encode(text[a:b], add_special_tokens=False)

    total, start, stop, width = 0, 0, min(len(text), chunk), overlap
    left, skipped = encoded(start, stop), 0
    while stop < len(text):
        space = _BREAK.search(text, max(start, stop - width), stop)
        end = min(len(text), stop + chunk)
        right = encoded(space.start(), end) if space else None
        found = right and _stable_boundary(text, left, start, right, space.start(), stop)
        if found:
            total += found[0] - skipped
            left, start, stop, skipped, width = right, space.start(), end, found[1], overlap
        elif width < stop - start:
            width *= 2
        else:
            stop = min(len(text), start + 2 * (stop - start))
            left = encoded(start, stop)
    return total + len(left) - skipped


def _stable_boundary(text: str, left, left_at: int, right, right_at: int, stop: int) -> tuple[int, int] | None:
    """The token of either encoding at the first word from which both agree up to the last full word."""
    breaks = [m.start() for m in _BREAK.finditer(text, right_at, stop)]
    for place in breaks[:-1]:
        i, j = left.char_to_token(place + 1 - left_at), right.char_to_token(place + 1 - right_at)
        if i is not None and j is not None and _agree(left, i, left_at, right, j, right_at, place + 1, breaks[-1]):
            return i, j
    return None


def _agree(left, i: int, left_at: int, right, j: int, right_at: int, begin: int, end: int) -> bool:
    """Whether tokens from i and j on cover the same characters with the same ids, from ``begin`` to ``end``."""
    if left.token_to_chars(i)[0] + left_at != begin:
        return False
    left_ids, right_ids = left.ids, right.ids
    while i < len(left) and j < len(right):
        (a, b), (c, d) = left.token_to_chars(i), right.token_to_chars(j)
        if a + left_at >= end:
            return c + right_at >= end
        if (a + left_at, b + left_at) != (c + right_at, d + right_at) or left_ids[i] != right_ids[j]:
            return False
        i, j = i + 1, j + 1
    return True


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, without begin, end or added special tokens.

    A null text counts as empty and has 0 tokens.  Strings of special tokens
    inside a text count as the library reads them by default.  ``tokenizer_file``
    must be readable on every executor.  Repeated rows give repeated results;
    other columns are ignored.  Returns (id, n_bytes, n_tokens, over_limit).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, count = _tokenizer(tokenizer_file), _word_counter(tokenizer_file)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                found = count([t if len(t) <= HUGE_CHARS else "" for t in texts])
                found = [spliced_count(tokenizer, t) if len(t) > HUGE_CHARS else n for t, n in zip(texts, found)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                     pa.array(found, pa.int64())], names=["id", "n_bytes", "n_tokens"])

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = slim.mapInArrow(run, f"id {slim.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
