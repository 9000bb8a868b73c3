"""Token counts of whole texts, equal to what the tokenizer library returns for each text at once.

No token spans white space under the tokenizers this module accepts (white
space is dropped before merging), so a text's count is the sum over its words,
and each distinct word is encoded once per worker. A huge text is encoded in
overlapping chunks with offsets instead: two neighbouring chunks are spliced
where both start a token right after white space, a boundary that holds
whatever lies further left. Where an overlap has no such place it is widened,
at worst to the rest of the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforest.llm.corpus import read_documents, text_slices

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
#: Distinct words a worker remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 500_000
WORDS_AT_ONCE = 500
CONTEXT_TOKENS = 2048

_SPACED_WORD = re.compile(r"[^ \t-\r]+")
_SPACE = frozenset(" \t\n\v\f\r")


def load_tokenizer(definition: str):
    """A tokenizer from its JSON definition, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_in_chunks(text: str, tokenizer, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of one huge text, from overlapping chunks.

    ``start`` is always a stable boundary, so every token of the current chunk
    that begins before the splice is a token of the whole text.
    """
    total, start = 0, 0
    while True:
        cut, width = start + chunk, overlap
        while True:
            end = min(len(text), cut + width)
            left = _token_starts(text, start, end, tokenizer)
            if end == len(text):
                return total + len(left)
            right = set(_token_starts(text, cut, end, tokenizer))
            splice = next((p for p in left if p > cut and p in right and text[p - 1] in _SPACE), None)
            if splice is not None:
                break
            width *= 2
        total += sum(1 for p in left if p < splice)
        start = splice


def _token_starts(text: str, start: int, end: int, tokenizer) -> list[int]:
    return [start + a for a, _ in tokenizer.encode(text[start:end], add_special_tokens=False).offsets]


class TokenCounter:
    """Counts tokens of texts; remembers the counts of the words it has met."""

    def __init__(self, definition: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.tokenizer = load_tokenizer(definition)
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] = {}

    def counts(self, texts: list[str | None]) -> list[int]:
        huge = {i for i, text in enumerate(texts) if text and len(text) > self.chunk}
        words = [[] if i in huge else _SPACED_WORD.findall(text or "") for i, text in enumerate(texts)]
        self._learn(set(chain.from_iterable(words)))
        return [
            count_in_chunks(texts[i], self.tokenizer, self.chunk, self.overlap)
            if i in huge
            else sum(map(self.known.__getitem__, own))
            for i, own in enumerate(words)
        ]

    def _learn(self, words: set[str]) -> None:
        """Encode unknown words many at a time, with a space between them."""
        new = list(words.difference(self.known))
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = list(words)
        for at in range(0, len(new), WORDS_AT_ONCE):
            part = new[at : at + WORDS_AT_ONCE]
            tokens = self.tokenizer.encode(" ".join(part), add_special_tokens=False).offsets
            starts = np.fromiter((start for start, _ in tokens), np.int64, len(tokens))
            ends = np.fromiter((len(word) + 1 for word in part), np.int64, len(part)).cumsum()
            self.known.update(zip(part, np.diff(np.searchsorted(starts, ends), prepend=0).tolist(), strict=True))


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """Per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    A null text counts as empty (0, 0). Repeated rows are counted each; other
    columns are ignored. ``tokenizer_file`` is a tokenizer definition (JSON)
    that drops white space; it is read once, by the caller's process.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(definition.value, chunk, overlap)
        for batch in batches:
            for part in text_slices(batch, 2):
                counts = pa.array(counter.counts(part.column(2).to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns[:2], counts], ["id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), n_bytes.alias("n_bytes"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds the context length."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counted = count_tokens(read_documents(spark, root), os.path.join(folder, "word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
