"""Byte-level byte-pair encoding and decoding with a pair occurrence index.

Encoding gathers the distinct pieces of a batch of texts and merges all of them
together: an index keeps, for each mergeable pair, every position where it
stands. Active ranks are applied in ascending order, each to all its positions
at once, and the pairs that a merge creates go to the lists of their ranks.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforest.llm.corpus import read_documents, text_slices

#: How byte-level vocabularies split text before merging (the published GPT-2 pattern).
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode white space, spelled out because ``re`` also takes the separators U+001C to U+001F for it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Cuts only between a visible character and white space or before the last white space of a run, where SPLIT cuts too.
COARSE = re.compile(f"[{_SPACE}]?[^{_SPACE}]+|[{_SPACE}]+(?=[{_SPACE}][^{_SPACE}])|[{_SPACE}]+")
#: Pieces a worker remembers before it starts afresh; bounds its memory.
REMEMBERED_PIECES = 300_000
#: Text encoded together.
SLICE_BYTES = 2_000_000
#: Ranks whose lists are sorted together.
RANKS_AT_ONCE = 128
#: Stands between pieces; no UTF-8 text has this byte.
_END = b"\xff"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Merge ranks, byte ids and special strings of a byte-level tokenizer definition (JSON)."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters, ids = byte_letters(), model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        self.bytes_of = [b""] * (1 + max(chain(ids.values(), self.special.values())))
        for token, i in ids.items():
            if token not in self.special:
                self.bytes_of[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.byte_ids = np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int32)
        self.byte_ids[_END[0]] = -1

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.left, self.right, self.joined = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64).T
        made_at = np.full(len(self.bytes_of), -1)
        made_at[self.joined] = np.arange(len(merges))
        if (np.maximum(made_at[self.left], made_at[self.right]) >= np.arange(len(merges))).any():
            raise ValueError("a merge uses a token that only a later merge makes; ranks can't be applied in one ascending sweep")
        keys = self.left * len(self.bytes_of) + self.right
        self.rank_order = np.argsort(keys)
        self.keys = keys[self.rank_order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, -1 where there is none."""
        wanted = left.astype(np.int64) * len(self.bytes_of) + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.rank_order[at], -1)


class PairIndex:
    """For each rank, the positions where its pair stands. Lists are kept in groups
    of neighbouring ranks; a group is sorted when the sweep reaches it."""

    def __init__(self, ranks: int):
        self.groups: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(ranks // RANKS_AT_ONCE + 1)]

    def add(self, places: np.ndarray, ranks: np.ndarray) -> None:
        known = ranks >= 0
        places, ranks = places[known], ranks[known]
        if not len(places):
            return
        group = ranks // RANKS_AT_ONCE
        order = np.argsort(group, kind="stable")
        found, starts = np.unique(group[order], return_index=True)
        for g, part in zip(found.tolist(), np.split(order, starts[1:]), strict=True):
            self.groups[g].append((places[part], ranks[part]))

    def take(self, group: int) -> dict[int, list[np.ndarray]]:
        """The group's lists by rank."""
        held, self.groups[group] = self.groups[group], []
        if not held:
            return {}
        places, ranks = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(ranks, kind="stable")
        found, starts = np.unique(ranks[order], return_index=True)
        return {r: [places[part]] for r, part in zip(found.tolist(), np.split(order, starts[1:]), strict=True)}


def merge_pieces(data: bytes, vocab: Vocabulary) -> np.ndarray:
    """Token ids of all pieces in ``data``, which ends each piece with ``_END``.

    The result has one entry for each byte: a token's id where it starts, -1 at
    an end mark, -2 elsewhere.
    """
    symbol = np.concatenate([[-1], vocab.byte_ids[np.frombuffer(data, np.uint8)]]).astype(np.int32)
    after, before = np.arange(1, len(symbol) + 1), np.arange(-1, len(symbol) - 1)
    index = PairIndex(len(vocab.joined))
    index.add(np.arange(len(symbol) - 1), vocab.ranks(symbol[:-1], symbol[1:]))
    for group in range(len(index.groups)):
        lists = index.take(group)
        later: list[tuple[np.ndarray, np.ndarray]] = []
        for rank in range(group * RANKS_AT_ONCE, (group + 1) * RANKS_AT_ONCE):
            if rank not in lists:
                continue
            left, right = vocab.left[rank], vocab.right[rank]
            at = np.sort(np.concatenate(lists.pop(rank)))
            at = at[np.diff(at, prepend=-1) > 0]
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if left == right and len(at) > 1:  # in a run such as aaa the first pair wins
                starts = np.concatenate([[True], after[at[:-1]] != at[1:]])
                run_start = np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            if not len(at):
                continue
            taken = after[at]
            end = after[taken]
            symbol[at], symbol[taken] = vocab.joined[rank], -2
            after[at], before[end] = end, at
            places = np.concatenate([before[at], at])
            ranks = vocab.ranks(symbol[places], symbol[after[places]])
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            near = ranks < (group + 1) * RANKS_AT_ONCE
            for r, place in zip(ranks[near].tolist(), places[near], strict=True):
                lists.setdefault(r, []).append(place[None])
            later.append((places[~near], ranks[~near]))
        if later:
            index.add(*(np.concatenate(x) for x in zip(*later, strict=True)))
    return symbol[1:]


class Encoder:
    """Encodes texts; remembers the ids of pieces it has met."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.split = regex.compile(SPLIT)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocab.special)) + ")") if vocab.special else None
        self._forget()

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's ids start and end."""
        cut = [self._pieces(text or "") for text in texts]
        self._learn(set(chain.from_iterable(cut)))
        numbers = np.fromiter(map(self.number.__getitem__, chain.from_iterable(cut)), np.int64)
        lengths = np.diff(self.starts)[numbers]
        ends = np.concatenate([[0], lengths.cumsum()])
        within = np.arange(ends[-1]) - np.repeat(ends[:-1], lengths)
        text_ends = np.fromiter(chain([0], map(len, cut)), np.int64).cumsum()
        return self.ids[np.repeat(self.starts[numbers], lengths) + within], ends[text_ends]

    def _forget(self) -> None:
        self.number = {s: n for n, s in enumerate(self.vocab.special)}
        self.ids = np.array(list(self.vocab.special.values()), np.int32)
        self.starts = np.arange(len(self.ids) + 1)

    def _pieces(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return COARSE.findall(text)
        parts = self.special.split(text)
        return list(chain.from_iterable([p] if p in self.vocab.special else COARSE.findall(p) for p in parts))

    def _learn(self, pieces: set[str]) -> None:
        new = pieces.difference(self.number)
        if len(self.number) + len(new) > REMEMBERED_PIECES:
            self._forget()
            new = pieces.difference(self.number)
        if not new:
            return
        parts = [self._parts(piece) for piece in new]
        symbols = merge_pieces(_END.join(parts) + _END, self.vocab)
        piece_starts = np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts)).cumsum()
        tokens = np.concatenate([[0], (symbols >= 0).cumsum()])[piece_starts]
        self.number.update(zip(new, count(len(self.starts) - 1)))
        self.starts = np.concatenate([self.starts, len(self.ids) + tokens])
        self.ids = np.concatenate([self.ids, symbols[symbols >= 0]])

    def _parts(self, piece: str) -> bytes:
        if piece.isalpha() or piece[0] == " " and piece[1:].isalpha():
            return piece.encode()
        return _END.join(part.encode() for part in self.split.findall(piece))


def _definition(spark: SparkSession, vocab_file: str):
    with open(vocab_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, vocab_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id and ``ids``, the token ids of its whole text.

    Special strings of the vocabulary inside a text become their special token.
    A null text counts as empty (no ids). Repeated rows are encoded each; other
    columns are ignored.
    """
    definition = _definition(docs.sparkSession, vocab_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(definition.value))
        for batch in batches:
            for part in text_slices(batch, 1, SLICE_BYTES):
                ids, ends = encoder.encode(part.column(1).to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, vocab_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Per row: its id, the ids, and ``text``, the text that they stand for.

    Special tokens give their string. Bytes that are no valid UTF-8 become
    U+FFFD; null ids give an empty text.
    """
    definition = _definition(encoded.sparkSession, vocab_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = Vocabulary(definition.value).bytes_of
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                joined = (b"".join(map(bytes_of.__getitem__, ids or ())) for ids in part.column(1).to_pylist())
                texts = pa.array((b.decode("utf-8", errors="replace") for b in joined), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["id", "ids", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {id_type}, ids array<int>, text string").withColumnRenamed("id", id_col)


def encoded_digests(docs: DataFrame, vocab_file: str) -> DataFrame:
    """Per document: token count and SHA-256 of its ids and of the text they decode to."""
    coded = decode_documents(encode_documents(docs, vocab_file), vocab_file)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_encodings(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoded_digests(read_documents(spark, root), os.path.join(folder, "byte_bpe_50k.json"))
