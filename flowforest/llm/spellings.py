"""Rare spellings of frequent words, found with pivotal letter pairs.

Two words that differ by one letter still share one of any two letter pairs of
either word that don't overlap, at most one place further on. So each word
names two such pairs, its pivots, chosen as rare as possible by dynamic
programming over its rarest pairs, the prefix. One of two near words finds a
pivot of the other in its own prefix. Pairs are looked up together with their
place and the word's length, which leave five possibilities, and every pair of
words that is left is compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A letter of a word, and the letters that are folded.
LETTERS, UPPER = r"[A-Za-zÀ-ÿ]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: How much more frequent a word must be than its misspelling.
TIMES = 10
#: Letter pairs are counted in so many slots, whatever the alphabet. Shared slots only change which pairs are preferred.
SLOTS = 1 << 16
#: Change of place and length from a word's letter pair to the same pair in a word one letter longer, shorter or as long.
SHIFTS = [(0, 0), (0, 1), (1, 1), (0, -1), (-1, -1)]


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words that are long and frequent enough."""
    runs = F.regexp_extract_all(text_col, F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0))
    as_written = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    words = as_written.groupBy(F.translate("run", UPPER, UPPER.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= least_count)


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.int64(0x9E3779B1) >> np.int64(15)) % SLOTS


def letter_pairs(word: str) -> np.ndarray:
    """A number for each two neighbouring letters."""
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.int64)
    return letters[:-1] << 21 | letters[1:]


def letter_parity(word: str) -> int:
    """A bit for each letter that occurs an odd number of times. One changed letter changes two bits at most."""
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return int(np.bitwise_xor.reduce(np.uint64(1) << letters * np.uint64(37) % np.uint64(63)))


def pivots_and_prefix(word: str, ranks: np.ndarray) -> tuple[list[tuple[int, int]], list[tuple[int, int]], int]:
    """Two pairs that don't overlap, the rarest three or more pairs, both as (pair, place), and the last one's order.

    Of any three places two don't overlap. Pairs equal to the third belong to the
    prefix too, so that a pair is in it wherever it stands.
    """
    pairs = letter_pairs(word)
    order = ranks[_slot(pairs)] << 42 | pairs
    last = int(np.partition(order, 2)[2])
    prefix = [(int(order[at]), int(at)) for at in np.flatnonzero(order <= last)]
    rarest, best, waiting = None, None, []
    for pair, at in prefix:  # by place: the best two so far, from this pair and the rarest that ends before it
        while waiting and waiting[0][1] <= at - 2:
            rarest = min(filter(None, (rarest, waiting.pop(0))))
        if rarest and (best is None or (rarest[0] >> 42) + (pair >> 42) < best[0]):
            best = ((rarest[0] >> 42) + (pair >> 42), [rarest, (pair, at)])
        waiting.append((pair, at))
    return best[1], prefix, last


def _letter_pair_ranks(words: DataFrame) -> np.ndarray:
    """For each slot its rank by the number of letter pairs in it, the rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for word in batch.column(0).to_pylist():
                np.add.at(total, _slot(letter_pairs(word)), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    counts = np.zeros(SLOTS, np.int64)
    for row in words.select("word").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        counts[row["slot"]] = row["n"]
    ranks = np.empty(SLOTS, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(SLOTS)
    return ranks


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``other`` and ``other_n`` for any two words that one inserted, deleted or replaced letter parts.

    ``words`` has distinct words of four letters or more, with their counts ``n``.
    """
    ranks = words.sparkSession.sparkContext.broadcast(_letter_pair_ranks(words))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                pivots, prefix, last = pivots_and_prefix(word, ranks.value)
                own = (word, n, len(word), letter_parity(word), last)
                rows += [(*own, pair, at, True) for pair, at in pivots]
                rows += [(*own, pair, at, False) for pair, at in prefix]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], ["word", "n", "size", "parity", "last", "pair", "place", "pivot"])

    found = words.select("word", "n").mapInArrow(choose, "word string, n long, size long, parity long, last long, pair long, place long, pivot boolean").checkpoint()
    shifts = F.explode(F.array(*[F.struct(F.lit(at).alias("at"), F.lit(size).alias("size")) for at, size in SHIFTS])).alias("shift")
    pivots = found.where("pivot").select("pair", "place", "size", "last", "parity", "word", "n", shifts)
    pivots = pivots.withColumns({"place": F.col("place") + F.col("shift.at"), "size": F.col("size") + F.col("shift.size")}).drop("shift")
    renamed = {c: f"other_{c}" for c in ("last", "parity", "n")} | {"word": "other"}
    prefixes = found.where("not pivot").drop("pivot").withColumnsRenamed(renamed)
    alike = F.bit_count(F.col("parity").bitwiseXOR(F.col("other_parity"))) <= 2  # far cheaper than comparing letters
    close = (F.col("last") <= F.col("other_last")) & alike & (F.levenshtein("word", "other", 1) == 1)
    pairs = pivots.join(prefixes, ["pair", "place", "size"]).where(close)
    both = F.explode(F.array(*[F.struct(F.col(a).alias("word"), F.col(b).alias("other"), F.col(n).alias("other_n")) for a, b, n in (("word", "other", "other_n"), ("other", "word", "n"))]))
    return pairs.select(both.alias("pair")).select("pair.*").distinct()


def group_spellings(
    docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = TIMES
) -> DataFrame:
    """Per distinct word: ``form``, the word that it is a rare spelling of, and ``root``, the end of the chain of forms.

    Also ``n``, the word's occurrences, ``n_near``, the number of words one letter
    away, and ``form_n``, the form's occurrences. A form is the most frequent near word,
    the first in code point order among equals, if it is ``times`` as frequent as
    the word; otherwise form and form_n are null and the word is its own root. Null and
    empty texts have no words, and repeated rows count again. An empty table gives no
    row. Columns but the text are ignored. ``least_letters`` is four at least.
    """
    words = count_words(docs, text_col, least_letters, least_count).checkpoint()
    best = F.min(F.struct((-F.col("other_n")).alias("minus_n"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.minus_n") >= times * F.col("n")
    words = words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, -F.col("best.minus_n")).alias("form_n"),
    ).checkpoint()
    return words.join(_roots(words.where("form is not null").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``. Each step doubles how far a word has followed its forms, which grow ``times``-fold."""
    roots = forms.withColumnRenamed("form", "root").checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return roots
