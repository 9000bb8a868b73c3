"""Passages that stand in more than one document, found with a sparse suffix array.

Only suffixes that start at minimisers are retained: of all runs of half the
passage length that start in a window, the one with the least hash. A passage
that two documents share has the same minimisers in both. The suffixes of all
documents are sorted by the hash of their first run, then by document, and each
is compared with its neighbours: equal ones of different documents match. Each
match is then extended to the left and right: every stretch of full passage
length around it is sorted and compared in the same way. So the result is the
union of all shared stretches of that length, no more and no less.

The sort cuts the order into ranges of about equal size, also within one hash.
A passage that a third of all documents hold is so spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flowforest.llm.corpus import BROADCAST_IDS, read_documents, text_slices, with_ids, with_keys, word_count
from flowforest.llm.word_arrays import split_words

PASSAGE_WORDS = 50
SLICE_BYTES = 1_500_000


def _half(length: int) -> int:
    return (length + 1) // 2


def suffix_keys(texts: pa.Array, length: int) -> list[np.ndarray]:
    """For each text the hashes of the runs at its minimisers, without repeats."""
    runs, ends = split_words(texts).runs(_half(length))
    window = length - _half(length) + 1
    if len(runs) < window:
        return [np.empty(0, np.uint64)] * len(texts)
    least = np.lib.stride_tricks.sliding_window_view(runs, window).argmin(1) + np.arange(len(runs) - window + 1)
    least = np.unique(least)
    return [np.unique(runs[part]) for part in np.split(least, np.searchsorted(least, ends[1:-1]))]


def _suffixes(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1, SLICE_BYTES):
                keys = suffix_keys(part.column(1), length)
                ends = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["id", "keys"])

    return docs.mapInArrow(find, "id long, keys array<bigint>")


def matching_neighbours(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` another id has too, with ``low``, the least id that has it.

    ``rows`` has whole numbers in ``id`` and ``key``. They are sorted, and neighbours
    are compared range by range. What a range must know of the ranges beside it, one
    key and id on each side, goes through the process that started the job.
    """
    ordered = rows.repartitionByRange(key, "id").sortWithinPartitions(key, "id")
    ordered = ordered.withColumn("_range", F.spark_partition_id()).checkpoint()
    first, last = F.min(key).alias("first"), F.max(F.struct(key, F.bitwise_not("id").alias("id"))).alias("last")
    before, after, known, previous = {}, {}, (None, None), None
    for edge in sorted(ordered.groupBy("_range").agg(first, last).collect()):
        before[edge["_range"]], after[previous] = known, edge["first"]
        known = known if known[0] == edge["last"][0] else (edge["last"][0], ~edge["last"]["id"])
        previous = edge["_range"]
    names = rows.columns

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, open_rows = None, []  # open: rows of one key and id at the end, whose next neighbour is still to come
        for batch in batches:
            if not batch.num_rows:
                continue
            if here is None:
                here = batch.column("_range")[0].as_py()
                known_key, known_low = before[here]
            table = pa.Table.from_batches([*open_rows, batch])
            keys, ids = table.column(key).to_numpy(), table.column("id").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            ends = np.append(starts[1:], len(keys))
            lows = ids[starts]
            if keys[0] == known_key:
                lows[0] = known_low
            match = ids[ends - 1] != lows
            known_key, known_low = keys[-1], lows[-1]
            open_rows = [] if match[-1] else table.slice(starts[-1]).to_batches()
            table = table.select(names).append_column("low", pa.array(np.repeat(lows, ends - starts)))
            yield from table.filter(pa.array(np.repeat(match, ends - starts))).to_batches()
        if open_rows and after.get(here) == known_key:
            table = pa.Table.from_batches(open_rows).select(names)
            yield from table.append_column("low", pa.array(np.full(len(table), known_low))).to_batches()

    return ordered.mapInArrow(compare, StructType([*rows.schema, StructField("low", LongType())]))


def _extended(matched: DataFrame, length: int) -> DataFrame:
    """Start and hash of every stretch of full length that holds a matched run."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = _half(length)
        for batch in batches:
            for part in text_slices(batch, 1, SLICE_BYTES):
                words = split_words(part.column(1))
                runs, ends = words.runs(half)
                full, full_ends = words.runs(length)
                starts, hashes = [], []
                for i, keys in enumerate(part.column(2)):
                    own = full[full_ends[i] : full_ends[i + 1]]
                    at = np.flatnonzero(np.isin(runs[ends[i] : ends[i + 1]], keys.values.to_numpy().view(np.uint64)))
                    change = np.zeros(len(own) + 1, np.int64)  # +1 where a match comes into reach, -1 where it goes
                    np.add.at(change, np.clip(at - (length - half), 0, len(own)), 1)
                    np.add.at(change, np.clip(at + 1, 0, len(own)), -1)
                    starts.append(np.flatnonzero(change.cumsum()[:-1] > 0))
                    hashes.append(own[starts[-1]])
                bounds = pa.array(np.cumsum([0, *map(len, starts)]), pa.int32())
                lists = [pa.array(np.concatenate(starts).astype(np.int32)), pa.array(np.concatenate(hashes).view(np.int64))]
                lists = [pa.ListArray.from_arrays(bounds, values) for values in lists]
                yield pa.RecordBatch.from_arrays([part.column(0), *lists], ["id", "starts", "hashes"])

    stretches = matched.mapInArrow(extend, "id long, starts array<int>, hashes array<bigint>")
    return stretches.select("id", F.explode(F.arrays_zip("starts", "hashes")).alias("s")).select("id", F.col("s.starts").alias("start"), F.col("s.hashes").alias("hash"))


def find_repeated(docs: DataFrame, length: int = PASSAGE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of ``length`` words or more that several documents share.

    Columns: id, ``start_word`` and ``end_word`` (from 0, end not included) and
    ``first``, whether the document has the smallest id of those that hold it.
    Passages that touch or overlap are one when they agree in ``first``. Whole
    copies of a text are compared once. Null, empty and shorter texts have no
    passages; rows that repeat an id with its text count once; other columns are
    ignored. Ids are whole numbers.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = docs.select("id", F.sha2("text", 256).alias("name"), word_count(F.col("text")).alias("words"))
    texts = texts.where(F.col("words") >= length).checkpoint()
    classes = texts.groupBy("name").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    copied = texts.join(classes.where("first != last"), "name").distinct()
    whole = copied.select("id", F.lit(0).alias("start_word"), F.col("words").cast("int").alias("end_word"), (F.col("id") == F.col("first")).alias("first"))

    # Texts stay where they are: copies are dropped by id from the short lists of suffixes.
    suffixes = _suffixes(docs, length).join(classes.select(F.col("first").alias("id")), "id", "left_semi").checkpoint().select("id", F.explode("keys").alias("key"))
    matches = matching_neighbours(suffixes, "key").groupBy("id").agg(F.collect_set("key").alias("keys")).checkpoint()
    stretches = _extended(with_ids(docs, matches).join(matches, "id"), length).checkpoint()
    found = matching_neighbours(stretches, "hash").select("id", "start", (F.col("id") == F.col("low")).alias("first")).distinct()

    order = Window.partitionBy("id", "first").orderBy("start")
    gap = F.coalesce(F.col("start") - F.lag("start").over(order) > length, F.lit(True))
    found = found.withColumn("gap", gap).withColumn("passage", F.sum(F.col("gap").cast("int")).over(order))
    spans = found.groupBy("id", "first", "passage").agg(F.min("start").alias("start_word"), (F.max("start") + length).alias("end_word"))
    spans = spans.select("id", "start_word", "end_word", "first").union(whole)
    return spans.withColumnRenamed("id", id_col)


def cut_repeated(docs: DataFrame, length: int = PASSAGE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the passages that a document of smaller id also has.

    All columns stay as they are but the text. Documents of which nothing but
    white space is left go; those that had no words before stay. Rows without an
    id come after all ids.
    """
    keyed = with_keys(docs, id_col, text_col)
    later = find_repeated(keyed, length, "_key", text_col).where(~F.col("first"))
    later = later.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("start_word", "end_word"))).alias("_cuts")).checkpoint()
    few = (later.agg(F.sum(F.size("_cuts"))).first()[0] or 0) <= BROADCAST_IDS
    text_at = docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = pc.is_null(batch.column(len(batch.columns) - 1))
            yield pa.RecordBatch.from_arrays(batch.filter(whole).columns[:-1], batch.schema.names[:-1])
            for part in text_slices(batch.filter(pc.invert(whole)), text_at, SLICE_BYTES):
                texts = pa.array(_without(part.column(text_at), part.columns[-1].to_pylist()), pa.string())
                columns = [texts if i == text_at else column for i, column in enumerate(part.columns[:-1])]
                yield pa.RecordBatch.from_arrays(columns, part.schema.names[:-1]).filter(pc.is_valid(texts))

    marked = keyed.join(F.broadcast(later) if few else later, "_key", "left").select(*[keyed[c] for c in docs.columns], "_cuts")
    return marked.mapInArrow(cut, docs.schema)


def _without(texts: pa.Array, cuts: list[list[dict]]) -> list[str | None]:
    """The texts without the given spans of words; null where no word is left."""
    words, left = split_words(texts), []
    for i, spans in enumerate(cuts):
        first, last, at = words.ends[i], words.ends[i + 1], words.text_starts[i]
        kept = []
        for span in spans:
            start, end = first + span["start_word"], min(first + span["end_word"], last)
            if start >= end:  # found in another text of the same id
                continue
            kept.append(words.data[at : max(at, words.starts[start])])
            at = max(at, words.stops[end - 1])
        kept.append(words.data[at : max(at, words.text_starts[i + 1])])
        text = b"".join(x.tobytes() for x in kept).decode()
        left.append(text if first == last or text.strip(" \t\n\v\f\r") else None)
    return left


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of 50 words or more that documents share."""
    return find_repeated(read_documents(spark, root))
