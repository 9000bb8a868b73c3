"""Benchmark texts inside a corpus, found by winnowing.

Of every run of ``length`` words, the fingerprint is the least hash among its
shorter runs of half that many. Overlapping runs mostly agree in it, and two
texts that share a whole run always do. The fingerprints of documents and
benchmark items are joined, and each match is extended to the whole run around
it, so every shared run is found and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowforest.llm.corpus import read_documents
from flowforest.llm.word_arrays import BASE, Words, mix, word_pieces
from flowforest.sources.tables import read_table

LENGTH = 10
SLICE_BYTES = 1_500_000
#: Fingerprints of the benchmark are marked in so many bits. Documents' runs without a mark are left out before the join.
MARKS = 1 << 26
_MARKS_A_ROW = 1 << 15  # of Spark's bitmap functions

#: ASCII characters other than digits and letters part words.
BLANK = np.zeros(256, bool)
BLANK[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


def fingerprints(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every run of ``length`` words within a text: where it starts among all words, and its fingerprint."""
    short = (length + 1) // 2
    grams, gram_ends = words.runs(short)
    runs = np.maximum(np.diff(words.ends) - length + 1, 0)
    text = np.repeat(np.arange(len(runs)), runs)
    number = np.arange(len(text)) - np.repeat(runs.cumsum() - runs, runs)
    least = grams[: max(0, len(grams) - (length - short))]
    for i in range(1, length - short + 1):
        least = np.minimum(least, grams[i : i + len(least)])
    return words.ends[:-1][text] + number, mix(least[gram_ends[:-1][text] + number] + np.uint64(length))


def run_hashes(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` words from these starts on."""
    total = np.zeros(len(starts), np.uint64)
    for i in range(length):
        total = total * BASE + words.hashes[starts + i]
    return mix(total + np.uint64(length))


def _runs(rows: DataFrame, lengths: list[int], marks: np.ndarray | None) -> DataFrame:
    """``row``, ``id``, ``words`` (their number) and ``runs`` of texts, with start, length, fingerprint and hash.

    With ``marks``, runs whose fingerprint has no mark are left out. Without them,
    a text with fewer words than the one length gives a single run. Long texts
    come in several rows.
    """
    shared = None if marks is None else rows.sparkSession.sparkContext.broadcast(marks)
    overlap = max(lengths, default=1) - 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, before, words in word_pieces(batch, 2, SLICE_BYTES, overlap, lower=True, blank=BLANK):
                counts, found = np.diff(words.ends), []
                for length in lengths if shared or before else sorted({*np.clip(counts, 1, lengths[0]).tolist()}):
                    starts, prints = fingerprints(words, length)
                    text = np.searchsorted(words.ends, starts, "right") - 1
                    if shared:
                        slot = prints % np.uint64(MARKS)
                        kept = shared.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0
                    else:
                        kept = (length == lengths[0]) | (counts[text] == length)
                    starts, prints, text = starts[kept], prints[kept], text[kept]
                    found.append((text, starts - words.ends[:-1][text] + before, np.full(len(text), length), prints.view(np.int64), run_hashes(words, starts, length).view(np.int64)))
                text, *columns = (np.concatenate(c) for c in zip(*found, strict=True)) if found else [np.empty(0, np.int64)] * 5
                order = np.argsort(text, kind="stable")
                runs = pa.StructArray.from_arrays([pa.array(c[order], pa.int64()) for c in columns], ["start", "length", "print", "hash"])
                ends = np.concatenate([[0], np.bincount(text, minlength=len(counts)).cumsum()])
                runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(counts + before), runs], ["row", "id", "words", "runs"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(find, f"row long, id {id_type}, words long, runs array<struct<start:long,length:long,print:long,hash:long>>")


def _marks(prints: DataFrame) -> np.ndarray:
    """A bitmap of the fingerprints, MARKS bits whatever their number."""
    slot = F.col("print").bitwiseAND(MARKS - 1)
    row, bit = F.expr(f"slot div {_MARKS_A_ROW}"), F.col("slot") % _MARKS_A_ROW
    maps = prints.select(slot.alias("slot")).groupBy(row.alias("row")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    marks = np.zeros((MARKS // _MARKS_A_ROW, _MARKS_A_ROW // 8), np.uint8)
    for found in maps.collect():
        marks[found["row"]] = np.frombuffer(found["bits"], np.uint8)
    return marks.ravel()


def find_benchmark_text(
    docs: DataFrame,
    items: DataFrame,
    length: int = LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Per document: id, ``n_words``, ``spans`` that also stand in items, and ``items``, the ids of these.

    Every run of ``length`` words of an item counts; an item with fewer words counts
    as a whole. Runs that touch or overlap make one span (``start``, ``end``, in words
    from 0, end not included). Item ids are texts, sorted, each once; items without an
    id make spans only. Words are runs of digits, letters and all characters beyond
    ASCII, compared in lower case (A to Z only). Null and empty texts have no words,
    repeated rows are looked at one by one, and an empty table on either side gives no
    spans. Other columns are ignored.
    """
    numbered = F.monotonically_increasing_id().alias("row")
    items = items.select(numbered, F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    known = _runs(items, [length], None).select("id", F.explode("runs").alias("run")).select("id", "run.length", "run.print", "run.hash").distinct().checkpoint()
    lengths = sorted(r["length"] for r in known.select("length").distinct().collect())
    docs = docs.select(numbered, F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = _runs(docs, lengths, _marks(known)).checkpoint()

    # One row on the right for each pair of keys, so matches are never more than a document's runs.
    wanted = known.select("print", "hash").distinct().checkpoint()
    matches = texts.select("row", F.explode("runs").alias("run")).select("row", "run.*").join(wanted, ["print", "hash"]).select("row", "start", (F.col("start") + F.col("length")).alias("end"), "hash").checkpoint()
    order = Window.partitionBy("row").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = matches.withColumn("new", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int")).withColumn("span", F.sum("new").over(order))
    spans = spans.groupBy("row", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    # Documents with the same matches, such as copies, have the same items; these are looked up once.
    held = matches.groupBy("row").agg(F.sort_array(F.collect_set("hash")).alias("hashes"))
    held = held.withColumn("set", F.sha2(F.array_join("hashes", ","), 256)).checkpoint()
    sets = held.groupBy("set").agg(F.first("hashes").alias("hashes")).select("set", F.explode("hashes").alias("hash"))
    sets = sets.join(known.select("hash", "id").distinct(), "hash").groupBy("set").agg(F.sort_array(F.collect_set("id")).alias("items")).checkpoint()

    whole = texts.groupBy("row").agg(F.first("id").alias("id"), F.max("words").alias("n_words"))
    out = whole.join(spans, "row", "left").join(held.select("row", "set").join(sets, "set"), "row", "left")
    none = lambda column, kind: F.coalesce(column, F.array().cast(kind)).alias(column)
    return out.select(F.col("id").alias(id_col), "n_words", none("spans", "array<struct<start:long,end:long>>"), none("items", "array<string>"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in benchmark items, in runs of ten words or whole short items."""
    found = find_benchmark_text(read_documents(spark, root), read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
