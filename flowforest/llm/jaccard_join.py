"""Exact self-join of documents by the Jaccard coefficient of their word shingles.

Equal sets are one class, and only its first document is compared. Candidates
meet in blocks: a set is dealt by hash into more segments than two similar sets
can differ in, so at least one segment of theirs is equal, and equal segments
form a block. Each block first compares its members with its first one. Where
members are still in different groups, the documents of such blocks build a
signature tree: its nodes hold the combined token bitmaps and the size range of the
documents below, and a traversal of node pairs drops those whose largest possible
overlap is too small. Only documents with a pair left move with their whole sets, on
which the pairs are checked; only links that join two groups leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowforest.llm.components import connected_components
from flowforest.llm.corpus import BROADCAST_IDS, WORD, read_documents, text_slices, with_ids, with_keys
from flowforest.llm.word_arrays import mix, split_words

SHINGLE_WORDS, LEAST_PERCENT = 5, 80
SLICE_BYTES = 1_500_000
#: Wide enough to tell unlike sets of some thousand shingles apart.
SIGNATURE_BITS = 4096
#: Ratio of the largest to the smallest set size that share a segmentation.
BAND_RATIO = 1.4
#: Larger clusters are cut into parts of about so many documents and shingles, and each pair of parts is compared by itself.
PART_MEMBERS, PART_TOKENS = 4096, 1 << 21
#: What places a document in a part of a cluster; ``low`` and ``high`` name the one or two parts compared there.
PART = ("cluster", "low", "high", "group", "place")
#: Pairs of tree nodes that are compared together.
NODE_PAIRS = 1 << 16


def shingle_sets(texts: pa.Array, words_each: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles; a shorter text is one shingle."""
    words = split_words(texts, lower=True)
    hashes, ends = words.runs(words_each)
    sets = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    counts = np.diff(words.ends)
    for length in range(1, words_each):
        hashes, ends = words.runs(length)
        for i in np.flatnonzero(counts == length):
            sets[i] = mix(hashes[ends[i] : ends[i] + 1] + np.uint64(length))
    return sets


@dataclass(frozen=True)
class Band:
    """Set sizes from ``low`` to ``high``; similar sets whose smaller one is so large differ in ``differ`` shingles at most."""

    number: int
    low: int
    high: int
    differ: int

    @property
    def spare(self) -> int:
        return self.differ * 15 // 100 + 1

    def segment_keys(self, own: np.ndarray) -> np.ndarray:
        """A key for each segment of a set, with its place and content.

        Similar sets have more equal segments than ``spare``. So a set with no
        more segments of under two shingles than that needs no keys for these,
        and one with no more empty segments needs none for the empty.
        """
        count = self.differ + 1 + self.spare
        spread = mix(own + np.uint64(self.number + 1))
        segment = (spread >> np.uint64(32)).astype(np.int64) % count
        order = np.argsort(segment, kind="stable")
        sizes = np.bincount(segment, minlength=count)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread[order], dtype=np.uint64)])
        ends = sizes.cumsum()
        content = sums[ends] - sums[ends - sizes]
        keys = mix(content + np.arange(count, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(self.number << 20))
        least = next((size for size in (2, 1) if (sizes < size).sum() <= self.spare), 0)
        return keys[sizes >= least]


def size_bands(largest: int, percent: int) -> list[Band]:
    """Bands for all sizes up to ``largest``."""
    bands, low = [], 1
    while low <= largest:
        high = max(low, int(low * BAND_RATIO) - 1)
        bands.append(Band(len(bands), low, high, high * (100 - percent) // percent))
        low = high + 1
    return bands


def block_keys(own: np.ndarray, percent: int, bands: list[Band]) -> np.ndarray:
    """Keys of all blocks of a set: those of each band that the smaller of two similar sets may lie in.

    Bands in which similar sets are equal have no blocks.
    """
    least = -(-len(own) * percent // 100)
    keys = [band.segment_keys(own) for band in bands if band.differ and band.low <= len(own) and band.high >= least]
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def sketches(docs: DataFrame, words_each: int) -> DataFrame:
    """Per row: id, size of its set (0 without words), two hashes that name the set, and its token bitmap."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1, SLICE_BYTES):
                sets = shingle_sets(part.column(1), words_each)
                names = np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
                columns = [
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(names[:, 0]), pa.array(names[:, 1]),
                    pa.array([_signature(s) for s in sets], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "size", "name1", "name2", "signature"])

    return docs.mapInArrow(sketch, "id long, size long, name1 long, name2 long, signature binary")


def blocks(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Per row: id and the keys of its blocks. Cheap to find again, so they are never stored."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1, SLICE_BYTES):
                sets = shingle_sets(part.column(1), words_each)
                bands = size_bands(max(map(len, sets), default=0), percent)
                keys = [block_keys(s, percent, bands).view(np.int64) for s in sets]
                ends = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys)))], ["id", "keys"])

    return docs.mapInArrow(deal, "id long, keys array<bigint>")


def _signature(own: np.ndarray) -> bytes:
    bits = np.zeros(SIGNATURE_BITS, bool)
    bits[(own % np.uint64(SIGNATURE_BITS)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def may_match(sizes, others, missing, others_missing, percent: int) -> np.ndarray:
    """Whether sets of these sizes can be similar when so many tokens of each are known to be missing in the other."""
    overlap = np.minimum(sizes - missing, others - others_missing)
    return (overlap > 0) & (100 * overlap >= percent * (sizes + others - overlap))


def tree_pairs(sizes: np.ndarray, signatures: np.ndarray, groups: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of documents of different groups that may be similar."""
    left, right = zip(*traversal(sizes, signatures, groups, percent), strict=True)
    return np.concatenate(left), np.concatenate(right)


def traversal(
    sizes: np.ndarray, signatures: np.ndarray, groups: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of ``tree_pairs`` part by part, by dual traversal of a signature tree.

    A level of the tree has for each node: the bits that any and that all documents
    below have, and their least and largest size and group. Node pairs go down the
    tree at most NODE_PAIRS together, which bounds memory whatever is pruned.
    """
    order = np.lexsort((groups, sizes))
    bits = np.ascontiguousarray(signatures[order]).view(np.uint64)
    levels = [(bits, bits, sizes[order], sizes[order], groups[order], groups[order])]
    merges = (np.bitwise_or, np.bitwise_and, np.minimum, np.maximum, np.minimum, np.maximum)
    while len(levels[-1][0]) > 1:
        starts = np.arange(0, len(levels[-1][0]), 2)
        levels.append(tuple(merge.reduceat(values, starts) for merge, values in zip(merges, levels[-1], strict=True)))
    yield np.empty(0, np.int64), np.empty(0, np.int64)
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        level, left, right = waiting.pop()
        some, every, least, most, low, high = levels[level]
        missing = np.bitwise_count(every[left] & ~some[right]).sum(1, dtype=np.int64)
        others = np.bitwise_count(every[right] & ~some[left]).sum(1, dtype=np.int64)
        # The best case: the largest overlap that any two documents below can have, in the smallest sets that hold it.
        overlap = np.minimum(most[left] - missing, most[right] - others)
        a, b = np.maximum(overlap + missing, least[left]), np.maximum(overlap + others, least[right])
        keep = may_match(a, b, missing, others, percent) | (left == right) & (level > 0)
        keep &= np.minimum(low[left], low[right]) != np.maximum(high[left], high[right])  # not all of one group
        left, right = left[keep], right[keep]
        if level == 0:
            yield order[left], order[right]
            continue
        left, right = np.repeat(left * 2, 4) + np.tile([0, 0, 1, 1], len(left)), np.repeat(right * 2, 4) + np.tile([0, 1, 0, 1], len(right))
        real = (left < len(levels[level - 1][0])) & (right < len(levels[level - 1][0])) & (left <= right)
        left, right = left[real], right[real]
        waiting += [(level - 1, left[at : at + NODE_PAIRS], right[at : at + NODE_PAIRS]) for at in range(0, len(left), NODE_PAIRS)]


def block_links(
    sizes: np.ndarray, tokens: np.ndarray, groups: np.ndarray, sides: np.ndarray, percent: int
) -> Iterator[tuple[int, int]]:
    """Links between documents of different ``sides`` that join groups, so fewer than there are documents.

    ``tokens`` holds one document's set after the other. Pairs that the signature
    tree leaves are compared on the whole sets, unless links have joined them by then.
    """
    ends = np.concatenate([[0], sizes.cumsum()])
    signatures = np.stack([np.frombuffer(_signature(tokens[a:b]), np.uint8) for a, b in zip(ends[:-1], ends[1:], strict=True)])
    names, local = np.unique(tokens, return_inverse=True)
    groups, present = groups.copy(), np.zeros(len(names), bool)
    for left, right in traversal(sizes, signatures, sides, percent):
        apart = groups[left] != groups[right]
        left, right = left[apart], right[apart]
        order = np.argsort(left, kind="stable")
        for others in np.split(order, np.flatnonzero(np.diff(left[order])) + 1) if len(order) else ():
            one, others = left[others[0]], right[others]
            others = others[groups[others] != groups[one]]
            present[local[ends[one] : ends[one + 1]]] = True
            common = np.array([np.count_nonzero(present[local[ends[o] : ends[o + 1]]]) for o in others], np.int64)
            present[local[ends[one] : ends[one + 1]]] = False
            for other in others[100 * common >= percent * (sizes[one] + sizes[others] - common)]:
                if groups[one] != groups[other]:
                    yield int(one), int(other)
                    groups[groups == groups[other]] = groups[one]


def _whole_blocks(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows that agree in the first ``keys`` columns, by which the batches are sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        names = np.stack([batch.column(i).to_numpy() for i in range(keys)], 1)
        starts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(1)) + 1), len(names)]
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            if held and b > a and any(held[0].column(i)[0] != batch.column(i)[a] for i in range(keys)):
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links that join groups, part by part; ``members`` holds whole parts in order."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _whole_blocks(batches, 3):
            low, high, ids, groups, places = (block.column(i).to_numpy() for i in (1, 2, 3, 4, 5))
            sets = block.column(6).combine_chunks()
            sizes, tokens = np.diff(sets.offsets.to_numpy()).astype(np.int64), sets.flatten().to_numpy().view(np.uint64)
            found = [(ids[a], ids[b]) for a, b in block_links(sizes, tokens, groups, groups if low[0] == high[0] else places, percent)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])

    return members.mapInArrow(compare, "a long, b long")


def plausible_pairs(pairs: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and bitmaps leave room for enough overlap; ``found`` comes from ``sketches``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint64).reshape(-1, SIGNATURE_BITS // 64) for i in (3, 5))
            missing, others = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (one & ~other, other & ~one))
            possible = may_match(batch.column(2).to_numpy(), batch.column(4).to_numpy(), missing, others, percent)
            yield batch.select(["a", "b"]).filter(pa.array(possible))

    known = found.select("id", "size", "signature").distinct()
    both = pairs.join(known.toDF("a", "size_a", "bits_a"), "a").join(known.toDF("b", "size_b", "bits_b"), "b")
    both = both.select("a", "b", "size_a", "bits_a", "size_b", "bits_b")
    return both.mapInArrow(keep, "a long, b long").distinct().checkpoint()


def whole_sets(docs: DataFrame, words_each: int, keys: str = "") -> DataFrame:
    """``id``, ``own``, the hashes of all shingles, and the column ``keys`` where its type is given."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1, SLICE_BYTES):
                sets = shingle_sets(part.column(1), words_each)
                ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
                values = pa.array(np.concatenate(sets).view(np.int64)) if sets else pa.array([], pa.int64())
                columns = [part.column(0), pa.ListArray.from_arrays(ends, values), *part.columns[2:]]
                yield pa.RecordBatch.from_arrays(columns, ["id", "own", "keys"][: len(columns)])

    return docs.mapInArrow(build, f"id long, own array<bigint>{keys and f', keys {keys}'}")


def _parts(members: Column, tokens: Column) -> Column:
    """Into how many parts so many documents and shingles are cut."""
    return F.greatest(F.lit(1), F.ceil(members / PART_MEMBERS), F.ceil(tokens / PART_TOKENS)).cast("int")


def compare_parts(rows: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Links within parts of clusters. ``rows`` has for each place of a document its id and ``PART``.

    Whole sets are built from the texts where these lie, and move once for each place.
    """
    rows = rows.groupBy("id").agg(F.collect_list(F.struct(*PART)).alias("keys")).checkpoint()
    texts = docs.join(F.broadcast(rows) if rows.count() <= BROADCAST_IDS else rows, "id").select("id", "text", "keys")
    sets = whole_sets(texts, words_each, rows.schema["keys"].dataType.simpleString()).select("id", "own", F.explode("keys").alias("key"))
    sets = sets.select("key.cluster", "key.low", "key.high", "id", "key.group", "key.place", "own")
    return _links(sets.repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high"), percent)


def links_to_hubs(pairs: DataFrame, found: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough, but for those that repeat a link.

    The documents compared with one hub ``a`` are cut into parts of bounded size, each with the hub's set.
    """
    pairs = pairs.join(found.groupBy(F.col("id").alias("b")).agg(F.max("size").alias("size")), "b").checkpoint()
    held = pairs.groupBy("a").agg(_parts(F.count(F.lit(1)), F.sum("size")).alias("parts"))
    others = pairs.join(held, "a").select("a", "b", (F.pmod(F.xxhash64("b"), "parts") + 1).alias("part"))
    part = lambda own, place: [F.col("a").alias("cluster"), F.lit(0).cast("long").alias("low"), F.col("part").alias("high"),
                               F.col(own).alias("id"), F.col(own).alias("group"), place.cast("long").alias("place")]
    rows = others.select(*part("b", F.col("part"))).union(others.select("a", "part").distinct().select(*part("a", F.lit(0))))
    return compare_parts(rows, docs, words_each, percent)


def with_partners(rows: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """The ``rows`` of documents that may be similar to one of another group in their part, by signature trees.

    Only bitmaps move. At most all rows are left, however many pairs there are.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _whole_blocks(batches, 3):
            low, high, groups, places, sizes = (block.column(i).to_numpy() for i in (1, 2, 4, 5, 6))
            signatures = np.frombuffer(b"".join(block.column(7).to_pylist()), np.uint8).reshape(len(sizes), -1)
            partner = np.zeros(len(sizes), bool)
            for left, right in traversal(sizes, signatures, groups if low[0] == high[0] else places, percent):
                apart = groups[left] != groups[right]
                partner[left[apart]] = partner[right[apart]] = True
            yield from block.select(range(6)).filter(pa.array(partner)).to_batches()

    known = found.groupBy("id").agg(F.max("size").alias("size"), F.max("signature").alias("signature"))
    rows = rows.join(known, "id").select("cluster", "low", "high", "id", "group", "place", "size", "signature")
    rows = rows.repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
    return rows.mapInArrow(keep, "cluster long, low long, high long, id long, group long, place long")


def links_between_groups(open_: DataFrame, found: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Links that join the groups of documents which share blocks.

    ``open_`` has id, hub (the first document of a block) and group, and ``found``
    comes from ``sketches``. Blocks with one hub form a cluster, which mostly fits in
    one task, with each document's whole set once. In larger ones, documents of the
    largest group are compared with the others only; both kinds are cut into parts of
    bounded size, and each pair of parts is compared by itself.
    """
    rows = open_.withColumnRenamed("hub", "cluster").join(found.groupBy("id").agg(F.max("size").alias("size")), "id").checkpoint()

    held = rows.groupBy("cluster", "group").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("tokens"))
    held = held.groupBy("cluster").agg(F.max(F.struct("n", "tokens", "group")).alias("most"), F.sum("n").alias("n"), F.sum("tokens").alias("tokens"))
    held = held.where("most.n < n").select(  # a cluster of one group has nothing to join
        "cluster", F.col("most.group").alias("largest"), (_parts(F.col("n"), F.col("tokens")) == 1).alias("small"),
        _parts(F.col("most.n"), F.col("most.tokens")).alias("parts"),
        _parts(F.col("n") - F.col("most.n"), F.col("tokens") - F.col("most.tokens")).alias("other_parts"),
    )
    rows, inside, spread = rows.join(held, "cluster"), F.col("group") == F.col("largest"), F.xxhash64("id")
    place = F.when(inside, F.col("other_parts") + F.pmod(spread, "parts")).otherwise(F.pmod(spread, "other_parts"))
    last = F.col("other_parts") + F.when(inside, 0).otherwise(F.col("parts")) - 1
    rows = rows.withColumns({"place": F.when(F.col("small"), 0).otherwise(place), "last": F.when(F.col("small"), 0).otherwise(last).cast("long")})
    rows = rows.select("*", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("other"))
    rows = rows.select("id", "cluster", F.least("place", "other").alias("low"), F.greatest("place", "other").alias("high"), "group", "place")
    return compare_parts(with_partners(rows, found, percent), docs, words_each, percent)


def join_similar(
    docs: DataFrame,
    words_each: int = SHINGLE_WORDS,
    percent: int = LEAST_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: id, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Documents link when their shingle sets share ``percent`` of their union.
    Texts that are null or have no word link with nothing. Rows that repeat an id
    with its text count once; other columns are ignored. Ids are whole numbers.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = sketches(docs, words_each).checkpoint()
    classes = found.where("size > 0").groupBy("size", "name1", "name2").agg(F.min("id").alias("first"))
    firsts = with_ids(docs, classes.select(F.col("first").alias("id")))

    block = Window.partitionBy("key")
    members = blocks(firsts, words_each, percent).select("id", F.explode("keys").alias("key"))
    members = members.withColumns({"hub": F.min("id").over(block), "members": F.count("id").over(block)})
    members = members.where("members > 1").checkpoint()
    tried = members.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = links_to_hubs(plausible_pairs(tried, found, percent), found, docs, words_each, percent).checkpoint()
    groups = connected_components(links)

    # Blocks that still hold several groups.
    members = members.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
    mixed = members.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max("members").alias("n"))
    mixed = mixed.where("low != high and n > 2").select("key")
    open_ = members.join(mixed, "key").select("id", "hub", "group").distinct().checkpoint()
    links = links.union(links_between_groups(open_, found, docs, words_each, percent))

    groups = connected_components(links).withColumnRenamed("id", "first")
    by_class = found.where("size > 0").join(classes, ["size", "name1", "name2"]).select("id", "first").distinct()
    placed = by_class.join(groups, "first", "left").select("id", F.coalesce("component", "first").alias("component_id"))
    out = found.select("id", F.col("size").alias("n_shingles")).distinct().join(placed, "id", "left")
    return out.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with the smallest id of their group of similar ones, with all their columns.

    Of rows that repeat an id with its text one stays. Rows without an id are
    compared like others and come after all ids; those without a word too all stay.
    """
    keyed = with_keys(docs, id_col, text_col)
    kept = join_similar(keyed, id_col="_key", text_col=text_col, **options).where("_key = component_id").select("_key")
    named = F.col(id_col).isNotNull() | F.coalesce(F.col(text_col).rlike(WORD), F.lit(False))
    again = keyed.where(named).groupBy("_key", F.xxhash64(text_col)).count().where("count > 1")
    kept = kept.join(again.select("_key", F.lit(True).alias("again")).distinct(), "_key", "left").checkpoint()
    # Only texts of repeated rows are moved.
    once = with_ids(keyed, kept.where("again is null"), "_key")
    repeated = with_ids(keyed, kept.where("again"), "_key").dropDuplicates(["_key", text_col])
    return once.unionByName(repeated).drop("_key")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return join_similar(read_documents(spark, root), words_each=3, percent=90)
