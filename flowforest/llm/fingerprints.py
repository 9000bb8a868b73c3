"""I-Match fingerprints: texts are alike when they share their moderately common terms.

The lexicon holds the terms whose inverse document frequency lies in a band. A
document's terms in the lexicon are sorted and hashed once for each of several
random parts of the lexicon, so that an edit changes some of the hashes only.
Everything is native Spark.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowforest.llm.corpus import read_documents

#: The band, ln(documents / documents with the term): terms in about 3 % to 20 % of the documents.
#: No more than exp(3.5) = 33 times the mean number of distinct terms in a document can lie in it.
LOWEST_IDF, HIGHEST_IDF = 1.6, 3.5
#: One random part of the lexicon for each entry: the share of terms drawn for it. Terms in no part are dealt out after that.
PART_SHARES = [0.01, 0.03] * 16
SEED = 5
#: Neighbouring documents are found in stretches of ids of about this many documents.
DOCS_AT_ONCE, MOST_STRETCHES = 4000, 100_000


def terms(text: Column) -> Column:
    """Distinct lower-case runs of letters and digits."""
    return F.array_distinct(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""))


def learn_lexicon(
    docs: DataFrame, text_col: str = "text", lowest_idf: float = LOWEST_IDF, highest_idf: float = HIGHEST_IDF
) -> dict[str, int]:
    """All terms of the corpus within the band, with their hashes, in the order of these.

    Null and empty texts count as documents without terms.
    """
    total = docs.count()
    most, least = total * math.exp(-lowest_idf), total * math.exp(-highest_idf)
    counted = docs.select(F.explode(terms(F.col(text_col))).alias("term")).groupBy("term").count()
    banded = counted.where(F.col("count").between(least, most)).select("term", F.xxhash64("term").alias("hash"))
    return {r["term"]: r["hash"] for r in sorted(banded.collect(), key=lambda r: r["hash"])}


def add_fingerprint(
    docs: DataFrame, lexicon: dict[str, int], name: str, text_col: str = "text", shares: list[float] = PART_SHARES, seed: int = SEED
) -> DataFrame:
    """Add a column with one hash per part of the lexicon, 0 where the text has no term of the part.

    Every term of the lexicon is in at least one part. A last hash covers all terms
    of a text that has none in any part, and is 0 otherwise. Null and empty texts
    are equal. Terms are compared by their hashes.
    """
    draw = random.Random(seed)
    numbers = list(lexicon.values())
    parts = [[n for n in numbers if draw.random() < share] for share in shares]
    drawn = set().union(*parts)
    for n in numbers:
        if n not in drawn:
            draw.choice(parts).append(n)
    listed = lambda part: F.split(F.lit(" ".join(map(str, part))), " ").cast("array<bigint>") if part else F.array().cast("array<bigint>")
    hashed = F.transform(terms(F.coalesce(F.col(text_col), F.lit(""))), lambda term: F.xxhash64(term))
    rows = docs.withColumn("_terms", hashed).withColumn("_kept", F.array_intersect(listed(numbers), "_terms"))
    hashes = F.transform(F.array(*map(listed, parts)), lambda part: F.hash(F.array_intersect(part, "_kept")))
    empty = F.hash(F.array().cast("array<bigint>"))
    known = F.concat(F.transform(hashes, lambda h: F.when(h != empty, h).otherwise(0)), F.array(F.lit(0)))
    unknown = F.concat(F.array_repeat(F.lit(0), len(parts)), F.array(F.hash(F.sort_array("_terms"))))
    return rows.withColumn(name, F.when(F.size("_kept") > 0, known).otherwise(unknown)).drop("_terms", "_kept")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the parts of which either text has a term; 1 for equal fingerprints."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    either = F.size(F.filter(pairs, lambda p: (p["a"] != 0) | (p["b"] != 0)))
    same = F.size(F.filter(pairs, lambda p: (p["a"] != 0) & (p["a"] == p["b"])))
    return F.when(a == b, 1.0).otherwise(same / F.greatest(either, F.lit(1)))


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id", prepare=lambda rows: rows) -> DataFrame:
    """Add ``next``, the given columns of the next document by descending id; the first follows the last.

    ``prepare`` may add columns once for each document, before they are shared.
    Ids are numbers. Stretches of ids are sorted apart, and each also gets the
    first document of the next stretch, so texts are shuffled once. Rows with
    equal ids follow each other in the order of the given columns.
    """
    span = docs.agg(F.min(id_col).alias("low"), F.max(id_col).alias("high"), F.count(F.lit(1)).alias("n")).first()
    low, high = span["low"] or 0, span["high"] or 0
    stretches = min(max(span["n"] // DOCS_AT_ONCE, 1), MOST_STRETCHES)
    width = (high - low) // stretches + 1
    stretch = F.coalesce(F.floor((F.col(id_col) - low) / width), F.lit(-1)).alias("_stretch")
    firsts = docs.groupBy(stretch).agg(F.max(id_col).alias("_first"))
    following = F.lead("_first").over(Window.orderBy(F.desc("_stretch")))
    guests = firsts.select(F.col("_stretch"), F.coalesce(following, F.lit(high)).alias("_first"))
    # One row for each stretch, so at most MOST_STRETCHES.
    guests = docs.join(F.broadcast(guests), F.col(id_col) == F.col("_first")).drop("_first").dropDuplicates(["_stretch"])
    rows = docs.select("*", stretch, F.lit(False).alias("_guest")).unionByName(guests.withColumn("_guest", F.lit(True)))
    rows = prepare(rows)
    order = Window.partitionBy("_stretch").orderBy("_guest", F.desc(id_col), *columns)
    following = F.lead(F.struct(*columns)).over(order)
    return rows.withColumn("next", following).where(~F.col("_guest")).drop("_guest", "_stretch")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, whose second half is
    the start of the next document, with the likeness to both."""
    docs = read_documents(spark, root).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = learn_lexicon(docs)
    rows = with_next(docs, ["text", "own"], prepare=lambda rows: add_fingerprint(rows, lexicon, "own"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next.text", F.lit(1), half))
    rows = rows.select("doc_id", "own", F.col("next.own").alias("follower"), F.length("text").cast("long").alias("n_chars"), edited.alias("edited"))
    rows = add_fingerprint(rows, lexicon, "changed", "edited")
    written = lambda hashes: F.array_join(F.transform(hashes, lambda h: F.hex(h)), "-")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        written("own").alias("fingerprint"), written("changed").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("follower")).alias("near_next"),
    )
