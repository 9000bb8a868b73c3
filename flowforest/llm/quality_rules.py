"""Quality rules: a decision list over text statistics, learned from labelled documents.

All work on documents is native Spark: text statistics are column expressions,
and learning sees only counts of labelled documents per cell of binned
statistics, a table whose size the bins bound. Sequential covering grows a
conjunction of thresholds on two thirds of the labelled documents, prunes it on
the rest, takes away what it covers and starts again. The list becomes one
ordered Spark conditional expression.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforest.llm.corpus import WORD, read_documents
from flowforest.sources.tables import read_table

SPLIT_WORDS = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
#: Shares and means that rules may test. With at most 2 * CUTS thresholds each, they bound the cells.
FEATURES = ["symbol_share", "upper_share", "repeat_share", "dup_line_share", "mean_word_chars"]
CUTS = 5
MAX_RULES, MAX_CONDITIONS = 8, 4
#: A rule must be right for this share of the documents it covers on the pruning part.
LEAST_PRECISION = 0.9
#: Hashes of a text's three-word windows, in order.
WINDOWS = """if(size(words) < 3, cast(array() as array<bigint>),
    transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])))"""
#: Words under any window that stands twice or more, from the sorted window hashes with their positions in the low bits.
COVERED = """aggregate(
    array_sort(transform(
        filter(packed, (w, i) -> (i > 0 and shiftright(w ^ packed[i - 1], bits) = 0)
            or (i + 1 < size(packed) and shiftright(w ^ packed[i + 1], bits) = 0)),
        w -> w & (shiftleft(1L, bits) - 1))),
    named_struct('n', 0L, 'upto', 0L),
    (a, at) -> named_struct('n', a.n + at + 3 - greatest(at, a.upto), 'upto', at + 3), a -> a.n)"""
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and FEATURES.

    Null and empty texts have zero everywhere. Repeated rows stay; other columns
    are ignored. Three-word windows are found again by sorting their hashes, each
    packed into one number with its position, so a text of n words costs n log n.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.select(
        "id",
        F.array_remove(F.split("text", SPLIT_WORDS), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.length(F.regexp_replace("text", SPLIT_WORDS, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"\P{Lu}+", "")).alias("n_upper"),
    )
    rows = rows.select(
        "id", "word_chars", "n_symbols", "n_upper",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(WINDOWS).alias("windows"),
        F.length(F.bin(F.size("words"))).alias("bits"),
    )
    counts = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_upper", "n_lines"]
    # Most texts repeat no window; only the others are worth sorting.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    packed = F.when(repeats, F.sort_array(F.expr("transform(windows, (w, i) -> shiftleft(w, bits) | i)")))
    rows = rows.select(*counts, "bits", packed.alias("packed"))
    rows = rows.select(*counts, F.when(F.col("packed").isNull(), F.lit(0)).otherwise(F.expr(COVERED)).alias("n_repeat_words"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return rows.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_upper", "word_chars").alias("upper_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("word_chars", "n_words").alias("mean_word_chars"),
    )


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]
Cell = tuple[tuple[int, ...], float, float]  # bin of each feature, documents to find, documents to leave


def learn_rules(labelled: DataFrame, bad_col: str, id_col: str = "doc_id", features: list[str] = FEATURES) -> list[Rule]:
    """Rules, most useful first, that find the rows where ``bad_col`` is true.

    Rows with a null label teach nothing; without rows of both kinds there are no rules.
    """
    rows = labelled.where(F.col(bad_col).isNotNull())
    points = [(i + 0.5) / CUTS for i in range(CUTS)]
    cuts = rows.groupBy(bad_col).agg(*[F.percentile_approx(f, points, 1000).alias(f) for f in features]).collect()
    if len(cuts) < 2:
        return []
    thresholds = [sorted({value for row in cuts for value in row[f]}) for f in features]
    bins = [sum((F.col(f) > t).cast("int") for t in ts) for f, ts in zip(features, thresholds, strict=True)]
    prunes = (F.crc32(F.col(id_col).cast("string")) % 3 == 0).alias("prunes")
    bad = F.col(bad_col).cast("int")
    counted = rows.groupBy(F.array(*bins).alias("cell"), prunes).agg(F.sum(bad).alias("bad"), F.sum(1 - bad).alias("good"))
    grow: list[Cell] = []
    prune: list[Cell] = []
    for row in counted.collect():
        (prune if row["prunes"] else grow).append((tuple(row["cell"]), row["bad"], row["good"]))

    found = []
    while len(found) < MAX_RULES:
        tests = _pruned(_grown(grow, len(features)), prune)
        right, wrong = _totals(prune, tests)
        if not tests or right == 0 or right < LEAST_PRECISION * (right + wrong):
            break
        found.append(tuple(Condition(features[f], above, thresholds[f][at]) for f, above, at in tests))
        grow, prune = ([c for c in cells if not _covers(tests, c[0])] for cells in (grow, prune))
    return found


Test = tuple[int, bool, int]  # feature, above or not, number of its threshold


def _covers(tests: list[Test], cell: tuple[int, ...]) -> bool:
    return all((cell[f] > at) == above for f, above, at in tests)


def _totals(cells: list[Cell], tests: list[Test]) -> tuple[float, float]:
    covered = [c for c in cells if _covers(tests, c[0])]
    return sum(c[1] for c in covered), sum(c[2] for c in covered)


def _grown(cells: list[Cell], features: int) -> list[Test]:
    """Add the condition of the highest information gain until none helps."""
    tests: list[Test] = []
    while len(tests) < MAX_CONDITIONS:
        cells = [c for c in cells if _covers(tests, c[0])]
        bad, good = _totals(cells, [])
        if not bad or not good:
            break
        before, best = math.log2(bad / (bad + good)), (0.0, None)
        for f in range(features):
            by_bin = defaultdict(lambda: [0.0, 0.0])
            for cell, b, g in cells:
                by_bin[cell[f]][0] += b
                by_bin[cell[f]][1] += g
            below = [0.0, 0.0]
            for at in sorted(by_bin)[:-1]:
                below = [x + y for x, y in zip(below, by_bin[at], strict=True)]
                for above, (b, g) in ((False, below), (True, (bad - below[0], good - below[1]))):
                    if b and (gain := b * (math.log2(b / (b + g)) - before)) > best[0]:
                        best = gain, (f, above, at)
        if best[1] is None:
            break
        tests.append(best[1])
    return tests


def _pruned(tests: list[Test], cells: list[Cell]) -> list[Test]:
    """The shortest beginning of the rule that does best on documents it was not grown on."""
    def worth(length: int) -> float:
        right, wrong = _totals(cells, tests[:length])
        return (right - wrong) / (right + wrong) if right + wrong else -1.0

    return tests[: max(range(1, len(tests) + 1), key=worth, default=0)]


def first_match(rules: list[Rule]) -> Column:
    """Number of the first rule that a row meets, from 1; null where none does."""
    listed = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for condition in rule:
            met &= condition.column()
        listed = F.when(met, number).otherwise(listed)
    return listed


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it is kept: not by the base
    rules when too short or repetitive, else by the learned list."""
    statistics = text_statistics(read_documents(spark, root)).checkpoint()
    labels = read_table(spark, root, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    rules = learn_rules(statistics.join(labels, "doc_id"), "bad")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = statistics.withColumns({"base_failed": failed, "rule": first_match(rules)})
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = ~F.col("base_failed") & F.col("rule").isNull()
    return judged.select("doc_id", *counts, "base_failed", kept.alias("kept"), "rule")
