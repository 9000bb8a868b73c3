"""Language identification by compression.

One raw-content zstandard dictionary per language is cut from labelled text. A
text is compressed with each of them, and the language whose dictionary makes
it smallest is chosen. Where the runner-up comes close, the choice is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowforest.llm.corpus import fold_of, read_documents, text_slices

#: Each dictionary holds a piece of this many labelled documents of its language, at most so long.
EXCERPTS, EXCERPT_CHARS = 160, 700
#: Long texts are compressed in pieces, each helped by the dictionary from its start.
PIECE_BYTES = 4096
LEVEL = 9
#: Choices are rejected when the runner-up is less than this share larger.
LEAST_MARGIN = 0.01
#: How steeply the score falls with the relative size of a language's result.
SHARPNESS = 60.0
UNDETERMINED = "und"
FOLDS, HELD_OUT_FOLD = 4, 2

#: Anything but letters and the marks that belong to them.
_NO_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")


def plain(text: str) -> bytes:
    """Lower-case letters with single spaces, so that symbols and layout cost nothing."""
    return _NO_LETTERS.sub(" ", text).lower().encode()


def learn_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """One dictionary per language, from a bounded sample of its labelled texts.

    Null labels and texts teach nothing. The sample is the ``EXCERPTS`` distinct
    excerpts of a language with the smallest hashes, so reruns agree. An excerpt
    starts at a place that the text's hash chooses.
    """
    places = F.greatest(F.char_length(text_col) - EXCERPT_CHARS, F.lit(0)) + 1
    excerpt = F.substring(F.col(text_col), F.pmod(F.xxhash64(text_col), places).cast("int") + 1, F.lit(EXCERPT_CHARS))
    excerpts = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), excerpt.alias("excerpt"), F.xxhash64(excerpt).alias("order")
    )
    place = F.dense_rank().over(Window.partitionBy("lang").orderBy("order"))
    sample = excerpts.withColumn("place", place).where(F.col("place") <= EXCERPTS)
    joined = sample.groupBy("lang").agg(F.array_join(F.sort_array(F.collect_set("excerpt")), "\n").alias("content"))
    return {r["lang"]: plain(r["content"]) for r in joined.collect()}


class CompressionClassifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        import zstandard

        self.languages = sorted(dictionaries)
        self.compressors = []
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False))

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether the margin was too narrow to trust."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0, True
        letters = plain(text)
        pieces = [letters[i : i + PIECE_BYTES] for i in range(0, len(letters), PIECE_BYTES)]
        sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in self.compressors], float)
        best = int(sizes.argmin())
        others = np.delete(sizes, best)
        narrow = bool((others < sizes[best] * (1 + LEAST_MARGIN)).any())
        score = 1 / np.exp(SHARPNESS * (1 - sizes / sizes[best])).sum()
        return self.languages[best], float(score), narrow


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: id, ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    Texts that are null or have no letter are undetermined ('und', score 0,
    rejected). Ties go to the first language by code point, always rejected.
    Repeated rows are classified each; other columns are ignored.
    """
    content = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = CompressionClassifier(content.value)
        for batch in batches:
            for part in text_slices(batch, 1):
                found = list(map(classifier.classify, part.column(1).to_pylist()))
                columns = [pa.array([x[i] for x in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(classify, f"id {id_type}, lang_pred string, score double, rejected boolean")
    return out.withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned without the held-out fold."""
    docs = read_documents(spark, root)
    held_out = fold_of("doc_id", FOLDS) == HELD_OUT_FOLD
    found = identify_languages(docs, learn_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
