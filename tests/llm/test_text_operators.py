"""The text operators against brute force, the tokenizer library and held-out accuracy. All texts are made up."""

import collections
import itertools
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from flowforest.llm import (
    bpe,
    fingerprints,
    jaccard_join,
    language_id,
    licenses,
    quality_rules,
    repeated_passages,
    source_mix,
    token_counts,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, lang string, source string, size long, keys string, id string"


def made_up_texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages and odd characters."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    base, passage = text(300).split(), text(70)
    near = [" ".join(draw.choice(vocabulary) if draw.random() < 0.01 else w for w in base) for _ in range(6)]
    shared = [f"{text(40)}\n{passage} {text(30)}" for _ in range(4)]
    odd = [None, "", " \n\t ", "one", "One", "two words", "a\x1cb \x85c\xa0d", "it's <|endoftext|> 'llama  \n\n x", "aaaaaaaaaaaa", "🙂🙂 ½ é"]
    return [*odd, " ".join(base), *near, *shared, *[text(draw.randint(3, 200)) for _ in range(20)], text(3000), text(120), text(120)]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with clashing column names, nulls everywhere and the last row twice."""
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", 7, "k", "x") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def shingles(text, words_each):
    words = WORD.findall((text or "").lower())
    runs = zip(*[words[i:] for i in range(words_each)], strict=False) if len(words) >= words_each else [tuple(words)] if words else []
    return frozenset(runs)


@pytest.mark.parametrize("words_each,percent", [(3, 90), (5, 80), (2, 60)])
def test_jaccard_groups_equal_brute_force(docs, texts, words_each, percent):
    sets = {i: shingles(t, words_each) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = jaccard_join.join_similar(docs, words_each, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(found) == len(sets)


def test_signature_tree_keeps_every_similar_pair():
    import numpy as np

    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 300).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(300) < 0.97], rng.integers(0, 2**63, n).astype(np.uint64)])) for n in range(0, 120, 3)]
    signatures = np.stack([np.frombuffer(jaccard_join._signature(s), np.uint8) for s in sets])
    left, right = jaccard_join.tree_pairs(np.array([len(s) for s in sets]), signatures, np.arange(len(sets)), 80)
    kept = {tuple(sorted(p)) for p in zip(left.tolist(), right.tolist(), strict=True)}
    close = {(i, j) for i, j in itertools.combinations(range(len(sets)), 2) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    assert close and close <= kept and len(kept) < len(sets) * (len(sets) - 1) // 2


def test_signature_tree_keeps_a_text_and_its_copy_with_a_shared_footer():
    import numpy as np

    body, footer = np.arange(100, dtype=np.uint64), np.arange(100, 110, dtype=np.uint64)
    sets = [body[:99], body, np.concatenate([body[:91], footer]), np.concatenate([body, footer])]
    signatures = np.stack([np.frombuffer(jaccard_join._signature(s), np.uint8) for s in sets])
    left, right = jaccard_join.tree_pairs(np.array([len(s) for s in sets]), signatures, np.arange(4), 90)
    kept = {tuple(sorted(p)) for p in zip(left.tolist(), right.tolist(), strict=True)}
    assert kept == {(0, 1), (0, 3), (1, 3), (2, 3)}  # the last one holds the first two whole


@pytest.mark.parametrize("members", [2, 4096])
def test_jaccard_groups_of_loose_families(spark, monkeypatch, members):
    """Copies of one text with many changes: most pairs share blocks without being similar, and some link."""
    monkeypatch.setattr(jaccard_join, "PART_MEMBERS", members)
    draw = random.Random(6)
    base = [f"w{draw.randrange(10**6)}" for _ in range(240)]
    rows = []
    for family in range(8):
        own = [f"v{draw.randrange(10**6)}" if draw.random() < 0.04 else w for w in base]
        for _ in range(4):
            rows.append((len(rows), " ".join(f"x{draw.randrange(10**6)}" if draw.random() < 0.012 else w for w in own)))
    sets = {i: shingles(t, 5) for i, t in rows}
    group = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {i: low if g == high else g for i, g in group.items()}
    assert len(set(group.values())) > 3 and len(links) > 10
    found = jaccard_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == group


@pytest.mark.parametrize("length", [50, 9])
def test_repeated_passages_equal_brute_force(docs, texts, length):
    holders, words = collections.defaultdict(set), {i: WORD.findall(t or "") for i, t in texts.items()}
    for i, own in words.items():
        for at in range(len(own) - length + 1):
            holders[tuple(own[at : at + length])].add(i)
    wanted = {(i, k) for i, own in words.items() for at in range(len(own) - length + 1) if len(holders[tuple(own[at : at + length])]) > 1 for k in range(at, at + length)}
    found = repeated_passages.find_repeated(docs, length).collect()
    assert wanted and {(r.doc_id, k) for r in found for k in range(r.start_word, r.end_word)} == wanted
    cut = repeated_passages.cut_repeated(docs, length)
    assert cut.columns == docs.columns
    assert repeated_passages.find_repeated(cut, length).count() == 0


def test_neighbours_match_across_ranges_and_batches(spark):
    """Frequent keys run over several ranges, and most batches end inside a run of equal keys."""
    draw = random.Random(5)
    rows = [(draw.randint(0, 900), draw.choice([-(2**63), -5, 7, 7, 7, 7, *range(100, 400)])) for _ in range(3000)]
    rows += [(3, 2**63 - 1)] * 200 + [(4, 2**63 - 2)] * 20 + [(5, 2**63 - 2)]
    holders = collections.defaultdict(set)
    for i, key in rows:
        holders[key].add(i)
    wanted = sorted((i, key, min(holders[key])) for i, key in rows if len(holders[key]) > 1)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        table = spark.createDataFrame(rows, "id long, key long")
        assert sorted(map(tuple, repeated_passages.matching_neighbours(table, "key").collect())) == wanted
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_text_statistics_equal_brute_force(docs, texts):
    for r in quality_rules.text_statistics(docs).collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_rules_find_the_planted_threshold(spark):
    rows = spark.range(3000).selectExpr("id as doc_id", "(id % 100) / 100 as a", "(id * 37 % 100) / 100 as b")
    rows = rows.withColumn("bad", (F.col("a") > 0.7) & (F.col("b") <= 0.5))
    judged = rows.withColumn("rule", quality_rules.first_match(quality_rules.learn_rules(rows, "bad", features=["a", "b"])))
    wrong = judged.where(F.col("bad") != F.col("rule").isNotNull()).count()
    assert wrong < 0.1 * 3000
    assert quality_rules.learn_rules(rows.where("not bad"), "bad", features=["a", "b"]) == []


def test_mixture_meets_targets_and_repeats(docs):
    plan = source_mix.plan_mixture(docs).collect()
    assert sorted(map(tuple, plan)) == sorted(map(tuple, source_mix.plan_mixture(docs.repartition(5)).collect()))
    total = sum(r["size"] for r in plan)
    targets = {(r.source_size, r.target) for r in plan}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * total)
    assert all(t <= 2 * s + 1e-6 for s, t in targets) and all(0 <= r.copies <= 2 for r in plan)
    assert sum(r["size"] * r.copies for r in plan) == pytest.approx(1.5 * total, abs=2 * max(r["size"] for r in plan))
    assert source_mix.mix_documents(docs).columns == docs.columns


def plain_targets(sizes, weights, percent, passes):
    """Shares by weight; a source at its limit leaves the rest to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = sum(sizes.values()) * percent / 100, {*sizes}, {}
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > passes * sizes[s] + 1e-9}
        if not full:
            return targets | share
        targets |= {s: passes * sizes[s] for s in full}
        left, open_ = left - sum(passes * sizes[s] for s in full), open_ - full
    return targets


@pytest.mark.parametrize("sizes", [{"a": 500, "b": 40, "c": 300, "d": 7, None: 90}, {"a": 0, "b": 30}, {"a": 0, None: 0}])
def test_mixture_targets_equal_shares_by_weight(spark, sizes):
    rows = [(f"{s}{i}", "w " * min(10, n - i), s) for s, n in sizes.items() for i in range(0, n, 10)]
    rows += [(f"{s}-", t, s) for s in sizes for t in ("", None)]
    table = spark.createDataFrame(rows, "doc_id string, text string, source string")
    plan = source_mix.plan_mixture(table).join(table.select("doc_id", "source").distinct(), "doc_id").distinct().collect()
    wanted = plain_targets(sizes, (3, 1, 2), 150, 2)
    assert {r.source for r in plan} == {*sizes}
    for r in plan:
        assert (r.source_size, r.target) == (sizes[r.source], pytest.approx(wanted[r.source])) and (r.source_size or not r.copies)


@pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
def test_tokens_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    word_file, byte_file = (os.path.join(TOKENIZERS, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    library = Tokenizer.from_file(word_file)
    wanted = {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in texts.items()}
    for options in ({}, {"chunk": 64, "overlap": 3}):
        assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, word_file, **options).collect()} == wanted
    library = Tokenizer.from_file(byte_file)
    coded = bpe.decode_documents(bpe.encode_documents(docs, byte_file), byte_file).collect()
    assert {r.doc_id: (r.ids, r.text) for r in coded} == {i: (library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in texts.items()}


def test_languages_are_told_apart(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language_id.document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(rows.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.93 * len(found)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "½ ² 5 Ⅷ"), (2, None), (3, ""), (4, "der Hund und die Katze"), (5, "the dog and the cat"), (6, "\u0301 7")]
    table = spark.createDataFrame([(*r, "en", 1.0) for r in rows], "doc_id long, text string, lang_pred string, score double")
    found = language_id.identify_languages(table, {"de": b"der hund und die maus", "en": b"the dog and the bird"}).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "und", 3: "und", 4: "de", 5: "en", 6: "und"}
    assert language_id.plain("हिन्दी ५½") == "हिन्दी ".encode()


def test_scores_do_not_depend_on_how_texts_are_cut(monkeypatch):
    import numpy as np
    import pyarrow as pa

    p, draw = toxicity.new_parameters(np.random.default_rng(1)), random.Random(1)
    texts = pa.array([" ".join(draw.choices(["zorgle", "é", "alpha", "x" * 30], k=n)) for n in (1, 50, 64, 0, 300)])
    whole = toxicity.score_texts(p, texts)
    monkeypatch.setattr(toxicity, "SLICE_BYTES", 1500)  # cuts the last text only
    single = toxicity.score_texts(p, texts)
    assert np.allclose(whole[:4], single[:4]) and whole[3] == 0 and single[4] > 0
    assert toxicity.score_texts(p, pa.array(["a" * 20 + "b"]))[0] != toxicity.score_texts(p, pa.array(["a" * 20 + "c"]))[0]


def test_toxic_words_are_learned(spark):
    """'zorgle' stands for an insult."""
    draw, vocabulary = random.Random(2), ["alpha", "beta", "gamma", "delta", "eta", "theta"]
    rows = []
    for i in range(500):
        words = draw.choices(vocabulary, k=draw.randint(20, 150))
        if i % 2:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), "zorgle")
        rows.append((i, " ".join(words), i % 2))
    table = spark.createDataFrame([*rows, (900, None, 1), (901, "", None)], "doc_id long, text string, toxic int")
    network = toxicity.learn_network(table.where("doc_id < 400 or doc_id >= 900"))
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(table, network).collect()}
    assert sum((scored[i] >= 0.5) == bool(i % 2) for i in range(400, 500)) >= 95
    assert scored[900] == scored[901] == 0


def test_fingerprints_follow_the_text(docs, texts):
    lexicon = fingerprints.learn_lexicon(docs)
    rows = fingerprints.add_fingerprint(docs, lexicon, "print").collect()
    by_text = collections.defaultdict(set)
    for r in rows:
        by_text[r.text or ""].add(tuple(r["print"]))
    assert all(len(prints) == 1 for prints in by_text.values())
    following = fingerprints.with_next(docs.dropDuplicates(["doc_id"]), ["text"]).collect()
    order = sorted(texts, reverse=True)
    assert {r.doc_id: r.next.text for r in following} == {i: texts[order[(k + 1) % len(order)]] for k, i in enumerate(order)}


def test_every_term_of_the_lexicon_counts(spark):
    words = [f"w{i}" for i in range(300)]
    rows = spark.createDataFrame([(w,) for w in words], "text string")
    lexicon = {r.text: r.hash for r in rows.select("text", F.xxhash64("text").alias("hash")).collect()}
    prints = {tuple(r["print"]) for r in fingerprints.add_fingerprint(rows, lexicon, "print").collect()}
    assert len(prints) == len(words) and not any(set(p) == {0} for p in prints)


def test_license_lines_are_found(spark):
    rows = [(1, "some prose\nReleased under the MIT licence.\nmore"), (2, "the license of a poet is under the sea"), (3, None), (4, ""),
            (5, "x\n\nThis work is licensed under the\nGNU General Public License, version 3.\n\ny")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), least_dice=0.7).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (5, "GPL-3.0")}


def test_license_notices_are_found_among_other_words(spark):
    mit = next(text for name, text in licenses.TEMPLATES if name == "MIT" and len(text) > 100).split()
    gpl = next(text for name, text in licenses.TEMPLATES if name == "GPL-3.0" and len(text) > 100)
    header = "\n".join(" * " + " ".join(mit[i : i + 9]) for i in range(0, len(mit), 9))
    rows = [
        (1, "Copyright 2020 Foo. Released under the MIT License. All else is prose."),
        (2, f"/*\n * Copyright 2020 Foo\n *\n{header}\n *\n * {'The software comes as it is. ' * 30}\n */\nint main;"),
        (3, f"{'word ' * 500}{gpl} {'word ' * 500}Licensed under CC BY-SA 4.0. Bye"),
        (4, "the software license of a poet " * 50),
    ]
    found = {(r.doc_id, r.license): r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {(1, "MIT"), (2, "MIT"), (3, "GPL-3.0"), (3, "CC-BY-SA-4.0")}
    assert found[1, "MIT"].passage == "Released under the MIT License." and found[1, "MIT"].dice == 1
    assert found[2, "MIT"].passage.startswith("Permission is hereby") and found[2, "MIT"].passage.endswith("conditions:")


def test_rows_without_an_id_stay_and_repeated_rows_go(spark):
    draw = random.Random(4)
    a, b, c, d, passage = (" ".join(f"w{draw.randrange(10**6)}" for _ in range(60)) for _ in range(5))
    rows = [(None, a), (None, a), (None, b), (1, c), (1, c), (2, c), (None, c), (3, d), (None, None), (None, None), (4, ""), (4, "")]
    table = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    kept = jaccard_join.keep_one_of_each(table)
    wanted = [(None, a), (None, b), (1, c), (3, d), (None, None), (None, None), (4, "")]
    assert kept.columns == table.columns
    assert collections.Counter((r.doc_id, r.text) for r in kept.collect()) == collections.Counter(wanted)

    mixed = collections.Counter((r.doc_id, r.text) for r in source_mix.mix_documents(kept, budget_percent=200).collect() if r.text)
    assert mixed == {row: 2 for row in wanted if row[1]}

    sharing = spark.createDataFrame([(None, f"{a} {passage}"), (5, f"{b} {passage}")], "doc_id long, text string")
    cut = {r.doc_id: r.text.split() for r in repeated_passages.cut_repeated(sharing).collect()}
    assert cut == {None: a.split(), 5: f"{b} {passage}".split()}


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    results = [
        jaccard_join.join_similar(none), repeated_passages.find_repeated(none), repeated_passages.cut_repeated(none),
        quality_rules.text_statistics(none), source_mix.plan_mixture(none), source_mix.mix_documents(none),
        language_id.identify_languages(none, language_id.learn_dictionaries(none)), licenses.scan_licenses(none),
        fingerprints.add_fingerprint(none, fingerprints.learn_lexicon(none), "print"), fingerprints.with_next(none, ["text"]),
        toxicity.score_toxicity(none, toxicity.learn_network(none.withColumn("toxic", F.lit(1)))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
