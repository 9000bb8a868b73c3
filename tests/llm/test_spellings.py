"""Spelling variants against brute force. All words are made up."""

import collections
import itertools
import random
import re

import numpy as np
import pytest

from flowforest.llm import spellings


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(letters, lengths, count):
    draw = random.Random(8)
    words = {"".join(draw.choices(letters, k=draw.choice(lengths))) for _ in range(count)}
    for word in [*words]:
        at = draw.randrange(len(word))
        words |= {word[:at] + word[at + 1 :], word[:at] + draw.choice(letters) + word[at:], word[:at] + draw.choice(letters) + word[at + 1 :]}
    return sorted(words)


@pytest.mark.parametrize("letters,lengths", [("abcdefghijklmnoé", range(5, 12)), ("ab", range(5, 9)), ("a", range(4, 30))])
def test_near_words_equal_brute_force(spark, letters, lengths):
    words = [w for w in made_up_words(letters, lengths, 120) if len(w) >= 4]
    near = {(a, b) for a, b in itertools.permutations(words, 2) if one_letter_apart(a, b)}
    found = spellings.near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()
    assert near and {(r.word, r.other) for r in found} == near and len(found) == len(near)


def test_pivots_are_the_rarest_two_that_do_not_overlap():
    ranks = np.random.default_rng(3).permutation(spellings.SLOTS)
    for word in made_up_words("abcdefgh", range(4, 15), 50):
        if len(word) < 4:
            continue
        pivots, prefix, _ = spellings.pivots_and_prefix(word, ranks)
        cost = lambda pair: sum(order >> 42 for order, _ in pair)
        possible = [p for p in itertools.combinations(prefix, 2) if abs(p[0][1] - p[1][1]) >= 2]
        assert len(pivots) == 2 and cost(pivots) == min(map(cost, possible))


def test_groups_equal_brute_force(spark):
    draw = random.Random(9)
    words = [w for w in made_up_words("abcdefghi", range(6, 12), 25)]
    texts = [" ".join(draw.choice([w, w.upper(), w.title()]) for w in words for _ in range(draw.choice([0, 1, 2, 3, 25, 400]))) for _ in range(2)]
    texts += ["gardens gardens gardenz " + "gardenx " * 30 + "gardenxx " * 300, None, "", "123 x-y", "Ààààààà Ààààààà àààààààà", texts[0]]
    counts = collections.Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [o for o in counts if one_letter_apart(w, o)] for w in counts}
    form = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    form = {w: o if o and counts[o] >= 10 * counts[w] else None for w, o in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    table = spark.createDataFrame([(t, "w", 3) for t in texts], "text string, word string, n int").repartition(3)
    found = {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in spellings.group_spellings(table).collect()}
    assert found == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert root("gardens") == "gardenxx"
    assert spellings.group_spellings(table.limit(0)).count() == 0
