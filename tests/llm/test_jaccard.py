"""The n-gram join against a comparison of all pairs."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tabprep.llm import jaccard


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def corpus():
    """Odd texts, exact and near copies at and around the limit, short texts and one very long one."""
    rng = random.Random(3)
    bases = [[f"w{rng.randrange(400)}" for _ in range(n)] for n in (5, 11, 12, 40, 150, 151, 700)]
    texts = ["", None, " \t\n", "One", "one", "ONE two", "é É", "a b c d e f g h i j k", "a b c d e f g h i j k l"]
    texts += [edited(rng, base, n) for base in bases for n in (0, 0, 0, 1, 1, 1, 2, 2, 3, 5, 8, 12)]
    texts += [" ".join(bases[4]) + " tail" * 3 + f" {k}" for k in range(20)]
    return [*texts, " ".join(f"w{rng.randrange(9999)}" for _ in range(200_000))]


def classes(texts, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    found = list(range(len(sets)))
    for _ in sets:
        before = list(found)
        for a, own in enumerate(sets):
            for b, other in enumerate(sets[:a]):
                if own and other and found[a] != found[b] and 100 * len(own & other) >= percent * len(own | other):
                    found[a] = found[b] = min(found[a], found[b])
        if found == before:
            return {k: (len(s), c) for k, (s, c) in enumerate(zip(sets, found))}
    return None


def test_classes_equal_those_of_all_pairs(spark):
    texts = corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    docs = docs.withColumns({c: F.lit("clash") for c in ("id", "node", "n", "place", "component_id", "n_shingles")})
    for percent, unit in ((90, jaccard.UNIT_GRAMS), (90, 5000), (70, jaccard.UNIT_GRAMS)):  # the second splits groups
        rows = jaccard.ngram_jaccard_join(docs, percent=percent, unit_grams=unit).collect()
        assert len(rows) == len(texts)
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == classes(texts, percent)


def test_repeated_rows_rows_without_an_id_and_no_rows(spark):
    text = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(4, text), (4, text), (None, text), (None, "else"), (9, None)], "doc_id long, text string")
    rows = sorted(map(tuple, jaccard.ngram_jaccard_join(docs).collect()), key=str)
    assert rows == sorted([(4, 28, 4), (4, 28, 4), (None, 28, 4), (None, 1, None), (9, 0, 9)], key=str)
    assert jaccard.ngram_jaccard_join(docs.where("false")).count() == 0


def test_similar_sets_agree_in_a_block():
    rng = np.random.default_rng(2)
    limits = jaccard.size_classes(90, 10_000)
    for size in (1, 2, 9, 10, 19, 20, 57, 300, 4000):
        for _ in range(20):
            own = np.unique(rng.integers(0, 2**64, size, np.uint64))
            lost = rng.permutation(len(own))[: len(own) // 10]
            other = np.delete(own, lost)
            if len(other):
                assert set(jaccard.block_keys(own, 90, limits)) & set(jaccard.block_keys(other, 90, limits))
