"""Collocations against counting every phrase."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tabprep.llm import phrases


def counted(rows):
    """Occurrences of every phrase of up to four words, and of all words, per language."""
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            for size in range(1, 5):
                found[lang or "und"].update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    return found, words


def ranked(rows, min_count, top):
    out = set()
    found, words = counted(rows)
    for lang, count in found.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        best = []
        for phrase, a in frequent.items():
            around = [b for longer, b in frequent.items() if len(longer) > len(phrase) and f" {' '.join(phrase)} " in f" {' '.join(longer)} "]
            if all(100 * b < 80 * a for b in around):
                cuts = [(count[phrase[:k]], count[phrase[k:]], k) for k in range(1, len(phrase))]
                score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for l, r, k in cuts)
                best.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return out


def corpus():
    rng = random.Random(7)
    words = ["Über", "the", "The", "of", "new", "york", "city", "a b", "x-y", "日本", "(", "los", "angeles"]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice(["", " ", " ", "  ", "\t", ", ", ".", "\n", "\r"]) for _ in range(60))) for _ in range(90)]
    rows += [("en", "in new york city hall")] * 40 + [("fr", None), ("fr", ""), ("it", " .,; "), (None, None)]
    return [*rows, ("en", " ".join(rng.choice(words) for _ in range(150_000)))]


def test_phrases_equal_a_full_count(spark):
    rows = corpus()
    docs = spark.createDataFrame([(k % 50 or None, *row) for k, row in enumerate(rows)], "doc_id long, lang string, text string")
    docs = docs.withColumns({c: F.lit("clash") for c in ("phrase", "shard", "a", "n", "rank")}).repartition(3)
    for min_count, top in ((30, 2000), (5, 25)):
        found = phrases.collocations(docs, min_count, top).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == ranked(rows, min_count, top)


def test_no_rows_and_no_words(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "en", "  ")], "doc_id long, lang string, text string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.where("false")).count() == 0
