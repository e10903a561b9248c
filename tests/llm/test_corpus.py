"""Document operators on small tables that the tests build, against brute force."""

import base64
import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tabprep.llm import bpe, decontamination, langid, lines, linking, lm, passages, pretokens, quality, secrets, simhash, texts, tokenfile

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghimnoprstuvé") for _ in range(rng.randint(2, 9))) for _ in range(n_words))


SHARED = prose(1, 60)
ODD = ["", None, " \t\n", "One", "it's we'll 'rest\n\n  end  ", prose(2, 400_000), "Zwei  Wörter\r\n!!", "日本語 ١٢٣ 🙂"]
DOCS = [
    *ODD,
    *(prose(k, 200) + "\n" + SHARED for k in range(10, 22)),
    prose(10, 200) + "\n" + SHARED + " more",
    prose(10, 200) + "\n" + SHARED,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, near copies and a shared passage, in a table with a clashing extra column."""
    rows = [(k, t, "en" if k % 2 else None, None, None) for k, t in enumerate(DOCS)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return frame.withColumn("n_words", F.lit("clash")).withColumn("component_id", F.lit("clash")).withColumn("n_lines", F.lit("clash")).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(frame):
    rows = frame.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def test_quality_statistics(docs, empty):
    def judged(frame):
        return frame.select("doc_id", quality.quality_rules("text").alias("q")).select("doc_id", "q.*")

    found = by_id(judged(docs))
    for k, text in enumerate(DOCS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        own = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
        counts = len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(own) - len(set(own)), len(covered)
        got = found[k]
        assert tuple(got[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == counts
        assert got["base_failed"] == (len(words) < 50) and not (got["base_failed"] and got["kept"])
    assert found[10]["kept"] and not found[0]["kept"]
    assert judged(empty).count() == 0


@pytest.mark.parametrize("distinct", [1, 2, 3, 8, 40])
def test_repeated_words_of_short_and_repetitive_texts(distinct):
    """Windows that overlap, meet at either end or come many times, against a plain count."""
    rng = random.Random(distinct)
    for n in [*range(8), *[40] * 50]:
        words = [b"%d" % rng.randrange(distinct) for _ in range(n)]
        windows = list(zip(words, words[1:], words[2:]))
        covered = {k + j for k, window in enumerate(windows) if windows.count(window) > 1 for j in range(3)}
        assert quality.repeated_words(words) == len(covered)


def test_quality_bands_reject_repetitive_and_random_text(spark):
    rng = random.Random(5)
    rows = [(0, "on and on it goes " * 90), (1, " ".join(base64.b64encode(rng.randbytes(60)).decode() for _ in range(90)))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = frame.select(quality.quality_rules("text", max_repeated=1.0, bands=((0, 0.4, 0.7),)).alias("q"))
    assert [r["q"]["kept"] for r in ratios.collect()] == [False, False]


def test_quality_rules_keep_real_prose_and_text_with_symbols(spark):
    # The preamble of the Universal Declaration of Human Rights.
    hindi = (
        "चूंकि मानव परिवार के सभी सदस्यों के जन्मजात गौरव और समान तथा अविच्छिन्न अधिकारों की स्वीकृति ही विश्व-शान्ति, "
        "न्याय और स्वतन्त्रता की बुनियाद है, चूंकि मानव अधिकारों के प्रति उपेक्षा और घृणा के फलस्वरूप ही ऐसे बर्बर कार्य हुए "
        "जिनसे मनुष्य की आत्मा पर अत्याचार किया गया, चूंकि एक ऐसी विश्व-व्यवस्था की उस स्थापना को जिसमें लोगों को भाषण और "
        "धर्म की आज़ादी तथा भय और अभाव से मुक्ति मिलेगी सर्वसाधारण के लिए सर्वोच्च आकांक्षा घोषित किया गया है, चूंकि अगर "
        "अन्याययुक्त शासन और जुल्म के विरुद्ध लोगों को विद्रोह करने के लिए उसे ही अन्तिम उपाय समझ कर मजबूर नहीं हो जाना है, "
        "तो कानून द्वारा नियम बनाकर मानव अधिकारों की रक्षा करना अनिवार्य है"
    )
    russian = (
        "Принимая во внимание, что признание достоинства, присущего всем членам человеческой семьи, и равных и неотъемлемых "
        "прав их является основой свободы, справедливости и всеобщего мира; и принимая во внимание, что пренебрежение и "
        "презрение к правам человека привели к варварским актам, которые возмущают совесть человечества, и что создание "
        "такого мира, в котором люди будут иметь свободу слова и убеждений и будут свободны от страха и нужды, "
        "провозглашено как высокое стремление людей"
    )
    strewn = " ".join(word + "$%&"[k % 3] * 3 for k, word in enumerate(prose(50, 300).split()))  # made up for the test
    frame = spark.createDataFrame(list(enumerate([hindi, russian, strewn])), "doc_id long, text string")
    found = by_id(frame.select("doc_id", quality.quality_rules("text").alias("q")).select("doc_id", "q.*"))
    assert [found[k]["kept"] for k in range(3)] == [True, True, True]


def test_quality_bands_learnt_from_good_documents(spark, empty):
    def strewn(text):  # made up for the test
        return " ".join(word + "$%&"[k % 3] * 3 for k, word in enumerate(text.split()))

    good = [(k, prose(1000 + k, 200 + 10 * k)) for k in range(80)]
    new = [(k, prose(1000 + k, 400)) for k in range(80, 100)]
    bad = [(k + 20, strewn(text)) for k, text in new]
    other_script = [(200, "".join(chr(0x905 + ord(c) % 50) if c != " " else c for c in prose(9, 400)))]
    odd = [(None, prose(8, 400)), (300, None), (301, "")]
    frame = spark.createDataFrame(good + new + bad + other_script + odd, "doc_id long, text string")
    good_ids = spark.createDataFrame([(k,) for k, _ in good] * 2 + [(None,), (300,), (301,)], "doc_id long")

    learnt = quality.learn_bands(frame, good_ids, min_documents=10)
    assert learnt and {script for _, script in learnt} == {1}
    kept = {r["doc_id"] for r in frame.where(quality.quality_rules("text", learnt=learnt)["kept"]).collect()}
    assert kept >= {k for k, _ in good + new + other_script}
    assert not kept & {k for k, _ in bad + odd[1:]}
    assert quality.learn_bands(frame, good_ids, min_documents=1000) == {} == quality.learn_bands(empty, good_ids)


def test_simhash_links_all_fingerprints_within_the_distance(docs, empty):
    found = by_id(simhash.simhash_near_dedup(docs, 4, 4))
    prints = {}
    for k, text in enumerate(DOCS):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
        prints[k] = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
        assert found[k]["fingerprint"] % 2**64 == prints[k]
    component = {k: k for k in prints}
    for _ in prints:
        component = {a: min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    assert {k: r["component_id"] for k, r in found.items()} == component
    assert component[21] < 21 and component[1] == 0
    assert simhash.simhash_near_dedup(empty, 4, 4).count() == 0


def test_large_groups_are_split_without_losing_links(spark):
    rng = np.random.default_rng(3)
    prints = np.unique(np.uint64(0xFFFF) << np.uint64(8) ^ np.uint64(1) << rng.integers(0, 64, 300, np.uint64))
    rows = [(int(p.astype(np.int64)), k) for k, p in enumerate(prints)]
    frame = spark.createDataFrame(rows, "fingerprint long, node long")
    links = simhash.fingerprint_links(frame, 4, unit_rows=10)
    found = linking.connected_components(links)
    assert {(r["node"], r["component"]) for r in found.collect()} == {(k, 0) for k in range(len(prints))}


def test_fingerprints_within_the_distance_are_linked_and_others_are_not(spark):
    """Random fingerprints, and neighbours of each at every distance up to two bits too far."""
    rng = random.Random(12)
    prints = [0, 2**64 - 1]
    for _ in range(150):
        prints.append(rng.getrandbits(64))
        for bits in (1, 3, 4, 5, 6):
            prints.append(prints[-1] ^ sum(1 << b for b in rng.sample(range(64), bits)))
    prints = list(dict.fromkeys(prints))
    for max_bits in (0, 4, 7):
        component = list(range(len(prints)))
        near = [[b for b, q in enumerate(prints) if (p ^ q).bit_count() <= max_bits] for p in prints]
        while (lower := [min(component[b] for b in own) for own in near]) != component:
            component = lower
        rows = [(p - 2**64 if p >> 63 else p, k) for k, p in enumerate(prints)]
        links = simhash.fingerprint_links(spark.createDataFrame(rows, "fingerprint long, node long"), max_bits)
        found = {r["node"]: r["component"] for r in linking.connected_components(links).collect()}
        assert [found.get(k, k) for k in range(len(prints))] == component


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert linking.connected_components(chain).where("component != 0").count() == 0
    assert linking.connected_components(chain.where("false")).count() == 0


def test_line_dedup(docs, empty):
    clashing = docs.withColumns({c: F.lit("clash") for c in ("_id", "_keep", "_n_lines", "_n_dropped", "row", "keep", "id")})
    cut = {r["row"]["doc_id"]: r for r in lines.cut_lines(clashing, min_documents=10).collect()}
    kept = by_id(lines.drop_common_lines(clashing, min_documents=10))
    for k, text in enumerate(DOCS):
        own = (text or "").split("\n")
        left = [line for line in own if line.strip(" \t\n\v\f\r") != SHARED]
        assert (cut[k]["n_lines"], cut[k]["n_dropped"], cut[k]["text"]) == (len(own), len(own) - len(left), "\n".join(left))
        assert (kept[k]["text"], kept[k]["_id"], kept[k]["_keep"]) == (cut[k]["text"], "clash", "clash")
    assert lines.line_dedup(empty, 10).count() == 0


def test_decontamination(spark, docs, empty):
    items = [("a", SHARED), ("b", "Zwei wörter"), ("c", None), ("d", "never seen anywhere"), ("a", SHARED)]
    items = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (4_000_000, 200):  # one block, then several
        found = by_id(decontamination.benchmark_overlap(docs, items, block_bytes=block_bytes))
        hits = {k: (r["item_ids"], sum(h["end"] - h["start"] for h in r["hits"])) for k, r in found.items() if r["hits"]}
        assert hits == {6: (["b"], 2), **{k: (["a"], 60) for k in range(8, 22)}}
    assert decontamination.benchmark_overlap(empty, items).count() == 0
    assert decontamination.benchmark_overlap(docs, items.where("false")).where(F.size("hits") > 0).count() == 0


def test_bpe_equals_the_library_and_decodes(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = bpe.parse_ranks(f.read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    noise = ["".join(rng.choice(" \n\t  '''strevelldmx1é!,L") for _ in range(40)) for _ in range(2000)]
    frame = docs.select("text").union(spark.createDataFrame([(t,) for t in noise], "text string"))
    coder = bpe.ByteBpe(spark, path)
    coded = frame.withColumn("ids", coder.encode("text")).withColumn("back", coder.decode("ids"))
    for row in coded.collect():
        text = row["text"] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["back"]).decode() == text


def test_encoding_many_short_texts_takes_little_memory():
    """A worker scans a bounded part of its texts at a time."""
    pretokens.symbol_table(), pretokens.function_tables()
    pieces = pretokens.PieceCache(lambda piece: [len(piece)], "<u4")
    tracemalloc.start()
    n_ids = sum(len(ids) // 4 for ids in pieces.encode_texts([b"short words of one text " * 40] * 8000))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_ids == 8000 * 201 and peak < 50_000_000


def test_token_files(spark, docs, empty, tmp_path):
    tokenizers = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), "rb") as f:
        library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.parse_ranks(f.read()), special_tokens={})
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    files = tokenfile.write_token_files(docs, path, str(tmp_path / "files"), end_id=2, sequence_length=64)
    found = by_id(tokenfile.read_token_files(files))
    start = 0
    for k, text in enumerate(DOCS):
        ids = np.array([*library.encode_ordinary(text or ""), 2], "<u4")
        assert tuple(found[k])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    first = tokenfile.TokenFile(files.orderBy("start").first()["path"])
    ids, mask = first.sequence(0)
    assert len(ids) == len(mask) == 64 and ids[0] == 2 and mask[0]
    none = tokenfile.write_token_files(empty, path, str(tmp_path / "none"), end_id=2)
    assert tokenfile.read_token_files(none).count() == 0


def test_secret_scan(spark, docs, empty):
    # These credentials are made up for the test.
    rng = random.Random(8)
    hexes = ["".join(rng.choice("0123456789abcdef") for _ in range(32)) for _ in range(40)]
    *keys, mixed = ["".join(rng.choice(secrets.ALPHABET[:62]) for _ in range(40)) for _ in range(41)]
    rows = [(k, f"é password = {h} and\n{h}") for k, h in enumerate(hexes)]
    rows += [(100 + k, f"api_key={key}") for k, key in enumerate(keys)]
    rows += [(50, f"key {mixed} here, {'ordinary_' * 4}"), (51, "token: secret: abcdefghijklmnop"), (52, "AKIA" + "Q7" * 8), (53, None), (54, prose(9, 500))]
    found = by_id(secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")))
    spans = {k: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for k, r in found.items()}
    assert spans[0] == [("assign", 2, 45), ("hex", 13, 45), ("hex", 50, 82)]
    assert spans[50] == [("random", 4, 4 + len(mixed))]
    assert spans[51] == spans[53] == spans[54] == []
    assert spans[52] == [("access", 0, 20)]
    assert secrets.secret_spans(empty).count() == 0


def test_repeated_passages(docs, empty):
    found = passages.repeated_passages(docs).collect()
    shared = [r for r in found if r["n_words"] in (60, 61)]
    assert {r["doc_id"] for r in shared} == set(range(8, 22))
    assert len({r["passage_id"] for r in shared}) == 1 and [r["doc_id"] for r in shared if not r["removed"]] == [8]
    assert {r["doc_id"] for r in found if r["n_words"] == 200} == {8, 20, 21}
    assert passages.repeated_passages(empty).count() == 0


def test_repeated_passages_do_not_depend_on_line_breaks(spark):
    def wrapped(text, width):
        words = text.split()
        return "\n".join(" ".join(words[k : k + width]) for k in range(0, len(words), width))

    shared = prose(40, 50)
    inside = [f"{prose(41, 150)} {shared} {prose(42, 90)}", f"{prose(43, 70)} {shared} {prose(44, 210)}"]
    edited = prose(45, 120).split()
    edited[60] = "other"
    rows = [*enumerate([*inside, wrapped(prose(45, 120), 12), wrapped(" ".join(edited), 9), "round and " * 500])]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for k in (0, 1):
        spans = [inside[k].encode()[r["start"] : r["end"]].decode() for r in found if r["doc_id"] == k]
        assert spans and all(span in shared and len(span.split()) == 25 for span in spans)
    assert {r["removed"] for r in found if r["doc_id"] == 0} == {False} and {r["removed"] for r in found if r["doc_id"] == 1} == {True}
    assert {(r["doc_id"], r["removed"]) for r in found if r["n_words"] == 120} == {(2, False), (3, True)}
    assert 0 < sum(r["doc_id"] == 4 for r in found) < 100


def test_no_passage_loses_its_last_copy(spark):
    """Cuts what is removed and looks for every run of fifty words in what is left."""
    rng = random.Random(6)
    base, inserted, passages_ = prose(60, 260).split(), prose(61, 50).split(), [prose(70 + k, 60).split() for k in range(6)]
    texts = [" ".join(base), " ".join([*base[:130], *inserted, *base[130:]]), prose(62, 90) + " " + " ".join(inserted) + " " + prose(63, 80)]
    for k in range(12):  # passages that overlap each other in changing order, between own words
        chosen = rng.sample(passages_, 3)
        cut = [w for own in chosen for w in own[rng.randrange(20) :]]
        texts.append(f"{prose(80 + k, 40)} {' '.join(cut)} {prose(100 + k, 30)}")
    texts += [texts[5], None, ""]
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    left = []
    near = {r["doc_id"]: r for r in found if r["removed"] and r["n_words"] != 25}
    for k, text in enumerate(texts):
        gone = np.zeros(len((text or "").encode()), bool)
        for r in found:
            if r["doc_id"] == k and r["removed"]:
                gone[r["start"] : r["end"]] = True
        left.append(" ".join(bytes(np.frombuffer((text or "").encode(), np.uint8)[~gone]).decode().split()))
    assert " ".join(inserted) in " | ".join(left) and near[1]["start"] == 0
    assert sum(map(len, left)) < 0.8 * sum(len(t or "") for t in texts)
    for own in passages_:
        assert any(" ".join(own[20:]) in text for text in left)


def test_language_identification(spark, empty):
    rng = random.Random(2)
    syllables = {"aa": ["the", "ing", "on"], "bb": ["sch", "ein", "ung"], "cc": ["que", "eau", "ment"]}
    rows = [(k, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)), lang) for k in range(100) for lang in syllables]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = langid.learn_languages(frame.where("doc_id < 60"))
    odd = spark.createDataFrame([(200, None, "und"), (201, "12 !!", "und")], frame.schema)
    tested = frame.where("doc_id >= 60").union(odd).withColumn("found", langid.identify_language("text", spark, model))
    assert tested.where("found.lang_pred != lang or found.score not between 0 and 1").count() == 0
    unknown = langid.learn_languages(empty)
    assert frame.select(langid.identify_language("text", spark, unknown)["lang_pred"]).distinct().collect() == [("und",)]


def test_language_model_scores(docs, empty):
    frame = docs.withColumn("training", F.col("doc_id") % 5 != 0)
    found = by_id(lm.lm_scores(frame, "training", chunk_bytes=500_000))
    tokens = [[*(t or "").encode().lower().split(), None] for t in DOCS]
    counts = Counter(t for k, own in enumerate(tokens) if k % 5 for t in own)
    pairs = Counter(p for k, own in enumerate(tokens) if k % 5 for p in zip([None, *own], own))
    n, v = sum(counts.values()), len(counts)
    for k, own in enumerate(tokens):
        alone = [(counts[t] + 0.1) / (n + 0.1 * (v + 1)) for t in own]
        after = [pairs[a, b] / counts[a] if counts[a] else None for a, b in zip([None, *own], own)]
        base = sum(map(np.log10, alone))
        got = found[k]
        assert (got["n_tokens"], got["n_known"], got["train_tokens"]) == (len(own), sum(t in counts for t in own), n)
        assert got["base_score"] == pytest.approx(base) and got["score"] < 0
        assert got["score"] == pytest.approx(sum(np.log10(a if b is None else (a + b) / 2) for a, b in zip(alone, after)))
    assert found[20]["score"] > found[20]["base_score"]  # its passage was learnt as word pairs
    assert lm.lm_scores(empty.withColumn("training", F.lit(True)), "training").count() == 0


def test_next_words_have_probabilities_that_sum_to_one(spark):
    """After a known and an unknown word, over every known word, the end and one unknown word."""
    rows = [(0, "a b a c", True), (1, "b b c", True)]
    for before in ("a", "new"):
        rows += [(len(rows) + k, f"{before} {word}", False) for k, word in enumerate(["a", "b", "c", "other"])]
        rows.append((len(rows), before, False))
    frame = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    found = {r["text"]: r["score"] for r in frame.join(lm.lm_scores(frame, "training"), "doc_id").collect()}
    counts, ends = {"a": 2, "b": 3, "c": 2, "other": 0}, {"a": 0, "b": 0, "c": 2}
    n, v = 9, 4
    share = {w: (c + 0.1) / (n + 0.1 * (v + 1)) for w, c in counts.items()}
    for before in ("a", "new"):
        first = 10 ** found[before] / ((2 + 0.1) / (n + 0.5) / (2 if before == "a" else 1))
        end_after = {w: ends[w] / counts[w] / 2 + (2.1 / 9.5) / 2 if w in ends else 2.1 / 9.5 for w in counts}
        nexts = [10 ** found[f"{before} {w}"] / first / end_after[w] for w in share]
        assert sum(nexts) + 10 ** found[before] / first == pytest.approx(1)


def test_pipeline_stages_keep_clean_documents(spark, docs, tmp_path):
    plain = docs.drop("n_words", "component_id", "n_lines")
    plain.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose(15, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    done = by_id(corpus_pipeline.run(spark, str(tmp_path)))
    # 21 is a copy of 8, and 20 is not once the others have lost the shared line; 13 starts
    # like the benchmark item.
    assert set(done) == {5, *range(8, 21)} - {13}
    assert done[9]["decoded_sha256"] == hashlib.sha256(prose(11, 200).encode()).hexdigest()


def test_rows_without_an_id(spark, tmp_path):
    texts = [prose(30, 80) + "\n" + SHARED, prose(30, 80) + "\n" + SHARED, prose(31, 80)]
    rows = [(None, t, "en", None, None) for t in texts] + [(7, texts[0], "en", None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = simhash.simhash_near_dedup(frame, 4, 4).collect()
    assert sorted(r["component_id"] or 0 for r in found) == [0, 7, 7, 7]
    kept = lines.cut_lines(frame, min_documents=2).collect()
    assert sorted(r["n_dropped"] for r in kept) == [0, 0, 0, 2]
    assert {r["doc_id"] for r in passages.repeated_passages(frame).collect()} <= {7}
    # These credentials are made up for the test.
    leaks = [(None, "token=abcdefghijkl"), (None, "token=abcdefghijkl"), (None, "x"), (3, "a secret: mnopqrstuvwx"), (3, None)]
    found = secrets.secret_spans(spark.createDataFrame(leaks, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, *(s["start"] for s in r["spans"])) for r in found) == [(0,), (0, 0), (0, 0), (3,), (3, 2)]
    assert lm.lm_scores(frame.withColumn("training", F.lit(None).cast("boolean")), "training").count() == 4
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = tokenfile.write_token_files(frame.where("doc_id is null"), path, str(tmp_path / "files"), end_id=2)
    assert tokenfile.read_token_files(files).count() == 3
    spark.createDataFrame([("a", "never seen")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).where("doc_id is null").count() == 3


def test_shingles_of_short_texts():
    assert len(texts.shingle_hashes([], 4)) == 0
    assert texts.shingle_hashes([b"a", b"b"], 4).tolist() == [xxhash.xxh64_intdigest(b"a b", 42)]
