"""Secret scan with DataFrame functions only.

Three rules find credentials by their form.  Two character Markov models find the rest:
one of random strings, one of ordinary identifiers, both counted from labelled samples.  A
long token is a secret if the first model explains its characters better, by the mean
log-likelihood ratio of its transitions.

Matches and the gaps between them are cut out in one pass over the texts; positions are
running sums of their lengths, so only matches are shuffled, never texts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.texts import materialise, read_documents

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
LONG_TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
RULES = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}
MIN_ASSIGNED = 12
CANDIDATE = "random"
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
WORD = r"(?<![A-Za-z0-9+/_=-])[A-Za-z_]{6,}(?![A-Za-z0-9+/_=-])"  # not part of a longer token


def matches(text: Column, kind: str, pattern: str) -> Column:
    """The matches of one pattern, each with the length of the gap before it."""
    # The gaps are one more than the matches, so the last pair has no match.
    found = F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")),
        lambda x: F.struct(F.lit(kind).alias("kind"), F.char_length(x["gap"]).alias("gap"), x["match"].alias("match")),
    )
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<kind:string,gap:int,match:string>>"))


def transitions(strings: DataFrame) -> DataFrame:
    """``strings`` with one row per pair of neighbouring characters of ``value``."""
    pairs = F.transform(F.sequence(F.lit(1), F.char_length("value") - 1), lambda i: F.substr("value", i, F.lit(2)))
    return strings.where(F.char_length("value") > 1).withColumn("pair", F.explode(pairs))


def markov_ratios(samples: DataFrame, weight: float = 5.0, uniform: tuple[float, float] = (0.5, 0.02)) -> DataFrame:
    """``(pair, ratio)`` for every pair of token characters: how much likelier it is in random strings.

    ``samples`` holds ``(value, is_random)``.  A transition's share after its first
    character is mixed, as if seen ``weight`` times, with the share of its second character
    anywhere, and that with an even share for all characters, by ``uniform`` for random and
    for ordinary strings: random ones are even by nature, whatever the samples show.
    """
    counted = transitions(samples).groupBy(F.col("pair").alias("seen")).agg(
        F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary")
    )
    letters = F.array(*map(F.lit, ALPHABET))
    every = (
        samples.sparkSession.range(1).select(F.explode(letters).alias("a")).withColumn("b", F.explode(letters))
        .withColumn("pair", F.concat("a", "b"))
    )
    table = every.join(counted, F.col("pair") == F.col("seen"), "left").fillna(0, ["random", "ordinary"])
    first, second, whole = Window.partitionBy("a"), Window.partitionBy("b"), Window.partitionBy(F.length("pair"))

    def log_share(kind: str, even: float) -> Column:
        n = F.col(kind)
        anywhere = F.sum(n).over(second) / F.greatest(F.sum(n).over(whole), F.lit(1))
        back_off = (1 - even) * anywhere + even / len(ALPHABET)
        return F.log((n + weight * back_off) / (F.sum(n).over(first) + weight))

    return table.select("pair", (log_share("random", uniform[0]) - log_share("ordinary", uniform[1])).alias("ratio"))


def secret_spans(
    docs: DataFrame,
    sample_documents: int = 2000,
    min_ratio: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, spans)`` of every document; a span is ``(start, kind_no, kind, end)``.

    Positions count code points and ends are exclusive.  Spans are sorted by start, then
    by kind in the order assign, access, hex, random.  ``random`` spans are tokens of 20
    or more characters that overlap no rule's span and whose mean log-likelihood ratio
    exceeds ``min_ratio``.  The models learn from what the rules found, as random strings,
    and from the words of about ``sample_documents`` documents, as ordinary identifiers.

    Null and empty texts have no spans.  Every row comes back with the spans of its own text,
    also if it repeats an id or has none.  Very long texts are searched whole.  Other columns
    are ignored; no rows give no rows.
    """
    own = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    docs = docs.select(own.alias("doc"), F.col(text_col).alias("text"))
    patterns = {**RULES, CANDIDATE: LONG_TOKEN}
    found = F.concat(*(matches(F.col("text"), kind, pattern) for kind, pattern in patterns.items()))
    pieces = materialise(docs.select("doc", F.posexplode(found).alias("i", "m")).select("doc", "i", "m.*"))

    so_far = Window.partitionBy("doc", "kind").orderBy("i")
    kind_no = F.array_position(F.array(*map(F.lit, patterns)), F.col("kind")).cast("int")
    spans = (
        pieces.dropDuplicates(["doc", "i"])
        .withColumn("end", F.sum(F.col("gap") + F.coalesce(F.char_length("match"), F.lit(0))).over(so_far).cast("int"))
        .where(F.col("match").isNotNull())
        .withColumn("start", F.col("end") - F.char_length("match"))
        .where((F.col("kind") != "assign") | (F.char_length(F.regexp_extract("match", ASSIGN, 2)) >= MIN_ASSIGNED))
        .withColumn("kind_no", kind_no)
    )
    rule_end, rule_start = (F.when(F.col("kind") != CANDIDATE, F.col(c)) for c in ("end", "start"))
    forward = Window.partitionBy("doc").orderBy("start", "kind_no")
    backward = Window.partitionBy("doc").orderBy(F.desc("start"), F.desc("kind_no"))
    apart = (
        spans.withColumn("rule_before", F.coalesce(F.max(rule_end).over(forward), F.lit(0)))
        .withColumn("rule_after", F.min(rule_start).over(backward))
        .withColumn("apart", (F.col("rule_before") <= F.col("start")) & (F.coalesce("rule_after", "end") >= F.col("end")))
    )
    by_rule = F.col("kind") != CANDIDATE

    one_in = max(1, docs.count() // sample_documents)
    words = docs.where(F.pmod(F.xxhash64("doc"), F.lit(one_in)) == 0).select(
        F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("value"), F.lit(False).alias("is_random")
    )
    secrets = spans.where(by_rule).select(
        F.when(F.col("kind") == "assign", F.regexp_extract("match", ASSIGN, 2)).otherwise(F.col("match")).alias("value"),
        F.lit(True).alias("is_random"),
    )
    ratios = markov_ratios(secrets.union(words))
    candidates = apart.where(~by_rule & F.col("apart")).select("doc", "start", "kind_no", "kind", "end", F.col("match").alias("value"))
    scored = (
        transitions(candidates)
        .join(F.broadcast(ratios), "pair", "left")
        .groupBy("doc", "start", "kind_no", "kind", "end")
        .agg(F.avg(F.coalesce("ratio", F.lit(0.0))).alias("ratio"))
        .where(F.col("ratio") > min_ratio)
    )
    columns = ["doc", "start", "kind_no", "kind", "end"]
    every = spans.where(by_rule).select(columns).union(scored.select(columns))
    by_doc = every.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct(*columns[1:]))).alias("spans"))
    none = F.array().cast("array<struct<start:int,kind_no:int,kind:string,end:int>>")
    return (
        docs.select("doc").join(by_doc, "doc", "left").select(F.col("doc.id").alias(id_col), F.coalesce("spans", none).alias("spans"))
    )


def span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document: counts per rule, and all spans as text."""
    found = secret_spans(read_documents(spark, tables_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_rule = F.filter("spans", lambda s: s["kind"] != CANDIDATE)
    return found.select(
        "doc_id", *map(count, RULES), F.sha2(span_text(by_rule), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans")
    )
