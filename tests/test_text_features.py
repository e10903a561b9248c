"""Corpus features checked against a direct Python computation over the same terms."""

import math
from collections import Counter

import pytest

from tabprep.operators import text_features
from tabprep.plans import campaign_model, campaigns


@pytest.fixture(scope="module")
def docs(spark, sf001):
    rows = text_features.with_terms(campaigns.prepared(spark, sf001)).select("project_id", "terms").collect()
    return [(r.project_id, list(r.terms)) for r in rows]


def _stats(docs):
    total, df = Counter(), Counter()
    for _, terms in docs:
        total.update(terms)
        df.update(set(terms))
    return total, df


def _top(total, df, min_df, k=3):
    ok = [t for t in total if df[t] >= min_df]
    return sorted(ok, key=lambda t: (-total[t], t.encode("utf-8")))[:k]


def test_vocabulary_matches_direct_count(spark, sf001, docs):
    total, df = _stats(docs)
    got = {(r.min_df, r["rank"]): (r.term, r.total_count, r.doc_freq)
           for r in campaign_model.campaign_vocabulary(spark, sf001).collect()}
    want = {}
    for m in (55, 75, 95):
        for i, t in enumerate(_top(total, df, m)):
            want[(m, i + 1)] = (t, total[t], df[t])
    assert got == want


def test_term_counts_match_direct_count(spark, sf001, docs):
    total, df = _stats(docs)
    vocab = _top(total, df, 55)
    want = Counter()
    for pid, terms in docs:
        c = Counter(terms)
        for t in vocab:
            if c[t]:
                want[(pid, t, c[t])] += 1
    got = Counter((r.project_id, r.term, r["count"]) for r in campaign_model.campaign_term_counts(spark, sf001).collect())
    assert got == want


def test_tfidf_matches_direct_formula(spark, sf001, docs):
    _, df = _stats(docs)
    n = len(docs)
    want = Counter()
    for pid, terms in docs:
        for t, tf in Counter(terms).items():
            want[(pid, t, tf, round(tf * math.log((n + 1) / (df[t] + 1)), 9))] += 1
    got = Counter((r.project_id, r.term, r.tf, round(r.weight, 9))
                  for r in campaign_model.campaign_tfidf(spark, sf001).collect())
    assert got == want
