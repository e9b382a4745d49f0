"""Ranked search against scoring every document for every item. All texts are made up."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from encore.llm import search
from tests.llm.test_corpus_operators import ODD_TEXTS, docs_of, prose

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_search(texts, items, top):
    held = [Counter(terms(text)) for text in texts]
    documents, total = sum(map(bool, held)), sum(sum(own.values()) for own in held)
    df = Counter(term for own in held for term in own)
    found = []
    for item, text in items:
        scores = []
        for doc_id, own in enumerate(held):
            m = 75 + 25 * sum(own.values()) * documents // max(total, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[term] + 1)))
                                * (10 ** 9 * own[term] // (1000 * own[term] + 12 * m))
                                for term in terms(text) if own[term]), doc_id))
        found += [(item, k, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:top], 1) if score]
    return sorted(found)


@pytest.mark.parametrize("query_bytes", [search.QUERY_BYTES, 20_000])
def test_search_matches_scoring_every_document(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)  # the second size takes two passes
    many = [f"x{k}" for k in range(4000)]  # more terms than are multiplied at a time
    texts = [*ODD_TEXTS, *(prose(k, 30 + k) for k in range(80)), *[prose(3, 40)] * 30,
             "W1 w2-W3_w4Éé", "w1 w1 w1", prose(4, 250_000), " ".join(many[::3]),
             " ".join(many[5:90])]
    items = [(k, prose(100 + k, 12)) for k in range(12)] + [(20, "w1, W1; w7"), (21, "nowhere"), (22, ""), (23, None),
                                                           (24, "Éé w3"), (25, prose(3, 40)), (26, " ".join(many))]
    rows = spark.createDataFrame(items + items[:3], "item_id long, text string")
    got = sorted(map(tuple, search.search(docs_of(spark, texts), rows, top=7).collect()))
    assert got == plain_search(texts, items, 7)


def test_search_with_missing_rows_and_ids(spark):
    docs = spark.createDataFrame([(None, "w1 w2"), (5, "w1 w9"), (5, "w1 w9"), (6, "w8"), (7, None)], "doc_id long, text string")
    items = spark.createDataFrame([("x", "w1"), ("x", "w8")], "item_id string, text string")
    rows = search.search(docs, items).orderBy("rank").collect()
    # One item with both texts' terms; the rarer term scores higher, repeated rows are listed twice.
    assert [(r.item_id, r["rank"], r.doc_id) for r in rows] == [("x", 1, 6), ("x", 2, 5), ("x", 3, 5)]
    assert search.search(docs_of(spark, []), items).count() == 0
    assert search.search(docs, items.where("false")).count() == 0
