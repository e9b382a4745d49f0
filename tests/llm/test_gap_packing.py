"""Packing by exact complements: plans against exhaustive search, pieces against plain tokens.
All lengths and texts are made up for the tests."""

from __future__ import annotations

import os
import random
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from encore.llm import gap_packing
from tests.llm.test_corpus_operators import ODD_TEXTS, docs_of, prose


def fewest_windows(lengths: tuple[int, ...], window: int) -> int:
    """By trying every way to fill each window."""
    @lru_cache(None)
    def best(left: tuple[int, ...], room: int) -> int:
        if not left:
            return 0
        options = [best(left[:k] + left[k + 1:], room - n) for k, n in enumerate(left) if n <= room and n not in left[:k]]
        return min(options) if options else 1 + best(left[1:], window - left[0])
    return 1 + best(lengths[1:], window - lengths[0])


def test_plans_use_nearly_the_fewest_windows():
    draw, extra = random.Random(5), 0
    for _ in range(150):
        lengths = tuple(sorted((draw.randint(1, 12) for _ in range(draw.randint(1, 9))), reverse=True))
        counts = np.bincount(lengths, minlength=13)
        windows = gap_packing.combine(counts)
        used = np.zeros(13, int)
        for times, content in windows:
            assert sum(k * n for k, n in content.items()) <= 12
            for length, n in content.items():
                used[length] += times * n
        assert (used == counts).all()
        more = sum(times for times, _ in windows) - fewest_windows(lengths, 12)
        assert more in (0, 1)
        extra += more
    assert extra <= 3


def test_sums_count_combinations_of_what_is_left():
    present = np.zeros(40, bool)
    present[[3, 5, 8, 13, 19]] = True
    sums = gap_packing.Sums(present)
    for gone in (8, 3, 19):
        present[gone] = False
        sums.remove(gone)
        assert all((a == b).all() for a, b in zip(sums.ways, gap_packing.Sums(present).ways))


def test_plan_size_does_not_grow_with_the_counts():
    counts = np.random.default_rng(2).integers(1, 50, 257)
    counts[0] = 0
    places = [gap_packing.plan(counts * times) for times in (1, 10 ** 9)]
    assert len(places[1].length) <= 3 * len(places[0].length)
    total = (np.arange(257) * counts).sum() * 10 ** 9
    assert places[1].sequence.max() < total / 256 * 1.01


def test_every_token_lies_in_one_place_and_only_long_documents_are_cut(spark):
    texts = [*ODD_TEXTS * 3, *(prose(k, 10 * k + 1) for k in range(60)), prose(7, 300_000)]
    window = 256
    rows = gap_packing.pack_closely(docs_of(spark, texts), window=window).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for number, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[number], key=lambda row: row.piece)
        assert [row.piece for row in own] == list(range(len(own)))
        assert np.concatenate([np.frombuffer(row.ids, "<u4") for row in own]).tolist() == expected
        assert [row.start for row in own] == np.cumsum([0, *(row.length for row in own)])[:-1].tolist()
        assert all(row.length == window for row in own[1:])
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= window
    assert len(sequences) <= 1.01 * sum(row.length for row in rows) / window + 1


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, None)], "doc_id long, text string")
    rows = gap_packing.pack_closely(docs).collect()
    assert sorted(str(row.doc_id) for row in rows) == ["3", "None", "None"]
    assert len({row.sequence_id for row in rows}) == 1
    assert gap_packing.pack_closely(docs_of(spark, [])).count() == 0
