"""Tokenizer alignment against a plain walk over both token lists. All texts are made up."""

from __future__ import annotations

import collections
import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from encore.llm import alignment, tokens
from tests.llm.test_corpus_operators import ODD_TEXTS, docs_of, prose

TEXTS = [*ODD_TEXTS, "ends in spaces  ", " a", "  b  c ", "\n x", "a▁b", "<|endoftext|> and </s>", "naïve café \U0001F600",
         "tab\tand \r\n\x00 control", "the the the", "the the the", "x" * 300]


def plain_alignment(texts):
    """(per text: ids of both sides, groups, links), straight from the tokenizers."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    vocabulary = alignment._byte_level(os.path.join(folder, "byte_bpe_50k.json"))
    found = []
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        spelled = [second.id_to_piece(i) for i in b]
        parts_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, spelled)]
        parts_a = [vocabulary.spell(np.array([i])).tobytes() for i in a]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(parts_a) != whole or b"".join(parts_b) != whole:
            found.append(([], [], "", []))
            continue
        links, groups, i, j, end_a, end_b = [], [([], [])], 0, 0, len(parts_a[0]), len(parts_b[0])
        groups[-1][0].append(a[0])
        groups[-1][1].append(b[0])
        while True:
            links.append((a[i], b[j]))
            step_a, step_b = end_a <= end_b, end_b <= end_a
            if step_a and step_b:
                groups.append(([], []))
            i, j = i + step_a, j + step_b
            if i == len(a):
                break
            if step_a:
                end_a += len(parts_a[i])
                groups[-1][0].append(a[i])
            if step_b:
                end_b += len(parts_b[j])
                groups[-1][1].append(b[j])
        text_of = lambda ids: ",".join(map(str, ids))
        found.append((a, b, ";".join(f"{text_of(x)}|{text_of(y)}" for x, y in groups[:-1]), links))
    return found


@pytest.mark.parametrize("run_links", [1, 2_000_000])
def test_alignment_matches_a_plain_walk(spark, run_links):
    expected = plain_alignment(TEXTS)
    totals = collections.Counter(link for *_, links in expected for link in links)
    highest = collections.Counter()
    for (_, b), n in totals.items():
        highest[b] = max(highest[b], n)
    rows = alignment.align_tokenizers(docs_of(spark, TEXTS), radixes=3, run_links=run_links).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        a, b, groups, links = expected[row.doc_id]
        assert (row.n_a, row.n_b, row.n_links) == (len(a), len(b), len(links))
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert row.count_sum == sum(totals[link] for link in links)
        assert row.n_best == sum(totals[link] == highest[link[1]] for link in links)


def test_alignment_of_rows_without_text_or_id_and_of_no_rows(spark):
    assert alignment.align_tokenizers(docs_of(spark, [])).count() == 0
    docs = spark.createDataFrame([(None, "same text"), (None, "same text"), (1, None)], "doc_id long, text string")
    rows = sorted(map(tuple, alignment.align_tokenizers(docs).collect()), key=str)
    assert rows[0] == (1, 0, 0, 0, 0, "", 0, 0)
    assert rows[1] == rows[2] and rows[1][0] is None and rows[1][-1] == 2 * rows[1][4]


def test_a_text_longer_than_a_chunk_is_aligned_as_a_whole(spark):
    long = prose(9, 250_000)  # over 1 MB
    row = alignment.align_tokenizers(docs_of(spark, [long])).first()
    expected = plain_alignment([long])[0]
    assert (row.n_a, row.n_b, row.n_links) == (len(expected[0]), len(expected[1]), len(expected[3]))
    assert row.groups_sha256 == hashlib.sha256(expected[2].encode()).hexdigest()


def test_numbers_survive_packing_and_merging_adds_totals():
    draw = np.random.default_rng(4)
    runs = [np.unique(draw.integers(0, 1 << 50, n)) for n in (0, 1, 500)] + [np.array([5, 9])]
    packed = [alignment.unpack_numbers(alignment.pack_numbers(r, r % 7 + 1)) for r in runs]
    for run, back in zip(runs, packed):
        assert (back == [run, run % 7 + 1]).all()
    merged = dict(alignment.merge_pairs([*packed, packed[3]]).T.tolist())
    total = collections.Counter()
    for run in [*packed, packed[3]]:
        total.update(dict(run.T.tolist()))
    assert merged == total and list(merged) == sorted(merged)


def test_known_words_give_the_ids_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    import pyarrow as pa
    from encore.llm.text import chunks
    processor, known = sentencepiece.SentencePieceProcessor(model_file=path), tokens.KnownPieces()
    for chunk in map(alignment.with_leading_space, chunks(pa.array(TEXTS * 2))):
        runs = alignment.encode_pieces(chunk, path, known)
        for k, text in enumerate(TEXTS * 2):
            assert runs.ids[runs.offsets[k]:runs.offsets[k + 1]].tolist() == processor.encode(text or "")
