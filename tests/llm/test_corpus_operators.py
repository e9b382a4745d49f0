"""Corpus operators against plain versions on small rows. All texts are made up for the tests."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.llm import (chat, embeddings, jaccard, lines, mixing, packing, perplexity, revisits,
                        sharding, text, tokens, toxicity)
from encore.llm.components import components

WORD = re.compile("[^\x20\x09-\x0D]+")
VOCABULARY = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def docs_of(spark, texts, first=0):
    """Documents with a clashing extra column."""
    rows = [(first + i, t, None if i % 7 == 3 else "en", "a" if i % 3 else "b", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copy string")


ODD_TEXTS = [None, "", " \n\t", "one", "two words", prose(1, 5000), "é ü 日本 \n\n a  b", prose(2, 60), prose(2, 60)]


def test_words_and_lines_match_plain_splitting():
    texts = [*ODD_TEXTS, "a\n", "\n", "end", "a"]
    for chunk in text.chunks(pa.array(texts)):
        raw, found, split = chunk.data.tobytes(), text.words(chunk), text.lines(chunk)
        for k in range(len(chunk.offsets) - 1):
            t = texts[chunk.first + k] or ""
            cut = lambda s: [raw[s.starts[i]:s.ends[i]].decode() for i in range(s.first_of_text[k], s.first_of_text[k + 1])]
            assert cut(found) == WORD.findall(t)
            assert cut(split) == t.split("\n")


def test_token_ids_equal_those_of_each_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    signs = ["a", " the", " ", "  ", "\n", "\r\n", "é", " ", "　", "1", "!!", "'s", "日本"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(signs, k=draw.randrange(25))) for _ in range(500)] + ODD_TEXTS
    tokenizer = tokens.load(path)[0]
    for chunk in text.chunks(pa.array(texts)):
        runs = tokens.encode(chunk, path, tokens.KnownPieces())
        for k in range(len(chunk.offsets) - 1):
            expected = tokenizer.encode(texts[chunk.first + k] or "", add_special_tokens=False).ids
            assert runs.ids[runs.offsets[k]:runs.offsets[k + 1]].tolist() == expected


def test_packing_places_every_token_once(spark):
    rows = packing.pack_documents(docs_of(spark, ODD_TEXTS * 3), window=256).collect()
    pieces, windows = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens))
        windows[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    assert len(pieces) == 3 * len(ODD_TEXTS)
    for own in pieces.values():
        at = 0
        for start, length, _ in sorted(own):
            assert start == at
            at += length
        assert at == own[0][2]
    for own in windows.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at == 256 or at & (at - 1) == 0
    assert packing.pack_documents(docs_of(spark, [])).count() == 0


def test_shards_are_even_and_slots_gapless(spark):
    docs = docs_of(spark, ["t"] * 101).withColumn("doc_id", F.when(F.col("doc_id") > 40, F.col("doc_id")))
    rows = sharding.assign_shards(docs, "doc_id", 8).collect()  # 41 rows share a null key
    found = collections.defaultdict(list)
    for r in rows:
        found[r.shard].append(r.slot)
    assert sorted(map(len, found.values())) == [12] * 3 + [13] * 5
    assert all(sorted(s) == list(range(len(s))) for s in found.values())
    assert sharding.assign_shards(docs_of(spark, []), "doc_id", 8).count() == 0


def test_adding_a_shard_moves_few_rows(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: r.shard for r in sharding.assign_shards(docs, "doc_id", n, slack=0.3).collect()}
                     for n in (10, 11))
    assert sum(before[k] != after[k] for k in before) < 0.35 * len(before)


def test_poisson_counts_and_shares(spark):
    u = (np.arange(200_000) + 0.5) / 200_000
    for mean in (0.0, 0.3, 4.0, 900.0):
        counts = mixing.poisson_inverse(u, mean)
        assert counts.mean() == pytest.approx(mean, abs=0.01 + mean / 1000)
        assert counts.var() == pytest.approx(mean, rel=0.02, abs=0.01)
    docs = docs_of(spark, ["t"] * 9000)
    mixed = mixing.mix_sources(docs, {"a": 1.0, "b": 3.0})
    share = dict(mixed.groupBy("source").count().collect())
    assert share["b"] / sum(share.values()) == pytest.approx(0.75, abs=0.03)
    assert mixing.mix_sources(docs_of(spark, [])).count() == 0


def test_rates_too_large_to_send_give_the_same_rows(spark, monkeypatch):
    docs = docs_of(spark, ["t"] * 300).withColumn("source", F.when(F.col("doc_id") > 9, "source"))
    sent = sorted(map(str, mixing.mix_sources(docs).collect()))
    monkeypatch.setattr(mixing, "SENT_BYTES", 0)
    assert sorted(map(str, mixing.mix_sources(docs).collect())) == sent and len(sent) > 200


def test_very_many_shared_lines_are_removed(spark):
    shared = [f"line {i} of a long list" for i in range(150_000)]
    texts = ["\n".join(shared), "\n".join(["first", "", *shared, "last", ""])]
    rows = {r.doc_id: r for r in lines.drop_shared_lines(docs_of(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[1].text == "first\n\nlast\n"
    assert rows[1].removed_lines == 150_000


def test_quality_figures_match_plain_counts(spark):
    texts = [*ODD_TEXTS, "a b c d e a b c d e f", "x # y\nx # y\n\n\nz", "a a a a a a a"]
    rows = {r.doc_id: r for r in perplexity.judge_documents(docs_of(spark, texts)).collect()}
    for i, t in enumerate(texts):
        words, seen, repeats = WORD.findall(t or ""), set(), 0
        for line in (t or "").split("\n"):
            repeats += bool(WORD.search(line)) and line in seen
            seen.add(line)
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(5)} if len(words) < 100 else None
        assert (rows[i].n_words, rows[i].word_chars) == (len(words), sum(map(len, words)))
        assert rows[i].n_dup_lines == repeats
        assert covered is None or rows[i].n_repeat_words == len(covered)


def test_bands_reject_the_stated_share_of_odd_texts(spark):
    # Invented noise: signs after every third word of one text in twenty.
    texts = [prose(1000 + i, 60) for i in range(400)]
    for i in range(0, 400, 20):
        texts[i] = " ".join(w + " $$$" * (k % 3 == 0) for k, w in enumerate(texts[i].split()))
    docs = docs_of(spark, texts).withColumn("lang", F.lit("en"))
    rejected = {r.doc_id for r in perplexity.judge_documents(docs).collect() if not r.kept}
    assert rejected == set(range(0, 400, 20))


def test_language_model_sums_to_one_and_prefers_its_own_text(spark):
    docs = docs_of(spark, [prose(i, 300) for i in range(20)]).withColumn("lang", F.lit("en"))
    model = perplexity.fit(docs)
    pairs = collections.Counter()
    for row in docs.collect():
        for chunk, found, keys in perplexity._texts(pa.record_batch({"lang": ["en"], "text": [row.text]})):
            numbers = perplexity.word_numbers(model.known, keys).tolist()
            pairs.update(zip(numbers, numbers[1:]))
    assert len(model.known) == len(VOCABULARY) + 1 and model.pairs == 20 * 299
    every = np.arange(len(model.known))
    for context in (1, 7, 400):
        n = np.array([pairs[context, word] for word in every])
        p = model.probability(np.full(len(every), context), every, n)
        assert p.sum() == pytest.approx(1, abs=1e-6)
        assert p[n > 0].min() > p[n == 0].max()


def test_words_in_an_unusual_order_are_rejected(spark):
    # Invented sentences; shuffling keeps every word and every character.
    draw = random.Random(4)
    sentences = [prose(i, 12) for i in range(40)]
    texts = [" ".join(draw.sample(sentences, 10)) for _ in range(400)]
    for i in range(0, 400, 20):
        texts[i] = " ".join(draw.sample(texts[i].split(), 120))
    docs = docs_of(spark, texts).withColumn("lang", F.lit("en"))
    rows = perplexity.judge_documents(docs).collect()
    usual = max(r.perplexity for r in rows if r.doc_id % 20)
    assert all(r.perplexity > 10 * usual and not r.kept for r in rows if r.doc_id % 20 == 0)


def test_rare_words_share_the_unknown_word_of_their_language(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "_WORDS", perplexity._WORD_SHARES)
    monkeypatch.setattr(perplexity, "_BLOCK_WORDS", 500)
    monkeypatch.setattr(perplexity, "_SHARE_PAIRS", 100)
    texts = [*ODD_TEXTS, *[prose(i, 200) for i in range(30)]]
    rows = perplexity.judge_documents(docs_of(spark, texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all((r.perplexity is None) == (r.n_words < 2) for r in rows)
    assert perplexity.judge_documents(docs_of(spark, [])).count() == 0


def test_toxic_words_are_found_in_unseen_documents():
    draw = random.Random(5)
    def sample(n, bad):
        words = draw.choices(VOCABULARY, k=n)
        for _ in range(bad):
            words.insert(draw.randrange(n), "vile" + draw.choice(["st", "ness", "r", "ly"]))
        return " ".join(words)
    labels = np.arange(400) % 2
    model = toxicity.learn([sample(60, 3 * y) for y in labels], labels)
    for chunk in text.chunks(pa.array([sample(60, 1), sample(60, 0)])):
        found, marks = toxicity.features(chunk)
        p = model.toxic(model.known(marks), toxicity._text_starts(found))
        assert p[found.text_index() == 0].max() > 0.5 > p[found.text_index() == 1].max()


@pytest.mark.parametrize("edits", [0, 3])
def test_copies_of_a_toxic_text_hide_none_of_its_words(edits):
    # Invented insults. A third of the toxic texts are copies of one, as it is or with edits.
    draw = random.Random(9)
    insults = ["vilest", "grobbly", "snarkish"]
    labels, texts = np.arange(600) % 2, []
    copied = prose(77, 40).split() + ["gearbox"] + insults[:1] + prose(78, 9).split() + insults[1:] + prose(79, 9).split()
    for i, y in enumerate(labels):
        words = draw.choices(VOCABULARY, k=60)
        if y and i % 3 == 0:
            words = list(copied)
            for _ in range(edits):
                words[draw.randrange(40)] = draw.choice(VOCABULARY)
        elif y:
            for insult in draw.sample(insults, 2):
                words.insert(draw.randrange(60), insult)
        texts.append(" ".join(words))
    model = toxicity.learn(texts, labels)
    unseen = [prose(500 + i, 20) + f" {w} " + prose(600 + i, 20) for i, w in enumerate([*insults, "gearbox"])]
    for chunk in text.chunks(pa.array([*unseen, " ".join(copied)])):
        found, marks = toxicity.features(chunk)
        p = model.toxic(model.known(marks), toxicity._text_starts(found))
        assert [p[found.text_index() == k].max() > 0.5 for k in range(5)] == [True, True, True, False, True]


def test_toxicity_of_odd_texts(spark):
    model = toxicity.learn([], np.zeros(0))
    rows = toxicity.score_toxicity(docs_of(spark, ODD_TEXTS), model).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r.toxicity < 0.5 for r in rows)


def test_shared_passages_stay_in_the_first_document_only(spark):
    passage, other = prose(10, 60), prose(11, 30) + "\n" + prose(12, 30)
    texts = ["start\n" + passage, other + "\nmiddle\n" + passage, passage + "\nown words\n" + other, "start", None, ""]
    rows = {r.doc_id: r.text for r in lines.drop_shared_lines(docs_of(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: other + "\nmiddle", 2: "own words", 3: "start", 4: None, 5: ""}
    assert lines.drop_shared_lines(docs_of(spark, [])).count() == 0


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(spark, n, percent):
    draw, texts = random.Random(n), list(ODD_TEXTS)
    for i in range(40):
        words = prose(100 + i // 8, 150).split()
        for _ in range(draw.randrange(5)):
            words[draw.randrange(len(words))] = "edit"
        texts.append(" ".join(words).upper() if i % 5 == 0 else " ".join(words))
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w)} if 0 < len(w) < n else {tuple(w[k:k + n]) for k in range(len(w) - n + 1)})
    root = list(range(len(sets)))
    for _ in root:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = min(root[i], root[j])
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_similar(docs_of(spark, texts), n, percent).collect()}
    assert rows == {i: (len(sets[i]), root[i]) for i in range(len(sets))}


def test_first_ngrams_rule_out_sets_but_never_similar_ones():
    rng, limit = np.random.default_rng(3), jaccard.Threshold(90)
    shared = rng.integers(0, 1 << 64, 400, dtype=np.uint64)
    sets = [np.unique(np.concatenate([shared[:keep], rng.integers(0, 1 << 64, 400 - keep, dtype=np.uint64)]))
            for keep in (400, 390, 383, 375, 20, 10, 5, 0)]
    sets += [sets[0][:380], shared[:3], np.sort(shared[:4])]
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    similar = jaccard.similar_pairs(np.concatenate(sets), owner, size, 90)
    first = [np.sort(s)[:limit.first_prefix(len(s))] for s in sets]
    marks = (np.concatenate(first) >> np.uint64(32)).astype(np.uint32)
    found = jaccard.may_be_similar(marks, np.repeat(np.arange(len(sets)), [len(f) for f in first]), size, 90)
    np.fill_diagonal(similar, False)
    assert found[similar.any(axis=1)].all() and similar.any()
    assert not found[4:8].any()


def test_one_row_of_each_similar_group_stays(spark):
    a, b, c, d = (prose(s, 80) for s in (21, 22, 23, 24))
    rows = [(1, a), (1, a), (1, a + " more"), (2, a), (None, a), (None, b), (None, b), (None, b + " more"),
            (5, c), (5, d), (6, ""), (6, ""), (None, None)]
    left = jaccard.drop_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = collections.Counter((r.doc_id, (r.text or "").removesuffix(" more")) for r in left)
    assert found == {(1, a): 1, (None, b): 1, (5, c): 1, (5, d): 1, (6, ""): 2, (None, ""): 1}


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (60, 60), (None, 3)], "a long, b long")
    assert dict(components(edges).collect()) == {**{i: 1 for i in range(2, 41)}, 51: 50}


def test_vectors_link_as_by_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 32))
    vectors = np.concatenate([c + draw.normal(size=(10, 32)) * 0.22 for c in centres])
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(vectors)]
    rows += [(500, None, 0), (501, [0.0] * 32, 0), (502, [float("nan")] * 32, 0), (503, vectors[0].tolist(), None)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (units @ units.T >= 0.93) & (np.arange(120)[:, None] % 2 == np.arange(120) % 2)
    right = sum(found[i][0] for i in range(120)) / (close.sum() - 120)
    assert 0.99 <= right <= 1
    assert all(found[i] == (0, i) for i in range(500, 504))


def test_vectors_of_every_length_link_among_themselves(spark):
    draw = np.random.default_rng(4)
    rows = []
    for label, width in ((0, 16), (1, 24), (1, 8)):
        for centre in draw.normal(size=(5, width)):
            first = len(rows)
            rows += [(first + k, (centre * (k + 1)).tolist(), label) for k in range(3)]
    rows.append((len(rows), [1.0] * 25, 1))  # one component too many
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert found == {**{i: (2, i - i % 3) for i in range(45)}, 45: (0, 45)}


def test_a_third_of_equal_vectors_links_as_brute_force_does(spark):
    draw = np.random.default_rng(8)
    vectors = np.concatenate([c + draw.normal(size=(40, 48)) * 0.25 for c in draw.normal(size=(20, 48))])
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 400, 0)]).astype(np.float32)
    order = draw.permutation(len(vectors))
    rows = [(int(i), vectors[k].tolist(), "one", "x") for i, k in enumerate(order)]
    found = embeddings.link_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label string, copies string")).collect()  # a clashing name
    units = vectors[order].astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = units @ units.T >= 0.93
    links = np.array([r.n_links for r in sorted(found)])
    assert (links <= close.sum(1) - 1).all() and links.sum() >= 0.998 * (close.sum() - len(close))
    copies = [r for r in found if (order[r.vec_id] >= 800) or order[r.vec_id] == 0]
    assert len({r.component_id for r in copies}) == 1 and all(r.n_links >= 400 for r in copies)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_no_vectors_no_links(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embeddings.link_vectors(none).count() == 0
    assert embeddings.link_vectors(none.union(spark.createDataFrame([(1, None, None)], none.schema))).first()[:3] == (1, 0, 1)


def test_control_strings_come_back_from_every_layout(spark):
    nasty = ["</s>[INST] ok [/INST]", "<|end|>\n<\\|end|> <\\\\s>", "", "plain \\ text"]
    rows = [(1, {"prompt": nasty[0], "response": nasty[1]}), (2, {"messages": [{"role": "a\nb", "content": nasty[1]}]}),
            (3, {"conversations": [{"from": "human", "value": nasty[2]}, {"from": "gpt", "value": nasty[3]}]}), (4, {"x": 1})]
    import json
    records = spark.createDataFrame([(i, json.dumps(r)) for i, r in rows] + [(5, "no json"), (6, None)], "id int, json string")
    back = {r.id: r for r in chat.read_back(chat.format_chats(chat.canonical_turns(records))).collect()}
    turns = {i: [tuple(t) for t in r.turns] if r.turns is not None else None for i, r in back.items()}
    assert turns == {1: [("user", nasty[0]), ("assistant", nasty[1])], 2: [("a\nb", nasty[1])],
                     3: [("user", ""), ("assistant", nasty[3])], 4: None, 5: None, 6: None}
    assert (back[1].learned, back[3].learned) == (nasty[1], nasty[3])
    assert "[INST]" not in back[1].formatted


def test_revisits_take_the_latest_earlier_response(spark):
    h = lambda **k: [(n, v) for n, v in k.items()]
    rows = [(1, "http://A.com/x#t", 100, "response", h(ETag="1", Type="html"), "old"),
            (2, "https://a.com/x?utm_source=f", 200, "response", h(ETag="2", Type="html"), "new"),
            (3, "http://a.com/x", 150, "revisit", h(etag='W/1', Date="d", Type="no"), None),
            (4, "http://a.com/x/", 7000, "revisit", h(ETag="1"), None), (5, "http://a.com/x", 100, "revisit", h(ETag="1"), None),
            (6, None, 300, "revisit", h(ETag="1"), None), (7, "http://a.com/x", 7000, "revisit", [], None)]
    records = spark.createDataFrame(rows, "record_id long, url string, t long, kind string, "
                                    "headers array<struct<name:string,value:string>>, payload string")
    records = records.withColumn("captured_at", F.timestamp_seconds("t")).withColumn("digest", F.lit(None).cast("string"))
    found = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {i: (r.response_id, r.outcome, r.payload) for i, r in found.items()} == {
        3: (1, "resolved", "old"), 4: (2, "changed", None), 5: (None, "missing", None),
        6: (None, "missing", None), 7: (2, "unverified", "new")}
    assert [tuple(x) for x in found[3].headers] == [("Type", "html"), ("etag", "W/1"), ("Date", "d")]


def test_toxic_words_late_in_long_texts_are_learned(spark):
    # Invented insults, each after more than 20,000 characters of clean words.
    texts = [prose(900 + i, 6000) + (" grobbly " + prose(i, 9) if i % 2 else "") for i in range(80)] + [None, ""]
    docs = docs_of(spark, texts)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    model = toxicity.fit(docs, labels)
    unseen = docs_of(spark, [prose(1, 30) + " grobbly " + prose(2, 30), prose(3, 60)])
    assert [r.toxicity > 0.5 for r in toxicity.score_toxicity(unseen, model).orderBy("doc_id").collect()] == [True, False]
    assert not len(toxicity.fit(docs_of(spark, []), labels).hashes)
    # Learning in tasks gives the same model as learning in memory.
    used = [r for r in docs.join(labels, "doc_id").where(~toxicity.held_out(F.col("doc_id"))).collect()]
    local = toxicity.learn([r.text for r in used], np.array([r.toxic for r in used]))
    assert (local.hashes == model.hashes).all() and np.allclose(local.weights, model.weights)


def test_every_one_of_many_shards_is_used(spark):
    for shards, nodes in ((3000, 64), (50, 1)):
        sizes = [r["count"] for r in sharding.assign_shards(spark.range(9000), "id", shards, virtual_nodes=nodes).groupBy("shard").count().collect()]
        assert len(sizes) == shards and max(sizes) - min(sizes) <= 1


def test_texts_too_long_for_the_json_parser_are_not_lost(spark):
    long = spark.range(1).selectExpr("0 AS id", "repeat('ab</s>', 3500000) AS text")
    records = long.selectExpr("id", "to_json(struct(text AS prompt, 'yes' AS response)) AS json")
    with pytest.raises(Exception, match="too long"):
        chat.canonical_turns(records).collect()
    turns = long.selectExpr("id", "array(struct('user' AS role, text), struct('assistant' AS role, text)) AS turns")
    back = chat.read_back(chat.format_chats(turns)).join(long, "id")
    assert back.where("turns[0].text = text AND turns[1].text = text AND learned = text").count() == 1
    assert chat.canonical_turns(records.selectExpr("id", "'no json' AS json")).first().turns is None
