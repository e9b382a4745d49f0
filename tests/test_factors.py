import inspect

import numpy as np
import pytest

from encore.operators.factors import (_Lists, candidates, first_of_equal, fit_cells, nearest_cells, pair_scores, score_pairs,
                                      top_k_by_dot, user_blocks)


def _brute(users, items, k):
    out = {}
    for u, uv in users:
        scored = []
        for i, iv in items:
            if len(uv) != len(iv):
                continue
            s = 0.0
            for a, b in zip(uv, iv):
                s += float(np.float32(a)) * float(np.float32(b))
            scored.append((-s, i))
        out[u] = [i for _, i in sorted(scored)[:k]]
    return out


@pytest.fixture(params=["true", "false"])
def merged_partitions(spark, request):
    """With and without merging of small shuffle partitions, which hides misplaced keys."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_top_k_matches_brute_force_with_ties(spark, merged_partitions):
    rng = np.random.default_rng(5)
    users = [(u, rng.integers(-3, 4, 4).astype(float).tolist()) for u in range(30)]
    # integer-valued vectors make exact ties common; ids include mixed case and accents
    items = [(f"t{i:03d}{'é' if i % 7 == 0 else ''}", rng.integers(-3, 4, 4).astype(float).tolist())
             for i in range(120)]
    items += [("short", [1.0, 2.0])]
    udf = spark.createDataFrame(users, "user_id long, features array<float>")
    idf = spark.createDataFrame(items, "track_id string, features array<float>")
    got = {}
    for r in top_k_by_dot(udf, idf, 10, user_block_rows=7, item_block_rows=25).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.track_id))
    got = {u: [t for _, t in sorted(v)] for u, v in got.items()}
    assert got == _brute(users, items, 10)


def test_short_items_are_skipped_without_changing_the_best():
    draw = np.random.default_rng(3)
    users, items = draw.normal(size=(200, 8)), draw.normal(size=(20_000, 8)) * draw.pareto(1.5, (20_000, 1))
    users[0] = 0
    lengths = np.linalg.norm(items, axis=1)
    order = np.argsort(-lengths)
    user, item, products = candidates(users[1:], items[order], lengths[order], 10)
    scores = users[1:] @ items[order].T
    for u in range(199):
        own = item[user == u]
        assert set(np.argsort(-scores[u])[:10]) <= set(own) and len(own) < 20
    assert products < 0.3 * scores.size
    assert len(candidates(users[:1], items[order], lengths[order], 10)[0]) == 20_000  # all tie at 0


def test_equal_items_are_scored_only_as_often_as_lists_can_show_them(spark):
    zero = [0.0, -0.0]
    items = [(i, zero) for i in range(500)] + [(i, [1.0, 2.0]) for i in range(500, 510)] + [(510, [-1.0, 0.0])]
    idf = spark.createDataFrame(items, "number long, features array<float>")
    assert sorted(r.number for r in first_of_equal(idf, 3).collect()) == [0, 1, 2, 500, 501, 502, 510]
    users = [(1, [1.0, 1.0]), (2, [0.0, 0.0]), (3, [-2.0, 0.0])]
    got = {}
    for r in top_k_by_dot(spark.createDataFrame(users, "user_id long, features array<float>"), idf, 12, item_col="number").collect():
        got.setdefault(r.user_id, []).append((r.rank, r.number))
    assert {u: [i for _, i in sorted(v)] for u, v in got.items()} == {
        1: [*range(500, 510), 0, 1], 2: [*range(12)], 3: [510, *range(11)]}


def test_score_pairs_nulls_and_lengths(spark):
    pairs = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (1, "zz")], "user_id long, track_id string")
    users = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], "user_id long, features array<float>")
    items = spark.createDataFrame([("a", [3.0, 4.0]), ("b", None)], "track_id string, features array<float>")
    got = {(r.user_id, r.track_id): r.score for r in score_pairs(pairs, users, items).collect()}
    assert got == {(1, "a"): 11.0, (1, "b"): None, (2, "a"): None, (1, "zz"): None}


def test_pair_scores_add_components_from_left_to_right():
    rng = np.random.default_rng(5)
    for size in (1, 16, 100):
        users, items = (rng.normal(size=(50, size)).astype(np.float32) for _ in range(2))
        user, item = rng.integers(0, 50, (2, 3000))
        expected = np.zeros(3000)
        for j in range(size):
            expected += users[user, j].astype(np.float64) * items[item, j]
        assert (pair_scores(users, user, items, item) == expected).all()
        single = [pair_scores(users, user[at:at + 1], items, item[at:at + 1])[0] for at in range(200)]
        assert (single == expected[:200]).all()


def test_packs_of_near_items_are_skipped_without_changing_the_lists():
    draw = np.random.default_rng(4)
    middles = draw.normal(size=(30, 8)) * 3
    users = (middles[draw.integers(0, 30, 300)] + draw.normal(size=(300, 8))).astype(np.float32)
    items = (middles[draw.integers(0, 30, 20_000)] + draw.normal(size=(20_000, 8)) / 2).astype(np.float32)
    cell = nearest_cells(items, fit_cells(items[:2000], 100))
    cell[:1000] = -1  # every user meets these first
    lists, compared = _Lists(users, 10), 0
    for number in np.unique(cell):
        own = np.flatnonzero(cell == number)
        lengths = np.linalg.norm(items[own].astype(float), axis=1)
        own, lengths = own[np.argsort(-lengths)], np.sort(lengths)[::-1]
        compared += len(lists.reached(items[own])) * len(own)
        lists.offer(own, items[own], lengths)
    _, _, found, _ = lists.rows()
    scores = users.astype(float) @ items.T.astype(float)
    assert (found.reshape(300, 10) == np.argsort(-scores, axis=1)[:, :10]).all()
    assert compared < 0.4 * scores.size


def test_users_of_a_task_are_bounded():
    blocks = user_blocks(3_000_000, 12, *(inspect.signature(top_k_by_dot).parameters[name].default
                                          for name in ("user_block_rows", "min_user_block")))
    assert 3_000_000 / blocks <= 131072  # four such tasks keep lists of 100 in about 2 GB
    assert user_blocks(0, 12, 1000, 10) == 1
    assert user_blocks(50, 12, 1000, 10) == 5
