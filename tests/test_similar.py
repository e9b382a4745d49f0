"""Lists of similar vectors against comparing all pairs. All vectors are made up."""

import numpy as np

from encore.operators import similar


def _lists(spark, rows, k=10):
    df = spark.createDataFrame(rows, "track_id string, features array<float>")
    lists = {}
    for r in sorted(similar.most_similar(df, k).collect(), key=lambda r: (r.track_id, r["rank"])):
        lists.setdefault(r.track_id, []).append((r["rank"], r.similar_track_id, r.similarity))
    return lists


def test_index_finds_nearly_all_neighbours_of_clustered_vectors(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(30, 12))
    vectors = (centres[draw.integers(0, 30, 3000)] + 0.4 * draw.normal(size=(3000, 12))).astype(np.float32)
    lists = _lists(spark, [(f"t{i:04}", v.tolist()) for i, v in enumerate(vectors)])
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    tenth = np.sort(cosine, axis=1)[:, -10]
    good = 0
    for i in range(3000):
        own = lists[f"t{i:04}"]
        assert [rank for rank, _, _ in own] == list(range(1, 11))
        assert len({name for _, name, _ in own}) == 10
        assert all(a[2] >= b[2] for a, b in zip(own, own[1:]))
        for _, name, value in own:
            assert abs(value - cosine[i, int(name[1:])]) < 1e-12
            good += value >= tenth[i] - 1e-6
    assert good >= 0.95 * 30000


def test_equal_scaled_and_unusable_vectors(spark):
    rows = [(f"same{i:02}", [1.0, 2.0]) for i in range(30)] + [("twice", [2.0, 4.0]), ("other", [-1.0, 0.5])]
    rows += [("long", [1.0, 2.0, 3.0]), ("zero", [0.0, 0.0]), ("nan", [float("nan"), 1.0]),
             ("inf", [float("inf"), 1.0]), ("part", [None, 1.0]), ("none", None), ("empty", [])]
    lists = _lists(spark, rows, k=3)
    assert set(lists) == {f"same{i:02}" for i in range(30)} | {"twice", "other"}
    assert [name for _, name, _ in lists["same00"]] == ["same01", "same02", "same03"]
    assert [name for _, name, _ in lists["same17"]] == ["same00", "same01", "same02"]
    assert [name for _, name, _ in lists["twice"]] == ["same00", "same01", "same02"]
    assert [name for _, name, _ in lists["other"]] == ["same00", "same01", "same02"]
    assert _lists(spark, []) == {}


def test_cells_with_few_rows_are_not_searched_alone():
    index = similar.Index(np.eye(3), np.array([1, 2, 50]), 1)
    vectors = np.array([[0.9, 0.4, 0.1], [0.0, 0.1, 0.9]])
    assert [c.tolist() for c in index.cells_of(vectors, 4)] == [[0, 1, 2], [2]]


def test_a_cell_is_compared_with_the_vectors_that_search_it():
    asked = similar.Index(np.eye(3), np.array([1, 2, 50]), 1).asked(np.array([[0.9, 0.4, 0.1], [0.0, 0.1, 0.9]]), 4)
    assert [asked(cell).tolist() for cell in range(3)] == [[0], [0], [0, 1]]
