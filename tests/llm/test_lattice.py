"""Linked vectors against all cosines, and the lattice against its definition."""

import numpy as np

from tidemark.llm import lattice


def test_points_are_the_nearest_of_their_neighbourhood():
    rng = np.random.default_rng(1)
    y = rng.normal(size=(2000, 8)) * 3
    point = lattice.lattice_points(y)
    doubled = np.rint(point * 2)
    assert np.array_equal(doubled, point * 2) and (point.sum(1) % 2 == 0).all()
    assert ((doubled % 2 == 0).all(1) | (doubled % 2 == 1).all(1)).all()
    around = point[:, None, :] + lattice.lattice_roots()[None]
    assert (((y - point) ** 2).sum(1) <= ((y[:, None, :] - around) ** 2).sum(2).min(1) + 1e-9).all()


def near(rng, x, cosine):
    z = rng.normal(size=x.shape)
    z -= (z @ x) / (x @ x) * x
    return cosine * x / np.linalg.norm(x) + np.sqrt(1 - cosine ** 2) * z / np.linalg.norm(z)


def by_all_pairs(rows, least):
    ids = [i for i, _ in rows]
    unit = np.array([v for _, v in rows], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    root = np.array(ids)
    while True:
        low = np.array([min([root[i], *root[linked[i]]]) for i in range(len(ids))])
        if (low == root).all():
            return dict(zip(ids, zip(linked.sum(1).tolist(), root.tolist())))
        root = low


def test_links_match_all_cosines(spark):
    rng = np.random.default_rng(7)
    rows, i = [], 0
    for spread, n in [(0.999, 60), (0.97, 60), (0.93, 40), (0.8, 40)] + [(0.95, 2)] * 40:
        centre = rng.normal(size=32)
        for _ in range(n):
            rows.append((i, near(rng, centre, spread).tolist()))
            i += 1
    rows += [(i, rows[5][1]), (i + 1, (np.array(rows[5][1]) * 1e-30).tolist())]
    odd = [(9001, None), (9002, [0.0] * 32), (9003, [1.0] * 31 + [None]), (9004, [float("nan")] * 32), (9005, []), (9006, [1.0, 2.0]),
           (9007, [float("inf")] + [1.0] * 31), (0, rows[0][1]), (None, rows[1][1])]
    table = spark.createDataFrame([(a, b, 1, 2) for a, b in rows + odd], "vec_id bigint, embedding array<double>, label int, ball int").repartition(3)
    got = lattice.linked_vectors(table).collect()
    assert len(got) == len(rows) + len(odd)
    want = by_all_pairs(rows, 0.9)
    found = sum(r.n_links for r in got if r.vec_id in want and r.vec_id)
    pairs = sum(n for k, (n, _) in want.items() if k)
    assert all(r.n_links <= want[r.vec_id][0] for r in got if r.vec_id in want)
    assert found >= 0.98 * pairs
    assert sum(r.component_id == want[r.vec_id][1] for r in got if r.vec_id in want) >= 0.97 * len(rows)
    for r in got:
        if r.vec_id is None or r.vec_id > 9000:
            assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)


def test_pairs_at_the_limit_meet_however_many_vectors_there_are():
    rng = np.random.default_rng(3)
    a = rng.normal(size=(1000, 64))
    b = np.array([near(rng, x, 0.9) for x in a])
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    strangers = []
    for n in (20_000, 320_000, 5_000_000):
        tables = lattice.choose_tables(n, 0.9)
        (own_a, near_a), (own_b, near_b) = lattice.cells(a, tables), lattice.cells(b, tables)
        met = [bool(set(w) & {*x, *y} or set(x) & set(z)) for w, x, y, z in zip(own_a, own_b, near_b, near_a)]
        assert np.mean(met) >= 0.97
        strangers.append(n * tables.number * tables.spread ** -8)
    assert strangers[1] < 8 * strangers[0] and strangers[2] < 60 * strangers[0]  # of 16 and 250 times the vectors


def test_empty_table(spark):
    assert lattice.linked_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
