import numpy as np
import pytest

from strata.llm.vector_codes import PARTS, code_report, codebook_digest, compress_vectors, rescan, scan, usable_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, entry string, components int"


@pytest.fixture()
def vectors(spark):
    """Build vectors with columns whose names the operator also uses."""
    return lambda rows: spark.createDataFrame([(i, v, label, "own", 7) for i, v, label in rows], SCHEMA)


def by_hand(values):
    """The same codes with every distance measured in every round."""
    books = values[:64].transpose(1, 0, 2).copy()

    def nearest():
        return np.stack([((values[:, p, None] - books[p]) ** 2).sum(-1).argmin(1) for p in range(PARTS)], 1)

    for _ in range(2):
        entry = nearest()
        for p in range(PARTS):
            for e in range(books.shape[1]):
                chosen = values[entry[:, p] == e, p]
                if len(chosen):
                    books[p, e] = chosen.sum(0) // len(chosen)
    entry = nearest()
    return entry, sum(((values[:, p] - books[p][entry[:, p]]) ** 2).sum(-1) for p in range(PARTS)), books


def test_codes_equal_a_search_without_bounds(vectors):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(9, 48))
    data = (centres[draw.integers(0, 9, 700)] + 0.2 * draw.normal(size=(700, 48))).astype(np.float32)
    data[100:140] = data[3]
    labels = [None if i % 7 == 0 else i % 3 for i in range(700)]
    rows = [(i, data[i].tolist(), labels[i]) for i in range(700)]
    odd = [(700, None, 1), (701, [1.0, None] * 24, 1), (702, [float("nan")] * 48, 1), (703, [float("-inf")] * 48, 1)]
    found = {row["vec_id"]: row for row in code_report(vectors(rows + odd)).collect()}
    entry, error, books = by_hand(np.floor(data.astype(float) * 256).astype(int).reshape(700, PARTS, -1))
    assert sorted(found) == list(range(700))
    for i in range(700):
        assert found[i]["code"] == bytes(entry[i].astype(np.uint8)).hex() and found[i]["error"] == error[i]
        assert found[i]["label_error"] == sum(e for e, label in zip(error, labels) if label == labels[i])
        assert found[i]["codebooks_sha256"] == codebook_digest(books)


def test_bounds_spare_most_parts_a_second_scan():
    draw = np.random.default_rng(1)
    centres = draw.integers(-3000, 3000, (20, 4))
    points = centres[draw.integers(0, 20, 5000)] + draw.integers(-90, 90, (5000, 4))
    history = np.stack([centres, centres + 40, centres + 5])
    entry, own, other = scan(points, history[0])
    state = [entry, own, np.zeros(5000, np.int32), other, np.zeros(5000, np.int32)]
    assert rescan(points, history[:2], state) + rescan(points, history, state) < 1000
    assert (state[0] == scan(points, history[2])[0]).all()


def test_odd_tables(vectors):
    assert code_report(vectors([])).count() == 0
    assert code_report(vectors([(1, None, 2)])).count() == 0
    # one entry, unequal lengths, a very large component, repeated and missing ids
    odd = [(1, [1.0] * 16, 1), (1, [1.0] * 16, 1), (None, [3e38, 2.0], None), (2, [], None)]
    assert usable_vectors(vectors(odd)).selectExpr("size(components) as n").distinct().collect()[0]["n"] == 16
    found = code_report(vectors(odd)).collect()
    assert len(found) == 4 and all(row["error"] == 0 for row in found)
    assert compress_vectors(vectors(odd[:1]))[1].shape == (PARTS, 1, 1)
