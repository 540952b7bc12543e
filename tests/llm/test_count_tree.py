import numpy as np
import pyarrow as pa

from strata.llm import count_tree
from strata.llm.count_tree import CountTree, cell_pairs, cells, group_counts, similar_documents
from strata.llm.shingles import WordHashes, shingle_set


def by_hand(rows):
    """Components over all pairs of texts."""
    words = WordHashes()
    sets = [(i, set(shingle_set(text, words, 4).tolist())) for i, text in rows]
    group = {i: i for i, _ in rows}
    for i, one in sets:
        for j, other in sets:
            if i is not None and j is not None and one and 100 * len(one & other) >= 85 * len(one | other):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return sorted(((i, len(s), group[i]) for i, s in sets), key=str)


def edited(draw, words, edits):
    """The words with some runs of them replaced."""
    words = list(words)
    for at in draw.integers(0, len(words), edits):
        words[at] = f"new{draw.integers(1 << 30)}"
    return " ".join(words)


def test_components_equal_those_over_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(count_tree, "BLOCK", 16)
    draw = np.random.default_rng(3)
    vocabulary = np.array([f"w{i}" for i in range(4000)])
    passage = " ".join(vocabulary[:60])
    rows = []
    for base in range(12):
        words = draw.choice(vocabulary, int(draw.integers(5, 600)))
        rows += [(len(rows) + k, edited(draw, words, int(draw.integers(0, 1 + len(words) // 40)))) for k in range(12)]
    rows += [(len(rows) + k, f"{passage} {' '.join(draw.choice(vocabulary, 30))}") for k in range(30)]
    odd = [None, "", " \n", "one", "ONE", "two words", "Two\twords", "a b c d", "a b c d e", "long " * 50_000]
    rows += [(1000 + i, text) for i, text in enumerate(odd)]
    rows += [(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, None)]
    found = sorted(map(tuple, similar_documents(documents(rows)).collect()), key=str)
    assert found == by_hand(rows)


def test_no_rows_give_no_rows(documents):
    assert similar_documents(documents([])).count() == 0


def test_sets_at_the_threshold_always_share_a_cell_and_pass_the_tree():
    draw = np.random.default_rng(8)
    for _ in range(400):
        shared = int(draw.integers(1, 1500))
        apart = 15 * shared // 85
        own = int(draw.integers(0, apart + 1))
        hashes = draw.integers(0, 1 << 63, shared + apart).astype(np.uint64) * np.uint64(2)
        one, other = np.unique(hashes[: shared + own]), np.unique(np.concatenate([hashes[:shared], hashes[shared + own :]]))
        assert apart == 0 or np.intersect1d(cells(one), cells(other)).size
        tree = CountTree(np.array([len(one), len(other)]), np.stack([group_counts(one), group_counts(other)]))
        assert [(place, list(rest)) for place, rest in tree.pairs(np.arange(2)) if len(rest)] == [(0, [1])]


def test_tree_finds_what_the_bound_leaves():
    draw = np.random.default_rng(4)
    counts = draw.poisson(3, (30, 64)).repeat(10, axis=0) + (draw.random((300, 64)) < 0.05)
    sizes = counts.sum(axis=1)
    found = {(p, q) for p, others in CountTree(sizes, counts).pairs(np.arange(300)) for q in others}
    shared = np.minimum(counts[:, None], counts).sum(axis=2)
    fits = 185 * shared >= 85 * (sizes[:, None] + sizes)
    assert found == set(zip(*np.nonzero(np.triu(fits, 1))))


def test_a_pair_that_shares_many_cells_is_returned_once():
    ids, met = [1, 2, 3], {1: [10, 20, 30], 2: [10, 20, 30], 3: [20, 30]}
    found = []
    for cell in (10, 20, 30):
        inside = [i for i in ids if cell in met[i]]
        columns = {name: pa.array(inside) for name in ("doc_id", "component")} | {name: pa.array([0] * len(inside)) for name in ("block", "low", "high")}
        columns |= {"n_shingles": pa.array([128] * len(inside)), "counts": pa.array([[1] * 128] * len(inside))}
        columns["earlier"] = pa.array([[c for c in met[i] if c < cell] for i in inside], pa.list_(pa.int64()))
        found += [tuple(row.values()) for row in cell_pairs(pa.table(columns), True).to_pylist()]
    assert sorted(found) == [(1, 2), (1, 3), (2, 3)]
