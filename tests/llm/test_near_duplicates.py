import random

from strata.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            for j in texts:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] < group[j]:
                    group[j], changed = group[i], True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_groups_equal_brute_force(documents):
    draw = random.Random(3)
    word = lambda: draw.choice("abcdefghij") + draw.choice("klmnopqrst") + draw.choice("uvwxyz")
    texts = {1: None, 2: "", 3: " \t\n", 4: "One two", 5: "one TWO", 6: "one two three", 7: "É a b c d e", 8: "é a b c d e"}
    common = [word() for _ in range(60)]
    for i in range(10, 60):  # copies with a few words changed, and texts that only share a passage
        words = common + [word() for _ in range(draw.choice([0, 5, 15, 40]))]
        for _ in range(draw.choice([0, 1, 2])):
            words[draw.randrange(len(words))] = word()
        texts[i] = " ".join(words)
    for i in range(60, 70):
        texts[i] = " ".join(word() for _ in range(200))
    texts[70] = " ".join(["same"] * 5000)
    texts[71] = " ".join(["same"] * 9)
    rows = near_duplicate_groups(documents(texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == brute_force(texts)


def test_one_document_of_each_group_stays(documents):
    text = "the quick brown fox jumps over the lazy dog near the river bank"
    rows = documents([(3, text), (1, text), (2, None), (4, "other"), (4, "other")])
    kept = drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 4, 4]


def test_rows_with_one_id_tie_their_texts(documents):
    one, two, three = (" ".join(f"{letter}{i}" for i in range(20)) for letter in "abc")
    rows = [(1, one), (2, two), (3, three), (9, one), (9, two), (9, three), (8, three), (7, "alone"), (None, one)]
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(documents(rows)).collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 9: 1, 8: 1, 7: 7, None: None}


def test_no_documents(documents):
    assert near_duplicate_groups(documents({0: "a"}).limit(0)).count() == 0
