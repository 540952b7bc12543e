from strata.llm.decontamination import Template, Words, benchmark_passages, drop_contaminated

ITEM = "A train leaves Paris at 10 km per hour and meets Anna after 10 km while the second train waits in the old station."


def test_passages_are_found_with_other_values(spark, documents):
    benchmark = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None), (3, "too short"), (None, ITEM)], "item_id bigint, text string")
    other = ITEM.replace("10", "35").replace("Anna", "Peter")
    texts = {
        1: f"Some text.\n{ITEM} And more.",
        2: other,
        3: "Nothing of the kind is in this text, which only speaks about trains that leave and wait in the old town.",
        4: None,
        5: "",
        6: "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16",
        7: "a train leaves " * 3000,
    }
    found = benchmark_passages(documents(texts), benchmark)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 1), (2, 1)]
    rows = documents(texts)
    kept = drop_contaminated(rows, benchmark)
    assert kept.columns == rows.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 6, 7]
    assert benchmark_passages(rows.limit(0), benchmark).count() == 0
    assert drop_contaminated(rows, benchmark.limit(0)).count() == 7


def test_values_must_fit_each_other(spark, documents):
    benchmark = spark.createDataFrame([(1, "she pays 5 for one box and again 5 for the other box here")], "item_id bigint, text string")
    texts = {1: "she pays 8 for one box and again 8 for the other box here", 2: "she pays 8 for one box and again 9 for the other"}
    assert [r["doc_id"] for r in benchmark_passages(documents(texts), benchmark).collect()] == [1]


def test_short_items_and_items_dense_in_values_are_found(spark, documents):
    items = {
        1: "Which river runs through the old town?",
        2: "What is 12 + 30?",
        3: "Anna has 3 kg, Peter 4 kg, Maria 5 kg, then Jonas gets 2 kg from Anna: who holds 7 kg?",
        4: "10 20 30 40 50 60 70 80 90 100 110 120",
        5: "Tom pays 5 euros for each of the boxes",
        6: "?!",
    }
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    texts = {i: f"Question {i} {text} It goes on here." for i, text in items.items()}
    texts |= {
        11: "What is 13 + 30?",
        12: items[3].replace("Peter", "Paul").replace("3", "8"),
        13: items[3].replace("from Anna", "from Peter"),
        14: "10 20 30 40 50 60 70 80 90 100 110 121",
        15: "Then Tom pays 7 dollars for each of the boxes.",
        16: "Which river runs through the new town?",
    }
    found = benchmark_passages(documents(texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["n_windows"]) for r in found) == [
        (1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 4, 1), (5, 5, 1), (12, 3, 1), (15, 5, 1),
    ]


def test_units_are_words_unless_beside_a_number():
    from_text = lambda text: Words(text, Template()).codes.tolist()
    assert from_text("walk in and wait a second") != from_text("walk mi and wait a day")
    assert from_text("it ran 5 miles for $20") == from_text("it ran 7 km for €3")
