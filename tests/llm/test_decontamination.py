"""Benchmark items planted in documents: whole, re-parameterised, inconsistent and partial."""

import random

from barlytics.llm.decontamination import contaminated, without_benchmark

ITEM = "A farmer named Miller sells 12 kg of apples to Jones for 30 dollars and later Miller buys 12 more from the old market. How many are left?"
OTHER = ITEM.replace("Miller", "Okafor").replace("Jones", "Silva").replace("12", "85").replace("30", "7").replace("kg", "lbs")
MIXED = OTHER.replace("Okafor buys 85", "Nguyen buys 3")


def filler(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(["sun", "river", "walks", "of", "the", "and", "blue", "stone", "14", "Anna"]) for _ in range(n))


def test_planted_items(spark, documents):
    items = spark.createDataFrame([(1, ITEM, 0), (1, ITEM, 0), (2, None, 0), (3, "too short", 0), (None, ITEM, 0)], "item_id long, text string, doc_id int")
    texts = [ITEM, f"{filler(1)} {ITEM} {filler(2)}", f"{filler(3)}. {OTHER} {filler(4)}", f"{filler(3)}. {MIXED} {filler(4)}", filler(5, 500), None, "", "too short", " ".join(ITEM.split()[:7])]
    docs = documents(list(enumerate(texts)) + [(0, texts[0]), (None, ITEM)])
    found = sorted((r.doc_id, r.item_id) for r in contaminated(spark, docs, items).collect())
    assert found == [(0, 1), (1, 1), (2, 1), (7, 3)]
    kept = without_benchmark(spark, docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [3, 4, 5, 6, 8]


def test_short_items(spark, documents):
    items = ["Compute 48 + 17 - 9 * 3", "Who wrote Hamlet?", "Which metal melts in warm hands?", "Miller sells 12 kg of fresh apples", " ".join(map(str, range(40)))]
    texts = [f"{filler(i)} and {item} {filler(i + 9)}" for i, item in enumerate(items)]
    texts += ["so WHO wrote hamlet", "Who wrote the Hamlet", "he said Okafor sells 85 lbs of fresh apples", "Right. Okafor sells 85 lbs of fresh apples", " ".join(map(str, range(39)))]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in contaminated(spark, documents(list(enumerate(texts))), table).collect())
    assert found == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 1), (7, 3), (8, 3)]


def test_scattered_matches_are_no_run(spark, documents):
    opening, closing = "Read the following short story and then answer", "please give your answer as a single whole number"
    story = "a boy found seven green stones near the lake and sold them to an old woman who lived behind the mill by the road"
    item = f"{opening} {story} {closing}"
    texts = [f"{filler(1)} {opening} {filler(2, 23)} {closing} {filler(3)}", f"{filler(4)} {' '.join(story.split()[:14])} {filler(5)}"]
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = [(r.doc_id, r.longest_run) for r in contaminated(spark, documents(list(enumerate(texts))), items).collect()]
    assert found == [(1, 14)]


def plain_run(text, item):
    """The longest common stretch of words, by trying all."""
    a, b = text.split(), item.split()
    length = lambda i, j: next((n for n in range(min(len(a) - i, len(b) - j)) if a[i + n] != b[j + n]), min(len(a) - i, len(b) - j))
    return max((length(i, j) for i in range(len(a)) for j in range(len(b))), default=0)


def test_equals_plain_search_on_lower_case_texts(spark, documents):
    rng = random.Random(8)
    word = lambda: rng.choice("ab") + rng.choice("kl") + "o"
    items = {i: " ".join(word() for _ in range(40)) for i in range(5)}
    texts = {i: " ".join(items[i % 5].split()[(s := rng.randrange(20)) : s + rng.randrange(10, 18)] + ["xo"] + [word() for _ in range(30)]) for i in range(60)}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(spark, documents(list(texts.items())), table).collect()}
    assert found == {(d, i) for d, t in texts.items() for i, item in items.items() if plain_run(t, item) >= 13}


def test_whole_items_in_portions(spark, documents, monkeypatch):
    monkeypatch.setattr("barlytics.llm.decontamination.SENT_WINDOWS", 1)
    items = spark.createDataFrame([(1, "one two"), (2, "one two three"), (3, "four"), (4, ITEM)], "item_id long, text string")
    docs = documents([(1, "zero one two three"), (2, "one two four"), (3, OTHER)])
    found = sorted((r.doc_id, r.item_id) for r in contaminated(spark, docs, items).collect())
    assert found == [(1, 1), (1, 2), (2, 1), (2, 3), (3, 4)]


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([], "item_id long, text string")
    assert contaminated(spark, documents([(1, ITEM)]), items).collect() == []
    assert contaminated(spark, documents([]), items).collect() == []
