"""Block-max WAND against scoring every item, and leaks in made-up documents."""

import random

from ridelake.llm.benchmark_leaks import ItemIndex, find_leaks, leak_words

SYLLABLES = "ka lo mi ren tus vor eb ish an del or pri".split()


def _word(draw):
    return "".join(draw.choices(SYLLABLES, k=draw.choice([1, 1, 2, 3])))


def _items(n, seed=1):
    draw = random.Random(seed)
    sentences = [[" ".join(_word(draw) for _ in range(draw.randint(6, 20))) for _ in range(2)] for _ in range(n)]
    return [(i, f"{question.capitalize()}? {answer.capitalize()}.") for i, (question, answer) in enumerate(sentences)]


def test_search_finds_every_item_above_the_score():
    items = _items(120)
    index = ItemIndex(items)
    draw = random.Random(2)
    for least in (0.2, 0.35, 0.6):
        for _ in range(80):
            words = {_word(draw).encode() for _ in range(60)} | set(leak_words(draw.choice(items)[1])[: draw.randint(0, 30)])
            scores = {}
            for word in words:
                if posting := index.lists.get(word):
                    for item, share in zip(posting.items, posting.impacts, strict=True):
                        scores[item] = scores.get(item, 0.0) + share
            expected = {i: round(s, 9) for i, s in scores.items() if s >= least}
            assert {i: round(s, 9) for i, s in index.search(words, least)} == expected


def test_leaks_are_found_anywhere_and_clean_texts_left_alone(spark):
    items, draw = _items(60), random.Random(3)
    filler = [_word(draw) for _ in range(5_000)]
    rows = [(0, " ".join(filler)), (1, items[4][1]), (2, items[5][1].upper().replace(" ", "\n"))]
    for at in (0, 40, 63, 64, 65, 1_000, 4_999):
        rows.append((100 + at, " ".join([*filler[:at], items[7][1], *filler[at:]])))
    question = items[9][1].split("? ")[0]
    rows.append((3, f"{question}? " + " ".join(filler[:30])))  # the question without its answer
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in find_leaks(docs, benchmark).collect()}
    assert found == {0: [], 1: [4], 2: [5], 3: []} | {100 + at: [7] for at in (0, 40, 63, 64, 65, 1_000, 4_999)}


def test_shards_change_nothing(spark):
    items = [*_items(150), (200, "Lone kalo mirentus?")]
    # Without its first word an item scores below 1, by how rare that word is among all items.
    rows = [(i, text.split(" ", 1)[1]) for i, text in items]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    one, many = (
        {(r.doc_id, x.item_id, round(x.score, 9), x.question_overlap, x.answer_overlap) for r in find_leaks(docs, benchmark, shard_chars=size).collect() for x in r.leaks}
        for size in (10**6, 2_000)
    )
    assert one == many and len(one) > 40 and len({score for _, _, score, *_ in one}) > 10


def test_odd_documents(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([(1, None), (2, ""), (None, "the small house by the river"), (3, " . "), (4, "said")], "item_id long, text string")
    rows = find_leaks(odd_documents, benchmark).collect()
    assert len(rows) == 10 and all(r.score == "mine" for r in rows)
    assert [[x.item_id for x in r.leaks] for r in rows if r.doc_id == 1] == [[None], [None]]
    assert all(r.leaks == [] for r in rows if not (r.text or "").strip())
    assert all(r.leaks == [] for r in find_leaks(odd_documents, benchmark.limit(0)).collect())
    assert find_leaks(no_documents, benchmark).collect() == []
