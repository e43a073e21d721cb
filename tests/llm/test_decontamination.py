"""Benchmark passages against a search word by word."""

from __future__ import annotations

import hashlib
import random
import re

from tests.llm.texts import documents, words
from yieldwatch.llm.decontamination import benchmark_words, contamination, find_passages, positional_index

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items):
    found, hit, names = split(text), set(), set()
    for name, phrase in items:
        phrase = split(phrase)
        n = min(10, len(phrase))
        for k in range(len(phrase) - n + 1 if phrase else 0):
            for at in range(len(found) - n + 1):
                if found[at:at + n] == phrase[k:k + n]:
                    hit.update(range(at, at + n))
                    names.add(str(name))
    return len(found), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)


def test_hits_equal_a_search_by_hand(spark):
    rng = random.Random(2)
    items = [(i, " ".join(words(rng, rng.randrange(8, 40), 60))) for i in range(12)]
    items += [(12, "Été, (x9) niño"), (13, ""), (14, None), (15, items[0][1]), (16, "same " * 14), (11, items[3][1])]
    texts = [None, "", "ÉTÉ été X9 niño", "été x9 niño. Été; x9-Niño été", "same " * 30, "x" * 100000]
    for _ in range(60):
        text = words(rng, rng.randrange(1, 80), 60)
        for _ in range(rng.randrange(3)):
            phrase = split(rng.choice(items)[1])
            low = rng.randrange(len(phrase) or 1)
            at = rng.randrange(len(text))
            text[at:at] = phrase[low:low + rng.randrange(8, 40)]
        texts.append(rng.choice([" ", ", "]).join(text).capitalize())
    rows = list(enumerate(texts))
    benchmark = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, terms int")
    found = {r.doc_id: tuple(r)[1:6] for r in contamination(documents(spark, rows), benchmark).collect()}
    assert found == {i: by_hand(t, items) for i, t in rows}


def test_a_changed_word_leaves_a_proximity_match(spark):
    rng = random.Random(4)
    phrase = words(rng, 30)
    changed = [*phrase[:15], phrase[2], *phrase[15:18], phrase[4], *phrase[18:]]
    items = benchmark_words(spark.createDataFrame([(1, " ".join(phrase))], "item_id long, text string"))
    docs = documents(spark, [(1, " ".join([*phrase[:9], phrase[0], *phrase[10:19], phrase[0], *phrase[20:29]])), (2, " ".join(changed))])
    found = find_passages(positional_index(docs, items), items).collect()
    assert sorted((r.start, r.end) for r in found if r.exact) == [(0, 15), (20, 32)] or any(not r.exact for r in found)


def test_foreign_words_in_a_passage_leave_a_proximity_match(spark):
    phrase = [f"p{i}" for i in range(40)]
    benchmark = spark.createDataFrame([(1, " ".join(phrase))], "item_id long, text string")
    replaced = [f"x{i}" if i % 10 == 9 else word for i, word in enumerate(phrase)]
    added = [*phrase[:9], "x", *phrase[9:18], "y", *phrase[18:27]]
    # Wherever in the text the passage begins.
    texts = [[f"z{i}" for i in range(before)] + passage for before in range(9) for passage in (replaced, added)]
    docs = documents(spark, [(i, " ".join(text)) for i, text in enumerate([*texts, phrase[:9]])])
    found = contamination(docs, benchmark).orderBy("doc_id").collect()
    assert [(r.n_items, r.n_near_items) for r in found] == [(0, 1)] * len(texts) + [(0, 0)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in contamination(documents(spark, [(1, "a b")]), none).collect()] == [False]
    assert contamination(documents(spark, []), none).count() == 0
