"""Held-out accuracy of the trained models on texts that the tests make up."""

from __future__ import annotations

import random
import zlib

from corpus_pipeline import known_languages
from tests.llm.texts import documents
from yieldwatch.llm.language import detect_language, fit_language_model, language_report, train
from yieldwatch.llm.quality import quality_report
from yieldwatch.llm.tables import training_sample
from yieldwatch.llm.toxicity import toxicity_report

ODD = [None, "", " \n", "123 456 !!", "x" * 200_000]


def is_held_out(i: int, fold: tuple[int, int]) -> bool:
    return zlib.crc32(str(i).encode()) % fold[0] == fold[1]


def prose(rng: random.Random, syllables: list[str], n: int) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n)]


def labelled(spark, make, column: str):
    rng = random.Random(3)
    labels = {i: int(rng.random() < 0.5) for i in range(600)}
    rows = [(i, make(rng, y)) for i, y in labels.items()] + [(1000 + i, t) for i, t in enumerate(ODD)]
    table = spark.createDataFrame([(i, y, "x") for i, y in labels.items()], f"doc_id long, {column} int, text string")
    return documents(spark, rows), table, labels


def assert_learned(found, labels, fold):
    assert len(found) == len(labels) + len(ODD)
    held = [r for r in found if r.held_out and r.doc_id < 1000]
    assert len(held) > 50 and all(r.held_out == is_held_out(r.doc_id, fold) for r in found)
    assert sum(r.predicted == labels[r.doc_id] for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)


def test_long_texts_leave_every_label_its_sample(spark):
    rows = [(i, "long " * 1000 if i % 2 else "short", "s", "aa") for i in range(40)]
    rows += [(100 + i, "long " * (1000 + i), "s", "bb") for i in range(8)]
    sample = training_sample(documents(spark, rows), None, "doc_id", "text", "lang", (4, 2), 1000, 4000)
    assert sample.count(("short", "aa")) == sum(not is_held_out(i, (4, 2)) for i in range(0, 40, 2))
    least = min(i for i in range(8) if not is_held_out(100 + i, (4, 2)))
    assert [t for t, label in sample if label == "bb"] == ["long " * (1000 + least)]


def test_toxic_texts_with_unseen_spellings(spark):
    def make(rng, y):
        text = prose(rng, ["lo", "mi", "ta", "ren", "sul"], rng.randrange(8, 200))
        if y:  # made-up insults: one stem, a new ending each time
            for _ in range(1 + len(text) // 60):
                text.insert(rng.randrange(len(text)), "grobnak" + "".join(rng.choices("aeioust", k=3)))
        return " ".join(text)

    docs, labels, truth = labelled(spark, make, "toxic")
    assert_learned(toxicity_report(docs, labels).collect(), truth, (4, 2))
    assert {r.score for r in toxicity_report(docs, labels.limit(0)).collect()} == {0.0}


def test_quality_of_stuttering_and_cluttered_texts(spark):
    def make(rng, y):
        text = prose(rng, ["lo", "mi", "ta", "ren", "sul"], rng.randrange(20, 100))
        junk = rng.choice([[w for w in text for _ in range(6)], [w + "###" for w in text], [w + " |" for w in text]])
        return " ".join(text if y else junk)

    docs, labels, truth = labelled(spark, make, "quality")
    assert_learned(quality_report(docs, labels).collect(), truth, (5, 0))
    assert quality_report(docs, labels.limit(0)).count() == len(truth) + len(ODD)


def test_languages(spark):
    rng = random.Random(4)
    sounds = {"aa": ["ka", "ru", "mo", "shi", "te"], "bb": ["stra", "chen", "ung", "ver", "keit"], "cc": ["ión", "ez", "que", "lla", "ñor"]}
    rows = [(i, " ".join(prose(rng, sounds[lang], rng.randrange(5, 80))), "s", lang) for i in range(600) for lang in [rng.choice([*sounds])]]
    odd = [(1000 + i, t, "s", None) for i, t in enumerate(ODD)]
    found = {r.doc_id: r for r in language_report(documents(spark, [*rows, *odd, (2000, "Съешь же ещё этих мягких булок " * 4, "s", None)])).collect()}
    held = [r for r in rows if found[r[0]].held_out]
    assert len(held) > 50 and sum(found[i].lang_pred == lang for i, _, _, lang in held) >= 0.98 * len(held)
    assert not any(found[i].rejected for i, *_ in rows)
    assert [found[1000 + i].lang_pred == "und" for i in range(len(ODD))] == [True, True, True, True, False]
    assert found[2000].rejected and found[2000].lang_pred in sounds
    assert {r.lang_pred for r in language_report(documents(spark, [(1, "text")])).collect()} == {"und"}


def test_languages_are_learned_from_every_labelled_text(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(prose(rng, ["ka", "ru", "mo"], 12)), "s", "aa") for i in range(3000)]
    rows += [(3000 + i, " ".join(prose(rng, ["stra", "chen"], 12)), "s", "bb") for i in range(40)]
    # Made-up words, one in each text.
    rows = [(i, f"{text} q{chr(0x561 + i % 38)}{chr(0x561 + i // 38 % 38)}{chr(0x561 + i // 1444)}", s, lang) for i, text, s, lang in rows]
    learned = [(text, lang) for i, text, _, lang in rows if not is_held_out(i, (4, 2))]
    found, expected = fit_language_model(documents(spark, rows)), train(learned)
    assert found.languages == expected.languages
    for ours, theirs in zip(found.grams + found.logs + found.backoff, expected.grams + expected.logs + expected.backoff):
        assert ours.shape == theirs.shape and (ours == theirs).all()
    assert abs(found.mean - expected.mean).max() < 0.1
    # A smaller model keeps the most frequent n-grams of each language.
    small = fit_language_model(documents(spark, rows), max_grams=200)
    assert small.languages == ["aa", "bb"] and 50 < len(small.grams[3]) <= 200


def test_a_language_with_few_labelled_texts_keeps_its_others(spark):
    rng = random.Random(6)
    sounds = {"aa": ["ka", "ru", "mo", "shi", "te"], "bb": ["stra", "chen", "ung", "ver", "keit"],
              "cc": ["ión", "ez", "que", "lla", "ñor", "gui", "bre", "hoy", "fa", "jod", "pix", "win"]}

    def text(lang):
        return " ".join(prose(rng, sounds[lang], rng.randrange(8, 60)))

    many = [(text(lang), lang) for lang in ("aa", "bb") for _ in range(200)]
    docs = documents(spark, [(i, text("cc"), "s") for i in range(200)] + [(1000, "Съешь же ещё этих мягких булок " * 4, "s")])
    for few in (1, 3, 10):
        found = detect_language(docs, train(many + [(text("cc"), "cc") for _ in range(few)])).where("rejected").collect()
        assert [r.doc_id for r in found] == [1000]
    # With nothing to compare with, no text with letters is beyond a limit.
    assert detect_language(docs, train([(text("cc"), "cc")])).where("rejected").isEmpty()


def test_without_labels_every_text_with_letters_stays(spark):
    docs = documents(spark, [*enumerate(ODD), (10, "Съешь ещё")])
    assert sorted(r.doc_id for r in known_languages(spark, docs, "").collect()) == [4, 10]


def test_leaving_out_foreign_texts_shuffles_no_text(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(prose(rng, ["ka", "ru", "mo", "shi", "te"], 40)), "s", "aa") for i in range(100)]
    kept = known_languages(spark, documents(spark, [*rows, (1000, "Съешь же ещё этих мягких булок " * 4, "s", None)]), "")
    assert "SortMergeJoin" not in kept._jdf.queryExecution().sparkPlan().toString()
    assert sorted(r.doc_id for r in kept.collect()) == [*range(100)]
