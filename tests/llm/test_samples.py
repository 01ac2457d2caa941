"""Samples of labelled texts, long ones included."""

from fleetlake.llm import language
from fleetlake.llm.samples import PASSAGES, sample_texts


def test_long_texts_are_sampled_from_all_their_parts(spark):
    words = " ".join(f"w{i}" for i in range(20_000))
    docs = spark.createDataFrame([(1, words), (2, "short one"), (3, None), (4, ""), (5, "x" * 5_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 6)] + [(None, 1), (2, None)], "doc_id long, label int")
    texts = dict(zip(("short", "long", "unbroken"), sorted((t for t, _ in sample_texts(docs, labels, "label", 10, 4_000)), key=lambda t: (t[0] != "s", t[0]))))
    assert texts["short"] == "short one"
    assert len(texts["long"]) <= 4_000
    passages = texts["long"].split("\n")
    assert len(passages) == PASSAGES
    assert set(texts["long"].split()) <= set(words.split())  # no word is cut
    assert int(passages[-1].split()[-1][1:]) > 19_900
    assert set(texts["unbroken"]) == {"x", "\n"}


def test_a_language_of_long_texts_only_is_learned(spark):
    swedish, finnish = "det var en gång en katt som bodde i ett hus. ", "olipa kerran kissa joka asui talossa metsän laidalla. "
    rows = [(i, swedish * (1 + i % 3), "sv") for i in range(40)] + [(i, finnish * 600, "fi") for i in range(40, 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(sample_texts(docs.select("doc_id", "text"), docs.select("doc_id", "lang"), "lang", 100, 20_000))
    found = docs.select("doc_id", "lang", language.language_mixture("text", model)[0]["lang"].alias("found"))
    assert found.where("found != lang").count() == 0
