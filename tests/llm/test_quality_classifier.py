"""Grades learned from made-up texts."""

from fleetlake.llm import quality_classifier as qc


def test_grades_are_ordered_and_odd_texts_are_scored(spark):
    good, fair, poor = "plain words in a row " * 4, "plain words### in a row### " * 4, "plain### words### in### a### row### " * 4
    model = qc.fit([(good, 2), (fair, 1), (poor, 0)] * 20)
    rows = spark.createDataFrame([(0, poor), (1, fair), (2, good), (3, None), (4, "")], "doc_id int, text string")
    got = {r.doc_id: r.q for r in rows.select("doc_id", qc.quality("text", model).alias("q")).collect()}
    assert got[0].expected_grade < got[1].expected_grade < got[2].expected_grade
    assert got[3] == got[4] and 0 <= got[3].top_chance <= 1
    unknown = rows.select(qc.quality("text", qc.fit([])).alias("q")).collect()
    assert all(r.q.expected_grade is None for r in unknown)
