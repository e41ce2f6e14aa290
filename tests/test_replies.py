"""Reply parsing: the JSON span rule, typed members and defaults.

Every reply below is made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from sifter.functions.replies import LOOSE_NUMBER, LOOSE_ONE, NUMBER, STRING, extract_members, parseable
from sifter.operators.replies import ai_rejected, impact_defaults, moderation_rejected


def _extract(spark, replies, spec):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(replies)], "i int, reply string")
    out = extract_members(df, {"reply": spec}).orderBy("i")
    return [r.asDict() for r in out.collect()]


def test_span_rule_fences_prose_and_truncation(spark):
    replies = [
        '```json\n{"category": "spam", "reason": "x"}\n```',
        'Sure! Here it is: {"category": "nsfw"} hope it helps',
        '{"category": "spam"',
        None,
        '[1, 2]',
        '{"category": 7}',
    ]
    got = _extract(spark, replies, {"moderation": ("$.category", STRING)})
    assert [g["moderation"] for g in got] == ["spam", "nsfw", None, None, None, None]
    flags = spark.createDataFrame([(r,) for r in replies], "reply string").select(parseable(F.col("reply")).alias("p"))
    assert [r.p for r in flags.collect()] == [True, True, False, False, False, True]


def test_moderation_gate_is_exact_and_case_sensitive(spark):
    verdicts = ["spam", "nsfw", "Spam", "NSFW", "not spam", "notspam", None]
    df = spark.createDataFrame([(v,) for v in verdicts], "m string").select(moderation_rejected(F.col("m")).alias("r"))
    assert [r.r for r in df.collect()] == [True, True, False, False, False, False, False]


@pytest.mark.parametrize("prob,rejected", [(0.8, False), (0.8001, True), (0.81, True), (-1.0, False),
                                           (None, False), (float("nan"), False)])
def test_ai_gate_threshold(spark, prob, rejected):
    df = spark.createDataFrame([(prob,)], "p double").select(ai_rejected(F.col("p")).alias("r"))
    assert df.first().r is rejected


def test_detector_probability_must_be_a_number(spark):
    replies = [
        '{"documents": [{"class_probabilities": {"ai": 0.93, "human": 0.07}}]}',
        '{"documents": [{"class_probabilities": {"ai": "0.93"}}]}',
        '{"error": {"code": 500}}',
        '{"documents": []}',
    ]
    got = _extract(spark, replies, {"ai_prob": ("$.documents[0].class_probabilities.ai", NUMBER)})
    assert [g["ai_prob"] for g in got] == [0.93, None, None, None]


def test_duplicate_answer_loose_forms(spark):
    replies = ['{"answer": 1}', '{"answer": "1"}', '{"answer": true}', '{"answer": 1.0}', '{"answer": "yes"}',
               '{"answer": 0}', '{"answer": false}', '{}', None, '{"answer": "1 "}']
    got = _extract(spark, replies, {"dup": ("$.answer", LOOSE_ONE)})
    assert [g["dup"] for g in got] == [True, True, True, True, False, False, False, False, False, False]


def test_severity_forms_and_clamping(spark):
    replies = ['{"severity": 7}', '{"severity": "7"}', '{"severity": 15}', '{"severity": -2}',
               '{"severity": 6.5}', '{"severity": null}', '{"severity": " 4 "}', '{"severity": "high"}', None]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(replies)], "i int, reply string")
    out = extract_members(df, {"reply": {"impact": ("$.impact", STRING), "severity": ("$.severity", LOOSE_NUMBER)}})
    impact, severity = impact_defaults(F.col("impact"), F.col("severity"))
    got = out.select("i", impact.alias("impact"), severity.alias("severity")).orderBy("i").collect()
    assert [r.severity for r in got] == [7.0, 7.0, 10.0, 0.0, 6.5, 0.0, 4.0, 0.0, 0.0]
    assert all(r.impact == "" for r in got)


def test_summary_missing_is_distinct_from_empty(spark):
    replies = ['{"category": "bug", "summary": ""}', '{"category": "bug"}', '{"category": "bug", "summary": null}']
    got = _extract(spark, replies, {"summary": ("$.summary", STRING)})
    assert [g["summary"] for g in got] == ["", None, None]
