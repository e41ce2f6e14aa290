"""What is said without a hosted model: severities, impact sentences, calibrated probabilities, telling phrases. Rows are made up."""

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from sifter.operators.phrases import knowledge_gap_phrases
from sifter.operators.severity import SeverityModel


def central_sentence(text):
    """The rule in plain Python."""
    sentences = []
    for sentence in re.split(r"(?<=[.!?])(?=\s)|\n", text or ""):
        words = sentence.split()
        known = {re.sub(r"[.!?]+$", "", w.lower()) for w in words} - {""}
        if known:
            sentences.append((words, known))
    scores = [sum(len(a & b) / len(a | b) for j, (_, b) in enumerate(sentences) if j != i) for i, (_, a) in enumerate(sentences)]
    best = next((i for i, s in enumerate(scores) if s >= max(scores) - 1e-9), None)
    return ("" if best is None else " ".join(sentences[best][0][:39])), len(sentences)


def test_phrases_of_questions(spark):
    rows = [(i % 2, i, "question", f"How do I export {i}") for i in range(40)] + [(i % 2, 100 + i, "feedback", f"I do like the app {i}") for i in range(60)]
    rows += [(2, 1, "question", "how do i"), (0, 500, "bug", None), (3, 2, "question", "how"), (3, 3, "bug", "how")]
    triaged = spark.createDataFrame([(*r, True) for r in rows], "run_id long, item_id long, raw_category string, summary string, categorised boolean")
    runs = spark.createDataFrame([(0, "a", True), (1, "a", True), (2, "b", True), (3, None, True)], "run_id long, app_name string, valid boolean")
    counts, totals = defaultdict(Counter), Counter()
    for _, _, category, summary in rows[:100]:
        words = summary.lower().split()
        totals[category] += 1
        for phrase in {" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}:
            counts[phrase][category] += 1
    expected = {}
    for phrase, c in counts.items():
        table = [[c["question"], c["feedback"]], [totals["question"] - c["question"], totals["feedback"] - c["feedback"]]]
        score = 2 * sum(o * math.log(o * 100 / (sum(line) * (table[0][j] + table[1][j]))) for line in table for j, o in enumerate(line) if o)
        if c["question"] / 40 > c["feedback"] / 60 and score >= 10.83:
            expected["a", phrase] = (c["question"], c["feedback"], round(score, 9))
    got = {(r.app_name, r.phrase): (r.n_questions, r.n_others, round(r.score, 9)) for r in knowledge_gap_phrases(triaged, runs).collect()}
    assert got == expected and ("a", "how do i") in got and ("a", "i") not in got


def test_severities_follow_the_answers_learnt_from(spark):
    words = {"annoying": 2, "broken": 6, "lost": 9}
    rows = [(f"{word} thing {i % 7}", "bug", float(min(10, severity + i % 2))) for word, severity in words.items() for i in range(60)]
    model = SeverityModel.fit(spark.createDataFrame(rows, "text string, category string, severity double"), reg=0.001)
    got = {r.text: r.severity for r in model.severity(spark.createDataFrame([(w, "bug") for w in [*words, None]], "text string, category string")).collect()}
    assert got["annoying"] < 4 < got["broken"] < 8 < got["lost"] <= 10 and 0 <= got[None] <= 10


def test_severities_are_learnt_from_one_reading_of_each_text(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read(text):
        reads.add(1)
        return text

    rows = [(f"{word} thing {i}", "bug", float(severity)) for word, severity in {"annoying": 2, "lost": 9}.items() for i in range(20)]
    SeverityModel.fit(spark.createDataFrame(rows, "text string, category string, severity double").withColumn("text", read("text")))
    assert reads.value == len(rows)
