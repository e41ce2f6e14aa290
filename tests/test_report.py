"""Report sections: order, omitted sections, number printing and legends (made-up run results)."""

from sifter.operators.digests import run_report_sections


def test_sections_in_order_with_absent_ones_omitted(spark):
    runs = spark.createDataFrame(
        [(1, "playstore", True), (2, "twitter", True), (3, "appstore", False)], "run_id bigint, channel string, valid boolean"
    )
    sentiment = spark.createDataFrame([(1, 0.5), (2, None)], "run_id bigint, overall double")
    rejections = spark.createDataFrame([(1, 1, 0, 2, 3), (2, 0, 0, 0, 0)],
                                       "run_id bigint, spam bigint, nsfw bigint, duplicate bigint, ai_generated bigint")
    categories = spark.createDataFrame([(1, 2, 1, 0, 4), (2, 0, 0, 0, 0)],
                                       "run_id bigint, feedback bigint, bug bigint, feature_request bigint, question bigint")
    digests = spark.createDataFrame([(1, "bug", "Login loops"), (1, "question", None)],
                                    "run_id bigint, category string, digest string")
    rows = run_report_sections(runs, sentiment, rejections, categories, digests).orderBy("run_id", "position").collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r.run_id, []).append((r.position, r.section, r.body))
    assert [s for _, s, _ in by_run[1]] == ["sentiment", "top_bug", "rejections", "categories"]
    assert [p for p, _, _ in by_run[1]] == [1, 2, 3, 4]
    assert by_run[1][0][2] == "Overall Customer Sentiment Score: 0.5 \n-ve indicates negative feedback +ve is positive feedback"
    assert by_run[1][1][2] == "Top reported bug: Login loops"
    assert by_run[1][2][2] == "Spam reviews: 1\nNSFW reviews: 0\nDuplicate reviews: 2\nAI reviews detected: 3"
    assert by_run[1][3][2] == "Total feedback: 2 \n Total bugs: 1 \n Total feature Requests: 0 \n Total questions: 4"
    assert [s for _, s, _ in by_run[2]] == ["rejections", "categories"]
    assert 3 not in by_run


def test_summary_lists_join_chunks_in_order(spark):
    from sifter.operators.aggregates import summary_lists

    # Made-up categorised items: one large group spread over several chunks.
    rows = [("r1", "question" if k % 3 == 0 else "bug", f"i{k}", (k * 7919) % 4001, f"s{k}", True) for k in range(900)]
    rows += [("r2", "feedback", "x", 5, "only", True), ("r2", "bug", "y", 6, None, True)]
    triaged = spark.createDataFrame(
        rows, "run_id string, raw_category string, item_id string, seq bigint, summary string, categorised boolean"
    )
    runs = spark.createDataFrame([("r1", True), ("r2", True)], "run_id string, valid boolean")
    got = {(r.run_id, r.category): (r.summaries, r.n) for r in summary_lists(triaged, runs, chunks=6).collect()}
    expected = {}
    for run, cat in {(r[0], r[1]) for r in rows}:
        group = sorted((r for r in rows if r[0] == run and r[1] == cat and r[4] is not None), key=lambda r: (r[3], r[2]))
        if group:
            expected[(run, cat)] = (("\n" if cat == "question" else "\n\n").join(r[4] for r in group), len(group))
    assert got == expected
