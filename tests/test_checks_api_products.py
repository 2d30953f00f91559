"""Quality checks on planted defects, the paged API source and JSON product feeds."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from cabflow.operators.quality import Check, check_primary_key, check_report
from cabflow.operators.retrieval import assemble_prompts
from cabflow.sources.paged_api import PagedApiDataSource, read_paged_api, records_from_pages


def test_each_check_fails_on_a_planted_defect(spark):
    df = spark.createDataFrame([(1, 5.0, "Y"), (1, -1.0, "Q"), (None, 0.0, None)], "id int, amount double, flag string")
    report = check_report(df, [
        Check("not_null", "id"), Check("unique", "id"), Check("non_negative", "amount"),
        Check("positive", "amount"), Check("accepted_values", "flag", ("Y", "N")),
    ])
    got = {(r["check"], r["column"]): (r["violations"], r["passed"]) for r in report.collect()}
    assert got == {
        ("not_null", "id"): (1, False), ("unique", "id"): (2, False), ("non_negative", "amount"): (1, False),
        ("positive", "amount"): (2, False), ("accepted_values", "flag"): (1, False),
    }
    pk = check_primary_key(df, ["id"]).first()
    assert (pk["violations"], pk["passed"]) == (3, False)
    assert check_primary_key(df, ["id"], nulls_violate=False).first()["violations"] == 2


# made-up trip records for the test
def _page(n, start):
    return json.dumps([{"vendor_name": "VTS", "Trip_Pickup_DateTime": "2010-04-01 10:00:00", "Fare_Amt": float(start + i),
                        "Payment_Type": "Credit"} for i in range(n)])


PAGES = {1: _page(3, 0), 2: _page(1, 10), 3: _page(3, 20), 4: "[]", 5: _page(3, 30)}


class FakeApi(PagedApiDataSource):
    """Serves the pages above instead of making requests."""

    @classmethod
    def name(cls):
        return "fake_paged_api"

    def fetch(self, page, per_page):
        return PAGES.get(page, "[]")


def test_paged_source_reads_past_short_page_until_empty(spark):
    for sequential in ("false", "true"):
        df = read_paged_api(spark, FakeApi, url="unused", per_page=3, pages_per_task=1, sequential=sequential)
        rows = sorted((r["page"], r["position"], r["Fare_Amt"]) for r in df.collect())
        assert [r[0] for r in rows] == [1, 1, 1, 2, 3, 3, 3]
        assert rows[3] == (2, 0, 10.0)


def test_recorded_pages_stop_at_first_empty(spark):
    pages = spark.createDataFrame([(p, b) for p, b in PAGES.items()], "page bigint, body string")
    assert records_from_pages(pages).count() == 7
    no_empty = pages.where(F.col("page") != 4)
    assert records_from_pages(no_empty).count() == 10


def test_prompts_hold_passages_in_rank_order(spark):
    questions = spark.createDataFrame([(1, "Why?"), (2, "How?")], "question_id bigint, question string")
    hits = spark.createDataFrame([(1, 2, 7, 0), (1, 1, 8, 3), (1, 10, 7, 1)], "question_id bigint, rank int, doc_id bigint, chunk_index int")
    passages = spark.createDataFrame([(7, 0, "second"), (8, 3, "first"), (7, 1, "last"), (9, 9, "unused")], "doc_id bigint, chunk_index int, passage_text string")
    got = {r.question_id: (r.n_passages, r.prompt) for r in assemble_prompts(questions, hits, passages, "Answer.").collect()}
    assert got[1] == (3, "Answer.\n\nfirst\n\nsecond\n\nlast\n\nQuestion: Why?")
    assert got[2][0] == 0 and got[2][1].startswith("Answer.") and got[2][1].endswith("Question: How?")
