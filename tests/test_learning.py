"""Tests for the ML models, including evaluation on held-out data."""

from datetime import date

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from mergeproof.learning.linkage import (
    build_candidate_features,
    build_customer_profiles,
    link_customers,
)
from mergeproof.learning.rejects import predict_upload_rejects
from mergeproof.learning.root_causes import exception_root_causes, explain_failures
from mergeproof.plans.migration import Migration
from mergeproof.settings import BLOCK_PAIRS, HOT_KEY_ROWS
from tests.support import (
    make_account,
    to_multiset,
    configured,
    make_customer,
    run_sql,
    write_exports,
)

# Unmapped customer pairs, one from each bank, who are the only holders of an ID document.
HELD_OUT_PAIRS = """
SELECT DISTINCT any_value(customer_no) FILTER (moves) AS moving,
    any_value(customer_no) FILTER (NOT moves) AS resident
FROM (SELECT DISTINCT TRUE AS moves, customer_no, unique_id_name, unique_id_value
      FROM data2_customer
      UNION SELECT FALSE, customer_no, unique_id_name, unique_id_value FROM data1_customer)
WHERE customer_no || unique_id_name || unique_id_value IS NOT NULL
GROUP BY unique_id_name, unique_id_value
HAVING count(*) = 2 AND count_if(moves) = 1 AND moving NOT IN (
    SELECT source_customer FROM customer_mapping JOIN data1_customer ON customer_no = dest_customer
    WHERE source_customer IS NOT NULL)
"""


def make_attempt(key, status, run_name="mock"):
    return dict(
        run_name=run_name, entity="account", record_key=key, upload_status=status
    )


def test_model_trained_on_pilot_predicts_next_run_rejects(spark, large_exports):
    next_run_df = Migration(spark, large_exports).uploads("account", "mock_3")
    labels = next_run_df.groupBy(F.expr("record_key AS cust_ac_no"))
    labels = labels.agg(F.expr("double(any(upload_status = 'E')) AS label"))
    held_out_df = predict_upload_rejects(spark, large_exports).filter("NOT in_training")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    assert evaluator.evaluate(held_out_df.join(labels, "cust_ac_no")) > 0.8


def test_scores_every_account_and_ignores_duplicates(spark, tmp_path):
    training_rows = [
        make_account(str(n), ccy="BAD" if n < 20 else "GOOD") for n in range(60)
    ]
    attempts = [make_attempt(str(n), "E" if n <= 20 else "P") for n in range(60)]
    unseen_rows = [
        make_account("bad", ccy="BAD"),
        make_account("good", ccy="GOOD"),
        dict(cust_ac_no="bare"),
        {},
    ]
    exports = write_exports(
        tmp_path,
        data2_account=training_rows + unseen_rows + [training_rows[20]] * 500,
        upload_log=[
            *attempts,
            make_attempt("good", "E", "mock_3"),
            make_attempt("unknown", "E"),
        ],
    )
    scores = {
        row.cust_ac_no: row for row in predict_upload_rejects(spark, exports).collect()
    }
    assert len(scores) == 63 and sum(row.in_training for row in scores.values()) == 60
    assert (
        0
        < scores["good"].risk
        < 0.3
        < scores["bare"].risk
        < 0.6
        < scores["bad"].risk
        < 1
    )


def test_risk_is_constant_without_rejects(spark, tmp_path):
    rows = [make_account("1"), make_account("2")]
    exports = write_exports(
        tmp_path, data2_account=rows, upload_log=[make_attempt("1", "P")]
    )
    risks_df = predict_upload_rejects(spark, exports)
    assert to_multiset(risks_df) == to_multiset(
        [("1", True, 1 / 3), ("2", False, 1 / 3)]
    )


def test_linkage_recovers_held_out_pairs(spark, large_exports):
    held_out = to_multiset(run_sql(large_exports, HELD_OUT_PAIRS))
    rows = link_customers(spark, large_exports).collect()
    predicted = to_multiset(
        (row.customer_no, row.data1_customer_no) for row in rows if row.score
    )
    assert len(held_out & predicted) >= 0.9 * len(held_out) > 100
    assert len(predicted) <= 0.1 * len(rows)


def test_linkage_ignores_placeholders_and_id_documents(spark, tmp_path):
    # These customers are synthetic test data.
    birth_date = date(1980, 5, 17)
    ignored_fields = dict(
        phone="0000000000", birth_date=date(1900, 1, 1), unique_id_value="7"
    )
    exports = write_exports(
        tmp_path,
        data2_customer=[
            *[make_customer("1", full_name="Marla Quist", birth_date=birth_date)] * 2,
            make_customer("2", full_name="Tom Reed", **ignored_fields),
            make_customer("3"),
            make_customer(None, full_name="Marla Quist", birth_date=birth_date),
        ],
        data1_customer=[
            make_customer("a", full_name="QUIST MARLO", birth_date=birth_date),
            make_customer("2", full_name="Tom Reed", **ignored_fields),
            make_customer("c"),
        ],
        customer_mapping=[dict(source_customer="3", dest_customer="c")],
    )
    links_df = link_customers(spark, exports).drop("score")
    assert to_multiset(links_df) == to_multiset(
        [("1", False, "a"), ("2", False, None), ("3", True, None)]
    )


def make_same_name_customers(prefix: str, name: str) -> list[dict]:
    """Build synthetic customers who share a name and birth date but live in different towns."""
    shared_fields = dict(full_name=name, birth_date=date(1980, 5, 17))
    return [
        make_customer(f"{prefix}{n}", address_line3=f"Town {n}", **shared_fields)
        for n in range(51)
    ]


@pytest.mark.parametrize("block_pairs", [1, 10**9])
def test_distinguishes_same_name_customers_at_any_block_size(
    spark, tmp_path, block_pairs
):
    exports = write_exports(
        tmp_path,
        data2_customer=make_same_name_customers("old", "Marla Quist"),
        data1_customer=make_same_name_customers("new", "Marla Qiust"),
    )
    with configured(spark, {BLOCK_PAIRS: block_pairs}):
        links_df = link_customers(spark, exports).select(
            "customer_no", "data1_customer_no"
        )
        assert to_multiset(links_df) == to_multiset(
            (f"old{n}", f"new{n}") for n in range(51)
        )


def test_oversized_block_of_long_names_avoids_cross_join(spark, tmp_path):
    name = " ".join(f"word{n}" for n in range(15))
    exports = write_exports(tmp_path, data1_customer=make_same_name_customers("", name))
    profiles_df = build_customer_profiles(
        Migration(spark, exports).table("data1_customer")
    )
    assert build_candidate_features(profiles_df, profiles_df).count() == 2 * 51 - 1


def test_known_matches_override_initial_weights(spark, tmp_path):
    # Synthetic companies whose names and founding dates differ between the two banks.
    def make_companies(name: str, year: int) -> list[dict]:
        fields = dict(full_name=name, birth_date=date(year, 1, 1))
        return [
            make_customer(
                f"{name}{n}", phone=f"7{n}", address_line1=f"{n} Quay", **fields
            )
            for n in range(40)
        ]

    exports = write_exports(
        tmp_path,
        data2_customer=make_companies("Trading", 1990),
        data1_customer=make_companies("Holdings", 2000),
        customer_mapping=[
            dict(source_customer=f"Trading{n}", dest_customer=f"Holdings{n}")
            for n in range(30)
        ],
    )
    links_df = link_customers(spark, exports).filter("NOT known").drop("known", "score")
    assert to_multiset(links_df) == to_multiset(
        (f"Trading{n}", f"Holdings{n}") for n in range(30, 40)
    )


def test_reports_all_root_causes(spark):
    df = spark.range(20_000).selectExpr(
        "id % 10 AS branch",
        "id % 7 AS ccy",
        """IF(branch < 6 OR (branch, ccy) IN ((7L, 1L), (8L, 2L)) OR pmod(hash(id), 100) = 0,
            array('planted'), array()) AS failed""",
    )
    causes = (
        explain_failures(df, ["branch", "ccy"], "failed")
        .orderBy("cause_rank")
        .collect()
    )
    assert [row.cause_rank for row in causes] == list(range(1, 9))
    pair_conditions = {"branch = '7' AND ccy = '1'", "branch = '8' AND ccy = '2'"}
    assert {row.condition for row in causes} == {
        f"branch = '{n}'" for n in range(6)
    } | pair_conditions


def test_spark_job_count_does_not_scale_with_number_of_small_causes(spark):
    def count_spark_jobs(num_causes: int) -> int:
        df = spark.range(20_000).selectExpr(
            "id % 20 AS branch",
            "id % 21 AS ccy",
            f"IF(branch = ccy AND branch < {num_causes}, array('planted'), array()) AS failed",
        )
        sc = spark.sparkContext
        job_group = f"{num_causes} causes"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            causes = explain_failures(df, ["branch", "ccy"], "failed").collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        pair_conditions = [f"branch = '{n}' AND ccy = '{n}'" for n in range(num_causes)]
        assert sorted(row.condition for row in causes) == sorted(pair_conditions)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_spark_jobs(8) < 1.5 * count_spark_jobs(2)


@pytest.mark.parametrize("most_cells", [12, 100_000])
def test_attributes_overlapping_records_to_highest_ranked_cause(spark, most_cells):
    df = spark.range(40_000).selectExpr(
        "id % 10 AS branch",
        "id DIV 10 % 20 AS ccy",
        "id DIV 200 % 40 AS product",
        """array_compact(array(
            IF(branch = 1 OR ccy = 2 OR product = 3 OR (ccy = 4 AND product = 4), 'a', NULL),
            IF(ccy = 2, 'b', NULL))) AS failed""",
    )
    with configured(spark, {HOT_KEY_ROWS: most_cells}):
        causes_df = explain_failures(df, ["branch", "ccy", "product"], "failed")
    counts_df = causes_df.select(
        "column_name", "cause_rank", "condition", "records", "failures"
    )
    assert to_multiset(counts_df) == to_multiset(
        [
            ("a", 1, "branch = '1'", 4000, 4000),
            ("a", 2, "ccy = '2'", 1800, 1800),
            ("a", 3, "product = '3'", 855, 855),
            ("a", 4, "ccy = '4' AND product = '4'", 45, 45),
            ("b", 1, "ccy = '2'", 2000, 2000),
        ]
    )


def test_returns_no_causes_without_failures(spark):
    df = spark.range(10).selectExpr(
        "id AS branch", "CAST(array() AS ARRAY<STRING>) AS failed"
    )
    assert explain_failures(df, ["branch"], "failed").collect() == []


def test_detects_injected_causes_and_ignores_noise(spark):
    df = spark.range(20_000).selectExpr(
        "id",
        "nullif(id % 10, 0) AS branch",
        "id % 7 AS ccy",
        """array_compact(array(
            IF(branch IS NULL OR (branch = 3 AND ccy = 2), 'planted', NULL),
            IF(pmod(hash(id), 20) = 0, 'noise', NULL))) AS failed""",
    )
    causes = (
        explain_failures(df, ["branch", "ccy"], "failed")
        .orderBy("cause_rank")
        .collect()
    )
    assert [(row.column_name, row.condition, row.failure_rate) for row in causes] == [
        ("planted", "branch IS NULL", 1.0),
        ("planted", "branch = '3' AND ccy = '2'", 1.0),
    ]
    assert sum(row.share_explained for row in causes) == pytest.approx(1.0)


def test_account_exception_causes_have_elevated_failure_rates(spark, exports):
    causes = exception_root_causes(spark, exports).collect()
    assert causes
    for row in causes:
        assert (
            row.failures <= row.records and row.failure_rate >= 2 * row.rate_elsewhere
        )
