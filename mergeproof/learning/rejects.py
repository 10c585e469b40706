"""Predict upload rejections from the pilot run, so at-risk accounts can be cleaned first."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.functions.conditions import all_not_null
from mergeproof.operators.grouping import count_by_key
from mergeproof.operators.joins import join_lookup
from mergeproof.plans.migration import Inputs, Migration
from mergeproof.plans.rulebook import (
    ACCOUNT,
    ACCOUNT_ADDRESS_COLUMNS,
    FORBIDDEN_CHARACTERS,
    PILOT_RUN,
)
from mergeproof.sources.layout import repartition_if_needed
from mergeproof.sources.scratch import materialize

_CATEGORICAL_COLUMNS = """
    branch_code account_type account_class acc_status record_stat ccy limit_ccy
    location_code country_code frozen
""".split()
_OPTIONAL_COLUMNS = [
    "cust_no",
    "clearing_ac_no",
    "passbook_no",
    "ac_open_date",
    "od_limit",
]
_TEXT_COLUMNS = ["ac_desc", *ACCOUNT_ADDRESS_COLUMNS]

# Model features as SQL expressions. Categorical codes are used as is; other columns contribute
# only derived features such as null flags, length and magnitude.
FEATURE_EXPRESSIONS = {
    **{name: name for name in _CATEGORICAL_COLUMNS},
    **{f"no {name}": f"{name} IS NULL" for name in _OPTIONAL_COLUMNS},
    "longest text": f"floor(log2(greatest({', '.join(f'length({name})' for name in _TEXT_COLUMNS)})))",
    "forbidden characters": f"concat_ws('', {', '.join(_TEXT_COLUMNS)}) RLIKE '[{FORBIDDEN_CHARACTERS}]'",
    "unreadable limit": "od_limit RLIKE '[^0-9., -]'",
    "balance sign": "sign(balance)",
    "balance digits": "floor(log10(abs(balance) + 1))",
}
_NUM_FEATURES = 2**14
_ITERATIONS = 25
# A uniform L2 penalty on unstandardized coefficients keeps rare categories from overfitting.
_REGULARIZATION_STRENGTH = 3.0


def _with_features(accounts: DataFrame) -> DataFrame:
    hashes_sql = ", ".join(
        f"hash('{name}', {expr})" for name, expr in FEATURE_EXPRESSIONS.items()
    )
    encoder = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES
    )
    return encoder.transform(accounts.selectExpr("*", f"array({hashes_sql}) AS traits"))


def _with_risk_score(accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``risk`` column, using the smoothed rejection rate if all labels are the same."""
    num_labelled, num_rejected = labels.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_rejected in (0, num_labelled):
        return accounts.withColumn(
            "risk", F.lit((num_rejected + 1) / (num_labelled + 2))
        )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARIZATION_STRENGTH / num_labelled,
        standardization=False,
        maxIter=_ITERATIONS,
    )
    model = estimator.fit(
        _with_features(join_lookup(accounts, labels, ACCOUNT.key, "inner"))
    )
    scored = model.setRawPredictionCol("").transform(_with_features(accounts))
    return scored.withColumn("risk", vector_to_array("probability")[1])


def score_accounts(accounts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return one row per account number, with its ``risk`` score and an ``in_training`` flag.

    The model is trained on the accounts in ``attempts``, a subset of the upload log. Rows with the
    same account number have sample weights that sum to 1, and their scores are averaged.
    """
    accounts = accounts.filter(all_not_null(ACCOUNT.key))
    attempts = attempts.withColumnRenamed("record_key", ACCOUNT.key)
    errors = attempts.filter("upload_status = 'E'")
    counts = count_by_key(
        ACCOUNT.key, copies=accounts, attempts=attempts, errors=errors
    )
    labels = materialize(
        counts.filter("copies > 0 AND attempts > 0").selectExpr(
            ACCOUNT.key, "double(errors > 0) AS label", "1 / copies AS weight"
        )
    )
    risk_scores = (
        _with_risk_score(accounts, labels)
        .groupBy(ACCOUNT.key)
        .agg(F.avg("risk").alias("risk"))
    )
    # Both sides have one row per account, so the join key can't be skewed.
    labelled = risk_scores.join(labels, ACCOUNT.key, "left")
    return labelled.selectExpr(ACCOUNT.key, "label IS NOT NULL AS in_training", "risk")


def predict_upload_rejects(
    spark: SparkSession, inputs: Inputs, pilot: str = PILOT_RUN
) -> DataFrame:
    """Predict the rejection risk of every data2 account, training only on the pilot run."""
    migration = Migration(spark, inputs)
    return score_accounts(
        repartition_if_needed(migration.source(ACCOUNT)),
        migration.uploads(ACCOUNT.name, pilot),
    )
