"""Record linkage between source (data2) and target (data1) customers, trained on known matches.

Matching uses only names, birth dates, phones and addresses. Each candidate pair is encoded as a
vector of binary agreement features and scored with logistic regression.

Candidates must match on at least two of name, birth date, phone and street. Only the best match is
needed, so blocks are never expanded into all pairs. Target customers are blocked on each
combination of fields, and one representative is chosen per group, since it matches any source
record in that block on all of the blocking fields.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.operators.blocking import find_similar_texts
from mergeproof.operators.grouping import union_by_name
from mergeproof.operators.joins import (
    flag_matching,
    join_lookup,
    join_many,
    keep_matching,
)
from mergeproof.plans.migration import Inputs, Migration
from mergeproof.plans.rulebook import CUSTOMER, UNKNOWN_DATE, UNKNOWN_NUMBER
from mergeproof.session import run_concurrently
from mergeproof.sources.layout import repartition_if_needed
from mergeproof.sources.scratch import materialize

MIN_SCORE = 0.5
MAX_NAME_EDITS = 2

# Blocking keys combine identifying fields with increasingly specific location levels.
_IDENTIFYING_FIELDS = ("born", "phone", "street")
_LOCATION_LEVELS = ((), ("town",), ("town", "district"))

# Pairwise comparison features: name -> (SQL predicate, prior weight in log-odds).
MATCH_FEATURES = {
    "candidate": ("TRUE", -8.5),
    "name_equal": ("name_edits = 0", 1.0),
    "name_mistyped": (f"name_edits <= {MAX_NAME_EDITS}", 5.0),
    "name_different": (f"name_edits > {MAX_NAME_EDITS}", -2.0),
    "born_equal": ("ours.born = theirs.born", 5.0),
    "born_different": ("ours.born <> theirs.born", -1.0),
    "phone_equal": ("ours.phone = theirs.phone", 5.0),
    "street_equal": ("ours.street = theirs.street", 4.0),
    "town_equal": ("ours.town = theirs.town", 0.5),
    "district_equal": (
        "ours.town = theirs.town AND ours.district = theirs.district",
        0.5,
    ),
}
# L2 regularization toward the prior weights. A few dozen known matches outweigh the prior.
_PRIOR_STRENGTH = 0.1
_NEWTON_STEPS = 100

_NAME_EDIT_DISTANCE_SQL = "least(levenshtein(ours.name, theirs.name), levenshtein(ours.sorted, theirs.sorted))"


def _normalize_text_sql(expr: str) -> str:
    return rf"nullif(regexp_replace(upper({expr}), r'[^\p{{L}}\p{{N}}]', ''), '')"


def build_customer_profiles(customers_df: DataFrame) -> DataFrame:
    """Return ``customer_no``, a normalized ``profile`` struct, and profile and name hashes.

    Placeholder values are converted to null.
    """
    field_exprs = {
        "name": "nullif(array_join(words, ''), '')",
        "sorted": "nullif(array_join(sort_array(words), ' '), '')",
        "born": f"nullif(birth_date, DATE '{UNKNOWN_DATE}')",
        "phone": _normalize_text_sql(f"nullif(phone, '{UNKNOWN_NUMBER}')"),
        "street": _normalize_text_sql("address_line1"),
        "district": _normalize_text_sql("address_line2"),
        "town": _normalize_text_sql("address_line3"),
    }
    words_sql = r"array_remove(split(upper(full_name), r'[^\p{L}\p{M}\p{N}]+'), '')"
    profile_sql = ", ".join(f"{sql} AS {name}" for name, sql in field_exprs.items())
    tokenized_df = customers_df.filter("customer_no IS NOT NULL").selectExpr(
        "*", f"{words_sql} AS words"
    )
    return tokenized_df.selectExpr(
        "customer_no",
        f"struct({profile_sql}) AS profile",
        "xxhash64(CAST(profile AS STRING)) AS profile_id",
        "xxhash64(profile.name, profile.sorted) AS name_id",
    )


def _blocking_key_sql(fields: tuple[str, ...], *extra_exprs: str) -> str:
    """Build SQL that hashes profile fields into a blocking key, or null if any field is null."""
    field_exprs = [f"profile.{name}" for name in fields]
    not_null_sql = " AND ".join(f"{expr} IS NOT NULL" for expr in field_exprs)
    return f"IF({not_null_sql}, xxhash64('{' '.join(fields)}', {', '.join([*field_exprs, *extra_exprs])}), NULL)"


def _explode_blocking_keys(profiles_df: DataFrame, *name_columns: str) -> DataFrame:
    """Explode each profile to one row per ``block``: up to 21 with a name column, or 12 without."""
    keys = [
        _blocking_key_sql((*id_fields, *location_fields), *name_columns)
        for n_fields in range(2 - len(name_columns), len(_IDENTIFYING_FIELDS) + 1)
        for id_fields in combinations(_IDENTIFYING_FIELDS, n_fields)
        for location_fields in _LOCATION_LEVELS
    ]
    blocks_df = profiles_df.withColumn(
        "block", F.expr(f"explode(array({', '.join(keys)}))")
    )
    return blocks_df.filter("block IS NOT NULL")


def _find_similar_names(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Pair each source ``profile_id`` with the ``name_id`` of every similar target name.

    Only profiles that share an identifying field are compared.
    """
    variants_sql = ", ".join(
        f"struct({_blocking_key_sql((field,), repr(variant))} AS circle, profile.{variant} AS text)"
        for field in _IDENTIFYING_FIELDS
        for variant in ("name", "sorted")
    )
    name_variants = F.expr(f"inline(array({variants_sql}))")
    join_keys = ["circle", "text"]
    source_names_df = materialize(
        source_df.select("profile_id", name_variants).dropna()
    )
    target_names_df = materialize(
        target_df.select("name_id", name_variants).dropna().distinct()
    )
    distinct_name_dfs = [
        df.select(join_keys).distinct() for df in (source_names_df, target_names_df)
    ]
    pairs_df = materialize(
        find_similar_texts(*distinct_name_dfs, *join_keys, MAX_NAME_EDITS)
    )
    target_matches_df = join_many(
        pairs_df.withColumnRenamed("right_text", "text"), target_names_df, join_keys
    )
    matches_df = join_many(
        source_names_df,
        target_matches_df.selectExpr("circle", "left_text AS text", "name_id"),
        join_keys,
    )
    return matches_df.select("profile_id", "name_id").distinct()


def _generate_candidate_pairs(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Pair source profile IDs (``left``) with their blocks' target representatives (``right``)."""
    similar_names_df = materialize(_find_similar_names(source_df, target_df))
    source_variants_df = join_lookup(
        similar_names_df, source_df.drop("name_id"), "profile_id"
    )
    source_blocks_df = union_by_name(
        [
            _explode_blocking_keys(source_df),
            _explode_blocking_keys(source_variants_df, "name_id"),
        ]
    )
    matched_target_df = keep_matching(target_df, similar_names_df, "name_id")
    target_blocks_df = union_by_name(
        [
            _explode_blocking_keys(target_df),
            _explode_blocking_keys(matched_target_df, "name_id"),
        ]
    )
    # A null name or birth date is not a mismatch, so those profiles need their own representatives.
    grouped = target_blocks_df.groupBy(
        "block", F.isnull("profile.name"), F.isnull("profile.born")
    )
    representatives_df = grouped.agg(
        F.expr("min_by(profile_id, (data1_customer_no, profile_id)) AS first")
    )
    block_lookup_df = materialize(
        representatives_df.groupBy("block").agg(
            F.collect_list("first").alias("leaders")
        )
    )
    candidates_df = join_lookup(
        source_blocks_df.select("profile_id", "block"),
        block_lookup_df,
        "block",
        "inner",
    )
    return candidates_df.selectExpr(
        "profile_id AS left", "explode(leaders) AS right"
    ).distinct()


def build_candidate_features(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Compute match features for each source ``profile_id`` and candidate ``data1_customer_no``."""
    # Identical target profiles are indistinguishable, so deduplicate to the lowest customer number.
    grouped = target_df.groupBy("profile_id", "name_id", "profile")
    target_df = materialize(
        grouped.agg(F.min("customer_no").alias("data1_customer_no"))
    )
    source_df = materialize(source_df.drop("customer_no").distinct())
    pairs_df = materialize(_generate_candidate_pairs(source_df, target_df))
    left_df = source_df.selectExpr("profile_id AS left", "profile AS ours")
    right_df = target_df.selectExpr(
        "profile_id AS right", "profile AS theirs", "data1_customer_no"
    )
    joined_df = join_lookup(
        join_lookup(pairs_df, left_df, "left", "inner"), right_df, "right", "inner"
    )
    feature_exprs = [
        f"int(({predicate}) IS TRUE) AS {name}"
        for name, (predicate, _) in MATCH_FEATURES.items()
    ]
    return joined_df.withColumn(
        "name_edits", F.expr(_NAME_EDIT_DISTANCE_SQL)
    ).selectExpr("left AS profile_id", "data1_customer_no", *feature_exprs)


def fit_match_score(training_df: DataFrame) -> Column:
    """Fit a logistic regression on the ``is_match`` label and return a match probability column.

    The fit only needs example counts per feature vector, which Spark aggregates. At most
    ``2 ** len(MATCH_FEATURES)`` rows are collected, regardless of the training set size.
    """
    pattern_counts = (
        training_df.groupBy(*MATCH_FEATURES)
        .agg(F.count("*"), F.count_if("is_match"))
        .collect()
    )
    counts = np.array(sorted(pattern_counts), dtype=float).reshape(
        -1, len(MATCH_FEATURES) + 2
    )
    features = counts[:, :-2]
    n_pairs = counts[:, -2]
    n_matches = counts[:, -1]
    weights = prior = np.array([weight for _, weight in MATCH_FEATURES.values()])
    for _ in range(_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (
            n_matches - n_pairs * probability
        ) + _PRIOR_STRENGTH * (prior - weights)
        hessian = (features.T * n_pairs * probability * (1 - probability)) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        weights = weights + step / max(1.0, np.abs(step).max())
    log_odds = " + ".join(map("{} * {:e}".format, MATCH_FEATURES, weights))
    return F.expr(f"1 / (1 + exp(-({log_odds})))")


def link_customers(
    spark: SparkSession, inputs: Inputs, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the best-matching data1 customer, if any, for each data2 customer.

    ``known`` flags customers that are already mapped to a data1 customer number. These matches are
    the training labels for ``score``.
    """
    migration = Migration(spark, inputs)
    source_df, target_df, mapping_df = run_concurrently(
        spark,
        lambda: materialize(
            build_customer_profiles(repartition_if_needed(migration.source(CUSTOMER)))
        ),
        lambda: materialize(
            build_customer_profiles(
                repartition_if_needed(migration.table("data1_customer"))
            )
        ),
        migration.new_numbers,
    )
    pair_columns = ["customer_no", "data1_customer_no"]
    target_keys_df = target_df.selectExpr("customer_no AS data1_customer_no")
    known_matches_df, features_df = run_concurrently(
        spark,
        lambda: materialize(
            keep_matching(
                mapping_df.toDF(*pair_columns), target_keys_df, "data1_customer_no"
            )
        ),
        lambda: materialize(build_candidate_features(source_df, target_df)),
    )
    source_df = source_df.select("customer_no", "profile_id")
    labeled_df = keep_matching(source_df, known_matches_df, "customer_no").distinct()
    training_df = flag_matching(
        join_many(labeled_df, features_df, "profile_id"),
        known_matches_df,
        pair_columns,
        "is_match",
    )
    scored_df = features_df.withColumn("score", fit_match_score(training_df)).filter(
        F.col("score") >= min_score
    )
    best_match = F.expr("min(struct(-score AS doubt, data1_customer_no)) AS best")
    profile_matches_df = join_lookup(
        source_df, scored_df.groupBy("profile_id").agg(best_match), "profile_id"
    )
    customer_matches_df = profile_matches_df.groupBy("customer_no").agg(
        F.min("best").alias("best")
    )
    return flag_matching(
        customer_matches_df, known_matches_df, "customer_no", "known"
    ).selectExpr(
        "customer_no", "known", "best.data1_customer_no", "-best.doubt AS score"
    )
