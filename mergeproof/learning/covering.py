"""Sequential covering: greedily select one column's root causes from per-condition counts.

Runs inside an executor task on counts pre-aggregated by Spark. After selecting a cause, the task
must subtract its records from all other counts before continuing. The task only has the cells for
the candidates it requested, so any other cause is marked ``pending`` for Spark to subtract.
"""

import sys
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Thousands of conditions are tested, so strict thresholds are needed to limit false positives.
MIN_LOG_LIKELIHOOD_RATIO = 15.0
MIN_LIFT = 2.0
# Complexity penalty: the score gain required to justify a second attribute in a condition.
_TERM_PENALTY = 5.0
# Other values of the selected attribute are included if they reach this fraction of the
# top-scoring value's failure rate.
_SIBLING_RATE = 0.8
# Prefetch cells for conditions that reach this fraction of both thresholds, since they may soon
# qualify. This only affects performance, not results.
_CANDIDATE_SCORE_RATIO = 0.75

_COUNT_COLUMNS = ("failures", "records")
_UPDATED_COLUMNS = (
    *_COUNT_COLUMNS,
    "remaining",
    "population",
    "cause_rank",
    "rate_elsewhere",
)


def select_root_causes(
    conditions: pa.Table, cells: pa.Table, width: int, max_cells: int
) -> pa.Table:
    """Return ``conditions`` with ``cause_rank`` set for as many new causes as ``cells`` allows.

    ``cells`` holds every cell matching a ``wanted`` condition, each with ``width`` terms. The
    conditions requested for the next iteration cover at most ``max_cells`` cells in total. Once
    no significant condition remains, only the selected causes are returned.
    """
    conditions = conditions.sort_by([("first", "ascending"), ("second", "ascending")])
    cells = cells.take(np.unique(cells["cell"].to_numpy(), return_index=True)[1])
    vocabulary = pa.chunked_array(
        conditions["first"].chunks + conditions["second"].chunks
    )
    vocabulary = vocabulary.unique().sort()
    first, second, terms = (
        pc.index_in(values, vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
        .astype(np.int64)
        for values in (
            conditions["first"],
            conditions["second"],
            pc.list_flatten(cells["terms"]),
        )
    )
    terms, keys = terms.reshape(-1, width).T.copy(), first << 32 | second
    attribute, n_cells, is_requested = (
        conditions[name].to_numpy() for name in ("attribute", "n", "wanted")
    )
    family_ids = np.where(first == second, attribute, width + np.arange(len(keys)))
    cell_counts = {name: cells[name].to_numpy() for name in _COUNT_COLUMNS}
    state = {name: conditions[name].to_numpy().copy() for name in _UPDATED_COLUMNS}
    failures, records, total_failures, total_records, rank, baseline_rates = (
        state.values()
    )
    state |= {name: np.zeros(len(keys), bool) for name in ("pending", "wanted")}
    is_uncovered = np.ones(len(cells), bool)

    def cover_cells(cause: int) -> np.ndarray:
        cell_idx = np.flatnonzero(
            is_uncovered & (terms[attribute[cause]] == first[cause])
        )
        cell_idx = cell_idx[(terms[:, cell_idx] == second[cause]).any(axis=0)]
        is_uncovered[cell_idx] = False
        return cell_idx

    def subtract_cell_counts(cell_idx: np.ndarray) -> None:
        for left_terms, right_terms in combinations_with_replacement(
            terms[:, cell_idx], 2
        ):
            pair_keys = left_terms << 32 | right_terms
            condition_idx = np.searchsorted(keys, pair_keys) % len(keys)
            update_mask = (keys[condition_idx] == pair_keys) & (
                rank[condition_idx] == 0
            )
            for name, values in cell_counts.items():
                np.subtract.at(
                    state[name],
                    condition_idx[update_mask],
                    values[cell_idx[update_mask]],
                )

    def build_result(mask: np.ndarray) -> pa.Table:
        columns = {
            name: state.get(name, conditions[name]) for name in conditions.column_names
        }
        return pa.table(columns).filter(mask)

    for cause in np.flatnonzero(rank):
        cover_cells(cause)
    while True:
        active_idx = np.flatnonzero((rank == 0) & (failures > 0))
        counts = (
            failures[active_idx],
            records[active_idx],
            total_failures[0],
            total_records[0],
        )
        scores = _log_likelihood_ratio(*counts) - _TERM_PENALTY * (
            first[active_idx] != second[active_idx]
        )
        best_idx, baseline_rate = _select_best_family(
            family_ids[active_idx], scores, *counts
        )
        causes = active_idx[best_idx]
        if not len(causes):
            return build_result(rank > 0)
        rank[causes] = rank.max() + 1 + np.arange(len(causes))
        baseline_rates[causes] = baseline_rate
        total_failures -= failures[causes].sum()
        total_records -= records[causes].sum()
        if not is_requested[causes].all():
            break
        subtract_cell_counts(np.concatenate([cover_cells(cause) for cause in causes]))

    candidates = active_idx[_select_candidates(scores, *counts)]
    candidates = candidates[
        (rank[candidates] == 0) & (n_cells[candidates] <= max_cells)
    ]
    state["wanted"][candidates[np.cumsum(n_cells[candidates]) <= max_cells]] = True
    state["pending"][causes] = True
    return build_result(failures > 0)


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise. A zero denominator yields NaN, which fails every threshold check."""
    return numerator / np.where(denominator == 0, np.nan, denominator)


def _log_likelihood(failures: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Compute the log-likelihood of a group's failures under its observed failure rate."""
    return sum(
        n * np.log(np.where(n > 0, _share(n, total), 1))
        for n in (failures, total - failures)
    )


def _log_likelihood_ratio(
    failures: np.ndarray, records: np.ndarray, total_failures: int, total_records: int
):
    """Compute the log-likelihood ratio of a condition-specific failure rate vs. a pooled rate."""
    complement_ll = _log_likelihood(total_failures - failures, total_records - records)
    return (
        _log_likelihood(failures, records)
        + complement_ll
        - _log_likelihood(total_failures, total_records)
    )


def _rank_by_score(scores: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(mask)[np.argsort(-scores[mask], kind="stable")]


def _select_candidates(
    scores: np.ndarray,
    failures: np.ndarray,
    records: np.ndarray,
    total_failures: int,
    total_records: int,
) -> np.ndarray:
    """Return the indices of conditions likely to be selected next, highest score first."""
    baseline_rate = _share(total_failures - failures, total_records - records)
    has_lift = failures / records >= _CANDIDATE_SCORE_RATIO * MIN_LIFT * baseline_rate
    return _rank_by_score(
        scores, has_lift & (scores >= _CANDIDATE_SCORE_RATIO * MIN_LOG_LIKELIHOOD_RATIO)
    )


def _select_best_family(
    family_ids: np.ndarray,
    scores: np.ndarray,
    failures: np.ndarray,
    records: np.ndarray,
    total_failures: int,
    total_records: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and baseline rate of the top-scoring family with sufficient lift.

    The baseline is the failure rate outside the family. Each two-term condition is its own family.
    Values of one attribute form a family if their failure rates are close to the top-scoring
    value's, because evaluated separately each would inflate the others' baseline.
    """
    rate = failures / records
    is_significant = (scores >= MIN_LOG_LIKELIHOOD_RATIO) & (
        rate > _share(total_failures - failures, total_records - records)
    )
    ascending_idx = np.flatnonzero(is_significant)[
        np.argsort(scores[is_significant], kind="stable")
    ]
    reference_rate = np.zeros(family_ids.max(initial=0) + 1)
    reference_rate[family_ids[ascending_idx]] = rate[ascending_idx]
    is_member = is_significant & (rate >= _SIBLING_RATE * reference_rate[family_ids])
    family_failures, family_records = (
        np.bincount(family_ids, is_member * counts)[family_ids]
        for counts in (failures, records)
    )
    baseline_rate = _share(
        total_failures - family_failures, total_records - family_records
    )
    ranked_idx = _rank_by_score(scores, is_member & (rate >= MIN_LIFT * baseline_rate))
    best_idx = ranked_idx[family_ids[ranked_idx] == family_ids[ranked_idx[:1]]]
    return best_idx, baseline_rate[best_idx]
