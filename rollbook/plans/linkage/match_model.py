"""An unsupervised Fellegi-Sunter model for pairs of person ids.

A pair is a match (the same individual), a household pair, or a non-match (unrelated persons).
Household pairs get their own class because relatives agree on last name, address and phone and
would otherwise be misclassified as duplicates.

Non-matches agree more often on frequent values, such as a common name or a residence hall address.
A term frequency adjustment raises their agreement probability accordingly for each pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log

from rollbook.functions.codes import fill_null, map_codes

# Agreement levels. Null means that a value is missing, which is not evidence for any class.
SAME, CLOSE, DIFFERENT = LEVELS = ("same", "close", "different")

# Initial estimates of each level's probability, for the match and household classes.
_INITIAL_PROBABILITIES = {
    "first_name": ((0.70, 0.25, 0.05), (0.02, 0.01, 0.97)),
    "last_name": ((0.65, 0.20, 0.15), (0.50, 0.01, 0.49)),
    "birth_date": ((0.90, 0.07, 0.03), (0.02, 0.01, 0.97)),
    "ssn": ((0.80, 0.10, 0.10), (0.002, 0.008, 0.99)),
    "mailbox": ((0.30, 0.001, 0.699), (0.01, 0.001, 0.989)),
    "phone": ((0.50, 0.001, 0.499), (0.50, 0.001, 0.499)),
    "home": ((0.50, 0.001, 0.499), (0.70, 0.001, 0.299)),
}
COMPARISON_FIELDS = tuple(_INITIAL_PROBABILITIES)

# The initial estimates act as a prior worth this many pairs, stabilizing the fit on small datasets.
_PRIOR_PSEUDOCOUNT = 5.0
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True, eq=False)
class MatchModel:
    """Model parameters for the match, household and non-match classes, in that order.

    Attributes:
        sizes: The expected number of pairs in each class.
        chances: The probability of each agreement level, indexed by class, field and level.
        persons: The total number of persons.
    """

    sizes: np.ndarray
    chances: np.ndarray
    persons: int

    def match_probability(self) -> Column:
        """Return a pair's match probability from its ``COMPARISON_FIELDS`` level columns."""
        return 1 / (
            1 + exp(self._log_odds(1)) + exp(self._log_odds(2) + self.commonness())
        )

    def commonness(self) -> Column:
        """Return the term frequency adjustment for a pair's shared values.

        This is the log of how much more likely than average a non-match is to agree on them.
        """
        baselines = self.chances[2, :, LEVELS.index(SAME)] * max(self.persons, 1)
        ratios = (
            (col(f"{f}_holders") - 2) / float(baseline)
            for f, baseline in zip(COMPARISON_FIELDS, baselines)
        )
        return sum(log(greatest(ratio, lit(1.0))) for ratio in ratios)

    def _log_odds(self, class_index: int) -> Column:
        """Return the log odds of the given class relative to the match class."""
        log_odds = lit(float(np.log(self.sizes[class_index] / self.sizes[0])))
        for field, log_ratios in zip(
            COMPARISON_FIELDS, np.log(self.chances[class_index] / self.chances[0])
        ):
            log_odds += fill_null(
                map_codes(field, dict(zip(LEVELS, log_ratios.tolist()))), 0.0
            )
        return log_odds


def fit(
    candidates: DataFrame, random_pairs: DataFrame, person_count: int
) -> MatchModel:
    """Fit the model by expectation-maximization (EM).

    Spark aggregates the pairs to a count per agreement pattern and rounded term frequency
    adjustment. There are at most 4 ** 7 patterns regardless of the number of pairs, so the
    iterations need no further pass over the data.

    Args:
        candidates: Agreement levels of the candidate pairs.
        random_pairs: Agreement levels of random pairs, used to estimate how often values agree by
            chance (the u probabilities).
        person_count: The total number of persons; nearly all possible pairs are non-matches.
    """
    patterns, counts, _ = _count_patterns(random_pairs, lit(0))
    u_probs = _normalize(np.einsum("pfl,p->fl", patterns, counts) + 0.5)
    initial_probs = np.array(list(_INITIAL_PROBABILITIES.values())).swapaxes(0, 1)
    level_probs = np.concatenate([initial_probs, u_probs[np.newaxis]])
    class_sizes = np.ones(len(level_probs))
    model = MatchModel(class_sizes, level_probs, person_count)
    patterns, counts, tf_adjustments = _count_patterns(candidates, model.commonness())
    class_sizes += [
        counts.sum() / 2,
        counts.sum() / 2,
        person_count * (person_count - 1) / 2,
    ]

    for _ in range(_MAX_ITERATIONS):
        joint = class_sizes * np.exp(
            np.einsum("pfl,cfl->pc", patterns, np.log(level_probs))
        )
        joint[:, 2] *= np.exp(tf_adjustments)
        expected_counts = (counts[:, np.newaxis] * _normalize(joint))[:, :2]
        updated_probs = _normalize(
            np.einsum("pfl,pc->cfl", patterns, expected_counts)
            + _PRIOR_PSEUDOCOUNT * initial_probs
        )
        max_delta = np.abs(updated_probs - level_probs[:2]).max()
        class_sizes[:2], level_probs[:2] = (
            expected_counts.sum(axis=0) + 1,
            updated_probs,
        )
        if max_delta < _TOLERANCE:
            break
    return model


def _count_patterns(pairs: DataFrame, tf_adjustment: Column) -> tuple[np.ndarray, ...]:
    """Return observed patterns (one-hot by field and level), counts and frequency adjustments."""
    pattern_counts = pairs.groupBy(
        *COMPARISON_FIELDS, F.round(tf_adjustment).alias("commonness")
    ).count()
    rows = sorted(pattern_counts.collect(), key=str)
    one_hot = [
        [[row[field] == level for level in LEVELS] for field in COMPARISON_FIELDS]
        for row in rows
    ]
    patterns = np.array(one_hot, dtype=float).reshape(
        -1, len(COMPARISON_FIELDS), len(LEVELS)
    )
    return patterns, *(
        np.array([row[c] for row in rows], float) for c in ("count", "commonness")
    )


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
