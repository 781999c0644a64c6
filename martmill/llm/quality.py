"""Score document quality with weak supervision over noisy labeling rules.

Each rule votes good or bad, or abstains. Expectation-maximisation (Dawid and Skene, 1979) estimates
each rule's vote probabilities on good and bad documents from the votes alone. The quality score is
the posterior probability that a document is good, so failing a single unreliable rule does not get
it filtered out. Fitting only needs a count per vote pattern, and there are at most
`3 ** len(rules)` patterns.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, get, lit, when

from martmill.llm.frames import materialize_to_scratch
from martmill.llm.text_signals import with_text_signals

BAD, ABSTAIN, GOOD = range(3)

_MAX_RULES = 12
_MIN_WORDS = 20
_MAX_REPEAT_PERCENT = 30

# Prior probabilities of a bad, abstain and good vote, on bad documents (row 0) and good documents
# (row 1). The prior prevents label switching, and stops the model from splitting a clean corpus on
# an irrelevant feature.
_PRIOR_VOTE_PROBS = np.array([[0.35, 0.25, 0.40], [0.01, 0.19, 0.80]])
_PRIOR_CLASS_PROBS = np.array([0.15, 0.85])
# The prior's weight is this fraction of the corpus size plus a fixed pseudo-count.
_PRIOR_WEIGHT_FRACTION = 0.01
_PRIOR_PSEUDO_COUNT = 20
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelingRule:
    """Two SQL predicates over a document's columns and signals. Abstains if neither is true."""

    bad: str
    good: str

    def vote(self) -> Column:
        """Return `BAD`, `GOOD` or `ABSTAIN`. A null predicate is treated as false."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = {
    "symbols": LabelingRule("n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    "letters": LabelingRule(
        "n_letter_words < 0.7 * n_words", "n_letter_words > 0.95 * n_words"
    ),
    "word_length": LabelingRule(
        "word_chars < 2.5 * n_words OR word_chars > 12 * n_words",
        "word_chars > 3.5 * n_words AND word_chars < 7.5 * n_words",
    ),
    "shouting": LabelingRule(
        "n_upper_words > 0.3 * n_words", "n_upper_words < 0.05 * n_words"
    ),
    "mark_runs": LabelingRule(
        "n_mark_run_words > 0.15 * n_words", "n_mark_run_words < 0.02 * n_words"
    ),
    "stop_words": LabelingRule(
        "n_words >= 20 AND n_stop_words < 0.03 * n_words",
        "n_stop_words > 0.1 * n_words",
    ),
    "stutter": LabelingRule(
        "n_stutter_words > 0.2 * n_words", "n_stutter_words < 0.06 * n_words"
    ),
    # By Heaps' law, the vocabulary of prose grows as a power of its length.
    "variety": LabelingRule(
        "n_distinct_words < 1.2 * pow(n_words, 0.7) - 2",
        "n_distinct_words > 2 * pow(n_words, 0.7)",
    ),
    "repeated_lines": LabelingRule(
        "n_dup_lines > 0.4 * n_lines", "n_dup_lines < 0.2 * n_lines"
    ),
    "repeated_passages": LabelingRule(
        "n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.2 * n_words"
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """Fitted class probabilities (bad, good) and conditional `vote_shares[rule, class, vote]`."""

    rules: Mapping[str, LabelingRule]
    class_shares: np.ndarray
    vote_shares: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each rule, excluding abstentions."""
        joint = self.vote_shares * self.class_shares[:, None]
        correct = joint[:, 0, BAD] + joint[:, 1, GOOD]
        incorrect = joint[:, 0, GOOD] + joint[:, 1, BAD]
        return dict(zip(self.rules, (correct / (correct + incorrect)).tolist()))

    def quality(self) -> Column:
        """Return the posterior probability that a document is good, given the rule votes."""
        log_odds = lit(float(np.log(self.class_shares[1] / self.class_shares[0])))
        for rule, (probs_given_bad, probs_given_good) in zip(
            self.rules.values(), self.vote_shares
        ):
            log_odds += get(
                lit(np.log(probs_given_good / probs_given_bad).tolist()), rule.vote()
            )
        return 1 / (1 + exp(-log_odds))


def score_quality(
    docs: DataFrame,
    rules: Mapping[str, LabelingRule] = RULES,
    threshold: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """Add the text signals, `base_failed`, a `quality` score from 0 to 1, and a `kept` flag.

    A document fails the base check if it has fewer than 20 words, or if more than 30% of its words
    are in repeated passages. It is kept if it passes and its quality is at least `threshold`. The
    signals are materialized once to the shared scratch folder. If `keep_text` is false, `text` is
    dropped from both that table and the result.

    Requires a `text` column and returns one row per input row. Null or empty text fails the base
    check. Duplicate rows each count when fitting. Existing columns with the same names as the
    output columns are overwritten.
    """
    signals = with_text_signals(docs)
    signals = materialize_to_scratch(signals if keep_text else signals.drop("text"))
    too_short = col("n_words") < _MIN_WORDS
    too_repetitive = 100 * col("n_repeat_words") > _MAX_REPEAT_PERCENT * col("n_words")
    quality = fit_label_model(signals, rules).quality()
    scored = signals.withColumns(
        {"base_failed": too_short | too_repetitive, "quality": quality}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def fit_label_model(
    signals: DataFrame, rules: Mapping[str, LabelingRule] = RULES
) -> LabelModel:
    """Estimate each rule's per-class vote probabilities with EM, using all rows and no labels."""
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"Give 1 to {_MAX_RULES} rules, not {len(rules)}")
    vote_pattern = array(*[rule.vote() for rule in rules.values()])
    pattern_counts = sorted(
        signals.groupBy(vote_pattern.alias("votes")).count().collect()
    )
    votes = np.array([votes for votes, _ in pattern_counts], int).reshape(
        -1, len(rules)
    )
    one_hot_votes = np.eye(3)[votes]
    counts = np.array([count for _, count in pattern_counts], float)
    prior_weight = _PRIOR_PSEUDO_COUNT + _PRIOR_WEIGHT_FRACTION * counts.sum()

    class_probs = _PRIOR_CLASS_PROBS
    vote_probs = np.tile(_PRIOR_VOTE_PROBS, (len(rules), 1, 1))
    for _ in range(_MAX_ITERATIONS):
        joint = class_probs * np.exp(
            np.einsum("prv,rcv->pc", one_hot_votes, np.log(vote_probs))
        )
        expected_class_counts = (
            counts[:, None] * joint / joint.sum(axis=1, keepdims=True)
        )
        prev_vote_probs = vote_probs
        class_probs = _normalize_counts(
            expected_class_counts.sum(axis=0) + prior_weight * _PRIOR_CLASS_PROBS
        )
        expected_vote_counts = np.einsum(
            "pc,prv->rcv", expected_class_counts, one_hot_votes
        )
        vote_probs = _normalize_counts(
            expected_vote_counts + prior_weight * _PRIOR_VOTE_PROBS
        )
        if np.abs(vote_probs - prev_vote_probs).max() < 1e-9:
            break
    return LabelModel(rules, class_probs, vote_probs)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
