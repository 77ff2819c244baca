"""Score document quality with weak supervision, without labels.

Each rule votes good or bad, or abstains. Expectation-maximisation (Dawid and Skene, 1979) uses the agreement
between rules to estimate each rule's accuracy on good and on bad documents. Documents are then classified by
their posterior probability of being good, so one unreliable rule cannot override the others.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.text import let
from gaugeline.llm.corpus import WORD
from gaugeline.storage import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
# The model is fitted on the counts of distinct vote patterns, of which there are at most 3 ** MAX_RULES.
MAX_RULES = 12


class Rule(NamedTuple):
    """A labelling rule that votes bad if the SQL ``bad`` is true, else good if ``good`` is, else abstains."""

    name: str
    bad: str
    good: str


def _make_ratio_rule(
    name: str,
    part: str,
    total: str,
    good_below: float,
    bad_above: float,
    min_total: int,
) -> Rule:
    """Build a rule on the ratio of ``part`` to ``total`` that abstains if the total is below ``min_total``."""
    guard = f"{total} >= {min_total}"
    return Rule(
        name,
        f"{guard} AND {part} > {bad_above} * {total}",
        f"{guard} AND {part} < {good_below} * {total}",
    )


RULES = (
    _make_ratio_rule("symbols", "n_symbols", "n_words", 0.03, 0.1, 3),
    _make_ratio_rule("non_letters", "n_non_letters", "word_chars", 0.08, 0.12, 100),
    _make_ratio_rule("capitals", "n_capitals", "word_chars", 0.1, 0.4, 20),
    _make_ratio_rule("exclamations", "n_exclamations", "n_words", 0.03, 0.2, 5),
    _make_ratio_rule("malformed_words", "n_malformed_words", "n_words", 0.15, 0.3, 10),
    _make_ratio_rule("repeated_phrases", "n_repeat_words", "n_words", 0.2, 0.5, 20),
    _make_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.4, 4),
    _make_ratio_rule("unfinished_lines", "n_unfinished_lines", "n_lines", 0.35, 0.7, 3),
    Rule(
        "vocabulary",
        "n_words >= 50 AND n_distinct_words < 3 * sqrt(n_words)",
        "n_words >= 50 AND n_distinct_words > 5 * sqrt(n_words)",
    ),
    Rule(
        "word_length",
        "word_chars >= 50 AND word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words",
        "n_words >= 20 AND word_chars BETWEEN 3.5 * n_words AND 7.5 * n_words",
    ),
)


def _repeated_word_count_sql() -> str:
    """Return SQL that counts the ``words`` covered by a trigram that occurs more than once."""
    trigrams = """sort_array(transform(sequence(0, size(words) - 3),
        i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS phrase, i AS start)))"""
    is_duplicate = (
        "phrases[i] = get(phrases, i - 1) OR phrases[i] = get(phrases, i + 1)"
    )
    starts = let(
        "windows",
        trigrams,
        let(
            "phrases",
            "windows.phrase",
            f"filter(windows.start, (s, i) -> {is_duplicate})",
        ),
    )
    n_covered = f"size(array_distinct(flatten(transform({starts}, s -> array(s, s + 1, s + 2)))))"
    return f"IF(size(words) < 3, 0, {n_covered})"


_METRICS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _repeated_word_count_sql(),
    "n_lines": "size(lines)",
    "n_unfinished_lines": r"""size(filter(lines, line -> NOT right(line, 4) RLIKE r'[.!?…。]["”»)]?\s*$'))""",
    "n_distinct_words": "size(array_distinct(words))",
    # Words that do not end in a letter, a digit or a single ordinary punctuation mark.
    "n_malformed_words": r"""regexp_count(text, r'(?:[^\p{L}\s\p{M}\p{N}.,;:!?"”»)]|[,;:!?]{2})(?!\S)')""",
    "n_non_letters": r"regexp_count(text, r'[^\p{L}\s\p{M}]')",
    "n_capitals": r"regexp_count(text, r'\p{Lu}')",
    "n_exclamations": "octet_length(text) - octet_length(replace(text, '!'))",
}


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the metrics available to rules for each row. Null text is treated as empty."""
    metric_exprs = ", ".join(
        f"CAST({sql} AS BIGINT) AS {name}" for name, sql in _METRICS.items()
    )
    lines = rf"filter(split(text, '\n'), line -> line RLIKE {WORD})"
    metrics = let(
        "words",
        f"regexp_extract_all(text, {WORD}, 0)",
        let("lines", lines, f"struct({metric_exprs})"),
    )
    texts = docs.selectExpr("CAST(doc_id AS BIGINT)", "coalesce(text, '') AS text")
    return texts.selectExpr("doc_id", f"inline(array({metrics}))")


class LabelModel(NamedTuple):
    """The prior probability that a document is good, and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    @property
    def prior_log_odds(self) -> float:
        """The log-odds that a document is good when every rule abstains."""
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return the log-odds weight of each vote, per rule. Rules no better than chance get zero weight."""
        return [
            {
                GOOD: max(math.log(good / (1 - bad)), 0),
                ABSTAIN: 0,
                BAD: min(math.log((1 - good) / bad), 0),
            }
            for good, bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def posterior_sql(self) -> str:
        """Return SQL for the probability that a document is good, given its ``votes`` array."""
        terms = (
            f"CASE votes[{i}] WHEN {GOOD} THEN {weights[GOOD]}D WHEN {BAD} THEN {weights[BAD]}D ELSE 0 END"
            for i, weights in enumerate(self.evidence())
        )
        return f"1 / (1 + exp(-({self.prior_log_odds}D + {' + '.join(terms)})))"


# Priors for the model parameters, and their weight as a pseudo-count of documents.
_GOOD_SHARE = 0.8
_ACCURACY_ON_GOOD = 0.95
_ACCURACY_ON_BAD = 0.4
_BELIEF_WEIGHT = 10


def _smoothed_accuracy(n_correct: float, n_incorrect: float, prior: float) -> float:
    return (n_correct + prior * _BELIEF_WEIGHT) / (
        n_correct + n_incorrect + _BELIEF_WEIGHT
    )


def fit_label_model(
    votes_df: DataFrame, n_rules: int, max_steps: int = 200, tolerance: float = 1e-7
) -> LabelModel:
    """Estimate the rules' accuracies from the ``votes`` array column with expectation-maximisation.

    The likelihood depends only on the counts of distinct vote patterns, which are aggregated in Spark.
    Abstentions are assumed to carry no information about the document.
    """
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    model = LabelModel(
        _GOOD_SHARE, [_ACCURACY_ON_GOOD] * n_rules, [_ACCURACY_ON_BAD] * n_rules
    )
    for _ in range(max_steps):
        rule_weights, n_good, n_bad = model.evidence(), 0.0, 0.0
        votes_on_good, votes_on_bad = (
            [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in rule_weights]
            for _ in range(2)
        )
        for votes, n in pattern_counts:
            log_odds = model.prior_log_odds + sum(
                weights[vote] for weights, vote in zip(rule_weights, votes)
            )
            expected_good = n / (1 + math.exp(-log_odds))
            n_good = n_good + expected_good
            n_bad = n_bad + n - expected_good
            for i, vote in enumerate(votes):
                votes_on_good[i][vote] += expected_good
                votes_on_bad[i][vote] += n - expected_good
        prev_params = [
            model.good_share,
            *model.accuracy_on_good,
            *model.accuracy_on_bad,
        ]
        model = LabelModel(
            _smoothed_accuracy(n_good, n_bad, _GOOD_SHARE),
            [
                _smoothed_accuracy(counts[GOOD], counts[BAD], _ACCURACY_ON_GOOD)
                for counts in votes_on_good
            ],
            [
                _smoothed_accuracy(counts[BAD], counts[GOOD], _ACCURACY_ON_BAD)
                for counts in votes_on_bad
            ],
        )
        if (
            math.dist(
                prev_params,
                [model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad],
            )
            < tolerance
        ):
            break
    return model


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the ``compute_metrics`` columns plus ``objections``, ``quality_probability`` and ``is_good``.

    ``objections`` lists the rules that voted bad. The ``min_probability`` threshold is inclusive. Null, empty
    and blank texts have probability 0. Duplicate rows each count towards the fit and get the same result.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
    votes = (
        F.when(F.expr(rule.bad), BAD).when(F.expr(rule.good), GOOD).otherwise(ABSTAIN)
        for rule in rules
    )
    votes_df = materialize(compute_metrics(docs).withColumn("votes", F.array(*votes)))
    model = fit_label_model(votes_df.filter("n_words > 0"), len(rules))
    rule_names = F.array(*(F.lit(rule.name) for rule in rules))
    return (
        votes_df.withColumn(
            "objections", F.filter(rule_names, lambda _, i: F.get("votes", i) == BAD)
        )
        .withColumn(
            "quality_probability",
            F.expr(f"IF(n_words > 0, {model.posterior_sql()}, 0)"),
        )
        .withColumn("is_good", F.col("quality_probability") >= min_probability)
        .drop("votes")
    )
