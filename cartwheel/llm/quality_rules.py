"""Quality filtering by weak supervision, using native Spark expressions.

Each rule is a labelling function that votes good or bad, or abstains. Expectation-maximisation
estimates each rule's accuracy from the agreement between rules (Dawid and Skene, 1979), and
documents are filtered on their posterior probability of being good. A table with many digits can
therefore fail one rule and still be kept, which an all-must-pass filter would not allow.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.corpus import (
    indexes,
    let,
    stored,
    unwrap_source,
    extract_words,
    wrap_source,
)

Votes = tuple[int, ...]

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *("the", "of", "and", "to", "in", "a", "is", "that", "with", "for"),
    *("der", "die", "und", "den", "von", "zu", "das", "mit"),
    *("de", "la", "le", "et", "les", "des", "un", "du"),
    *("el", "que", "y", "en", "los", "del"),
)

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Priors, each with a pseudo-count of _PRIOR_DOCUMENTS documents. They determine which class is the
# good one, and prevent a clean corpus from being split into two classes.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.98
_PRIOR_ACCURACY_ON_BAD = 0.4
_PRIOR_DOCUMENTS = 20
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates on the ``add_text_metrics`` columns. The rule abstains if neither holds."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        vote_expr = F.when(F.expr(self.bad), BAD).when(F.expr(self.good), GOOD)
        return F.coalesce(F.when(F.col("n_words") > 0, vote_expr), F.lit(ABSTAIN))


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    Rule(
        "word_length",
        "word_chars / n_words NOT BETWEEN 3 AND 10",
        "word_chars / n_words BETWEEN 4 AND 7",
    ),
    Rule("letters", "n_letters < 0.8 * word_chars", "n_letters >= 0.9 * word_chars"),
    Rule("capitals", "n_capitals > 0.5 * n_letters", "n_capitals < 0.15 * n_letters"),
    Rule(
        "stop_words",
        "n_words >= 50 AND n_stop_words < 0.02 * n_words",
        "n_stop_words >= 0.06 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct < pow(n_words, 0.78)",
        "n_distinct >= pow(n_words, 0.85)",
    ),
    Rule("stutter", "n_stutters > 0.2 * n_words", "n_stutters < 0.1 * n_words"),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.3 * n_words",
        "n_repeat_words < 0.1 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines > 0.4 * n_lines",
        "n_lines > 1 AND n_dup_lines = 0",
    ),
    Rule(
        "line_ends", "n_ended_lines < 0.6 * n_lines", "n_ended_lines >= 0.95 * n_lines"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def prior(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return a vote's log-likelihood ratio of good to bad, or 0 for an abstention."""
        on_good = self.accuracy_on_good[rule_index]
        on_bad = self.accuracy_on_bad[rule_index]
        if vote == ABSTAIN:
            return 0.0
        return math.log(
            on_good / (1 - on_bad) if vote == GOOD else (1 - on_good) / on_bad
        )

    def posterior(self, votes: Sequence[int]) -> float:
        log_odds = self.prior() + sum(
            self.evidence(i, vote) for i, vote in enumerate(votes)
        )
        return (1 + math.tanh(log_odds / 2)) / 2

    def posterior_column(self, votes: Column) -> Column:
        log_odds = F.lit(self.prior())
        for rule_index in range(len(self.accuracy_on_good)):
            weights = [
                F.lit(self.evidence(rule_index, vote)) for vote in (BAD, ABSTAIN, GOOD)
            ]
            log_odds += F.array(*weights)[votes[rule_index] - BAD]
        return (1 + F.tanh(log_odds / 2)) / 2


def assess_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """Add text metrics, ``votes``, a ``quality`` probability and a ``kept`` flag to each document.

    Documents with fewer than 20 words, or with over 30% of their words in repeated phrases, are
    flagged ``base_failed`` and never kept. Null and empty texts are therefore rejected, with counts
    of 0 and all rules abstaining. Ids are ignored; duplicate rows get the same result and each
    contributes to the fit.

    The texts are read once and never shuffled. The model is fitted on all documents using the
    counts of their vote patterns, of which there are at most ``3 ** len(rules)``.
    """
    metrics_df = add_text_metrics(wrap_source(documents), F.col("source.text"))
    source = F.col("source") if keep_text else F.col("source").dropFields("text")
    votes = F.array(*(rule.vote() for rule in rules))
    votes_df = stored(
        metrics_df.select(source.alias("source"), *_COUNTS, votes.alias("votes"))
    )

    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    quality = fit_label_model(pattern_counts, len(rules)).posterior_column(
        F.col("votes")
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    rule_names = F.array(*(F.lit(rule.name) for rule in rules))
    return unwrap_source(
        votes_df,
        {
            **{name: F.col(name) for name in _COUNTS},
            "base_failed": base_failed,
            "kept": ~base_failed & (quality >= threshold),
            "quality": quality,
            "votes": F.map_from_arrays(rule_names, "votes"),
        },
    )


def fit_label_model(pattern_counts: Mapping[Votes, int], n_rules: int) -> LabelModel:
    """Fit a label model by expectation-maximisation on the document count of each vote pattern."""
    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        (_PRIOR_ACCURACY_ON_GOOD,) * n_rules,
        (_PRIOR_ACCURACY_ON_BAD,) * n_rules,
    )
    pattern_counts = dict(sorted(pattern_counts.items()))
    while True:
        good_weights = {
            votes: count * model.posterior(votes)
            for votes, count in pattern_counts.items()
        }
        bad_weights = {
            votes: count - good_weights[votes]
            for votes, count in pattern_counts.items()
        }
        new_model = LabelModel(
            _smoothed_rate(
                sum(good_weights.values()),
                sum(pattern_counts.values()),
                _PRIOR_GOOD_SHARE,
            ),
            tuple(
                _accuracy(good_weights, i, GOOD, _PRIOR_ACCURACY_ON_GOOD)
                for i in range(n_rules)
            ),
            tuple(
                _accuracy(bad_weights, i, BAD, _PRIOR_ACCURACY_ON_BAD)
                for i in range(n_rules)
            ),
        )
        if all(
            abs(new_model.posterior(v) - model.posterior(v)) < _CONVERGENCE_TOLERANCE
            for v in pattern_counts
        ):
            return new_model
        model = new_model


def _accuracy(
    weights: Mapping[Votes, float], rule_index: int, correct_vote: int, prior: float
) -> float:
    weighted_votes = [
        (votes[rule_index], weight)
        for votes, weight in weights.items()
        if votes[rule_index] != ABSTAIN
    ]
    correct_weight = sum(
        weight for vote, weight in weighted_votes if vote == correct_vote
    )
    return _smoothed_rate(
        correct_weight, sum(weight for _, weight in weighted_votes), prior
    )


def _smoothed_rate(successes: float, trials: float, prior: float) -> float:
    return (successes + prior * _PRIOR_DOCUMENTS) / (trials + _PRIOR_DOCUMENTS)


def add_text_metrics(df: DataFrame, text: Column) -> DataFrame:
    """Add the word, line and character counts available to rules, all as long columns."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    char_counts = F.struct(
        _count_characters(text, r"[#*$%&|<>]").alias("n_symbols"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{L}+", ""))).alias(
            "n_letters"
        ),
        _count_characters(text, r"\p{Lu}").alias("n_capitals"),
    )
    metric_structs = (
        let(extract_words(text), _word_counts),
        let(lines, _line_counts),
        char_counts,
    )
    metrics_df = df.select("*", F.inline(F.array(F.struct(*metric_structs))))
    metrics_df = metrics_df.select(*df.columns, "col1.*", "col2.*", "col3.*")
    metric_cols = metrics_df.columns[len(df.columns) :]
    return metrics_df.withColumns(
        {name: F.col(name).cast("long") for name in metric_cols}
    )


def _count_characters(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _count(values: Column, predicate: Callable) -> Column:
    return F.size(F.filter(values, predicate))


def _word_counts(words: Column) -> Column:
    return F.struct(
        F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        F.size(F.array_distinct(words)).alias("n_distinct"),
        _count(words, lambda word: word.isin(*STOP_WORDS)).alias("n_stop_words"),
        _count(words, lambda word, i: word == F.get(words, i - 1)).alias("n_stutters"),
        _repeated_words(words).alias("n_repeat_words"),
    )


def _line_counts(lines: Column) -> Column:
    return F.struct(
        F.size(lines).alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        _count(lines, _ends_a_sentence).alias("n_ended_lines"),
    )


def _ends_a_sentence(line: Column) -> Column:
    return F.right(F.rtrim(line), F.lit(3)).rlike(r"[.!?…。]\W{0,2}$")


def _repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    A hash check skips the many texts without repeats; the rest are counted exactly on their words.
    """
    starts = indexes(F.size(words) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["phrase"].isin(
                *(F.get(sorted_ngrams, i + step)["phrase"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        new_word_counts = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    def to_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    exact_count = let(
        let(F.sort_array(F.transform(starts, to_ngram_struct)), find_duplicate_starts),
        count_covered_words,
    )
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(starts), exact_count
    ).otherwise(0)
