"""Document quality scoring with weak supervision.

Each rule votes good, votes bad, or abstains. No labels are needed: rule accuracies are estimated
from the agreement between rules, using expectation-maximisation (Dawid and Skene, 1979). Documents
are scored by their posterior probability of being good, so a single negative vote does not
necessarily filter one out.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from review_aspects.llm.expressions import let, extract_matches, total
from review_aspects.llm.runtime import select_id_and_text
from review_aspects.session import checkpoint

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12  # Caps the vote pattern table at 3 ** 12 rows
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRule:
    """Two SQL predicates on the columns of ``compute_text_metrics``. Abstains if neither holds."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


DEFAULT_RULES = (
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    QualityRule(
        "non_letters",
        "n_non_letters > 0.15 * word_chars",
        "n_non_letters < 0.08 * word_chars",
    ),
    QualityRule(
        "capitals", "n_capitals > 0.25 * word_chars", "n_capitals < 0.12 * word_chars"
    ),
    QualityRule(
        "exclamations",
        "n_exclamations > 0.2 * n_words",
        "n_exclamations < 0.05 * n_words",
    ),
    QualityRule(
        "odd_words", "n_odd_words > 0.2 * n_words", "n_odd_words < 0.05 * n_words"
    ),
    QualityRule(
        "function_words",
        "n_words >= 30 AND n_short_words < 0.1 * n_words",
        "n_short_words > 0.2 * n_words",
    ),
    QualityRule(
        "variety",
        "n_distinct_words < 2 * sqrt(n_words) - 1",
        "n_distinct_words > 3 * sqrt(n_words)",
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.1 * n_words",
    ),
    QualityRule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_lines > 1 AND n_dup_lines = 0",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and on bad documents."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    def prior(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio (good versus bad) for every possible vote."""
        return [
            {
                GOOD: math.log(good_accuracy / (1 - bad_accuracy)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good_accuracy) / bad_accuracy),
            }
            for good_accuracy, bad_accuracy in zip(
                self.right_on_good, self.right_on_bad, strict=True
            )
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given an array with one vote per rule."""
        log_odds = lit(self.prior())
        for rule_index, weights in enumerate(self.evidence()):
            log_odds += lit([weights[BAD], weights[ABSTAIN], weights[GOOD]])[
                votes[rule_index] - BAD
            ]
        return 1 / (1 + exp(-log_odds))


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's text metrics, ``base_failed``, ``kept``, ``quality`` and ``objections``.

    ``base_failed`` flags texts with fewer than ten words (including null and empty texts) or with
    over 20% of their words in repeated n-grams. Any other text is kept if its ``quality``, the
    posterior, is at least ``min_probability``. ``objections`` lists the rules that voted ``BAD``.
    Duplicate rows are each counted and returned. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    metrics_df = checkpoint(compute_text_metrics(docs))
    votes = array(*[rule.vote() for rule in rules])
    pattern_counts = {
        tuple(row[0]): row[1] for row in metrics_df.groupBy(votes).count().collect()
    }
    quality = fit_label_model(pattern_counts, len(rules)).posterior(votes)
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    failed_rules = array(*[when(rule.vote() == BAD, rule.name) for rule in rules])
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (quality >= min_probability),
            "quality": quality,
            "objections": array_compact(failed_rules),
        }
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and full-text counts without a shuffle. Words split on ASCII whitespace."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_short_words": regexp_count(text, lit(r"\s\p{L}{1,3}(?=[\s.,])")),
        # Words that end in two or more punctuation marks, or consist of a single one.
        "n_odd_words": regexp_count(text, lit(r"\p{Punct}(?<![^\s\p{Punct}].)(?!\S)")),
        "n_non_letters": regexp_count(text, lit(r"[^a-z\s\p{L}\p{M}]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_exclamations": regexp_count(text, lit("!")),
    }
    tokenized_df = select_id_and_text(docs).withColumns(
        {
            "words": extract_matches(text, _WORD_PATTERN),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    return tokenized_df.select(
        "doc_id", *[m.cast("bigint").alias(name) for name, m in metrics.items()]
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    num_rules: int,
    max_iterations: int = 200,
) -> LabelModel:
    """Fit a label model by expectation-maximisation on document counts per vote pattern.

    The fit is initialised from, and regularised towards, a prior in which most documents are good,
    rules rarely vote against good documents, and each rule detects half of the bad ones. The prior
    has a pseudo-count of 100 documents plus 1% of the corpus, so an entirely clean corpus is not
    split into two classes.
    """
    prior_model = LabelModel(0.9, (0.98,) * num_rules, (0.5,) * num_rules)
    pseudo_count = 100 + sum(pattern_counts.values()) / 100
    good_pseudo_count = pseudo_count * prior_model.good_share

    def estimate_accuracies(
        expected_counts: dict,
        correct_vote: int,
        prior_accuracies: Sequence[float],
        prior_weight: float,
    ) -> tuple:
        def count_votes(rule_index: int, *vote_values: int) -> float:
            return sum(
                num_docs
                for votes, num_docs in expected_counts.items()
                if votes[rule_index] in vote_values
            )

        return tuple(
            (
                count_votes(rule_index, correct_vote)
                + prior_weight * prior_accuracies[rule_index]
            )
            / (count_votes(rule_index, GOOD, BAD) + prior_weight)
            for rule_index in range(num_rules)
        )

    model = prior_model
    for _ in range(max_iterations):
        vote_weights, good_counts, bad_counts = model.evidence(), {}, {}
        for votes, num_docs in sorted(pattern_counts.items()):
            log_odds = model.prior() + sum(
                vote_weights[rule_index][vote] for rule_index, vote in enumerate(votes)
            )
            good_counts[votes] = num_docs / (1 + math.exp(-log_odds))
            bad_counts[votes] = num_docs - good_counts[votes]
        previous = model
        model = LabelModel(
            (sum(good_counts.values()) + good_pseudo_count)
            / (sum(pattern_counts.values()) + pseudo_count),
            estimate_accuracies(
                good_counts, GOOD, prior_model.right_on_good, good_pseudo_count
            ),
            estimate_accuracies(
                bad_counts,
                BAD,
                prior_model.right_on_bad,
                pseudo_count - good_pseudo_count,
            ),
        )
        if math.dist(model.right_on_bad, previous.right_on_bad) < 1e-9:
            break
    return model


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text."""
    starts = sequence(lit(0), size(words) - _REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                [get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        width = lit(_REPEAT_WINDOW)
        return total(
            transform(
                duplicate_starts,
                lambda start, i: least(get(duplicate_starts, i + 1) - start, width),
            )
        )

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    # If all hashes are distinct, no n-gram repeats, so most texts can skip the sort.
    hashes = array_distinct(
        transform(starts, lambda start: xxhash64(*get_ngram(start)))
    )
    return (
        when(size(words) <= _REPEAT_WINDOW, 0)
        .when(size(hashes) == size(words) - _REPEAT_WINDOW + 1, 0)
        .otherwise(
            let(
                let(
                    sort_array(transform(starts, build_ngram_struct)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )
