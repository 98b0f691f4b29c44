"""Quality rules with adaptive thresholds per language and source, using only DataFrame operations.

A fixed word-length or symbol threshold tuned for English prose rejects German or code. Instead,
each metric gets a quantile sketch per language and source, and a document is rejected if it is an
outlier within its group. A group of uniformly good documents has no rejections.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfcast.llm import sketches
from shelfcast.llm.frames import carried, let, store, unpack_passthrough_columns
from shelfcast.operators.lookup import Lookup, attach

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
GROUP = ("lang", "source")

# Fixed base checks: documents that fail these are rejected however low-quality their source is.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityRule:
    """A metric, defined as a SQL expression over the count columns, and its outlier tolerance.

    The baseline range lies between two quantiles. It is extended on each side by ``reach`` times
    its width, and by at least ``margin``, which matters when the metric barely varies in a group.
    """

    name: str
    measure: str
    margin: float
    two_sided: bool = False
    reach: float = 3.0


QUALITY_RULES = (
    QualityRule(
        "word_length", "try_divide(word_chars, n_words)", margin=2.0, two_sided=True
    ),
    QualityRule("symbols_per_word", "try_divide(n_symbols, n_words)", margin=0.1),
    QualityRule("duplicate_line_share", "try_divide(n_dup_lines, n_lines)", margin=0.3),
    QualityRule(
        "repeated_word_share", "try_divide(n_repeat_words, n_words)", margin=0.15
    ),
)
BASELINE_QUANTILES = {"usual_low": 0.15, "usual_high": 0.85}


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_group_size: int = 100,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, ``broken_rules`` (failed rule names) and ``kept``.

    A (language, source) group with fewer than ``min_group_size`` documents passing the base checks
    falls back to language-level thresholds, and a rare language to corpus-level thresholds.
    Thresholds are inclusive.

    Null or empty text has no words and fails the base checks. Long texts are not truncated. A null
    language or source forms its own group. Ids are ignored, and duplicate rows are each counted.
    Columns in ``keep`` (default: all) pass through unless they collide with an output column. Empty
    input returns an empty result.
    """
    counts = text_counts(col("text")).alias("counts")
    counts_df = store(documents.select(carried(documents, keep), *GROUP, counts))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    flagged_df = counts_df.select("*", "counts.*").withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )
    sketches_df = build_metric_sketches(flagged_df.filter(~col("base_failed")), rules)
    limits_lookup = Lookup.of(
        compute_adaptive_limits(sketches_df, rules, min_group_size), *GROUP
    )

    violations = [
        when(~expr(rule.measure).between(*_rule_limits(rule)), rule.name)
        for rule in rules
    ]
    evaluated_df = attach(flagged_df, [limits_lookup], identity="counts").withColumn(
        "broken_rules", array_compact(array(*violations))
    )
    passes_checks = ~col("base_failed") & (size("broken_rules") == 0)
    return unpack_passthrough_columns(
        evaluated_df.withColumn("kept", passes_checks),
        *COUNT_COLUMNS,
        "base_failed",
        "broken_rules",
        "kept",
    )


def filter_documents(
    documents: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their count columns."""
    evaluated_df = evaluate_quality(documents, rules)
    return evaluated_df.filter("kept").drop("base_failed", "broken_rules", "kept")


def build_metric_sketches(
    counts_df: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Build a sketch per language, source and rule. Sketches of separate batches can be unioned."""
    metrics = [
        struct(
            lit(rule.name).alias("rule"),
            expr(rule.measure).cast("double").alias("value"),
        )
        for rule in rules
    ]
    unpivoted_df = counts_df.select(*GROUP, inline(array(*metrics)))
    return sketches.sketch(unpivoted_df, [*GROUP, "rule"], "value")


def compute_adaptive_limits(
    sketches_df: DataFrame, rules: Sequence[QualityRule], min_group_size: int
) -> DataFrame:
    """Return one row per language and source, with a ``limits`` map from rule to [lower, upper]."""
    sketches_df = store(sketches_df)

    def compute_baselines(keys: Sequence[str]) -> DataFrame:
        group_keys = [*keys, "rule"]
        quantiles_df = sketches.quantiles(
            sketches.merge(sketches_df, group_keys), group_keys, BASELINE_QUANTILES
        )
        has_enough_samples = col("count") >= (min_group_size if keys else 0)
        baseline = when(has_enough_samples, struct(*BASELINE_QUANTILES))
        return quantiles_df.select(*group_keys, baseline.alias(f"usual_{len(keys)}"))

    fallback_lookups = [
        Lookup.of(compute_baselines(keys), *keys, "rule") for keys in (GROUP[:1], ())
    ]
    baseline = coalesce("usual_2", "usual_1", "usual_0")
    low = baseline["usual_low"]
    high = baseline["usual_high"]

    def build_limits(rule: QualityRule) -> Column:
        tolerance = greatest(rule.reach * (high - low), lit(rule.margin))
        bounds = array(
            low - tolerance if rule.two_sided else lit(0.0), high + tolerance
        )
        return when(col("rule") == rule.name, bounds)

    map_entry = struct("rule", coalesce(*map(build_limits, rules)))
    grouped = attach(
        compute_baselines(GROUP), fallback_lookups, identity="source"
    ).groupBy(*GROUP)
    return grouped.agg(map_from_entries(collect_list(map_entry)).alias("limits"))


def text_counts(text: Column) -> Column:
    """Return a struct of ``COUNT_COLUMNS``, splitting words on ASCII whitespace and lines on LF.

    ``word_chars`` counts code points. Blank lines are ignored, and ``n_dup_lines`` counts lines
    equal to an earlier one. ``n_repeat_words`` counts words in 5-grams repeated within the text.
    """
    text = coalesce(text, lit(""))

    def build_counts(words_and_lines: Column) -> Column:
        words = words_and_lines[0]
        lines = words_and_lines[1]
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(f"[{SYMBOLS}]")),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(words),
            size(lines),
        )
        return struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, values)
            ]
        )

    words = array_remove(split(regexp_replace(text, r"[\t-\r]", " "), " "), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return let(array(words, lines), build_counts)


def _rule_limits(rule: QualityRule) -> tuple[Column, Column]:
    limits = col("limits")[rule.name]
    return limits[0], limits[1]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows, skipping the sort if there are no repeats."""

    def count_from_windows(windows: Column) -> Column:
        indexed_windows = transform(
            windows, lambda window, pos: struct(window.alias("run"), pos.alias("at"))
        )
        starts = let(sort_array(indexed_windows), _repeated_window_starts)
        all_distinct = size(array_distinct(windows)) == size(windows)
        return when(all_distinct, 0).otherwise(let(starts, _count_covered_words))

    window_starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    windows = transform(
        window_starts, lambda pos: concat_ws(" ", F.slice(words, pos, REPEAT_WINDOW))
    )
    return when(
        size(words) > REPEAT_WINDOW, let(windows, count_from_windows)
    ).otherwise(0)


def _repeated_window_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(ordered, index - 1)
        next_window = get(ordered, index + 1)
        return (window["run"] == prev_window["run"]) | (
            window["run"] == next_window["run"]
        )

    return sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    covered_lengths = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(covered_lengths, lit(0), lambda acc, x: acc + x)
