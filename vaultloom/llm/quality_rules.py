"""Quality rules whose thresholds adapt to each language and source. No Python runs on executors.

Each signal is summarised in a sketch of logarithmic buckets (Masson et al., "DDSketch", 2019). A
sketch is a table of counts, so sketches of sources, shards or days merge by summation, and neither
partitioning nor retries change a threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.functions.sql import literal
from vaultloom.llm.frames import store, select_texts
from vaultloom.operators.skew import lookup_small

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
# Relative error bound of the sketch's quantiles. Values below _MIN_SKETCH_VALUE are clamped to it.
SKETCH_ACCURACY = 0.01
_MIN_SKETCH_VALUE = 1e-6
_SKETCH_GAMMA = (1 + SKETCH_ACCURACY) / (1 - SKETCH_ACCURACY)


@dataclass(frozen=True)
class Signal:
    """A ratio used to detect outliers among documents of the same language and source.

    Attributes:
        name: The name reported in ``failed_rules``.
        value: A SQL expression over the columns of :func:`compute_text_metrics`.
        min_spread: A lower bound on the interquartile range, for groups with little variation.
        two_sided: Whether low values fail too.
    """

    name: str
    value: str
    min_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "try_divide(word_chars, n_words)", 0.5, two_sided=True),
    Signal("symbols", "try_divide(n_symbols, n_words)", 0.04),
    Signal("capitals", "try_divide(n_capitals, word_chars)", 0.1),
    Signal("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.12),
    Signal("repeated_words", "try_divide(n_repeat_words, n_words)", 0.09),
)


def apply_quality_rules(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_peers: int = 100,
) -> DataFrame:
    """Return the :func:`compute_text_metrics` columns for every row, plus ``failed_rules`` and ``kept``.

    A document is kept unless it fails the base rule, or one of its signals is outside the bounds from
    :func:`compute_thresholds` for its language and source. Bounds are inclusive, so identical documents
    get the same result. A null ``lang`` or ``source`` is grouped like any other value. Duplicate rows
    are each counted, and null text has no words and fails the base rule.
    """
    metrics = store(compute_text_metrics(docs))
    thresholds = store(
        compute_thresholds(sketch(metrics, signals), signals, iqr_multiplier, min_peers)
        .groupBy(F.struct("lang", "source").alias("peers"))
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(signal, struct(low, high)))) AS limits"
            )
        )
    )
    checks_sql = ", ".join(
        f"IF({signal.value} NOT BETWEEN limits[{name}].low AND limits[{name}].high, {name}, NULL)"
        for signal in signals
        for name in [literal(signal.name)]
    )
    return (
        lookup_small(
            metrics.withColumn("peers", F.struct("lang", "source")),
            thresholds,
            ["peers"],
        )
        .selectExpr(
            *metrics.columns, f"array_join(array({checks_sql}), ',') AS failed_rules"
        )
        .withColumn("kept", F.expr("NOT base_failed AND failed_rules = ''"))
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the counts used by the quality rules.

    Words are separated by ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by an eight-word window
    that occurs more than once in the text. ``base_failed`` flags texts with fewer than 20 words, or
    with more than 30 percent of their words repeated.
    """
    # The inline() generator stops the optimiser from moving the splits into the lambdas that index their results.
    tokenized = select_texts(docs, "lang", "source").selectExpr(
        "*",
        r"""inline(array(struct(
            regexp_extract_all(text, r'\S+', 0) AS words,
            filter(split(text, '\n'), line -> line RLIKE r'\S') AS lines)))""",
    )
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_sql(),
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
    }
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return tokenized.selectExpr(
        "doc_id",
        "lang",
        "source",
        *(f"bigint({expr}) AS {name}" for name, expr in metric_exprs.items()),
    ).withColumn("base_failed", F.expr(base_failed_sql))


def sketch(metrics: DataFrame, signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """Count the documents that pass the base rule by ``lang``, ``source``, ``signal`` and ``bucket``."""
    stack_args = ", ".join(
        f"{literal(signal.name)}, double({signal.value})" for signal in signals
    )
    bucket = F.expr(
        f"int(ceil(ln(greatest(value, {_MIN_SKETCH_VALUE})) / {math.log(_SKETCH_GAMMA)}D)) AS bucket"
    )
    return (
        metrics.where("NOT base_failed")
        .selectExpr(
            "lang", "source", f"stack({len(signals)}, {stack_args}) AS (signal, value)"
        )
        .groupBy("lang", "source", "signal", bucket)
        .count()
    )


def compute_quartiles(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, and return the document count ``peers`` and the quartiles ``q1`` and ``q3``."""
    window = Window.partitionBy(*keys)
    bucket_value_sql = f"2 * pow({_SKETCH_GAMMA}D, bucket) / {_SKETCH_GAMMA + 1}D"
    return (
        sketches.groupBy(*keys, "bucket")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "seen": F.sum("count").over(window.orderBy("bucket")),
                "peers": F.sum("count").over(window),
            }
        )
        .groupBy(*keys, "peers")
        .agg(
            *(
                F.expr(
                    f"min({bucket_value_sql}) FILTER (WHERE 4 * seen >= {n} * peers) AS q{n}"
                )
                for n in (1, 3)
            )
        )
    )


def compute_thresholds(
    sketches: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_peers: int = 100,
) -> DataFrame:
    """Compute ``low`` and ``high`` per ``lang``, ``source`` and ``signal`` from any union of sketches.

    The bounds are ``iqr_multiplier`` interquartile ranges beyond the quartiles, so a source without
    outliers loses no documents. A source with fewer than ``min_peers`` documents in a language falls
    back to that language's quartiles, and a language with fewer falls back to the corpus quartiles.
    """

    def quartiles_by(alias: str, *keys: str) -> DataFrame:
        return compute_quartiles(keyed, [*keys, "signal"]).select(
            *keys, "signal", F.struct("peers", "q1", "q3").alias(alias)
        )

    # Wrap the language in a struct to make the join key null-safe.
    keyed = sketches.withColumn("language", F.struct("lang"))
    rules_sql = ", ".join(
        f"{literal(signal.name)}, struct({signal.min_spread}D AS spread, {literal(signal.two_sided)} AS both)"
        for signal in signals
    )
    margin_sql = f"{iqr_multiplier}D * greatest(chosen.q3 - chosen.q1, rule.spread)"
    return (
        quartiles_by("own", "language", "source")
        .join(quartiles_by("wider", "language"), ["language", "signal"])
        .join(quartiles_by("widest"), "signal")
        .selectExpr(
            "*",
            f"IF(own.peers >= {min_peers}, own, IF(wider.peers >= {min_peers}, wider, widest)) AS chosen",
            f"map({rules_sql})[signal] AS rule",
        )
        .selectExpr(
            "language.lang",
            "source",
            "signal",
            f"IF(rule.both, chosen.q1 - {margin_sql}, double('-inf')) AS low",
            f"chosen.q3 + {margin_sql} AS high",
        )
    )


def _repeated_word_count_sql() -> str:
    """Build SQL that counts the ``words`` covered by a repeated window.

    The sort is skipped when all window hashes are distinct, which is true of most texts.
    """
    window_words = ", ".join(f"words[start + {n}]" for n in range(REPEAT_WINDOW))
    starts = f"sequence(0, size(words) - {REPEAT_WINDOW})"
    windows = f"sort_array(transform({starts}, start -> struct(concat_ws(' ', {window_words}) AS text, start AS start)))"
    repeated_windows = _let_sql(
        "sorted",
        windows,
        "filter(sorted, (this, n) -> this.text IN (get(sorted, n - 1).text, get(sorted, n + 1).text))",
    )
    covered_counts = _let_sql(
        "starts",
        f"sort_array({repeated_windows}.start)",
        f"transform(starts, (this, n) -> least(get(starts, n + 1) - this, {REPEAT_WINDOW}))",
    )
    return f"""CASE
        WHEN size(words) <= {REPEAT_WINDOW} THEN 0
        WHEN size(array_distinct(transform({starts}, start -> xxhash64({window_words}))))
            > size(words) - {REPEAT_WINDOW} THEN 0
        ELSE aggregate({covered_counts}, 0, (sum, step) -> sum + step) END"""


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name`` in ``body``, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
