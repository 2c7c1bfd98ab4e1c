"""Quality rules: text statistics, two fixed checks and a learned decision list, all in built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from reviewlens.llm.decision_list import (
    MAX_CONDITIONS,
    MAX_RULES,
    DecisionList,
    learn_decision_list,
)
from reviewlens.llm.labels import MAX_EXAMPLES, sample_labelled_documents
from reviewlens.llm.tasks import sanitise_text

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# The features that rules may test besides the number of words, each as a numerator and a denominator.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}
FEATURES = ("n_words", *_RATIOS)


def compute_text_statistics(rows: DataFrame, *carried: Column | str) -> DataFrame:
    """The ``carried`` columns, then the counts of each whole ``text``, the ``FEATURES`` and ``base_failed``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, and ``n_repeat_words`` the words inside
    windows of eight that occur more than once. A null text is empty, and a share of nothing is 0.
    """
    text = col("text")
    texts = rows.select(
        struct(*carried).alias("carried"), sanitise_text(text).alias("text")
    )
    parts = {
        "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
        "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    # Behind a generator the counts are computed once, however many filters and rules refer to them.
    counted = _with_window_hashes(texts.withColumns(parts)).select(
        "carried.*", inline(array(_build_counts_struct()))
    )
    ratios = {
        name: col(part) / greatest(whole, lit(1))
        for name, (part, whole) in _RATIOS.items()
    }
    words = col("n_words")
    base_failed = (words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * words
    )
    return counted.withColumns({**ratios, "base_failed": base_failed})


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    max_rules: int = MAX_RULES,
    max_conditions: int = MAX_CONDITIONS,
) -> DecisionList:
    """Learn which texts have ``quality`` 0 in ``labels`` although they pass the fixed checks.

    At most ``max_examples`` labelled documents are used. Without usable labels there are no rules.
    """
    sample = sample_labelled_documents(documents, labels, "quality", max_examples)
    examples = compute_text_statistics(sample, "label").filter(~col("base_failed"))
    is_bad = col("label") == 0
    return learn_decision_list(
        examples, FEATURES, is_bad, max_rules=max_rules, max_conditions=max_conditions
    )


def evaluate_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """For every row of ``documents``: ``doc_id``, its statistics, the first ``rule`` it meets, and ``kept``.

    Each row is judged by its own whole text, so null and repeated ids need no care. Null and empty texts fail the
    fixed checks. Other columns are ignored, and an empty table gives an empty result. Nothing is shuffled.
    """
    return _with_verdict(compute_text_statistics(documents, "doc_id"), rules)


def drop_low_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns whatever their names."""
    return (
        _with_verdict(
            compute_text_statistics(documents, struct("*").alias("row")), rules
        )
        .filter("kept")
        .select("row.*")
    )


def _with_verdict(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    matched = statistics.withColumn("rule", rules.first_match())
    return matched.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def _with_window_hashes(rows: DataFrame) -> DataFrame:
    """Add ``windows``, a 64-bit hash for every run of ``REPEAT_WINDOW`` words, and in order those that are ``single``.

    Runs are doubled in length step by step. Each array is a column of its own, so that it is computed once.
    """
    windows = col("windows")
    ordered = col("ordered")
    size = 1
    rows = rows.withColumn("windows", col("words"))
    while step := min(size, REPEAT_WINDOW - size):
        count = greatest(F.size(windows) - step, lit(0))
        halves = F.slice(windows, 1, count), F.slice(windows, 1 + step, count)
        rows = rows.withColumn(
            "windows", zip_with(*halves, lambda a, b: xxhash64(a, b))
        )
        size = size + step
    repeated = F.filter(
        ordered, lambda window, place: window == get(ordered, place - 1)
    )
    has_repeats = F.size(array_distinct(windows)) < F.size(windows)
    rows = rows.withColumn(
        "ordered", when(has_repeats, sort_array(windows)).otherwise(array())
    )
    return rows.withColumn("single", array_except(windows, repeated))


def _count_words_in_repeats() -> Column:
    """How many words the repeated windows cover, from one walk along all windows and the single ones."""
    windows = col("windows")
    single = col("single")

    def state(passed: Column, uncovered: Column, covered: Column) -> Column:
        return struct(
            passed.alias("passed"),
            uncovered.alias("uncovered"),
            covered.alias("covered"),
        )

    def step(so_far: Column, window: Column) -> Column:
        passed = so_far["passed"]
        uncovered = so_far["uncovered"]
        covered = so_far["covered"]
        after_single = state(
            passed + 1, least(uncovered + 1, lit(REPEAT_WINDOW)), covered
        )
        after_repeat = state(passed, lit(1), covered + uncovered)
        return when(window == get(single, passed), after_single).otherwise(after_repeat)

    walked = aggregate(windows, state(lit(0), lit(REPEAT_WINDOW), lit(0)), step)
    return when(F.size(single) < F.size(windows), walked["covered"]).otherwise(0)


def _build_counts_struct() -> Column:
    counts = {
        "n_words": F.size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(array_distinct("words")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_digits": regexp_count("text", lit(r"\p{Nd}")),
        "n_punctuation": regexp_count("text", lit(r"\p{P}")),
    }
    return struct(*(value.cast("long").alias(name) for name, value in counts.items()))
