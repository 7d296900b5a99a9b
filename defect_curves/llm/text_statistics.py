"""Per-document text statistics, computed with built-in Spark expressions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from defect_curves.llm.frames import bind_once, text_or_empty, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# The most common function words in English, French, German and Spanish.
STOP_WORDS = """
    the of and to a in is that for it as with was on be by at this are from or an not have
    de la le et les des en un du une que est pour qui dans par pas au sur avec
    der die und den von zu das mit sich auf für ist im dem nicht ein eine als
    el y los del se las por para con no una su al es
""".split()


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the following count columns for `text`. All are 0 for null or empty text.

    - `n_words`, `n_distinct_words`, `n_stop_words`, `word_chars`: words are delimited by ASCII
      whitespace, and their length is measured in code points.
    - `n_repeat_words`: words covered by a 3-gram that occurs more than once.
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line.
    - `n_symbols`, `n_capitals`, `n_digits`, `n_non_letters`, `n_exclamations`, `n_sentences`.
    """
    text = text_or_empty()

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_stats_struct(words: Column, word_hashes: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches(SYMBOL_PATTERN),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(word_hashes),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(word_hashes)),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_digits": count_matches(r"[0-9]"),
            "n_non_letters": count_matches(r"[^\p{L}\x20\x09-\x0D\p{M}]"),
            "n_exclamations": count_matches("!"),
            "n_sentences": count_matches(r"[.?!](?!\S)"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    def compute_stats(words: Column) -> Column:
        non_blank_lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return bind_once(
            transform(words, lambda word: xxhash64(word)),
            lambda word_hashes: bind_once(
                non_blank_lines,
                lambda lines: build_stats_struct(words, word_hashes, lines),
            ),
        )

    return with_struct_fields(
        docs, bind_once(regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_stats)
    )


def ratio_columns() -> dict[str, Column]:
    """Return ratio expressions over the `with_statistics` columns, null for text with no words."""
    return {
        "word_length": try_divide("word_chars", "n_words"),
        "symbols_per_word": try_divide("n_symbols", "n_words"),
        "exclamations_per_word": try_divide("n_exclamations", "n_words"),
        "sentences_per_word": try_divide("n_sentences", "n_words"),
        "lines_per_word": try_divide("n_lines", "n_words"),
        "stop_word_share": try_divide("n_stop_words", "n_words"),
        "repeat_share": try_divide("n_repeat_words", "n_words"),
        "distinct_share": try_divide("n_distinct_words", "n_words"),
        "variety": try_divide("n_distinct_words", sqrt("n_words")),
        "dup_line_share": try_divide("n_dup_lines", "n_lines"),
        "capital_share": try_divide("n_capitals", "word_chars"),
        "digit_share": try_divide("n_digits", "word_chars"),
        "non_letter_share": try_divide("n_non_letters", "word_chars"),
    }


def _count_repeated_words(word_hashes: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Sorting the n-grams by their 64-bit hash makes duplicates adjacent, so this is O(n log n).
    """

    def build_ngram(start: Column) -> Column:
        ngram_hashes = (word_hashes[start + offset] for offset in range(REPEAT_WINDOW))
        return struct(xxhash64(*ngram_hashes).alias("key"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            return ngram["key"].isin(
                get(ngrams, idx - 1)["key"], get(ngrams, idx + 1)["key"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, idx: Column) -> Column:
            return least(start - get(starts, idx - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    last_start = size(word_hashes) - REPEAT_WINDOW
    ngrams = sort_array(transform(sequence(lit(0), last_start), build_ngram))
    return when(
        last_start > 0,
        bind_once(bind_once(ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)
