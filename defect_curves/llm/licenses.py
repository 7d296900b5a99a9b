"""Detect licenses by the Dice coefficient over word bigrams, using built-in Spark functions.

A license is usually a small part of a document, so templates are compared with candidate passages:
each sentence, each line, the full text, spans of consecutive paragraphs, and any exact match of a
template's normalized text. Sets of sizes a and b have a Dice coefficient of at most
2 * min(a, b) / (a + b). This bound prunes most templates, first per document and then per passage,
without false negatives. No shuffle is required.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    from_json,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from defect_curves.llm.frames import bind_once, text_or_empty, with_struct_fields
from defect_curves.llm.license_templates import (
    LicenseTemplate,
    build_standard_templates,
)

MATCH_THRESHOLD = 0.85
_FLOAT_TOLERANCE = 1e-9
_SENTENCE_END = r"(?<=[.!?])\s+"
# Any line without letters or digits ends a paragraph, so this also works in source code comments.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}]*\n"
_TEMPLATES_SCHEMA = "array<struct<license: string, category: string, text: string>>"
_PREPARED_TEMPLATES_SCHEMA = "array<struct<license: string, category: string, text: string, bigrams: array<bigint>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = MATCH_THRESHOLD,
    paragraphs: int = 6,
) -> DataFrame:
    """Add the best match's `license`, `category`, `dice` and `passage`, and all matched `licenses`.

    Each passage (up to `paragraphs` paragraphs, or the full text) matches the template with the
    highest Dice coefficient, provided it is at least `threshold`. Ties are broken by the longer
    template, then by identifier. A notice embedded in a longer sentence is reported as normalized
    text. If nothing matches, as with null or empty text, the first four columns are null and
    `licenses` is empty.

    Each row is processed independently and in full, including duplicates, and empty input gives
    empty output. Other columns are preserved unless they share a name with an output column.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    if paragraphs < 1:
        raise ValueError("A passage must be allowed at least one paragraph.")
    prepared = _prepare_templates(
        docs.sparkSession,
        build_standard_templates() if templates is None else templates,
    )
    if not prepared:
        raise ValueError("Give at least one template of two or more words.")
    all_templates = from_json(lit(json.dumps(prepared)), _PREPARED_TEMPLATES_SCHEMA)
    min_dice = threshold - _FLOAT_TOLERANCE
    # A matching passage must contain at least this fraction of the template's bigrams.
    min_ratio = min_dice / (2 - min_dice)
    min_bigrams = min_ratio * min(len(template["bigrams"]) for template in prepared)
    text = text_or_empty()

    def prune_templates(known_bigrams: Column) -> Column:
        def has_enough_overlap(template: Column) -> Column:
            min_overlap = min_ratio * size(template["bigrams"])
            return (size(known_bigrams) >= min_overlap) & (
                _count_shared_bigrams(known_bigrams, template) >= min_overlap
            )

        return when(
            size(known_bigrams) >= min_bigrams,
            F.filter(all_templates, has_enough_overlap),
        )

    def find_matches(templates: Column) -> Column:
        def score_passage(passage: Column) -> Column:
            return bind_once(
                array_distinct(bigrams(passage)),
                lambda passage_bigrams: _best_match(
                    passage, passage_bigrams, templates, min_ratio
                ),
            )

        scored = transform(
            _candidate_passages(text, templates, paragraphs), score_passage
        )
        matches = sort_array(F.filter(scored, lambda match: match["dice"] >= min_dice))
        return when(size(templates) > 0, matches)

    def build_result(matches: Column) -> Column:
        top_match = get(matches, 0)
        license_ids = coalesce(sort_array(array_distinct(matches["license"])), array())
        fields = (
            top_match[name].alias(name)
            for name in ("license", "category", "dice", "passage")
        )
        return struct(*fields, license_ids.alias("licenses"))

    # Build the long IN list as SQL so it reaches the JVM in one call. Spark makes it a hash set.
    in_list_sql = ", ".join(
        f"{key}L" for key in sorted({k for t in prepared for k in t["bigrams"]})
    )
    known_bigrams = array_distinct(
        expr(f"filter(licenses, bigram -> bigram IN ({in_list_sql}))")
    )
    result = bind_once(
        bind_once(bind_once(known_bigrams, prune_templates), find_matches), build_result
    )
    return with_struct_fields(docs.withColumn("licenses", bigrams(text)), result)


def bigrams(text: Column) -> Column:
    """Hash each word bigram, ignoring case, punctuation and the licence/license spelling."""

    def hash_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return transform(next_words, lambda word, i: xxhash64(words[i], word))

    return bind_once(_words(text), hash_bigrams)


def _words(text: Column) -> Column:
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _normalize_text(text: Column) -> Column:
    """Join and pad the normalized words with spaces so substring searches match whole words."""
    return concat(lit(" "), array_join(_words(text), " "), lit(" "))


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[dict]:
    """Normalize the templates and compute their bigrams with the expression used for documents."""
    templates_json = lit(json.dumps([template._asdict() for template in templates]))
    df = spark.range(1, numPartitions=1).select(
        inline(from_json(templates_json, _TEMPLATES_SCHEMA))
    )
    text = col("text")
    df = df.withColumns(
        {"text": _normalize_text(text), "bigrams": array_distinct(bigrams(text))}
    )
    return [row.asDict() for row in df.collect() if row.bigrams]


def _candidate_passages(text: Column, templates: Column, max_paragraphs: int) -> Column:
    # A newline may end a sentence or just wrap it, so try both interpretations.
    segments = (
        split(text, delimiter)
        for delimiter in ("\n", _SENTENCE_END, f"{_SENTENCE_END}|\n")
    )
    spans = bind_once(
        array_distinct(flatten(templates["bigrams"])),
        lambda template_bigrams: bind_once(
            split(text, _PARAGRAPH_END),
            lambda paragraphs: _paragraph_spans(
                paragraphs, template_bigrams, max_paragraphs
            ),
        ),
    )
    exact_matches = bind_once(
        _normalize_text(text),
        lambda normalized: F.filter(
            templates["text"], lambda x: normalized.contains(x)
        ),
    )
    exact_matches = transform(exact_matches, lambda x: trim(x))
    return array_distinct(concat(*segments, spans, exact_matches, array(text)))


def _paragraph_spans(
    paragraphs: Column, template_bigrams: Column, max_paragraphs: int
) -> Column:
    """Return spans of up to `max_paragraphs` whose first and last paragraphs overlap a template."""

    def build_spans(overlap_flags: Column) -> Column:
        def build_spans_from(has_overlap: Column, start: Column) -> Column:
            lengths = F.filter(
                lit([*range(1, max_paragraphs + 1)]),
                lambda n: has_overlap & get(overlap_flags, start + n - 1),
            )
            return transform(
                lengths, lambda n: array_join(F.slice(paragraphs, start + 1, n), "\n")
            )

        return flatten(transform(overlap_flags, build_spans_from))

    return bind_once(
        transform(paragraphs, lambda x: arrays_overlap(bigrams(x), template_bigrams)),
        build_spans,
    )


def _count_shared_bigrams(text_bigrams: Column, template: Column) -> Column:
    return size(array_intersect(text_bigrams, template["bigrams"]))


def _best_match(
    passage: Column, passage_bigrams: Column, templates: Column, min_ratio: float
) -> Column:
    """Return the passage's best match, or null if no template is within the size bounds.

    The leading struct fields are sort keys that order better matches first.
    """

    def is_within_size_bounds(template: Column) -> Column:
        return size(template["bigrams"]).between(
            min_ratio * size(passage_bigrams), size(passage_bigrams) / min_ratio
        )

    def score_template(template: Column) -> Column:
        template_size = size(template["bigrams"])
        return bind_once(
            2
            * _count_shared_bigrams(passage_bigrams, template)
            / (size(passage_bigrams) + template_size),
            lambda dice: struct(
                (1 - dice).alias("distance"),
                (-template_size).alias("brevity"),
                template["license"].alias("license"),
                template["category"].alias("category"),
                dice.alias("dice"),
                passage.alias("passage"),
            ),
        )

    return array_min(
        transform(F.filter(templates, is_within_size_bounds), score_template)
    )
