"""Remove templated lines that recur across documents, such as bylines, licences and notices.

Lines are parsed with a fixed-depth tree, following He et al., "Drain: An Online Log Parsing Approach with Fixed Depth
Tree" (2017): the first level is a line's token count, and the next levels are its leading tokens. Within a leaf,
frequency counts replace the paper's sequential updates, so the work runs in parallel and the result doesn't depend on
row order: a token is constant if enough documents have it in that position, and a variable field otherwise.

Only built-in expressions are used. Every count is pre-aggregated, and templates are inferred once per distinct line.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.frames import (
    let,
    text_key,
    text_or_empty,
    with_lookup,
    written_steps,
)
from viewledger.llm.near_duplicates import SimilarityConfig
from viewledger.sources.scratch import ScratchSpace, keep

WILDCARD = "<*>"
# Tokens treated as variable in any position: those containing a digit, email addresses and URLs.
VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"
# Join keys that pair a text with the first text (lowest id) containing one of its templates.
_PAIR_KEYS = ["text_key", "first_key"]


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for parsing lines and detecting recurring templates.

    A template is recurring if it appears in at least `min_documents` distinct texts; exact duplicates count once, since
    document deduplication handles them. At least `min_constant_percent` of a line's tokens must be constant, or the
    line is its own template.
    """

    leading_tokens: int = 2
    min_constant_percent: int = 70
    min_documents: int = 5

    def __post_init__(self) -> None:
        if (
            self.leading_tokens < 0
            or not 0 < self.min_constant_percent <= 100
            or self.min_documents < 2
        ):
            raise ValueError(
                "needs no fewer than 0 leading tokens, 1 to 100 percent constants and 2 documents or more"
            )


def find_recurring_templates(
    docs: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return each recurring `template` (`<*>` marks variables), its distinct text count (`documents`) and `first_id`."""
    with written_steps(docs.sparkSession) as scratch:
        return keep(_filter_recurring(_parse_lines(docs, config, scratch), config))


def drop_template_lines(
    docs: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    keep_first: bool = False,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Add `clean_text` (the text with recurring template lines removed), `n_lines` and `n_dropped_lines`.

    Lines are split on line feeds, and tokens on ASCII whitespace. With `keep_first`, a template's lines are kept in the
    text with the lowest id, so an article with many near-duplicates isn't lost entirely. They are also kept in that
    text's near-duplicates, but only if the two cleaned texts meet the `similarity` threshold on their full shingle
    sets, so that document deduplication with the same setting removes the duplicate.

    A null text is treated as empty and has no lines. Blank lines are kept. Identical texts get the same result
    regardless of id, and repeats within one text count once. With `keep_first`, all texts tied for the lowest id keep
    the lines, and a null id is never the lowest. Existing output columns are replaced, and empty input returns no rows.
    """
    with written_steps(docs.sparkSession) as scratch:
        lines = _parse_lines(docs, config, scratch)
        lines_to_drop = lines.join(
            scratch.keep(_filter_recurring(lines, config)), "template"
        )
        if keep_first:
            lines_to_drop = _exclude_first_text_lines(
                scratch.keep(lines_to_drop), docs, similarity, scratch
            )
        lines_to_drop = keep(
            lines_to_drop.groupBy("text_key").agg(F.collect_list("line_no"))
        )
    return with_lookup(
        docs,
        text_key(),
        lines_to_drop,
        lambda line_numbers: _remove_lines(F.coalesce(line_numbers, F.array())),
    )


def _exclude_first_text_lines(
    lines: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Filter out lines that belong to their template's first text or to a near-duplicate of it."""
    first_keys = (
        lines.filter("doc_id = first_id")
        .groupBy("template")
        .agg(F.min("text_key").alias("first_key"))
    )
    later_lines = scratch.keep(
        lines.filter("coalesce(doc_id != first_id, true)")
        .join(scratch.keep(first_keys), "template", "left")
        .select("text_key", "line_no", "first_key")
    )
    pairs = scratch.keep(later_lines.select(_PAIR_KEYS).dropna().distinct())
    lines_by_text = scratch.keep(
        later_lines.groupBy("text_key").agg(
            F.expr("collect_list(struct(line_no, first_key)) AS later")
        )
    )
    texts = scratch.keep(
        docs.select(text_key().alias("text_key"), text_or_empty().alias("text"))
        .dropDuplicates(["text_key"])
        .join(scratch.keep(_distinct_text_keys(pairs)), "text_key", "left_semi")
        .join(lines_by_text, "text_key", "left")
    )
    candidate_pairs = _find_candidate_duplicates(
        _filter_pairs_by_size(pairs, texts, similarity, scratch),
        texts,
        similarity,
        scratch,
    )
    return later_lines.join(
        _verify_duplicates(candidate_pairs, texts, similarity, scratch),
        _PAIR_KEYS,
        "left_anti",
    )


def _distinct_text_keys(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array(*_PAIR_KEYS)).alias("text_key")).distinct()


def _filter_pairs_by_size(
    pairs: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Prune pairs whose shingle counts differ too much to meet the similarity threshold, whichever lines are dropped."""
    width = similarity.shingle_words
    min_percent = similarity.min_percent
    # Restoring a line breaks fewer than `width` shingles, and no text has more shingles than words.
    min_shingles = F.size(
        _shingle_hashes(_remove_later_lines_except(F.array()), width)
    ) - width * F.coalesce(F.array_size("later"), F.lit(0))
    size_bounds = scratch.keep(
        texts.select(
            "text_key",
            min_shingles.alias("least"),
            F.size(_tokenize_line("text")).alias("most"),
        )
    )
    return scratch.keep(
        pairs.join(size_bounds, "text_key")
        .join(size_bounds.toDF("first_key", "first_least", "first_most"), "first_key")
        .filter(
            f"100L * most >= {min_percent}L * first_least AND 100L * first_most >= {min_percent}L * least"
        )
        .select(_PAIR_KEYS)
    )


def _find_candidate_duplicates(
    pairs: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return pairs that are similar either before or after dropping the template lines first seen in other texts."""
    full_shingles, stripped_shingles, retained_shingles = (
        _shingle_hashes(text, similarity.shingle_words)
        for text in (
            F.col("text"),
            _remove_later_lines_except(F.array()),
            _remove_later_lines_except(F.array("first_key")),
        )
    )
    first_texts = scratch.keep(
        texts.withColumnRenamed("text_key", "first_key")
        .join(pairs.select("first_key").distinct(), "first_key", "left_semi")
        .select(
            "first_key", full_shingles.alias("whole"), stripped_shingles.alias("bare")
        )
    )
    is_candidate = _is_similar(full_shingles, F.col("whole"), similarity) | _is_similar(
        retained_shingles, F.col("bare"), similarity
    )
    return scratch.keep(
        pairs.join(texts, "text_key")
        .join(first_texts, "first_key")
        .filter(is_candidate)
        .select(_PAIR_KEYS)
    )


def _verify_duplicates(
    pairs: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Iteratively reject candidate pairs until every remaining pair has similar cleaned texts.

    Rejecting a pair changes a cleaned text, so that text's other pairs are rechecked. Each iteration rejects at most
    one pair per text: the dissimilar pair that retains the fewest lines.
    """
    texts = scratch.keep(
        texts.join(_distinct_text_keys(pairs), "text_key", "left_semi")
    )
    pending_pairs = pairs
    shingles = _shingle_hashes(
        _remove_later_lines_except(F.col("spared")), similarity.shingle_words
    ).alias("shingles")
    while True:
        retained_keys = pairs.groupBy("text_key").agg(
            F.collect_list("first_key").alias("spared")
        )
        pending_texts = texts.join(
            _distinct_text_keys(pending_pairs), "text_key", "left_semi"
        ).join(retained_keys, "text_key", "left")
        shingle_sets = scratch.keep(pending_texts.select("text_key", "later", shingles))
        rejected_pairs, metrics = scratch.keep_measured(
            pending_pairs.join(shingle_sets, "text_key")
            .join(
                shingle_sets.selectExpr("text_key AS first_key", "shingles AS other"),
                "first_key",
            )
            .filter(~_is_similar(F.col("shingles"), F.col("other"), similarity))
            .selectExpr(
                *_PAIR_KEYS,
                "size(filter(later, line -> line.first_key = first_key)) AS n_lines",
            )
            .groupBy("text_key")
            .agg(F.expr("min_by(first_key, (n_lines, first_key)) AS first_key")),
            {"pairs": "count(*)"},
        )
        if not metrics["pairs"]:
            return pairs
        pairs = scratch.keep(pairs.join(rejected_pairs, _PAIR_KEYS, "left_anti"))
        text_key_matches, first_key_matches = (
            pairs.join(
                rejected_pairs.select(F.col("text_key").alias(key)), key, "left_semi"
            )
            for key in _PAIR_KEYS
        )
        pending_pairs = scratch.keep(
            text_key_matches.unionByName(first_key_matches).distinct()
        )
        if pending_pairs.isEmpty():
            return pairs


def _remove_later_lines_except(first_keys: Column) -> Column:
    """Remove the lines listed in `later` from the text, except those whose `first_key` is in `first_keys`."""
    lines_to_drop = F.filter(
        "later",
        lambda line: ~F.coalesce(
            F.array_contains(first_keys, line.first_key), F.lit(False)
        ),
    )
    return _remove_lines(F.coalesce(lines_to_drop.line_no, F.array())).clean_text


def _shingle_hashes(text: Column, width: int) -> Column:
    """Return the hashes of a text's distinct shingles, using the same shingling as `shingles.build_shingle_sets`."""

    def hash_shingles(words: Column) -> Column:
        start_words = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(1)))
        return F.transform(
            start_words,
            lambda word, i: F.xxhash64(
                word, *(F.get(words, i + n) for n in range(1, width))
            ),
        )

    return F.array_distinct(
        let(
            _tokenize_line(F.translate(text, ascii_uppercase, ascii_lowercase)),
            hash_shingles,
        )
    )


def _is_similar(
    shingles: Column, other_shingles: Column, similarity: SimilarityConfig
) -> Column:
    def check_jaccard(bound_shingles: Column) -> Column:
        def meets_threshold(intersection_size: Column) -> Column:
            union_size = (
                F.size(bound_shingles).cast("long")
                + F.size(other_shingles)
                - intersection_size
            )
            return (
                100 * intersection_size.cast("long")
                >= similarity.min_percent * union_size
            )

        min_size = F.least(F.size(bound_shingles), F.size(other_shingles))
        return (
            (min_size > 0)
            & meets_threshold(min_size)
            & let(
                F.size(F.array_intersect(bound_shingles, other_shingles)),
                meets_threshold,
            )
        )

    return let(shingles, check_jaccard)


def _remove_lines(line_numbers: Column) -> Column:
    def build_result(lines: Column) -> Column:
        retained_lines = F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda n: lines[n],
        )
        return F.struct(
            F.array_join(retained_lines, "\n").alias("clean_text"),
            F.when(text_or_empty() == "", 0)
            .otherwise(F.size(lines))
            .cast("long")
            .alias("n_lines"),
            F.size(line_numbers).cast("long").alias("n_dropped_lines"),
        )

    return let(F.split(text_or_empty(), "\n"), build_result)


def _tokenize_line(line: Column | str) -> Column:
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def _mask_variable_tokens(tokens: Column) -> Column:
    return F.transform(
        tokens,
        lambda token: F.when(token.rlike(VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(
            token
        ),
    )


def _parse_lines(
    docs: DataFrame, config: TemplateConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return each candidate line's `template`, keyed by `text_key` and `line_no`, with the text's lowest `doc_id`."""

    def compute_leaf_key(tokens: Column) -> Column:
        return F.xxhash64(
            F.size(tokens),
            _mask_variable_tokens(F.slice(tokens, 1, config.leading_tokens)),
        )

    lines = (
        docs.select(
            "doc_id", text_key().alias("text_key"), text_or_empty().alias("text")
        )
        .select(
            "doc_id",
            "text_key",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .filter(F.col("line").rlike(r"\S"))
        .withColumn("leaf", let(_tokenize_line("line"), compute_leaf_key))
    )
    leaf_counts = lines.select("leaf", "text_key").distinct().groupBy("leaf").count()
    frequent_leaves = scratch.keep(
        leaf_counts.filter(F.col("count") >= config.min_documents)
    )
    candidates = scratch.keep(
        lines.join(frequent_leaves, "leaf", "left_semi")
        .groupBy("text_key", "line_no", "leaf", "line")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn(
            "line", F.array_join(_mask_variable_tokens(_tokenize_line("line")), " ")
        )
        .withColumn("variant", F.xxhash64("line"))
    )
    variants = scratch.keep(
        candidates.groupBy("leaf", "variant", "line").agg(
            F.countDistinct("text_key").alias("texts")
        )
    )
    parsed = candidates.join(_infer_templates(variants, config, scratch), "variant")
    return scratch.keep(parsed.select("doc_id", "text_key", "line_no", "template"))


def _infer_templates(
    variants: DataFrame, config: TemplateConfig, scratch: ScratchSpace
) -> DataFrame:
    """Infer a `template` for each `variant` (distinct line) with enough tokens that meet the minimum support."""
    tokens = (
        variants.withColumn("tokens", F.split("line", " "))
        .withColumn("size", F.size("tokens"))
        .select(
            "variant",
            "leaf",
            "texts",
            "size",
            F.posexplode("tokens").alias("position", "token"),
        )
    )
    token_keys = ["leaf", "position", "token"]
    support = (
        tokens.groupBy(token_keys)
        .agg(F.sum("texts").alias("support"))
        .filter(F.col("support") >= config.min_documents)
    )
    supported_variants = (
        tokens.join(scratch.keep(support), token_keys)
        .groupBy("variant", "size")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "token", "support"))
            ).alias("tokens")
        )
        .withColumn(
            "needed",
            F.ceil(F.col("size").cast("long") * config.min_constant_percent / 100).cast(
                "int"
            ),
        )
        .filter("size(tokens) >= needed")
    )
    # A frequent value of a variable field also has support, but much less than the line's constant tokens.
    baseline_support = F.element_at(
        F.sort_array(F.col("tokens.support"), asc=False), F.col("needed")
    )
    constants = let(
        baseline_support,
        lambda baseline: F.filter("tokens", lambda token: 2 * token.support > baseline),
    )
    return supported_variants.select(
        "variant", let(constants, _format_template).alias("template")
    )


def _format_template(constants: Column) -> Column:
    def prepend_wildcards(constant: Column, i: Column) -> Column:
        n_wildcards = constant.position - F.coalesce(
            F.get(constants, i - 1).position + 1, F.lit(0)
        )
        return F.concat(F.repeat(F.lit(f"{WILDCARD} "), n_wildcards), constant.token)

    trailing_wildcards = F.repeat(
        F.lit(f" {WILDCARD}"), F.col("size") - 1 - F.element_at(constants, -1).position
    )
    return F.concat(
        F.array_join(F.transform(constants, prepend_wildcards), " "), trailing_wildcards
    )


def _filter_recurring(lines: DataFrame, config: TemplateConfig) -> DataFrame:
    template_counts = lines.groupBy("template").agg(
        F.countDistinct("text_key").alias("documents"),
        F.min("doc_id").alias("first_id"),
    )
    return template_counts.filter(F.col("documents") >= config.min_documents)
