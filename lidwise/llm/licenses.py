"""Find license names and notices by diagonal voting, using only built-in Spark SQL functions.

A k-gram at word ``p`` of a document and word ``q`` of a template votes for the diagonal ``p - q``.
An exact match puts all its votes on one diagonal, and each inserted or deleted word shifts the
remaining votes to an adjacent diagonal. Bands of nearby diagonals with enough votes are verified by
word-level edit distance. Only votes are shuffled, never the texts.

Every match within a template's edit limit is found. Its optimal alignment leaves at least one run
of k-grams intact, and splits at the start of that run into optimal left and right alignments. The
vote that starts a run therefore includes the surrounding words, and both sides are evaluated at
every possible length.
"""

import re
from collections.abc import Sequence
from math import floor
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidwise.llm.corpus import ROW_KEY, join_results, create_literal_df, row_key, text
from lidwise.llm.license_templates import TEMPLATES, Template

# Matches runs of digits, ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Limits the total size of the templates, since they are broadcast.
MAX_TEMPLATE_WORDS = 1_000_000

# Each distinct template word is encoded as one character, starting at this code point, so that the
# built-in levenshtein computes word-level edit distance.
_FIRST_SYMBOL = 0x10000
_UNKNOWN_WORD_SYMBOL = "?"
_TEMPLATE_SCHEMA = """template int, label string, words array<string>, gram_words int,
    max_edits int, symbols map<string, string>, spelling string"""
_TEMPLATE_METADATA_COLUMNS = ("template", "label", "max_edits", "spelling")
_MIN_CHUNK_WORDS = 1024


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, gram_words: int = 3
) -> DataFrame:
    """Add a ``licenses`` column listing every template match in the text, ordered by position.

    Each match has a ``first_word`` (zero-based), ``end_word`` (exclusive), ``template`` index,
    ``label`` and ``score`` (1 - word edit distance / template word count). ASCII case and
    punctuation are ignored. Ties go to the span closest in length to the template, then to the
    earliest. If several templates match at the same starting word, all are listed.

    Null and empty texts have no matches, and long texts are searched in full. Duplicate rows and
    rows with a null id get the matches for their own text. An existing ``licenses`` column is
    replaced, and an empty corpus gives an empty result.
    """
    rows = [
        _build_template_row(index, template, gram_words)
        for index, template in enumerate(templates)
    ]
    if not 0 < sum(len(row["words"]) for row in rows) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates must have 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    templates_df = create_literal_df(docs.sparkSession, rows, _TEMPLATE_SCHEMA)
    lengths = sorted({row["gram_words"] for row in rows})
    context_size = max(len(row["words"]) + row["max_edits"] for row in rows)

    template_grams = (
        _explode_ngrams(
            templates_df,
            F.col("words"),
            ["template", "gram_words"],
            lengths,
            context_size,
        )
        .filter("length = gram_words")
        .selectExpr(
            "gram", "template", "position AS offset", "get(stretch, at - 1) AS previous"
        )
    )
    words = F.regexp_extract_all(
        F.translate(text(), ascii_uppercase, ascii_lowercase), F.lit(WORD_PATTERN), 0
    )
    doc_grams = _explode_ngrams(
        docs.select(row_key().alias(ROW_KEY), "text"),
        words,
        [ROW_KEY],
        lengths,
        context_size,
    )
    votes = doc_grams.join(F.broadcast(template_grams), "gram").join(
        F.broadcast(templates_df), "template"
    )
    bands = _sum_band_votes(_count_diagonal_votes(votes)).join(
        F.broadcast(templates_df), ["template", "max_edits"]
    )
    matches = _select_best_spans(_verify_candidates(bands))
    match_struct = F.struct("first_word", "end_word", "template", "label", "score")
    licenses = matches.groupBy(ROW_KEY).agg(
        F.sort_array(F.collect_list(match_struct)).alias("licenses")
    )
    return join_results(docs, licenses).withColumn(
        "licenses", F.coalesce("licenses", F.array())
    )


def _build_template_row(index: int, template: Template, gram_words: int) -> dict:
    words = re.findall(WORD_PATTERN, template.text.encode().lower().decode())
    if not words or gram_words < 1 or not 0 < template.similarity <= 1:
        raise ValueError(f"Cannot search for {template} with {gram_words}-word grams")
    symbols = {
        word: chr(_FIRST_SYMBOL + n) for n, word in enumerate(dict.fromkeys(words))
    }
    max_edits = min(
        floor(round((1 - template.similarity) * len(words), 9)), len(words) - 1
    )
    return {
        "template": index,
        "label": template.label,
        "words": words,
        # Cap the k-gram length so that at least one k-gram is intact after max_edits edits.
        "gram_words": min(gram_words, len(words) // (max_edits + 1)),
        "max_edits": max_edits,
        "symbols": symbols,
        "spelling": "".join(symbols[word] for word in words),
    }


def _explode_ngrams(
    df: DataFrame,
    words: Column,
    keep_cols: list[str],
    lengths: list[int],
    context_size: int,
) -> DataFrame:
    """Return one row per ``position`` and k-gram ``length``, with the k-gram's hash.

    Texts are first split into overlapping chunks so that no row holds a long text. Each k-gram
    starts at index ``at`` of its chunk (``stretch``), which includes ``context_size`` words of
    context on either side.
    """
    step = max(_MIN_CHUNK_WORDS, context_size)
    word_exprs = [f"get(stretch, at + {n})" for n in range(max(lengths))]
    hash_exprs = (
        f"struct({n} AS length, xxhash64({', '.join(word_exprs[:n])}) AS gram)"
        for n in lengths
    )
    chunks_expr = f"""inline(transform(sequence(0, size(words), {step}), first -> struct(
        greatest(first - {context_size}, 0) AS origin,
        least(first, {context_size}) AS lead,
        slice(words, greatest(first - {context_size}, 0) + 1, {step + 2 * context_size}) AS stretch)))"""
    positions_expr = (
        f"explode(sequence(lead, least(lead + {step - 1}, size(stretch)))) AS at"
    )
    return (
        df.select(*keep_cols, words.alias("words"))
        .selectExpr(*keep_cols, chunks_expr)
        .selectExpr(*keep_cols, "origin", "stretch", positions_expr)
        .selectExpr(
            "*", "origin + at AS position", f"inline(array({', '.join(hash_exprs)}))"
        )
        .filter("at + length <= size(stretch)")
    )


def _count_diagonal_votes(votes: DataFrame) -> DataFrame:
    """Count the votes per diagonal, and collect those that start a run as ``anchors``."""
    is_run_start = F.expr("offset = 0 OR NOT get(stretch, at - 1) <=> previous")
    lookback = F.expr("least(at, offset + max_edits)")
    context = F.struct(
        F.slice("stretch", F.col("at") - lookback + 1, lookback).alias("behind"),
        F.expr("slice(stretch, at + 1, size(words) - offset + max_edits)").alias(
            "ahead"
        ),
    )

    def encode_context(side: str) -> Column:
        symbols = F.transform(
            f"around.{side}", lambda word: F.try_element_at("symbols", word)
        )
        return F.array_join(symbols, "", _UNKNOWN_WORD_SYMBOL).alias(side)

    anchor = F.when(
        F.isnotnull("around"),
        F.struct("offset", encode_context("behind"), encode_context("ahead")),
    )
    return (
        votes.withColumn("around", F.when(is_run_start, context))
        .groupBy(
            ROW_KEY,
            "template",
            "max_edits",
            F.expr("position - offset").alias("diagonal"),
        )
        .agg(F.count("*").alias("votes"), F.collect_set(anchor).alias("anchors"))
    )


def _sum_band_votes(diagonals: DataFrame) -> DataFrame:
    """Set each diagonal's votes to its band total. Exact-match templates are not banded."""
    band_window = Window.partitionBy(ROW_KEY, "template", "group")
    banded = _with_gap_groups(diagonals, "diagonal", F.col("max_edits"))
    return banded.withColumn("votes", F.sum("votes").over(band_window))


def _verify_candidates(bands: DataFrame) -> DataFrame:
    """For bands with enough votes, return each anchor's best span if it is within ``max_edits``."""
    n_words = F.size("words")
    offset = F.col("offset")
    max_edits = F.col("max_edits")
    # Each edit changes at most gram_words of the template's k-grams.
    min_votes = n_words - F.col("gram_words") * (max_edits + 1) + 1

    def align_side(substring_fn, side: str, template_part: Column) -> Column:
        def score_candidate(length_delta: Column) -> Column:
            candidate = substring_fn(side, F.length(template_part) + length_delta)
            edits = F.levenshtein(candidate, template_part).alias("edits")
            return F.struct(
                edits, F.abs(length_delta), F.length(candidate).alias("words")
            )

        return F.array_min(
            F.transform(F.sequence(-max_edits, max_edits), score_candidate)
        )

    left = align_side(F.right, "behind", F.left("spelling", offset))
    right = align_side(F.left, "ahead", F.substr("spelling", offset + 1))
    return (
        bands.filter(F.col("votes") >= min_votes)
        .select("*", F.inline("anchors"))
        .select(
            ROW_KEY,
            *_TEMPLATE_METADATA_COLUMNS,
            "diagonal",
            "offset",
            left.alias("l"),
            right.alias("r"),
        )
        .selectExpr(
            ROW_KEY,
            *_TEMPLATE_METADATA_COLUMNS,
            "l.edits + r.edits AS edits",
            "bigint(diagonal + offset - l.words) AS first_word",
            "bigint(diagonal + offset + r.words) AS end_word",
        )
        .filter("edits <= max_edits")
    )


def _select_best_spans(spans: DataFrame) -> DataFrame:
    """Keep the best span per match. Spans of one match start at most ``2 * max_edits`` apart."""
    rank_window = Window.partitionBy(ROW_KEY, "template", "group").orderBy(
        "edits",
        F.expr("abs(end_word - first_word - length(spelling))"),
        "first_word",
        "end_word",
    )
    return (
        _with_gap_groups(spans, "first_word", 2 * F.col("max_edits"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter("rank = 1")
        .withColumn("score", F.expr("1 - edits / length(spelling)"))
    )


def _with_gap_groups(df: DataFrame, value_col: str, max_gap: Column) -> DataFrame:
    """Add a ``group`` id per document and template, incremented at each gap above ``max_gap``."""
    window = Window.partitionBy(ROW_KEY, "template").orderBy(value_col)
    exceeds_gap = F.col(value_col) - F.lag(value_col).over(window) > max_gap
    return df.withColumn("apart", exceeds_gap).withColumn(
        "group", F.count_if("apart").over(window)
    )
