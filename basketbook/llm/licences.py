"""Licence detection by text matching and directory inheritance, using only DataFrame functions.

Licence files, and the headers and notices of other files, are converted to sparse TF-IDF vectors
of unigrams and bigrams. A join on terms gives their cosine similarity to each template. A file
without its own notice inherits the licence of the nearest ancestor directory with a licence file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketbook.functions.columns import coalesce_false, coalesce_zero
from basketbook.llm.expressions import bind, array_literal, coalesce_empty
from basketbook.llm.licence_templates import RIGHTS_RESERVED, TEMPLATES
from basketbook.operators.joins import lookup, lookup_group
from basketbook.sources.workspace import materialize

_LICENCE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([._-](?!(py|js|ts|go|rs|c|h|java)$)[^/]*)?$"
)
# Matches a block of consecutive comment lines, or otherwise a single line.
_PASSAGE_PATTERN = r"(?md)^(?:(?:[ \t]*+(?:#|//|/\*|\*|--|;|<!--).*+\n?)++|.++)"
_SENTENCE_SEPARATOR = r"(?<=[.!?]) ++(?=\p{Lu})"
_PARAGRAPH_SEPARATOR = r"\n[ \t\r]*+\n"
_LICENCE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "redistribut",
    "permission",
)
# Licence abbreviations that often appear without any of the keywords above.
_SHORT_NAMES = ("cc by", "cc-by", "cc0", "gpl")


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.4,
) -> DataFrame:
    """Return the applicable `licence` and its source for each (`doc_id`, `path`, `text`) row.

    `templates` holds (licence, text) pairs. The whole file is searched for notices. The match
    with the highest `cosine` of at least `min_cosine` is used, with ties broken by licence name.
    "All rights reserved" often precedes a licence grant, so it applies only if nothing else
    matches. `basis` is `own`, `inherited` or null, and `licence_path` is the matched file.

    Paths are relative and `/`-separated. Rows with a null path are excluded from inheritance, a
    null text has no notice, and duplicate rows each produce an output row.
    """
    is_licence_file = coalesce_false(F.col("path").rlike(_LICENCE_FILE_PATTERN))
    scanned = materialize(
        files.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "path",
            F.regexp_extract("path", "(?s)^(.*/)?", 0).alias("directory"),
            is_licence_file.alias("is_licence_file"),
            _extract_notices(coalesce_empty("text"), is_licence_file).alias("notices"),
        )
    )
    notices = scanned.withColumn("wording", F.explode("notices")).withColumn(
        "notice", F.xxhash64("wording")
    )
    distinct_notices = notices.select("notice", "wording").dropDuplicates(["notice"])
    matches = _match_templates(distinct_notices, templates).filter(
        -F.col("match.rank") >= min_cosine
    )
    direct_matches = materialize(
        lookup(notices.drop("wording"), matches, "notice", "inner")
        .groupBy("row", "directory", "is_licence_file")
        .agg(F.min(F.col("match").withField("path", F.col("path"))).alias("own"))
    )
    paths = scanned.select("row", "doc_id", "path", "directory")
    resolved = lookup_group(
        paths.join(direct_matches.select("row", "own"), "row", "left"),
        _resolve_inherited_licences(paths, direct_matches),
        ["directory"],
    )
    effective_match = F.coalesce("own", "inherited")
    basis = F.when(F.isnotnull("own"), "own").when(
        F.isnotnull("inherited"), "inherited"
    )
    return resolved.select(
        "doc_id",
        "path",
        effective_match["licence"].alias("licence"),
        (-effective_match["rank"]).alias("cosine"),
        basis.alias("basis"),
        effective_match["path"].alias("licence_path"),
    )


def _extract_notices(text: Column, is_licence_file: Column) -> Column:
    """Extract the passages and sentences that contain licence keywords.

    For licence files, also include the matching paragraphs and the full text.
    """

    def has_keyword(passage: Column) -> Column:
        keywords = F.lit([*_LICENCE_KEYWORDS, *_SHORT_NAMES])
        return bind(
            F.lower(passage),
            lambda lowered: F.exists(keywords, lambda kw: lowered.contains(kw)),
        )

    def with_sentences(passage: Column) -> Column:
        return F.array_append(
            F.filter(F.split(passage, _SENTENCE_SEPARATOR), has_keyword), passage
        )

    passages = F.filter(
        F.regexp_extract_all(text, F.lit(_PASSAGE_PATTERN), 0), has_keyword
    )
    paragraphs = F.array_append(
        F.filter(F.split(text, _PARAGRAPH_SEPARATOR), has_keyword), text
    )
    return F.array_union(
        F.flatten(F.transform(passages, with_sentences)),
        F.when(is_licence_file, paragraphs).otherwise(F.array()),
    )


def _term_frequencies(text_col: str) -> Column:
    """Return each distinct unigram and bigram as a `term` with its log-scaled `frequency`.

    Terms are counted by sorting within the row. Copyright lines vary by owner and are removed.
    """
    normalised = F.regexp_replace(
        F.lower(text_col), r"(copyright|©)[ (c)©]*+[0-9]{4}[^\n.]*+", " "
    )
    for variant, canonical in (("licenc", "licens"), ("gpl v", "gplv")):
        normalised = F.replace(normalised, F.lit(variant), F.lit(canonical))
    words = F.regexp_extract_all(normalised, F.lit(r"[0-9]++(\.[0-9]++)?|\p{L}++"), 0)

    def with_bigrams(tokens: Column) -> Column:
        bigrams = F.transform(
            tokens, lambda word, i: F.concat(word, F.lit(" "), F.get(tokens, i + 1))
        )
        return F.sort_array(F.concat(tokens, F.array_compact(bigrams)))

    def count_terms(terms: Column) -> Column:
        def encode_run(ends: Column, i: Column) -> Column:
            count = F.get(ends, i) - F.coalesce(F.get(ends, i - 1), F.lit(-1))
            term = F.get(terms, F.get(ends, i))
            return F.struct(term.alias("term"), (1 + F.log(count)).alias("frequency"))

        run_ends = F.transform(
            terms, lambda t, i: F.when(~t.eqNullSafe(F.get(terms, i + 1)), i)
        )
        return bind(
            F.array_compact(run_ends),
            lambda e: F.transform(e, lambda _, i: encode_run(e, i)),
        )

    return bind(bind(words, with_bigrams), count_terms)


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build the templates' inverted index: `term`, document frequency (`holders`), `postings`."""
    templates_df = spark.range(1).select(
        F.posexplode(array_literal(templates, "array<string>")).alias(
            "template", "entry"
        )
    )
    weight = F.col("frequency") * _idf(F.col("holders"), len(templates))
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return (
        templates_df.withColumns(
            {"licence": F.col("entry")[0], "wording": F.col("entry")[1]}
        )
        .select("template", "licence", F.inline(_term_frequencies("wording")))
        .withColumn("holders", F.count("*").over(Window.partitionBy("term")))
        .withColumn("factor", weight / norm)
        .groupBy("term", "holders")
        .agg(
            F.collect_list(F.struct("template", "licence", "factor")).alias("postings")
        )
    )


def _idf(doc_frequency: Column, num_templates: int) -> Column:
    return 1 + F.log((1 + num_templates) / (1 + coalesce_zero(doc_frequency)))


def _match_templates(
    notices: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the best `match` for each `notice`, with its `licence` and negated cosine (`rank`).

    Matches sort from best to worst, with "All rights reserved" matches (`reserved`) last.
    IDF is computed over the templates only, so a file's match does not depend on other files.
    The broadcast size is bounded by the size of the templates.
    """
    weight = F.col("weight")
    is_template = F.col("template") >= 0
    # Compute the notice's dot product with itself (its squared norm) in the same aggregation.
    self_posting = F.struct(
        F.lit(-1).alias("template"), F.lit("").alias("licence"), weight.alias("factor")
    )
    postings = F.array_append(F.coalesce("postings", F.array()), self_posting)
    best = F.min(
        F.when(is_template, F.struct(-F.round("product", 9), "licence", "product"))
    )
    norm = F.sqrt(F.max(F.when(~is_template, F.col("product"))))
    match = F.struct(
        (best["licence"] == RIGHTS_RESERVED).alias("reserved"),
        (-F.round(best["product"] / norm, 9)).alias("rank"),
        best["licence"].alias("licence"),
    )
    return (
        notices.select("notice", F.inline(_term_frequencies("wording")))
        .join(
            F.broadcast(_build_template_index(notices.sparkSession, templates)),
            "term",
            "left",
        )
        .withColumn(
            "weight", F.col("frequency") * _idf(F.col("holders"), len(templates))
        )
        .select("notice", weight, F.inline(postings))
        .groupBy("notice", "template", "licence")
        .agg(F.sum(weight * F.col("factor")).alias("product"))
        .groupBy("notice")
        .agg(match.alias("match"))
    )


def _resolve_inherited_licences(
    paths: DataFrame, direct_matches: DataFrame
) -> DataFrame:
    """Return each `directory` with the match `inherited` from its nearest licence file."""
    directory_licences = (
        direct_matches.filter("is_licence_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.min("own").alias("declared"))
    )
    directory = F.col("directory")
    depths = F.sequence(F.lit(0), F.regexp_count(directory, F.lit("/")))

    def get_ancestor(depth: Column) -> Column:
        prefix = F.call_function("substring_index", directory, F.lit("/"), depth)
        return F.when(depth == 0, "").otherwise(F.concat(prefix, F.lit("/")))

    ancestors = (
        paths.filter(directory.isNotNull())
        .select(directory)
        .distinct()
        .select(
            directory,
            F.posexplode(F.transform(depths, get_ancestor)).alias("depth", "ancestor"),
        )
    )
    return (
        lookup_group(ancestors, directory_licences, ["ancestor"], "inner")
        .groupBy(directory)
        .agg(F.max_by("declared", "depth").alias("inherited"))
    )
