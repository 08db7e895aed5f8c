"""Detect each file's license from its own notice or its parent directories, using only DataFrame functions.

Notices and templates are represented as sparse TF-IDF vectors of word unigrams and bigrams, and their
cosine similarities are computed with a single join on the term. A file without a notice inherits from
the nearest ancestor directory that contains a license file.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.corpus import doc_id, or_empty, text_digest
from closebell.llm.license_templates import ALL_RIGHTS_RESERVED, default_templates
from closebell.operators.lookup import lookup
from closebell.session import materialize

# SPDX value for a license that is present but could not be identified.
UNRECOGNIZED = "NOASSERTION"

# A sentence is part of the license header if it contains any of these keywords.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "warrant",
    "distribut",
    "public domain",
    "endorse",
    "cc0 ",
)

# A sentence also qualifies if it mentions a license name used in the templates, even without the word "license".
_LICENSE_NAME_PATTERN = r"gpl|apache|cc0|cc\W++by\b|creative\W++commons|public\W++domain|under\W++(?:the\W++)?(?:mit|bsd|isc|mpl)\b"

_LICENSE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[sc]e|copying)(?:-[a-z0-9-]+(?:\.[0-9]+)*)?(?:\.(?:txt|md|rst|lesser))?\z"

# Sentences end at terminal punctuation or a line with no words. Line splitting keeps a "version" line with its title.
_SENTENCE_BREAK_PATTERN = r"(?<=[a-z0-9]{2}[.!?])\s+|\n[^\p{L}0-9\n]*+\n"
_LINE_BREAK_PATTERN = r"\n(?![ \t]*version\b)"
_WORD_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"

# Out-of-vocabulary terms get the minimum IDF so that names and dates do not prevent a notice from matching.
_DEFAULT_IDF = 1.0


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.6
) -> DataFrame:
    """Return `license`, `cosine`, `origin` and `declared_in` for each row of `files` (`doc_id`, `path`, `text`).

    A file's header consists of all sentences that contain a license keyword or name, regardless of position or
    line wrapping; license files (LICENSE, COPYING, etc.) are used in full. Both the full notice and its title (the
    first such sentence or line) are compared with the `templates` (`license`, `text`). The remaining sentences and
    lines are only a fallback, because long licenses often mention other licenses. Any license grant takes
    precedence over "all rights reserved", and similarity ties are broken by license name.
    `origin` is `header`, `license_file` or `inherited`. A license file that scores below `min_cosine` against every
    template is `NOASSERTION`, which is also inherited. A file with no license has nulls in all four columns.

    Null text is treated as empty. Rows with a null path take no part in inheritance. Duplicate rows are
    preserved. If a directory has several license files, the best match is used. Other columns are ignored.
    """
    segments = F.array_remove(
        F.array_remove(F.split(F.col("path").cast("string"), "/"), ""), "."
    )
    parsed_files = files.select(
        doc_id(),
        "path",
        segments.alias("segments"),
        F.lower(or_empty("text")).alias("text"),
    )
    is_license_file = F.coalesce(
        F.try_element_at("segments", F.lit(-1)).rlike(_LICENSE_FILE_PATTERN),
        F.lit(False),
    )
    header = F.when(
        _is_notice(F.col("text")),
        F.array_join(_notice_sentences(F.col("text")), "\n\n"),
    )
    file_notices = parsed_files.select(
        "doc_id",
        F.col("path").cast("string"),
        F.expr(
            "array_join(slice(segments, 1, greatest(size(segments) - 1, 0)), '/') AS directory"
        ),
        is_license_file.alias("is_license_file"),
        F.when(is_license_file, F.col("text")).otherwise(header).alias("notice"),
    )
    file_type_suffix = F.col("is_license_file").cast("string").cast("binary")
    file_notices = materialize(file_notices).withColumn(
        "digest", F.concat(text_digest("notice"), file_type_suffix)
    )

    distinct_notices = (
        file_notices.select("digest", "is_license_file", "notice")
        .dropna()
        .dropDuplicates(["digest"])
    )
    templates = (
        default_templates(files.sparkSession) if templates is None else templates
    )
    matches = materialize(_match_templates(distinct_notices, templates, min_cosine))
    file_licenses = lookup(
        file_notices.drop("notice"), matches, ["digest"], "doc_id, path"
    )
    file_licenses = file_licenses.withColumn(
        "license", F.coalesce("license", F.when(F.col("is_license_file"), UNRECOGNIZED))
    )
    return lookup(
        file_licenses,
        materialize(_resolve_directory_licenses(file_licenses)),
        ["directory"],
        "doc_id, path",
    ).selectExpr(
        "doc_id",
        "path",
        "coalesce(license, above_license) AS license",
        "if(license IS NULL, above_cosine, cosine) AS cosine",
        """CASE WHEN is_license_file THEN 'license_file' WHEN license IS NOT NULL THEN 'header'
                WHEN above_license IS NOT NULL THEN 'inherited' END AS origin""",
        "if(license IS NULL, above_path, path) AS declared_in",
    )


def _has_license_keyword(text: Column) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in LICENSE_KEYWORDS))


def _is_notice(text: Column) -> Column:
    return _has_license_keyword(text) | text.rlike(_LICENSE_NAME_PATTERN)


def _notice_sentences(text: Column) -> Column:
    return F.filter(F.split(text, _SENTENCE_BREAK_PATTERN), _is_notice)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(
        F.replace(text, F.lit("licenc"), F.lit("licens")), F.lit(_WORD_PATTERN), 0
    )


def _split_notices(notices: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Split each notice into one `text` row per `part` to match. Parts other than full texts and titles are `minor`.

    A line break may either wrap or end a notice, and unrelated lines lower the cosine similarity. Each notice is
    therefore segmented by line, by sentence, and by sentence without the lines mostly outside the template `vocabulary`.
    """

    def is_relevant_line(line: Column) -> Column:
        known_words = F.filter(_tokenize(line), lambda word: word.isin(vocabulary))
        return _is_notice(line) | (2 * F.size(known_words) >= F.size(_tokenize(line)))

    def drop_unrelated_lines(sentence: Column) -> Column:
        return F.array_join(
            F.filter(F.split(sentence, _LINE_BREAK_PATTERN), is_relevant_line), "\n"
        )

    lines = F.filter(
        F.split(F.array_join("sentences", "\n\n"), _LINE_BREAK_PATTERN), _is_notice
    )
    segmentations = F.array(
        F.filter(lines, _has_license_keyword),
        lines,
        "sentences",
        F.transform("sentences", drop_unrelated_lines),
    )
    headers = F.transform("readings", lambda segments: F.array_join(segments, "\n\n"))
    full_texts = F.when(F.col("is_license_file"), F.array("notice")).otherwise(headers)
    titles = F.array_compact(
        F.transform("readings", lambda segments: F.get(segments, 0))
    )
    return (
        notices.withColumn("sentences", _notice_sentences(F.col("notice")))
        .withColumn("readings", segmentations)
        .withColumn("major", F.array_union(full_texts, titles))
        .select(
            "digest",
            F.size("major").alias("majors"),
            F.posexplode(F.array_union("major", F.flatten("readings"))),
        )
        .selectExpr("digest", "pos AS part", "pos >= majors AS minor", "col AS text")
    )


def _term_frequencies(texts: DataFrame, *key_cols: str) -> DataFrame:
    """Return the log-scaled term frequency `tf` per key and `term`. Expects lowercase `text`."""
    words = texts.select(*key_cols, _tokenize(F.col("text")).alias("words"))
    bigrams_expr = "zip_with(words, slice(words, 2, size(words)), (word, next) -> word || ' ' || next)"
    terms = words.selectExpr(
        *key_cols, f"explode(concat(words, {bigrams_expr})) AS term"
    ).filter("term IS NOT NULL")
    return terms.groupBy(*key_cols, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _l2_normalized_weight(*key_cols: str) -> Column:
    weight = F.col("tf") * F.coalesce("idf", F.lit(_DEFAULT_IDF))
    return weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*key_cols)))


def _template_vectors(templates: DataFrame) -> DataFrame:
    """Return the `idf` across templates and the L2-normalized TF-IDF weight for each `template` and `term`."""
    distinct_templates = (
        templates.select("license", F.lower("text").alias("text")).dropna().distinct()
    )
    terms = _term_frequencies(
        distinct_templates.withColumn("template", F.xxhash64("license", "text")),
        "license",
        "template",
    )
    idf = 1 + F.log(
        F.lit(distinct_templates.count())
        / F.count("*").over(Window.partitionBy("term"))
    )
    return (
        terms.withColumn("idf", idf)
        .withColumn("template_weight", _l2_normalized_weight("template"))
        .drop("tf")
    )


def _match_templates(
    notices: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best `license` and its `cosine` similarity for each notice that matches a template."""
    template_vectors = materialize(_template_vectors(templates))
    vocabulary = (
        template_vectors.filter("NOT contains(term, ' ')")
        .agg(F.collect_set("term"))
        .first()[0]
    )
    terms = _term_frequencies(
        _split_notices(notices, vocabulary), "digest", "part", "minor"
    )
    terms_with_idf = lookup(
        terms,
        materialize(template_vectors.select("term", "idf").distinct()),
        ["term"],
        "digest",
    )
    notice_vectors = terms_with_idf.withColumn(
        "weight", _l2_normalized_weight("digest", "part")
    ).filter("idf IS NOT NULL")
    shared_terms = lookup(
        notice_vectors.drop("tf", "idf"),
        template_vectors.drop("idf"),
        ["term"],
        "digest",
        "inner",
    )
    cosine = F.round(F.sum(F.col("weight") * F.col("template_weight")), 6).alias(
        "cosine"
    )
    similarities = shared_terms.groupBy(
        "digest", "part", "minor", "license", "template"
    ).agg(cosine)
    best_match_expr = f"min(struct(license = '{ALL_RIGHTS_RESERVED}', minor, -cosine AS loss, license)) AS best"
    best_matches = (
        similarities.filter(F.col("cosine") >= min_cosine)
        .groupBy("digest")
        .agg(F.expr(best_match_expr))
    )
    return best_matches.selectExpr("digest", "best.license", "-best.loss AS cosine")


def _resolve_directory_licenses(files: DataFrame) -> DataFrame:
    """Resolve each directory with files to its own license, or else that of its nearest licensed ancestor."""
    best_match_expr = (
        "min(struct(cosine IS NULL, -cosine AS loss, license, path)) AS best"
    )
    licensed_dirs = (
        files.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.expr(best_match_expr))
    )
    licensed_dirs = materialize(
        licensed_dirs.selectExpr(
            "ancestor", "best.license", "-best.loss AS cosine", "best.path"
        )
    )
    directories = files.filter("directory IS NOT NULL").select("directory").distinct()
    depths = directories.selectExpr(
        "directory", "explode(sequence(0, size(split(directory, '/')))) AS depth"
    )
    ancestors = depths.selectExpr(
        "*", "substring_index(directory, '/', depth) AS ancestor"
    )
    nearest_license = F.expr("max(struct(depth, license, cosine, path)) AS nearest")
    resolved_dirs = (
        lookup(ancestors, licensed_dirs, ["ancestor"], "directory", "inner")
        .groupBy("directory")
        .agg(nearest_license)
    )
    return resolved_dirs.selectExpr(
        "directory",
        *(f"nearest.{name} AS above_{name}" for name in ("license", "cosine", "path")),
    )
