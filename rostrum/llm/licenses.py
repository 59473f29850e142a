"""Per-file license detection using only built-in Spark functions.

Passages are matched to templates by the cosine similarity of their TF-IDF vectors. A term's weight
is ``sqrt(count) * (1 + ln((1 + L) / (1 + l)))``, where ``l`` of the ``L`` licenses contain the
term. The vectors are sparse, so dot products are computed by joining on terms.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostrum.llm.documents import text_or_empty
from rostrum.llm.license_templates import STOP_WORDS, TEMPLATES
from rostrum.operators.joins import lookup_join
from rostrum.sources.scratch import Workspace

MIN_COSINE = 0.65
# A single shared term can match a short template by chance.
MIN_COMMON_TERMS = 2
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE = (
    r"(?i)(^|/)(licen[sc]e|copying|unlicense)([-_][^/]*|\.(txt|md|rst|lesser))?\z"
)
_COMMENT_BLOCK = r"(?md)(?:^[ \t]*+(?:#|//|/\*|\*|--|;|%).*+\n?){2,}+"
_TERM = r"[0-9]++(?:\.[0-9]++)*+|[a-z\P{ASCII}][a-z0-9\P{ASCII}]*+"
_FILE_KEY = ["doc_id", "file_hash"]


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect the license of each ``doc_id, path, text`` row.

    Returns ``doc_id, path, license, cosine, origin, license_path``.

    Every line and comment block, anywhere in a file, is a candidate passage. License files
    (``LICENSE``, ``COPYING``, etc.) also contribute each paragraph and their full text. Each
    passage is matched to its most similar template if the cosine is at least ``min_cosine``. The
    passage with the highest weighted term overlap with its template determines the file's license,
    and ``origin`` is then ``header`` or ``license_file``.

    Other files inherit from the license file in their nearest ancestor directory (``inherited``),
    or get nulls if there is none. An unmatched license file is reported as ``NOASSERTION`` and
    still overrides those in parent directories. If a directory has several, the best match is
    used. All ties go to the name that sorts first.

    Null text is treated as empty, and a file without a path inherits nothing. Duplicate rows are
    preserved, and other columns are ignored.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must lie in (0, 1]")
    keyed_files = files.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("doc_id", "path", "text").alias("file_hash"),
        F.col("path").cast("string"),
        text_or_empty().alias("text"),
        F.coalesce(F.col("path").rlike(_LICENSE_FILE), F.lit(False)).alias(
            "is_license_file"
        ),
    ).withColumn("file", F.struct(*_FILE_KEY))
    with Workspace() as workspace:
        weights = workspace.store(_template_weights(files.sparkSession, templates))
        matches = workspace.store(
            _match_license_templates(keyed_files, weights, len(templates), min_cosine)
        )
        fallback_license = F.when(F.col("is_license_file"), UNRECOGNISED)
        file_licenses = workspace.keep(
            lookup_join(keyed_files.drop("text"), matches, "file").withColumn(
                "license", F.coalesce("license", fallback_license)
            )
        )
        inherited = workspace.keep(_inherited_licenses(file_licenses, workspace))

    has_own_license = F.col("license").isNotNull()
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(has_own_license, "header")
        .when(F.col("above").isNotNull(), "inherited")
    )
    return lookup_join(
        file_licenses.withColumn("directory", _directory()), inherited, "directory"
    ).select(
        "doc_id",
        "path",
        F.coalesce("license", "above.license").alias("license"),
        F.when(has_own_license, F.col("cosine"))
        .otherwise(F.col("above.cosine"))
        .alias("cosine"),
        origin.alias("origin"),
        F.when(has_own_license, F.col("path"))
        .otherwise(F.col("above.path"))
        .alias("license_path"),
    )


def _extract_terms(text: Column | str) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(_TERM), 0)
    return F.filter(words, lambda word: ~word.isin(STOP_WORDS))


def _idf(n_licenses: int, doc_freq: Column) -> Column:
    return 1 + F.log((1 + n_licenses) / (1 + doc_freq))


def _template_weights(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute each term's ``idf`` and its L2-normalized weight in every template containing it."""
    records = [
        {"license": name, "text": text}
        for name, texts in templates.items()
        for text in texts
    ]
    template_array = F.from_json(
        F.lit(json.dumps(records)), "array<struct<license: string, text: string>>"
    )
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    weight = F.sqrt("count") * F.col("idf")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return (
        spark.range(1)
        .select(F.posexplode(template_array).alias("template", "entry"))
        .select(
            "template",
            "entry.license",
            F.explode(_extract_terms("entry.text")).alias("term"),
        )
        .groupBy("template", "license", "term")
        .count()
        .withColumn("idf", _idf(len(templates), doc_freq))
        .withColumn("weight", weight / norm)
        .groupBy("term", "idf")
        .agg(F.collect_list(F.struct("template", "license", "weight")).alias("uses"))
    )


def _extract_passages() -> Column:
    text = F.col("text")
    license_file_passages = F.array_append(F.split(text, r"\n[ \t\r]*+\n"), text)
    return F.concat(
        F.split(text, "\n"),
        F.regexp_extract_all(text, F.lit(_COMMENT_BLOCK), 0),
        F.when(F.col("is_license_file"), license_file_passages).otherwise(F.array()),
    )


def _match_license_templates(
    keyed_files: DataFrame, weights: DataFrame, n_licenses: int, min_cosine: float
) -> DataFrame:
    """Return ``file, license, cosine`` for files with a passage that matches a template.

    Out-of-vocabulary terms have the highest weight, so the squared cosine is at most the fraction
    of a passage's terms that appear in the templates. This prunes most passages before the shuffle.
    """
    vocabulary = [row.term for row in weights.select("term").collect()]
    known_terms = F.filter("terms", lambda term: term.isin(vocabulary))
    is_candidate = F.size("known") >= min_cosine**2 * F.size("terms")
    term_counts = (
        keyed_files.select(
            "file", F.posexplode(_extract_passages()).alias("passage", "wording")
        )
        .select("file", "passage", _extract_terms("wording").alias("terms"))
        .withColumn("known", known_terms)
        .select(
            "file",
            "passage",
            (F.size("terms") - F.size("known")).alias("n_unknown"),
            F.posexplode(F.when(is_candidate, F.col("known"))).alias(
                "position", "term"
            ),
        )
        .groupBy("file", "passage", "n_unknown", "term")
        .agg(F.size(F.collect_set("position")).alias("count"))
    )
    term_weight = F.sqrt("count") * F.col("idf")
    sum_squares = F.sum(term_weight * term_weight).over(
        Window.partitionBy("file", "passage")
    )
    norm = F.sqrt(sum_squares + F.col("n_unknown") * _idf(n_licenses, F.lit(0)) ** 2)

    def select_best_match(score_col: str) -> Column:
        sort_key = F.struct(-F.round(score_col, 9), "license", -F.col("cosine"))
        return F.min_by(F.struct("license", "cosine", "common"), sort_key).alias("best")

    return (
        lookup_join(term_counts, weights, "term", "inner")
        .select("file", "passage", term_weight.alias("own"), norm.alias("norm"), "uses")
        .select("file", "passage", "own", "norm", F.inline("uses"))
        .groupBy("file", "passage", "norm", "template", "license")
        .agg(
            F.sum(F.col("own") * F.col("weight")).alias("common"),
            F.count("*").alias("n_terms"),
        )
        .withColumn("cosine", F.round(F.col("common") / F.col("norm"), 9))
        .filter(
            (F.col("cosine") >= min_cosine) & (F.col("n_terms") >= MIN_COMMON_TERMS)
        )
        .groupBy("file", "passage")
        .agg(select_best_match("cosine"))
        .select("file", "best.*")
        .groupBy("file")
        .agg(select_best_match("common"))
        .select("file", "best.license", "best.cosine")
    )


def _directory() -> Column:
    """Return the directory of ``path`` with a trailing slash, or "" for a top-level file."""
    return F.regexp_extract("path", "(?s)^(.*/)?", 0)


def _inherited_licenses(file_licenses: DataFrame, workspace: Workspace) -> DataFrame:
    """Find the nearest license file (``above``), if any, in each ``directory`` or its ancestors."""
    sort_key = F.struct(-F.coalesce("cosine", F.lit(0.0)), "license", "path")
    directory_licenses = workspace.store(
        file_licenses.filter("is_license_file")
        .groupBy(_directory().alias("ancestor"))
        .agg(F.min_by(F.struct("license", "cosine", "path"), sort_key).alias("above"))
    )
    segments = F.split("directory", "/")
    ancestors = F.transform(
        segments,
        lambda _, depth: F.array_join(
            F.array_append(F.slice(segments, 1, depth), ""), "/"
        ),
    )
    directories = file_licenses.select(_directory().alias("directory")).distinct()
    directory_ancestors = directories.withColumn("ancestor", F.explode(ancestors))
    return (
        lookup_join(directory_ancestors, directory_licenses, "ancestor", "inner")
        .groupBy("directory")
        .agg(F.max_by("above", F.length("ancestor")).alias("above"))
    )
