"""Licence detection by canonical text digest, using only built-in Spark functions.

Copies of a licence differ in case, punctuation, line breaks, list numbers, copyright lines and some
spellings. After normalization they are identical, so a hash join with a catalogue finds them. Any
other change of wording changes the digest, so a modified licence never matches the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    expr,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
    trim,
)

from rollbook.llm import license_catalogue
from rollbook.llm.corpus import select_texts
from rollbook.operators.joins import attach

# Catalogues with at most this many digests are broadcast.
MAX_BROADCAST_DIGESTS = 200_000

# Equivalent spellings from the SPDX matching guidelines, mapped to their canonical form.
_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "calibre": "caliber",
    "cancelled": "canceled",
    "capitalisation": "capitalization",
    "catalogue": "catalog",
    "categorise": "categorize",
    "centre": "center",
    "copyright owner": "copyright holder",
    "emphasised": "emphasized",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licenc": "licens",
    "maximise": "maximize",
    "merchantibility": "merchantability",
    "modell": "model",
    "non commercial": "noncommercial",
    "offence": "offense",
    "optimise": "optimize",
    "organis": "organiz",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "sub licens": "sublicens",
    "utilisation": "utilization",
    "whilst": "while",
    "willful": "wilful",
}
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
# Require a symbol or a year, so a wrapped line that just starts with "copyright" does not match.
_COPYRIGHT_PATTERN = rf"(?:copyright{_SEPARATOR_PATTERN}(?:\(c\)|©|\d{{4}}|year|yyyy)|©|\(c\){_SEPARATOR_PATTERN}\d{{4}})"
_RIGHTS_RESERVED = "all rights reserved"
_LIST_NUMBER_PATTERN = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\s)"
_LINE_PREFIX_PATTERN = rf"(?m)^{_SEPARATOR_PATTERN}(?:{_COPYRIGHT_PATTERN}.*?(?={_RIGHTS_RESERVED}|$)|{_LIST_NUMBER_PATTERN})"


def canonical_text(text: Column) -> Column:
    """Normalize text to its words and numbers in canonical spelling, joined by single spaces."""
    return _join_canonical_lines(_canonical_lines(text))


def canonical_digests(texts: DataFrame) -> DataFrame:
    """Build a catalogue of ``license`` and ``digest`` from rows of ``license`` and ``text``."""
    canonical = texts.select("license", canonical_text(col("text")).alias("text"))
    return canonical.filter("text != ''").select(
        "license", sha2("text", 256).alias("digest")
    )


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from ``<license>.txt`` files, such as those in the SPDX licence list."""
    files = spark.read.text(folder, wholetext=True)
    name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return canonical_digests(
        files.select(name.alias("license"), col("value").alias("text"))
    )


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue, covering common full licence texts and standard notices."""
    digests = canonical_digests(
        spark.createDataFrame(license_catalogue.license_texts())
    )
    return digests.union(spark.createDataFrame(license_catalogue.license_digests()))


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each full text against the catalogue, and each paragraph and line to detect notices.

    An empty text gets the digest of the empty string and no licence. Catalogue rows with nulls are
    ignored. If several licences share a digest, the first by name is reported.

    Texts are never truncated, and null text is treated as empty. Rows with a null id are dropped,
    and duplicate ids keep the lexicographically greatest text. Other columns are ignored. Empty
    input produces empty output.

    Returns:
        One row per document with ``doc_id``, the ``digest`` of its canonical text, the
        ``text_license`` matching the full text (null if none), and the sorted ``licenses`` matched
        at any level.
    """
    catalogue = known_licenses(docs.sparkSession) if catalogue is None else catalogue
    license_lookup = catalogue.groupBy("digest").agg(F.min("license").alias("license"))
    if license_lookup.count() <= MAX_BROADCAST_DIGESTS:
        license_lookup = broadcast(license_lookup)

    normalized = select_texts(docs).select(
        "doc_id", _canonical_lines(col("text")).alias("lines")
    )
    segment_array = concat(
        array("lines"), split("lines", r"\n ?\n"), split("lines", r"\n")
    )
    segments = normalized.select("doc_id", posexplode(array_distinct(segment_array)))
    digests = segments.select(
        "doc_id", "pos", sha2(_join_canonical_lines(col("col")), 256).alias("digest")
    )
    matches = attach(digests, license_lookup, ["digest"]).filter(
        "pos = 0 OR license IS NOT NULL"
    )
    return matches.groupBy("doc_id").agg(
        expr("max(digest) FILTER (WHERE pos = 0) AS digest"),
        expr("max(license) FILTER (WHERE pos = 0) AS text_license"),
        expr("sort_array(collect_set(license)) AS licenses"),
    )


def _canonical_lines(text: Column) -> Column:
    """Normalize text to canonical words, preserving line breaks."""
    text = regexp_replace(lower(text), _LINE_PREFIX_PATTERN, "")
    text = regexp_replace(text, r"[^\p{L}\p{N}\n&]{2,}|[^\p{L}\p{N}\n& ]", " ")
    for spelling, canonical in _SPELLINGS.items():
        text = replace(text, lit(spelling), lit(canonical))
    return text


def _join_canonical_lines(lines: Column) -> Column:
    """Join normalized lines into a single line.

    "All rights reserved" is stripped as part of the copyright line unless no text follows it.
    """
    text = trim(regexp_replace(lines, r" ?\n[ \n]*", " "))
    for spelling, canonical in _SPELLINGS.items():
        if " " in spelling:
            text = replace(text, lit(spelling), lit(canonical))
    return replace(text, lit(f"{_RIGHTS_RESERVED} "), lit(""))
