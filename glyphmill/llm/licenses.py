"""Detect license notices with a positional index of rare words, using only built-in DataFrame functions.

Each phrase or notice is a *template*. Its postings record each word's offset and weight, where the weight is the
word's inverse document frequency (IDF) across templates. The highest-IDF template words found in a file give
candidate start positions. The postings are then intersected with the file at those relative positions, and a
candidate matches only if every word of the mandatory phrases is at its expected position.
"""

import json
import math
import re
import string
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.errors import SettingsError
from glyphmill.llm.license_notices import BASE_PHRASES, STOP_WORDS, NOTICES
from glyphmill.llm.symbols import PUNCTUATION
from glyphmill.session import materialize

WORD = f"[^{PUNCTUATION}]+"

# The postings are broadcast, so their count is capped.
MAX_POSTINGS = 200_000

_POSTING_SCHEMA = "template int, label string, base boolean, n_mandatory int, full_weight long, word string, place int, "
_POSTING_SCHEMA += "weight long, mandatory boolean"


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = BASE_PHRASES,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_score: float = 0.5,
    n_rare_words: int = 3,
) -> DataFrame:
    """Scan the full ``text`` for licenses and return one row per input row, with its ``doc_id`` and results.

    Text is tokenized on ASCII punctuation, control characters and whitespace, with A-Z lowercased.

    * ``n_words``: the word count, or 0 for null text.
    * ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the number of ``phrases`` matches, the
      zero-based word positions of the first and last match (null if none), and the matched labels.
    * ``score``: the highest fraction of weight matched for a notice whose mandatory phrases match; otherwise 0.
    * ``labels``: the base labels plus the labels of notices scoring at least ``min_score``.

    Labels are deduplicated, sorted and comma-separated. Null and duplicate ids pass through unchanged.
    """
    postings = _build_postings(docs.sparkSession, phrases, notices)
    index = materialize(_build_positional_index(docs, postings), "license-words")
    words = index.filter(F.col("word").isNotNull()).select("file", "word", "position")
    matches = _verify_candidates(
        _find_candidate_starts(words, postings, n_rare_words), words, postings
    )

    is_base = F.col("base")
    start = F.col("start").cast("long")
    file_stats = matches.groupBy("file").agg(
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, start)).alias("first_word"),
        F.max(F.when(is_base, start)).alias("last_word"),
        _collect_labels(is_base).alias("base_labels"),
        _collect_labels(is_base | (F.col("score") >= min_score)).alias("labels"),
        F.max(F.when(~is_base, F.col("score"))).alias("score"),
    )
    files = index.filter(F.col("position") == 0).select("file", "doc_id", "n_words")
    no_match_defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return files.join(file_stats, "file", "left").drop("file").fillna(no_match_defaults)


def _build_positional_index(docs: DataFrame, postings: DataFrame) -> DataFrame:
    """Index the positions of template words in each file. Position 0 is always kept so every file has a row."""
    lower_text = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    all_words = F.regexp_extract_all(lower_text, F.lit(WORD), 0).alias("all")
    files = docs.select(
        F.monotonically_increasing_id().alias("file"), "doc_id", all_words
    )
    files = files.withColumn("n_words", F.size("all").cast("long"))
    tokens = files.select(
        "file",
        "doc_id",
        "n_words",
        F.posexplode_outer("all").alias("position", "token"),
    )
    vocabulary = F.broadcast(postings.select("word").distinct())
    tokens = tokens.fillna({"position": 0}).join(
        vocabulary, F.col("token") == F.col("word"), "left"
    )
    return tokens.filter(F.col("word").isNotNull() | (F.col("position") == 0)).drop(
        "token"
    )


def _find_candidate_starts(
    words: DataFrame, postings: DataFrame, n_rare_words: int
) -> DataFrame:
    """Derive candidate template starts from the rarest matching words, in files containing all mandatory words."""
    positions = words.groupBy("file", "word").agg(
        F.collect_list("position").alias("positions")
    )
    hits = positions.join(F.broadcast(postings), "word").groupBy(
        "file", "template", "n_mandatory"
    )
    rarest_first = F.sort_array(
        F.collect_list(F.struct("weight", "mandatory", "place", "positions")), asc=False
    )
    hits = hits.agg(
        F.count_if("mandatory").alias("n_held"),
        F.slice(rarest_first, 1, n_rare_words).alias("rarest"),
    )
    seeds = hits.filter("n_held = n_mandatory").select(
        "file", "template", F.inline("rarest")
    )
    seeds = seeds.select(
        "file", "template", "place", F.explode("positions").alias("position")
    )
    return seeds.select(
        "file", "template", (F.col("position") - F.col("place")).alias("start")
    ).distinct()


def _verify_candidates(
    starts: DataFrame, words: DataFrame, postings: DataFrame
) -> DataFrame:
    """Keep candidates with every mandatory word in position, scored by the fraction of template weight matched."""
    expected = starts.join(F.broadcast(postings), "template").withColumn(
        "position", F.col("start") + F.col("place")
    )
    matched_words = expected.join(words, ["file", "word", "position"], "left_semi")
    matches = matched_words.groupBy(
        "file", "template", "start", "label", "base", "n_mandatory", "full_weight"
    ).agg(
        F.count_if("mandatory").alias("n_in_place"),
        (F.sum("weight") / F.col("full_weight")).alias("score"),
    )
    return matches.filter("n_in_place = n_mandatory")


def _collect_labels(condition: Column) -> Column:
    return F.array_join(
        F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ","
    )


def _build_postings(
    spark: SparkSession,
    phrases: Mapping[str, str],
    notices: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Build one posting per indexed word of each template. Weights are integers so their sums are exact."""
    templates = [
        (label, True, _tokenize_template(f"[{phrase}]"))
        for phrase, label in phrases.items()
    ]
    templates += [
        (label, False, _tokenize_template(text))
        for label, texts in notices.items()
        for text in texts
    ]
    doc_frequency = Counter(
        word for *_, words in templates for word in {word for word, _, _ in words}
    )
    weights = {
        word: round(1000 * math.log(1 + len(templates) / count))
        for word, count in doc_frequency.items()
    }
    rows = []
    for template_id, (label, is_base, words) in enumerate(templates):
        template = {
            "template": template_id,
            "label": label,
            "base": is_base,
            "n_mandatory": sum(mandatory for _, _, mandatory in words),
            "full_weight": sum(weights[word] for word, _, _ in words),
        }
        for word, offset, mandatory in words:
            rows.append(
                {
                    **template,
                    "word": word,
                    "place": offset,
                    "weight": weights[word],
                    "mandatory": mandatory,
                }
            )
    if len(rows) > MAX_POSTINGS:
        raise SettingsError(
            f"the templates have {len(rows)} words, and at most {MAX_POSTINGS} can be indexed"
        )
    postings_array = F.from_json(
        F.lit(json.dumps(rows)), f"array<struct<{_POSTING_SCHEMA}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(postings_array))


def _tokenize_template(text: str) -> list[tuple[str, int, bool]]:
    """Return ``(word, offset, mandatory)`` for each indexed word of a template."""
    parts = re.split(r"[\[\]]", text.encode().lower().decode())
    words = [
        (word, part_idx % 2 == 1)
        for part_idx, part in enumerate(parts)
        for word in re.findall(WORD, part)
    ]
    if not any(mandatory for _, mandatory in words):
        raise SettingsError(f"the template {text!r} has no mandatory phrase")
    return [
        (word, offset, mandatory)
        for offset, (word, mandatory) in enumerate(words)
        if mandatory or word not in STOP_WORDS
    ]
