"""Language of web pages from several kinds of evidence, fused by Bayes' rule.

The text speaks through letter trigrams, the page through the language that its
markup declares, and its address through the suffix of the host name. The prior
is the mix of languages on the same host, smoothed by that of its domain, which
is smoothed by that of all pages. All but the trigram model comes from grouped
aggregation over the pages themselves, leaving out the page in question.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.passages import gram_hashes, mix
from eventide.llm.texts import LOWER_CODES, chunks, utf8_column
from eventide.session import shared_root, stored
from eventide.sources.tables import read_table

GRAM_BYTES = 3
BUCKET_BITS = 14
TRAINING_DOCS = 5_000  # labelled documents of each language that the trigram model is fitted on, about
LEAST_GRAMS = 30  # a text of fewer trigrams is not counted as evidence for other pages
TEXT_WEIGHT = 1 / 3  # neighbouring trigrams share letters
SMOOTHING = 5.0
# Under these second levels of countries, as in co.uk, domains have three parts.
SHARED_SUFFIX = r"\.(ac|co|com|edu|gob|gov|go|gouv|ne|net|or|org)\.[a-z]{2}$"

HIDDEN = re.compile(r"<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>", re.S | re.I)
DECLARED = re.compile(r"<html\b[^>]*?(?<![\w:-])lang\s*=\s*[\"']?([a-zA-Z]{2,3})", re.I)


@dataclass
class TrigramModel:
    """Log-probability of every trigram bucket in every language."""

    languages: list[str]
    weights: np.ndarray


def _buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every trigram, and the text that it is in."""
    grams = gram_hashes(LOWER_CODES[data], GRAM_BYTES)[0]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[: len(grams)] == text[len(text) - len(grams) :]
    return (mix(grams[inside]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), text[: len(grams)][inside]


def fit_trigrams(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", training_docs: int = TRAINING_DOCS) -> TrigramModel:
    """Fit the model on a sample of about ``training_docs`` labelled texts per language, chosen by hash.

    Every label that occurs is in the model; without any, it has no languages.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")
    )
    share = labelled.groupBy("lang").agg((training_docs / F.count(F.lit(1))).alias("share"))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    sample = labelled.join(stored(share, "languages"), "lang").where(chosen).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, langs = np.unique(np.array(batch.column(0).to_pylist(), dtype=object).astype(str), return_inverse=True)
            counts = np.zeros(len(names) << BUCKET_BITS, dtype=np.int64)
            data, bounds = utf8_column(batch.column(1))
            for i, j in chunks(bounds):
                buckets, text = _buckets(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
                counts += np.bincount((langs[text + i] << BUCKET_BITS) + buckets, minlength=len(counts))
            at = np.flatnonzero(counts)
            yield pa.record_batch({"lang": pa.array(names[at >> BUCKET_BITS]), "bucket": at & ((1 << BUCKET_BITS) - 1), "n": counts[at]})

    # One row per language and bucket.
    rows = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n")).collect()
    languages = sorted({r[0] for r in rows})
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.1)
    for lang, bucket, n in rows:
        counts[languages.index(lang), bucket] += n
    return TrigramModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def text_scores(texts: pa.Array, model: TrigramModel) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each text in each language, and its number of trigrams."""
    data, bounds = utf8_column(texts)
    scores, sizes = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts), dtype=np.int64)
    for i, j in chunks(bounds):
        buckets, text = _buckets(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
        sizes[i:j] = np.bincount(text, minlength=j - i)
        for k, weights in enumerate(model.weights):
            scores[i:j, k] = np.bincount(text, weights=weights[buckets], minlength=j - i)
    return scores, sizes


def _with_counts(scored: DataFrame, keys: list[str], languages: range) -> DataFrame:
    """Add ``<key>_n`` for each key: per language, how many pages with the same key have it by their text."""
    out, none = scored, F.array(*[F.lit(0).cast("long")] * len(languages))
    for key in keys:
        per_language = F.array(*[F.count_if(F.col("best") == k) for k in languages])
        counts = scored.where("best is not null").groupBy(key).agg(per_language.alias(f"{key}_n"))
        out = out.join(stored(counts, "languages", key), key, "left").withColumn(f"{key}_n", F.coalesce(f"{key}_n", none))
    return out


def identify_languages(
    pages: DataFrame, model: TrigramModel, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``page_id``, ``url``, ``lang``, ``confidence`` and ``text_lang`` of every page.

    ``lang`` is the most probable language on all evidence, ``text_lang`` that
    of the text alone (null if there is too little). Missing evidence counts for
    nothing: an empty or null page is judged by its host. Other columns are ignored.
    """
    shared_root(pages.sparkSession)
    if not model.languages:
        unknown = [F.lit(None).cast(kind).alias(name) for name, kind in
                   (("lang", "string"), ("confidence", "double"), ("text_lang", "string"), ("declared", "string"))]
        return pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), *unknown)
    languages = range(len(model.languages))
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = [h or "" for h in batch.column(2).to_pylist()]
            scores, sizes = text_scores(pa.array([HIDDEN.sub(" ", h) for h in html], pa.string()), shared.value)
            declared = [m[1].lower() if (m := DECLARED.search(h)) else None for h in html]
            yield pa.record_batch({
                "page_id": batch.column(0), "url": batch.column(1), "declared": pa.array(declared, pa.string()),
                "best": pa.array(scores.argmax(axis=1).astype(np.int32), mask=sizes < LEAST_GRAMS),
                "scores": pa.array(list(scores - scores.max(axis=1, keepdims=True)), pa.list_(pa.float64())),
            })

    rows = pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string"), F.col(html_col).cast("string"))
    scored = rows.mapInArrow(score, "page_id long, url string, declared string, best int, scores array<double>")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/@]*@)?([^/:?#]*)", 1))
    scored = scored.withColumn("host", host).withColumns({
        "domain": F.when(F.col("host").rlike(SHARED_SUFFIX), F.substring_index("host", ".", -3)).otherwise(F.substring_index("host", ".", -2)),
        "suffix": F.substring_index("host", ".", -1), "everywhere": F.lit(0),
    }).checkpoint()
    scored = _with_counts(scored, ["everywhere", "suffix", "declared", "domain", "host"], languages)

    def others(key: str, k: int) -> Column:
        return F.greatest(F.col(f"{key}_n")[k] - F.coalesce((F.col("best") == k).cast("int"), F.lit(0)), F.lit(0))

    def all_others(key: str) -> Column:
        return sum((others(key, k) for k in languages), F.lit(0))

    def log_odds(k: int) -> Column:
        share = (others("everywhere", k) + 1) / (all_others("everywhere") + len(languages))
        for key in ("domain", "host"):
            share = (others(key, k) + SMOOTHING * share) / (all_others(key) + SMOOTHING)
        # How much more often the suffix comes with this language than with any.
        usual = (all_others("suffix") + 1) / (all_others("everywhere") + 1)
        suffix = (others("suffix", k) + SMOOTHING * usual) / (others("everywhere", k) + SMOOTHING) / usual
        # Before any page is seen, nine of ten declarations are taken to be true.
        guess = F.when(F.col("declared") == model.languages[k], 0.9).otherwise(0.1 / len(languages))
        declared = (others("declared", k) + SMOOTHING * guess) / (others("everywhere", k) + SMOOTHING)
        return F.log(share) + F.log(suffix) + F.when(F.col("declared").isNull(), 0.0).otherwise(F.log(declared)) + TEXT_WEIGHT * F.col("scores")[k]

    scored = scored.withColumn("odds", F.array(*[log_odds(k) for k in languages])).withColumn("most", F.array_max("odds"))
    names = F.array(*[F.lit(name) for name in model.languages])
    total = F.aggregate("odds", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("most")))
    return scored.select(
        "page_id", "url", names[F.array_position("odds", F.col("most")).cast("int") - 1].alias("lang"),
        (1 / total).alias("confidence"), F.get(names, F.col("best")).alias("text_lang"), "declared",
    )


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page; the trigram model is fitted on labelled documents."""
    model = fit_trigrams(read_table(spark, tables_dir, "documents"))
    return identify_languages(read_table(spark, tables_dir, "pages"), model)
