"""Named jobs over a folder of corpus tables: ``job(spark, root) -> DataFrame``.

``documents`` holds ``doc_id, text, lang, source``; ``labels`` rates some of them;
``benchmark`` holds evaluation items, ``embeddings`` vectors, and ``pages`` raw web pages.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import (decontaminate, language_model, lines, mixing, neighbours, pii, quality, repeats,
                            simhash, toxicity, vector_codes, warc)
from recordflow.session import fresh_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from each document because a passage starts earlier, and a digest of the rest."""
    cut = repeats.remove_repeats(_table(spark, root, "documents"))
    removed = F.aggregate("repeats", F.lit(0).cast("bigint"), lambda total, span: total + span.end - span.start)
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers in each document: counts and a digest of the plain ones, and all spans."""
    found = pii.find_personal_data(_table(spark, root, "documents"))

    def listed(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(kind: str, spans: Column) -> Column:
        return F.filter(spans, lambda s: s.kind == kind)

    counts = [F.size(of(kind, F.col("plain"))).cast("bigint").alias(f"n_{kind}") for kind in pii.KINDS]
    by_kind = F.flatten(F.array(*(F.array_sort(of(kind, F.concat("plain", "disguised"))) for kind in pii.KINDS)))
    return found.select("doc_id", *counts, F.sha2(listed("plain"), 256).alias("base_sha256"),
                        listed(by_kind).alias("spans"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is under a model of the other documents."""
    return language_model.score_texts(_table(spark, root, "documents"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth id."""
    return neighbours.nearest_neighbours(_table(spark, root, "embeddings"), every=100, count=10)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to WARC archives and read back: payload size, digest and what they revisit."""
    folder = fresh_path(spark, "warc")
    index = warc.write_archives(_table(spark, root, "pages"), folder)
    return warc.payload_sizes(warc.read_records(index, folder))


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that the quality classifier selects, with expected grade and probability."""
    chosen = quality.select_good(_table(spark, root, "documents"), _table(spark, root, "labels"))
    return chosen.select("row.doc_id", "expected_grade", "top_probability")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.group_near_duplicates(_table(spark, root, "documents"))


def texts_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Document texts without the lines that much of their source repeats."""
    return lines.drop_boilerplate_lines(_table(spark, root, "documents").select("doc_id", "source", "text"))


def mix_of_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from each document to meet its source's target."""
    mixed = mixing.mix_sources(_table(spark, root, "documents"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat benchmark items, with a digest of those items."""
    found = decontaminate.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, by a model of the labelled ones."""
    scored = toxicity.score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def coded_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's short code with its error, the error of all vectors with its label, and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(_table(spark, root, "embeddings"))
    coded = coded.select("row.vec_id", "row.label", "code", "error").checkpoint()
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    code = F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
