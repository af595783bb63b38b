"""The operators applied, with their production settings, to the tables of a folder.

Each function takes the session and the folder and returns one row per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedline.llm import (decontamination, exact_dedup, language, licenses, line_dedup, mixing, secrets, simhash_dedup,
                          substring_dedup, suffix_dedup, toxicity, whitening)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are equal up to white space, and which of each group stays."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups: fingerprints of four-word shingles, linked at four differing bits or fewer."""
    return simhash_dedup.near_duplicates(_table(spark, root, "documents"), shingle_words=4, max_bits=4)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones; the rest is held out."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_on_labels(docs, labels.where(~held_out))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from each document, and its source's target."""
    mix = mixing.mixture(_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                      "source", "copies")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of 35 words or more that the corpus repeats."""
    left = substring_dedup.without_repeats(_table(spark, root, "documents"), size=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes or more that the corpus repeats."""
    left = suffix_dedup.without_repeats(_table(spark, root, "documents"), size=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents without the lines that more than a twentieth of their source's documents share."""
    return line_dedup.without_boilerplate(_table(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold credentials, keys and random-looking strings."""
    found = secrets.secret_spans(_table(spark, root, "documents"))
    known = F.filter("spans", lambda span: span["kind"] != secrets.ENTROPY)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
                        F.sha2(written(known), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that documents name or announce; the score is the best match with a notice, 1 for a named one."""
    found = licenses.license_notices(_table(spark, root, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.coalesce(F.array_max("notices.containment"), F.lit(0.0))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places").cast("long").alias("first_word"),
                        F.array_max("places").cast("long").alias("last_word"),
                        joined(F.col("phrases")).alias("base_labels"),
                        joined(F.concat("phrases", F.col("notices.label"))).alias("labels"),
                        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats ten or more consecutive words of a benchmark item."""
    found = decontamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings on their first sixteen principal components, each scaled to variance 1.

    Entries are first turned into whole numbers, which keeps the sums behind the result exact.
    """
    vectors = _table(spark, root, "embeddings").where(whitening.usable(F.col("embedding")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = vectors.select("vec_id", whole.alias("vector"))
    model = whitening.fit_whitening(vectors, "vector")
    n, sums = model.moments.n, [int(total) for total in model.moments.sums]
    total = F.array(*map(F.lit, sums)).cast("array<long>")
    far = F.aggregate(F.zip_with("vector", total, lambda x, s: (x * n - s) * (x * n - s)), F.lit(0).cast("long"), lambda a, b: a + b)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (whitening.whitened(vectors, model, "vector")
            .select("vec_id", F.lit(n).cast("long").alias("n"), far.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name theirs; the rest is held out."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_languages(docs.where(~held_out))
    return language.languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
