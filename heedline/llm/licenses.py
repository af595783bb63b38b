"""Find license notices in documents, whole or reworded.

Phrases that name a license are found word by word.  Reworded notices are found
by an exact set-similarity join of text blocks with license templates: a block
matches if it contains a large enough part of a template's words.  Blocks are
short lines, and windows across line breaks that overlap by the length of a
notice, so that each notice lies whole in one.  The
words of templates are put in one order, rarest in the corpus first.  A block
that holds enough of a template must hold one of the template's first few words
(prefix filter), must have enough words (length filter), and must have enough
left from the first word in common on (positional filter); what remains is counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heedline.llm.common import PUNCTUATION, lower_ascii, split_words, stored, whole_text

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Usual wordings of notices, with the label of the license that each announces.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-permission",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
}
#: Words that tell one license from another; those of a template must all be there.
NAMING = {"apache", "mit", "gnu", "bsd", "cc", "by", "sa", "nc", "creative", "commons", "2", "3"}
MIN_CONTAINMENT = 0.8
#: The windows' length, and the longest notice that is sure to lie whole in one: the longest template and a quarter.
BLOCK_WORDS, NOTICE_WORDS = 30, 20


def phrase_places(words: Column, phrase: str) -> Column:
    """The places, counted in words from 0, where the phrase's words stand one after another."""
    parts = phrase.split()
    stands = lambda i: reduce(Column.__and__, (F.get(words, i + k) == part for k, part in enumerate(parts)))
    places = F.filter(F.sequence(F.lit(0), F.size(words) - len(parts)), stands)
    whole = reduce(Column.__and__, (F.array_contains(words, part) for part in parts))
    return F.when((F.size(words) >= len(parts)) & whole, places).otherwise(F.array().cast("array<int>"))


def _ranked_templates(spark: SparkSession, blocks: DataFrame, vocabulary: list[str]) -> tuple[list[str], DataFrame]:
    """The vocabulary, rarest word in the corpus first, and the templates' prefixes to join blocks with."""
    counts = blocks.select(F.explode("block").alias("word")).groupBy("word").count()
    seen = {row["word"]: row["count"] for row in counts.collect()}  # template words only
    order = sorted(vocabulary, key=lambda word: (seen.get(word, 0), word))
    prefixes = []
    for wording, label in TEMPLATES.items():
        ranks = sorted(order.index(word) for word in set(wording.split()))
        least = -int(-MIN_CONTAINMENT * len(ranks) // 1)
        naming = [order.index(word) for word in NAMING.intersection(wording.split())]
        prefixes += [(label, ranks, naming, least, i, rank) for i, rank in enumerate(ranks[:len(ranks) - least + 1])]
    return order, spark.createDataFrame(
        prefixes, "label string, template array<int>, naming array<int>, least int, place int, rank int")


def license_notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per input row: doc_id, n_words, places (of all phrases), phrases (labels found so) and notices.

    ``notices`` holds (containment, label) for the templates of which a block
    contains at least ``MIN_CONTAINMENT`` and the words that name the license,
    unless a longer template with the same words matches, too.  A NULL or empty text has
    no words, places or notices.
    """
    vocabulary = sorted({word for wording in TEMPLATES for word in wording.split()})
    fewest = min(-int(-MIN_CONTAINMENT * len(set(wording.split())) // 1) for wording in TEMPLATES)
    lines = F.transform(F.split(lower_ascii(whole_text(text)), "\n"), lambda line: split_words(line, PUNCTUATION))
    known = F.array(*map(F.lit, vocabulary))
    texts = docs.select(F.col(doc_id).alias("doc_id"), lines.alias("lines")).withColumn("words", F.flatten("lines"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - NOTICE_WORDS - 1, F.lit(0)), F.lit(BLOCK_WORDS - NOTICE_WORDS))
    windows = F.transform(starts, lambda at: F.slice("words", at + 1, BLOCK_WORDS))
    short = F.filter("lines", lambda line: F.size(line).between(fewest, BLOCK_WORDS))
    blocks = F.array_distinct(F.filter(F.transform(F.concat(short, windows), lambda block: F.array_intersect(block, known)),
                                       lambda block: F.size(block) >= fewest))
    texts = stored(texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"),
        *(phrase_places(F.col("words"), phrase).alias(label) for phrase, label in PHRASES.items()), blocks.alias("blocks")))

    blocks = texts.select("row", F.posexplode("blocks").alias("at", "block"))
    order, prefixes = _ranked_templates(docs.sparkSession, blocks, vocabulary)
    rank = F.create_map(*(F.lit(x) for pair in zip(order, range(len(order))) for x in pair))
    ranked = blocks.select("row", "at", F.array_sort(F.transform("block", lambda word: rank[word])).alias("ranks"))
    met = (ranked.select("row", "at", "ranks", F.posexplode("ranks").alias("own_place", "rank"))
           .join(F.broadcast(prefixes), "rank")  # a few rows for each template
           .where(F.size("ranks") >= F.col("least"))
           .where(F.least(F.size("ranks") - F.col("own_place"), F.size("template") - F.col("place")) >= F.col("least")))
    common = F.size(F.array_intersect("ranks", "template"))
    wider = lambda one, other: ((F.size(other["template"]) > F.size(one["template"]))
                                & (F.size(F.array_except(one["template"], other["template"])) == 0))
    best = F.filter("matches", lambda one: ~F.exists("matches", lambda other: wider(one, other)))
    notices = (met.where(common >= F.col("least")).where(F.size(F.array_except("naming", "ranks")) == 0)
               .groupBy("row", "at").agg(F.collect_set(F.struct(  # as many as there are templates at most
                   (common / F.size("template")).alias("containment"), "label", "template")).alias("matches"))
               .select("row", F.explode(F.transform(best, lambda one: F.struct(
                   one["containment"].alias("containment"), one["label"].alias("label")))).alias("notice"))
               .groupBy("row").agg(F.collect_set("notice").alias("notices")))
    none = F.array().cast(notices.schema["notices"].dataType)
    found = F.array(*(F.when(F.size(label) > 0, F.lit(label)) for label in PHRASES.values()))
    return (texts.join(notices, "row", "left")
            .select("doc_id", "n_words", F.array_sort(F.flatten(F.array(*map(F.col, PHRASES.values())))).alias("places"),
                    F.array_compact(found).alias("phrases"), F.coalesce("notices", none).alias("notices")))
