"""What several operators share: word patterns, lower-casing and tables stored between jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedline.session import checkpoint_dir

#: Runs of ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
#: Runs of ASCII characters that are neither digits nor small letters; all else makes up words.
PUNCTUATION = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def whole_text(text: str) -> Column:
    """The text column as a string, NULL as the empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; ``lower`` does just that on pure ASCII, and faster than ``translate``."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` mentions it.

    Inside a higher-order function Spark works out an expression each time it occurs.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def split_words(text: Column, gaps: str) -> Column:
    """The text's words, ``gaps`` being the pattern between them; an empty text has none."""
    return F.array_remove(F.split(text, gaps), "")


def stored(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new folder beside the cluster's checkpoints and read it back.

    This cuts the lineage, so that a lost executor costs no earlier work, and
    lets several jobs read one result.  Each call makes a folder of its own;
    like checkpoints, they can go once the application has ended.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
