"""Suggestions for the province table: what unknown spellings probably mean."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowsift.functions.parsing import strip
from rowsift.operators.lookup import map_column
from rowsift.operators.validation import alias_table
from rowsift.plans import sql_text as S
from rowsift.sources.tables import read_province_codes, read_raw_orders


@F.pandas_udf(StringType())
def folded(text: pd.Series) -> pd.Series:
    """The letters a to z of each text, without accents and in lower case."""
    return text.map(lambda t: re.sub("[^a-z]", "", unicodedata.normalize("NFD", t).lower()), na_action="ignore")


def closest_names(spellings: DataFrame, known: DataFrame) -> DataFrame:
    """Add to each ``spelling`` its edit ``distance`` to the closest ``alias``
    of ``known`` and, as ``suggestion``, the ``canonical`` name of the aliases
    at that distance, null if they stand for several.

    ``known`` is a table kept by hand; it meets every distinct spelling as one
    row that holds all of it.
    """
    names = known.select(folded("alias").alias("fold"), "canonical").agg(F.collect_set(F.struct("fold", "canonical")).alias("_known"))
    near = F.transform("_known", lambda k: F.struct(F.levenshtein("_fold", k["fold"]).cast("long").alias("distance"), k["canonical"].alias("name")))
    found = (spellings.withColumn("_fold", folded("spelling")).crossJoin(names).withColumn("_near", near)
                      .withColumn("distance", F.array_min("_near")["distance"]))
    closest = F.array_distinct(F.transform(F.filter("_near", lambda n: n["distance"] == F.col("distance")), lambda n: n["name"]))
    return found.withColumn("suggestion", F.when(F.size(closest) == 1, closest[0])).drop("_fold", "_known", "_near")


def province_alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Every province spelling that the row rules can't map, how many rows have
    it, and the closest province. Rows are counted first, so that distances are
    measured once per spelling."""
    codes = read_province_codes(spark, folder)
    counts = (read_raw_orders(spark, folder, position=False).where("province is not null")
              .groupBy(strip("province").alias("spelling")).agg(F.count("*").alias("rows")))
    unknown = map_column(counts, F.col("spelling"), alias_table(codes, "in_row_rules"), "_std").where("_std is null").drop("_std")
    return closest_names(unknown, codes.where("in_row_rules")).select("spelling", "rows", "distance", "suggestion")


_FOLD = "regexp_replace(lower(strip_accents({})), '[^a-z]', '', 'g')"

PROVINCE_ALIAS_SUGGESTIONS_SQL = f"""
WITH s AS (SELECT {S.strip('province')} AS spelling, CAST(count(*) AS BIGINT) AS rows FROM raw_orders WHERE province IS NOT NULL GROUP BY 1),
u AS (SELECT * FROM s WHERE spelling NOT IN (SELECT alias FROM province_codes WHERE in_row_rules OR alias = canonical)),
d AS (SELECT u.*, canonical, levenshtein({_FOLD.format('spelling')}, {_FOLD.format('alias')}) AS distance
      FROM u, province_codes WHERE in_row_rules),
n AS (SELECT * FROM d QUALIFY distance = min(distance) OVER (PARTITION BY spelling))
SELECT spelling, any_value(rows) AS rows, any_value(distance) AS distance,
       CASE WHEN count(DISTINCT canonical) = 1 THEN min(canonical) END AS suggestion FROM n GROUP BY spelling"""
