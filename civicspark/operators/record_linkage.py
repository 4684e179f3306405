"""Which differently spelled ids and names stand for the same company."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicspark.operators.components import connected_components
from civicspark.operators.word_index import words_of

# Letters in which the names of one company may differ, at least and for each letter of the longer name.
NAME_ERRORS, NAME_ERROR_SHARE = 1, 0.1


def plain_name(name: str) -> Column:
    """A name's words in lower case, without accents and punctuation."""
    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(lambda text: " ".join(words_of(text)))

    return plain(name)


def swap_keys(plain_id: Column) -> Column:
    """Keys that an id shares with itself and with any id in which two
    neighbouring characters are swapped: for each two neighbours, the id with
    these in order. At most two ids have a key in common."""
    def ordered(i: Column) -> Column:
        a, b = F.substr(plain_id, i, F.lit(1)), F.substr(plain_id, i + 1, F.lit(1))
        return F.concat(i.cast("string"), F.lit(":"), F.substr(plain_id, F.lit(1), i - 1), F.least(a, b), F.greatest(a, b),
                        F.substr(plain_id, i + 2))

    length = F.char_length(plain_id)
    return F.when(length > 1, F.transform(F.sequence(F.lit(1), F.greatest(length - 1, F.lit(1))), ordered)).otherwise(F.array(plain_id))


def link_companies(mentions: DataFrame, id_col: str = "id", name_col: str = "nombre") -> DataFrame:
    """The mentions with `grupo`, equal for those judged to be one company.

    Two mentions are linked if their ids are equal, or equal but for two swapped
    neighbours, whatever their case and punctuation, and their names differ in
    few letters; links are followed on. So companies that share a name stay
    apart, and so do an id and another one's misspelling. Only different
    spellings are compared, and only where ids share a key, however often a
    company is mentioned. A mention without an id is a group with those of the
    same name and no id.
    """
    plain_id = F.regexp_replace(F.upper(F.coalesce(id_col, F.lit(""))), "[^A-Z0-9]", "")
    spelled = mentions.withColumns({"_id": plain_id, "_name": plain_name(name_col)}).withColumn(
        "_spelling", F.concat_ws("|", "_id", "_name"))
    spellings = spelled.select("_spelling", "_id", "_name").distinct().checkpoint()
    keyed = spellings.where("_id <> ''").select("_spelling", "_name", F.explode(swap_keys(F.col("_id"))).alias("key"))
    other = keyed.select(F.col("_spelling").alias("b"), F.col("_name").alias("name_b"), "key")
    errors = F.greatest(F.lit(NAME_ERRORS), F.floor(NAME_ERROR_SHARE * F.greatest(F.char_length("_name"), F.char_length("name_b"))))
    links = keyed.join(other, "key").where(F.col("_spelling") < F.col("b")).where(
        F.levenshtein("_name", "name_b") <= errors).select(F.col("_spelling").alias("a"), "b")
    groups = connected_components(links).toDF("_spelling", "_group")
    return spelled.join(groups, "_spelling", "left").select(
        *mentions.columns, F.coalesce("_group", "_spelling").alias("grupo"))
