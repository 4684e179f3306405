"""Ranked word search over the owner's tenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.functions.text import combine_text
from civicspark.operators import loads
from civicspark.operators.word_index import WordIndex
from civicspark.plans.relational import Inputs
from civicspark.session import new_output_dir, read_table


def tender_word_search(spark: SparkSession, source: str, root: str | None = None, default_k: int = 5) -> DataFrame:
    """The tenders that match the words of each search request best.

    Their texts are indexed at `root`, unless it holds an index already.
    """
    index = WordIndex(spark, root or new_output_dir(spark, "tender-words"))
    if not index.words.labels:
        inp = Inputs(spark, source)
        tenders = loads.load_tenders(inp.raw("tender_rows"), inp.owner_nif, keep_lineage=True)
        index.build(tenders.select(
            F.concat_ws("/", "src_file", "src_row").alias("row_key"), F.col("identificador").alias("id"),
            combine_text("objeto_licitacion_o_lote", "descripcion_de_la_financiacion_europea").alias("text")))
    asked = read_table(spark, source, "search_requests").select(
        "request_id", F.col("query_text").alias("text"), F.coalesce("k", F.lit(default_k)).alias("k"))
    return index.search(asked).toDF("request_id", "rank", "identificador", "puntos")
