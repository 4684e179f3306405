"""Word search against scores computed in plain Python."""

import math
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicspark.operators.word_index import WordIndex, words_of
from civicspark.plans import text_search
from civicspark.plans.vectors import tender_corpus
from civicspark.functions.text import combine_text


def plain_search(texts, requests):
    """texts: (id, text); requests: (request_id, text, k)."""
    counts = [(i, Counter(words_of(t))) for i, t in texts]
    n, average = len(texts), sum(c.total() for _, c in counts) / max(len(texts), 1)
    having = Counter(w for _, c in counts for w in c)
    out = []
    for request, text, k in requests:
        asked, found = set(words_of(text)), []
        for i, c in counts:
            if asked & set(c):
                score = sum(math.log(1 + (n - having[w] + 0.5) / (having[w] + 0.5)) * 2.2 * c[w] / (
                    c[w] + 0.3 + 0.9 * c.total() / average) for w in asked if w in c)
                found.append((-round(score, 6), i is None, i or 0))
        out += [(request, rank, None if missing else i, -s) for rank, (s, missing, i) in enumerate(sorted(found)[:max(k, 0)], 1)]
    return sorted(out)


def _same(got, expected):
    got = sorted(map(tuple, got.collect()))
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert [g[3] for g in got] == pytest.approx([e[3] for e in expected], abs=2e-6)


def test_words_ignore_case_and_accents():
    assert words_of("Informática: Año_2024, ÇA-va? 漢字 x²") == ["informatica", "ano", "2024", "ca", "va", "漢字", "x"]
    assert words_of(unicodedata.normalize("NFD", "Ñandú")) == words_of("ñandú") == ["nandu"] and words_of(None) == []


def test_search_ranks_like_the_formula(spark, tmp_path):
    texts = [(1, "red software"), (2, "software software de gestión"), (None, "red software"), (3, "red de agua de riego"),
             (4, ""), (5, None), (1, "RED"), (6, "de " * 40 + "software")]
    requests = [(1, "Software", 3), (2, "software SOFTWARE", 1), (3, "gestion de la red", 10), (4, "nada", 5), (5, "", 5), (6, None, 5),
                (7, "red", 0), (8, "red", -1), (9, "red", 2)]
    rows = spark.createDataFrame([(f"f/{n}", *t) for n, t in enumerate(texts)], "row_key string, id bigint, text string")
    asked = spark.createDataFrame(requests, "request_id bigint, text string, k int")
    WordIndex(spark, str(tmp_path)).build(rows)
    _same(WordIndex(spark, str(tmp_path)).search(asked), plain_search(texts, requests))
    WordIndex(spark, str(tmp_path)).build(rows.limit(0))
    assert WordIndex(spark, str(tmp_path)).search(asked).count() == 0


def test_tender_search_uses_the_stored_index(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    text = combine_text("objeto_licitacion_o_lote", "descripcion_de_la_financiacion_europea")
    texts = [tuple(r) for r in tender_corpus(spark, source).select("identificador", text).collect()]
    requests = [tuple(r) for r in spark.read.parquet(f"{source}/search_requests.parquet").select(
        "request_id", "query_text", F.coalesce("k", F.lit(5))).collect()]
    expected = plain_search(texts, requests)
    for _ in range(2):
        got = text_search.tender_word_search(spark, source, str(tmp_path / "index"))
        assert got.columns == ["request_id", "rank", "identificador", "puntos"]
        _same(got, expected)


def test_texts_and_requests_are_scored_in_groups(spark, tmp_path, monkeypatch):
    """Texts made up for the test; every group holds few of them."""
    monkeypatch.setattr("civicspark.operators.word_index.TEXT_BLOCK", 9)
    monkeypatch.setattr("civicspark.operators.word_index.REQUEST_BLOCK", 2)
    texts = [(i, " ".join(["red", "de", f"w{i % 7}"] + ["agua"] * (i % 5))) for i in range(60)]
    requests = [(i, f"red agua w{i}", i) for i in range(9)]
    WordIndex(spark, str(tmp_path)).build(spark.createDataFrame([(f"f/{i}", i, t) for i, t in texts], "row_key string, id bigint, text string"))
    asked = spark.createDataFrame(requests, "request_id bigint, text string, k int")
    _same(WordIndex(spark, str(tmp_path)).search(asked), plain_search(texts, requests))
