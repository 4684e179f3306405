"""Token alignment, inner-product search and phrases, against plain Python."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicspark.llm import alignment, inner_products, phrases, queries

# Texts made up for the test: scripts, spaces and bytes that tokenizers treat apart.
ODD = [None, "", " ", "x", "two  spaces", " led by one", "ends in one ", "tab\tand\nbreaks\r\n\n", "é ü 漢字かな 🙂 ①", "a▁b",
       "<s> plain </s> <|endoftext|> <unk>", "　wide", "nul\x00byte", "word" * 3000, "ﬁ é"]


# Token alignment --------------------------------------------------------------

@pytest.fixture(scope="module")
def encoders():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # The printable stand-ins of bytes in a byte-level vocabulary.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    bytes_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def tokens(text):
        a = [(i, bytes(bytes_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
              else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
        whole = (" " + text).encode()
        same = text and all(b"".join(t for _, t in side) == whole for side in (a, b))
        return (a, b) if same else ([], [])
    return tokens


def plain_alignment(texts, tokens):
    docs, counts = [], Counter()
    for text in texts:
        sides = tokens(text or "")
        spans = []
        for side in sides:
            end, own = 0, []
            for i, data in side:
                own.append((i, end, end + len(data)))
                end += len(data)
            spans.append(own)
        links = [(a, b) for a, s, e in spans[0] for b, s2, e2 in spans[1] if s < e2 and s2 < e] if len(
            spans[0]) < 2000 else None
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        start, groups = 0, []
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans))
            start = end
        docs.append((len(spans[0]), len(spans[1]), links, ";".join(groups), len(groups)))
        counts.update(set(links or ()))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(a, b, g, len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(text.encode()).hexdigest() if text else "") for a, b, links, text, g in docs]


def test_tokens_align_like_overlapping_spans(spark, documents, encoders, vocabulary, data_dir):
    stored = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("length(text) < 1500").limit(60)
    texts = [t for t in ODD if t != "word" * 3000] * 2 + [r.text for r in stored.select("text").collect()]
    docs = documents(texts).repartition(3).withColumn("n_a", F.lit("clash"))
    model = os.path.join(os.path.dirname(vocabulary), "piece_bpe_32k.model")
    rows = {r.doc_id: r for r in alignment.align_tokenizers(docs, vocabulary, model, hashed=True).collect()}
    expected = plain_alignment(texts, encoders)
    assert len(rows) == len(texts) and any(e[0] != e[1] for e in expected)
    for i, e in enumerate(expected):
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) == e, texts[i]


def test_groups_are_listed_and_odd_tables_pass(documents, vocabulary):
    model = os.path.join(os.path.dirname(vocabulary), "piece_bpe_32k.model")
    rows = alignment.align_tokenizers(documents(["a b", None, "word" * 3000], ids=[None, 1, 1]), vocabulary, model).collect()
    listed = {(r.doc_id, r.n_a > 0): r.groups for r in rows}
    assert re.fullmatch(r"\d+\|\d+;\d+\|\d+", listed[None, True]) and listed[1, False] == "" and len(rows) == 3
    assert alignment.align_tokenizers(documents(["a"]).limit(0), vocabulary, model).count() == 0


def test_blocks_are_aligned_in_parts(documents, vocabulary, monkeypatch):
    """However few texts are aligned at a time, the corpus counts stay the same."""
    docs = documents([f"the red house {i % 7} of the town" for i in range(60)] + ["", None]).coalesce(2)
    model = os.path.join(os.path.dirname(vocabulary), "piece_bpe_32k.model")
    whole = alignment.align_tokenizers(docs, vocabulary, model).collect()
    monkeypatch.setattr(alignment, "PART_CHARS", 50)
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 300)
    assert sorted(alignment.align_tokenizers(docs, vocabulary, model).collect()) == sorted(whole)


# Inner products ---------------------------------------------------------------

def plain_products(rows, k):
    """Ties by id, null last; a row meets all rows but itself."""
    out = []
    usable = [(i, v) for i, v in rows if v is not None and None not in v]
    for place, (i, v) in enumerate(usable):
        if i is None or i % 20:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j is None, j or 0) for other, (j, w) in enumerate(usable) if other != place)
        out += [(i, rank + 1, None if missing else j, -s) for rank, (s, missing, j) in enumerate(scores[:k])]
    return sorted(out, key=repr)


def test_largest_products_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "RING_ROWS", 20)  # several pivots and parts on few rows
    monkeypatch.setattr(inner_products, "PART_ROWS", 16)
    draw = random.Random(3)
    centres = [[draw.randint(-40, 40) for _ in range(8)] for _ in range(6)]
    rows = [(i, [x + draw.randint(-3, 3) for x in centres[i % 6]]) for i in range(500)]
    rows += [(1000 + i, centres[0]) for i in range(200)]  # a third of them alike
    rows += [(2000, None), (2020, [1, None]), (2040, []), (2060, [5]), (2080, [1 << 20] * 8), (None, centres[0]), (0, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").withColumn("score", F.lit("clash"))
    got = inner_products.largest_products(table, F.col("vec_id") % 20 == 0, k=7)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_products(rows, 7)


def test_few_or_no_vectors(spark):
    rows = [(0, [1, 2]), (20, [3, 1]), (3, [1 << 40, 0])]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = inner_products.largest_products(table.where("vec_id <> 3"), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 20, 5), (20, 1, 0, 5)]
    assert inner_products.largest_products(table, F.lit(False)).count() == 0
    assert inner_products.largest_products(table.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_match_sql(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    db = duckdb.connect()
    db.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{source}/embeddings.parquet')")
    assert sorted(map(tuple, queries.nearest_vectors(spark, source).collect())) == sorted(
        db.execute(queries.LARGEST_PRODUCTS_SQL).fetchall())


def test_unusable_components_are_left_out(spark):
    table = spark.createDataFrame([([0.5, -0.01],), ([float("nan"), 1.0],), ([float("inf")],), ([None, 1.0],), (None,)], "v array<float>")
    assert [r.v for r in table.select(queries.whole_steps(F.col("v")).alias("v")).collect()] == [[32, -1], None, None, None, None]


# Phrases ----------------------------------------------------------------------

def plain_phrases(docs, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i:i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * a >= 80 * frequent[p[i:i + k]]}
        rows = []
        for p, a in frequent.items():
            score, _, left, right = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                        for k in range(1, len(p)))
            if p not in covered:
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def test_phrases_match_counting(spark):
    draw = random.Random(11)
    fixed = ["New York City", "es ist so weit", "à la carte", "x\x1fy z", "a a a a a", "Über uns"]
    texts = [(draw.choice(["en", "de", None]), " ".join(draw.choice([*fixed, "the", "of", "B", "rare%d" % draw.randint(0, 99), ",", "\t", "\n."])
                                                      for _ in range(draw.randint(0, 60)))) for _ in range(400)]
    texts += [("en", None), ("en", ""), ("xx", "one word"), ("en", ".,;"), ("de", "long word " * 5000)]
    docs = spark.createDataFrame(texts, "lang string, text string").withColumn("words", F.lit(1)).repartition(4)
    for least, top in ((30, 2000), (3, 10)):
        got = sorted(map(tuple, phrases.find_phrases(docs, least, top).collect()))
        assert got == plain_phrases(texts, least, top) and got
    assert phrases.find_phrases(docs.limit(0)).count() == 0


def test_full_and_sparse_tiles_count_alike():
    draw = np.random.default_rng(2)
    a = np.concatenate([draw.integers(1, 600, 400_000), draw.integers(1, 50_000, 50_000)])
    b = np.concatenate([draw.integers(1, 600, 400_000), draw.integers(1, 50_000, 50_000)])
    got = {(pair >> 32, pair & 0xFFFFFFFF): n for pair, n in zip(*map(np.ndarray.tolist, phrases.count_pairs(a, b)))}
    assert got == Counter(zip(a.tolist(), b.tolist()))


def test_longer_phrases_begin_where_shorter_ones_may_be_frequent():
    units = np.array([1, 2, 3, 4, 0, 2, 3, 4, 5, 0, 7], dtype=np.uint32)

    def bits(*known):
        out = np.zeros(phrases.FILTER_BITS >> 3, dtype=np.uint8)
        for place in phrases.filter_place(*map(np.array, zip(*known))).tolist():
            out[place >> 3] |= 1 << (place & 7)
        return out

    def pair(a, b):
        return a << 32 | b

    # Texts hold the ids of words alone, so nothing is joined to count phrases of three and four.
    first, last = phrases.longer_phrases(units, 3, bits((pair(2, 3), pair(2, 3)), (pair(3, 4), pair(3, 4))))
    assert list(zip(first.tolist(), last.tolist())) == [(pair(2, 3), pair(3, 4))] * 2
    first, last = phrases.longer_phrases(units, 4, bits((pair(2, 3), pair(3, 4)), (pair(3, 4), pair(4, 5))))
    assert list(zip(first.tolist(), last.tolist())) == [(pair(2, 3), pair(4, 5))]
    assert len(phrases.longer_phrases(units[:1], 4, bits((0, 0)))[0]) == 0
