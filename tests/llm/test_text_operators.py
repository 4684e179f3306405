"""Tokens, packing, extraction, quality, similarity and scores on made-up rows."""

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicspark.llm import jaccard, packing, quality_classifier, quality_rules, scoring, token_counts
from civicspark.llm import texts as text_helpers
from civicspark.llm.extraction import extract_main_text, main_text
from civicspark.llm.tokens import encoder

ODD = [None, "", " ", "a", "\n\n", "a  b\x1c c \n d e ", "<|endoftext|> it's 12²", "\U0001f600" * 50, "x" * 5000]


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice("alpha beta gamma delta omega sigma kappa theta".split()) + str(rng.randrange(40))
                    for _ in range(words))


def test_ids_equal_the_reference_tokenizer(vocabulary):
    reference = Tokenizer.from_file(os.path.join(os.path.dirname(vocabulary), "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    rng = random.Random(3)
    pieces = [" ", "  ", "\n", "\t", " ", "a", "word", "'s", "!", "12", "é", "中", "\x1c", " "]
    for text in [t or "" for t in ODD] + ["".join(rng.choices(pieces, k=15)) for _ in range(3000)]:
        assert encoder(vocabulary).ids(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_packing_is_an_exact_round_trip(documents, vocabulary):
    texts = ODD + [prose(i, 1 + i * 13 % 700) for i in range(60)]
    pieces = packing.pack_documents(documents(texts), vocabulary, capacity=256).toPandas()
    for doc_id, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4")
        assert ids.tolist() == [*encoder(vocabulary).ids(texts[doc_id] or ""), 0]
        assert (own["start"] == own["length"].cumsum() - own["length"]).all() and (own["doc_tokens"] == len(ids)).all()
    assert pieces["doc_id"].nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all()
        total = own["length"].sum()
        assert total <= 256 and total & (total - 1) == 0  # nothing to pad
    assert packing.pack_documents(documents([]), vocabulary).count() == 0


def test_packed_pieces_are_short_only_if_their_documents_are():
    rng = random.Random(5)
    packer = packing.Packer(1024, 0)
    for doc_id in range(3000):
        tokens = rng.choice([1, 40, 100, 300, 700, 980, 1024, 1030, 5000]) + rng.randrange(30)
        packer.add(doc_id, b"".join(i.to_bytes(4, "little") for i in range(tokens - 1, -1, -1)))
        assert len(packer.waiting) <= packing.MAX_WAITING
    before = len(packer.rows)
    assert all(length >= 64 or length == tokens for _, _, length, _, tokens, _, _ in packer.rows)
    packer.finish()
    assert len(packer.rows) - before < 400
    sequences = defaultdict(list)
    for row in packer.rows:
        sequences[row[5]].append(row)
    assert all(any(set(row[3]) != {0} for row in rows) for rows in sequences.values())  # more than end marks


def test_packing_takes_short_documents_alone():
    for capacity in (1, 2, 16, 1024):
        for tokens in (1, 3, 100):
            packer = packing.Packer(capacity, 0)
            for doc_id in range(999):
                packer.add(doc_id, bytes(4 * tokens))
            packer.finish()
            filled = Counter()
            for row in packer.rows:
                filled[row[5]] += row[2]
            assert sum(filled.values()) == 999 * tokens
            assert sum(size < capacity for size in filled.values()) <= capacity.bit_length()


def test_line_tokens_add_up(documents, vocabulary):
    texts = ODD + ["one two\nthree\n\n four \n"]
    for rule in token_counts.RULES:
        rows = token_counts.count_section_tokens(documents(texts), vocabulary, rule).toPandas()
        for doc_id, own in rows.groupby("doc_id"):
            text = texts[doc_id] or ""
            assert own["n_tokens"].sum() == len(encoder(vocabulary).ids(text))
            spans = list(zip(own["start"], own["end"]))
            assert "".join(text[a:b] for a, b in spans) == text
            assert len(spans) == max(1, len(text.split("\n")) - text.endswith("\n"))


def test_crossing_tokens_follow_the_rule():
    starts, ends, bounds = np.array([0, 3, 6]), np.array([3, 6, 9]), np.array([0, 4, 9])
    assert [token_counts.allocate(starts, ends, bounds, r)[0].tolist() for r in token_counts.RULES] == [
        [0, 0, 1], [0, 1, 1], [0, 1, 1]]


def test_main_text_leaves_the_frame_out(spark):
    # A made-up page with every kind of frame around its article.
    page = """<html><head><title>t</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
      <div class="cookie-notice">We use cookies, many, many, many, many of them</div><div id=sidebar><p>Side, side, side text</p></div>
      <div class="content"><h2>Head &amp; line</h2><p>First, long   paragraph,<br>with <b>bold</b> text, and more.<p>Short.
      <ul><li>Item one</li><li>Item two</li></ul><script>var a = "</p>";</script></div>
      <section class=comments><p>A comment, by a reader, who writes, a lot, of things, here.</p></section>
      <form><label>Mail</label><input></form><footer>&copy; us</footer>"""
    text = "Head & line\n\nFirst, long paragraph, with bold text, and more.\n\nShort.\n\nItem one\n\nItem two"
    assert main_text(page) == text
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (None, "v", ""), (4, "w", "<p>a&ltb")],
                                 "page_id bigint, url string, html string")
    assert sorted(r.text for r in extract_main_text(rows).collect()) == sorted([text, "", "", "a<b"])


def test_main_text_survives_layout_names():
    # Made-up pages whose layout wrappers are named like frames.
    one, two = ("A long enough paragraph, with commas, about the budget of a town. " * n for n in (3, 2))
    text = f"{one.strip()}\n\n{two.strip()}"
    body = f"<p>{one}</p><p>{two}</p>"
    side = "<div class=sidebar><p>Some words about the people who write here.</p></div>"
    comments = f"<div class=comments><article class=comment-body><p>{one * 9}</p></article></div>"
    for page in (f"<div class='content has-sidebar'>{body}</div>{side}",
                 f"<div class='sidebar-layout'><div>{body}</div></div>{side}",
                 f"<form id=aspnetForm><div class=share>Share this</div><div>{body}</div>{side}</form>",
                 f"<div class='post related'><article>{body}</article></div>{side}",
                 f"<div class='elementor-widget elementor-widget-theme-post-content'>{body}</div>{side}",
                 f"<div><div class=elementor-widget><p>{one}</p></div><div class=elementor-widget><p>{two}</p></div></div>",
                 f"<div class='public-notice'>{body}</div>",
                 f"<div>{body}</div>{comments}"):
        assert main_text(page) == text, page


def test_main_text_keeps_what_lies_beside_the_article():
    # Made-up pages whose text is spread over several elements.
    long = ("A long enough paragraph, with commas, about the budget of a town. " * 4).strip()
    links = "<ul><li><a href=a>One more page</a></li><li><a href=b>Another page</a></li></ul>"
    for page, text in (
            (f"<main><h1>Head</h1><article><p>{long}</p></article>{links}</main>", ["Head", long]),
            (f"<main><header><h1>Head</h1></header><div><article><p>{long}</p></article></div></main>", ["Head", long]),
            (f"<main><article><p>{long}</p></article><article><p>{long}</p></article></main>", [long, long]),
            (f"<div><article><p>{long}</p></article><article><p>{long}</p></article></div>", [long, long]),
            (f"<div><div><div><p>{long}</p></div></div><div><div><p>{long}</p></div></div></div>", [long, long]),
            (f"<main><p>{long}</p><p>{long}</p></main><div><p>{long[:90]}</p></div>", [long, long]),
            (f"<div><p>Short.</p><blockquote><p>{long}</p><p>{long}</p></blockquote><p>End.</p>{links}</div>",
             ["Short.", long, long, "End."]),
            (f"<div>Bare.<blockquote><p>{long}</p><p>{long}</p></blockquote></div>", ["Bare.", long, long]),
            (f"<div><div><p>{long}</p></div><div>Short.</div><div><p>{long}</p></div></div>", [long, "Short.", long])):
        assert main_text(page).split("\n\n") == text, page


def test_main_text_prefers_a_short_article_to_a_long_sidebar():
    # Made-up pages.
    side = "<p>A long list of words about the people who write here, and of others.</p>" * 9
    article = "<article><h1>Head</h1><p>Short.</p></article>"
    for page in (f"{article}<div class=sidebar>{side}</div>", f"<div>{article}<div>{side}</div></div>",
                 f"<main>{article}<div class=widget>{side}</div></main>", f"<main><h1>Head</h1><p>Short.</p></main><div>{side}</div>"):
        assert main_text(page) == "Head\n\nShort.", page
    teaser = "<article><h2><a href=a>Another page</a></h2></article>"
    assert main_text(f"<div>{side}</div><section>{teaser}</section>").count("people") == 9


def test_main_text_takes_linear_time_on_deep_pages():
    # Made-up pages of elements that nobody closes.
    paragraph = "A few words, and some more of them to read."
    for tag in ("<b>", "<div class=widget>", "<i></u>", "<form>", "<article>"):
        assert main_text(f"{tag}<p>{paragraph}" * 20_000).count(paragraph) == 20_000, tag


def test_statistics_match_plain_counting(documents):
    texts = ODD + ["a b c a b c d\na b c a b c d\n\n \n# x", "éé $ $ $ $ $", prose(1, 80)]
    model = quality_rules.fit_quality(documents([]).select("doc_id", "text", F.lit(1).alias("label")).toPandas())
    rows = quality_rules.apply_quality_rules(documents(texts).withColumn("kept", F.lit("own")), model).collect()
    for row in rows:
        text, rules = row.text or "", row.rules
        words = [w.decode() for w in text.encode().split()]
        windows = list(zip(words, words[1:], words[2:]))
        often, seen, repeats = Counter(windows), set(), 0
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        for line in text.split("\n"):
            if line.encode().split():
                repeats += line in seen
                seen.add(line)
        assert (rules.n_words, rules.word_chars, rules.n_symbols, rules.n_dup_lines, rules.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeats, len(covered))
        assert rules.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and row.kept == "own"


def test_classifiers_are_right_on_held_out_texts(spark, documents):
    texts = [prose(i, 80) if i % 3 else " ".join(w + "%%" for w in prose(i, 80).split()) for i in range(300)] + ODD
    docs = documents(texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id bigint, quality int")
    model = quality_classifier.fit_quality_classifier(docs, labels, F.col("doc_id") < 150)
    scores = {r.doc_id: r.score for r in quality_classifier.score_quality(docs, model).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    rules = quality_rules.apply_quality_rules(docs, quality_rules.fit_quality_model(docs, labels)).collect()
    assert all(r.rules.kept == (r.doc_id % 3 > 0) for r in rules if 200 <= r.doc_id < 300)
    none = quality_classifier.fit_quality_classifier(docs, labels.limit(0))
    assert {r.score for r in quality_classifier.score_quality(docs, none).collect()} == {0.5}


def near_copies():
    rng, texts = random.Random(5), list(ODD)
    for size in (3, 5, 6, 9, 14, 40, 200):
        base = prose(size, size).split()
        for _ in range(14):
            copy = base[:]
            for _ in range(rng.randrange(0, 1 + size // 25 + 1)):
                copy[rng.randrange(size)] = f"new{rng.randrange(9)}"
            texts += [" ".join(copy), " ".join(copy[:rng.randrange(size // 2, size) + 1]).upper()]
    return texts


def plain_components(texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)] or [tuple(words)] * bool(words)
        sets.append(set(runs))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_similarity_join_equals_brute_force(documents, monkeypatch):
    texts = near_copies()
    expected = plain_components(texts)
    docs = documents(texts).withColumn("n", F.lit("clash"))
    for largest in (3000, 4):  # with 4, families are compared list by list
        monkeypatch.setattr(jaccard, "FAMILY_DOCS", largest)
        rows = jaccard.link_documents(docs).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected and len(rows) == len(texts)
    assert jaccard.link_documents(documents([])).count() == 0


def test_shingles_take_bounded_memory(monkeypatch):
    monkeypatch.setattr(text_helpers, "_powers", {})
    texts = pa.array([f"{i} " + "a few words " * 200 for i in range(1250)])
    tracemalloc.start()
    try:
        assert len(jaccard.text_sets(texts)) == 1250
        assert tracemalloc.get_traced_memory()[1] < 15 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_similarity_join_returns_rows_without_an_id(documents):
    docs = documents(["a b c d e f", "a b c d e f", None, "a b c d e f"], ids=[4, None, None, 2])
    found = [tuple(r) for r in jaccard.link_documents(docs).collect()]
    assert sorted(found, key=str) == sorted([(4, 2, 2), (2, 2, 2), (None, 2, None), (None, 0, None)], key=str)


def sequential_weighting(runs):
    """Log10 probability of all runs (context, byte) under the whole mixture,
    by its recursive definition."""
    counts = defaultdict(lambda: [0, 0])
    for key in runs:
        context, byte = key[:-1], key[-1]
        for bit in range(8):
            for depth in range(len(context) + 1):
                counts[context[:depth], (byte | 256) >> (8 - bit)][byte >> (7 - bit) & 1] += 1

    def estimate(zeros, ones):
        log = 0.0
        for n, hits in ((0, zeros), (zeros, ones)):
            for i in range(hits):
                log += math.log((i + 0.5) / (n + i + 1))
        return log

    def weighted(context, node):
        own = estimate(*counts[context, node])
        if len(context) == scoring.DEPTH:
            return own
        longer = sum(weighted(c, n) for c, n in list(counts)
                     if n == node and len(c) == len(context) + 1 and c[:-1] == context)
        return math.log(0.5) + np.logaddexp(own, longer)

    return {node: weighted((), node) for context, node in list(counts) if not context}


def test_tree_weights_follow_the_definition():
    data = np.frombuffer(scoring._PAD + "abé abé abc ab\n".encode(), np.uint8)
    keys, _ = scoring.byte_runs(data, np.array([0, len(data)]))
    levels = scoring.tree_levels(*np.unique(keys, return_counts=True), least=0)
    expected = sequential_weighting([tuple(int(k) >> 8 * s & 255 for s in range(5, -1, -1)) for k in keys])
    assert {int(n): round(w, 6) for n, w in zip(levels[0].nodes, levels[0].weighted)} == {
        n: round(w, 6) for n, w in expected.items()}
    # Over all next bytes, probabilities add up to one, after any context.
    for context in (keys[3] >> np.uint64(8), np.uint64(0x7A7A7A7A7A)):
        following = (context << np.uint64(8)) + np.arange(256, dtype=np.uint64)
        assert math.isclose((10 ** scoring.log10_probabilities(following, levels)).sum(), 1.0)


def test_scores_of_a_corpus(documents):
    texts = [prose(i, 150) for i in range(80)] + ODD
    learn = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    rows = scoring.score_documents(documents(texts).withColumn("learn", learn)).collect()
    tokens = [(t or "").encode().lower().split() + [0] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for t, h in zip(tokens, held) if not h for w in t)
    total, kinds = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own))
    unseen = [r for r in rows if held[r.doc_id] and r.doc_id < 80]
    assert sum(r.score for r in unseen) / sum(r.n_bytes for r in unseen) > -0.75  # 2.5 bits a byte
    blank = scoring.score_documents(documents(["ab"]).withColumn("learn", F.lit(False))).first()
    assert math.isclose(blank.score, 24 * math.log10(0.5), rel_tol=1e-6) and blank.train_tokens == 0
