"""Documents beside their next ones against plain Python, on made-up rows."""

import hashlib
import re

from pyspark.sql import functions as F

from civicspark.llm import versions
from civicspark.llm.fingerprints import PARAGRAPH


def digests(text):
    return {hashlib.sha256(p.encode()).hexdigest()[:8] for line in text.split("\n") for p in re.findall(PARAGRAPH, line)}


def likeness(a, b):
    a, b = digests(a), digests(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def expected(rows):
    """doc_id, text, start of the next text, likeness to it; row by row."""
    first = {}
    for doc_id, text in rows:
        first[doc_id] = min(first.get(doc_id, text or ""), text or "", key=str.encode)
    order = sorted(first, key=lambda i: (i is None, -(i or 0)))
    after = dict(zip(order, order[1:] + order[:1]))
    return [(i, t or "", first[after[i]][:len(t or "") // 3], likeness(t or "", first[after[i]])) for i, t in rows]


def test_next_documents_match_plain_python(documents):
    texts = ["One. Two. Three.\nFour", "One. Two. Five.", None, "", "é\U0001f600. Two. " * 40, "One. Two. Three.\nFour",
             "One. Two. Three.\nFour", "Other. Two.", "No id. One.", "No id. Two."]
    ids = [5, -3, 0, 2**63 - 1, -2**63, 7, 7, 7, None, None]
    for n in (len(ids), 1):
        docs = documents(texts[:n], ids=ids[:n]).withColumn("key", F.lit("own"))
        rows = versions.beside_next(docs, 3).withColumn("edited", F.col("text"))
        got = [(r.doc_id, r.text, r.next_start) for r in rows.collect()]
        want = expected(list(zip(ids, texts))[:n])
        assert sorted(got, key=repr) == sorted([w[:3] for w in want], key=repr)
        compared = versions.compare_versions(rows).collect()
        assert all(r.near_edited == 1 and r.fingerprint == r.edited_fingerprint for r in compared)
        assert sorted(round(r.near_next, 9) for r in compared) == sorted(round(w[3], 9) for w in want)
    assert versions.beside_next(documents([]), 3).count() == 0
