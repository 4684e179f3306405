"""The landing ledger, on batches built here."""

import io
import zipfile

from pyspark.sql import functions as F

from civicspark.plans import landing as jobs
from civicspark.sources.ledger import LandingLedger

LISTING = "path string, modificationTime timestamp, length long, content binary, landing_batch int"


def _zip(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, data in members:
            archive.writestr(name, data)
    return out.getvalue()


def _batches(spark):
    damaged = bytearray(_zip([("whole.csv", b"w"), ("torn.csv", b"some text")]))
    damaged[damaged.index(b"some text")] ^= 1
    files = [
        ("/b1/a.csv", b"one", 1), ("/b1/e.csv", b"", 1), ("/b1/z.zip", _zip([("d/a.csv", b"two"), ("k.CSV", b"k"), ("n.txt", b"n")]), 1),
        ("/b1/torn.zip", bytes(damaged), 1), ("/b1/never.csv", b"", 1),
        ("/b2/a.csv", b"one", 2), ("/b2/e.csv", b"", 2), ("/b2/y.zip", _zip([("e.csv", b"full"), ("e.csv", b"other"), ("e.csv", b"")]), 2),
        ("/b2/no.zip", b"no archive", 2), ("/b2/never.csv", b"", 2), ("/b2/A.csv", b"", 2),
        ("/b4/e.csv", b"full", 4), ("/b4/A.csv", b"late", 4), ("/b4/x%20y.csv", b"x", 4)]
    return spark.createDataFrame([(p, None, len(c), c, b) for p, c, b in files], LISTING)


EXPECTED = {
    "a.csv": (1, "/b1/a.csv", 3, 2, 1), "k.CSV": (1, "/b1/z.zip", 1, 0, 0), "e.csv": (2, "/b2/y.zip", 4, 3, 2),
    "never.csv": (2, "/b2/never.csv", 0, 0, 0), "A.csv": (4, "/b4/A.csv", 4, 0, 0), "x%20y.csv": (4, "/b4/x%20y.csv", 1, 0, 0)}


def _entries(ledger):
    return {r.file_name: (r.landing_batch, r.origin, r.length, r.omitidas, r.revisadas) for r in ledger.entries.read().collect()}


def test_ledger_lands_batches_once_and_goes_on_after_a_stop(spark, tmp_path):
    files, root = _batches(spark), str(tmp_path / "ledger")
    for batch in (1, 2, 2, 1):
        LandingLedger(spark, root).land(files.where(F.col("landing_batch") == batch), batch)
    ledger = LandingLedger(spark, root)
    assert ledger.landed(2) and not ledger.landed(4)
    before = _entries(ledger)
    assert before["A.csv"] == (2, "/b2/A.csv", 0, 0, 0) and before["e.csv"] == (2, "/b2/y.zip", 4, 2, 2)
    ledger.land(files.where(F.col("landing_batch") == 4), 4)
    assert _entries(ledger) == _entries(LandingLedger(spark, root)) == EXPECTED
    stored = {r.file_name: bytes(r.content) for r in ledger.files().collect()}
    assert stored == {"a.csv": b"one", "k.CSV": b"k", "e.csv": b"full", "never.csv": b"", "A.csv": b"late", "x%20y.csv": b"x"}


def test_a_batch_opens_no_earlier_archive(spark, tmp_path):
    """The earlier batches' files are gone, as in a landing area that is emptied."""
    files, root = _batches(spark), str(tmp_path / "ledger")
    for batch in (1, 2, 4):
        only = files.where(F.col("landing_batch") == batch)
        LandingLedger(spark, root).land(only, batch)
    assert _entries(LandingLedger(spark, root)) == EXPECTED


def test_ledger_job_matches_a_plain_replay(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    copies = []
    for r in spark.read.parquet(f"{source}/landed_files.parquet").collect():
        name = r.path.rsplit("/", 1)[-1]
        if name.lower().endswith(".csv"):
            copies.append((r.landing_batch, r.path, 0, name, bytes(r.content)))
        elif name.lower().endswith(".zip"):
            try:
                archive = zipfile.ZipFile(io.BytesIO(r.content))
                copies += [(r.landing_batch, r.path, i, info.filename.rsplit("/", 1)[-1], archive.read(info))
                           for i, info in enumerate(archive.infolist()) if info.filename.lower().endswith(".csv")]
            except zipfile.BadZipFile:
                pass
    ledger = {}
    for batch, origin, _, name, data in sorted(copies):
        if name in ledger and ledger[name][2]:
            ledger[name][3] += 1
            ledger[name][4] += data != ledger[name][2]
        else:
            ledger[name] = [batch, origin, data, 0, 0]
    got = jobs.landing_ledger(spark, source, str(tmp_path / "ledger"))
    assert got.columns == ["file_name", "landing_batch", "origin", "length", "omitidas", "revisadas"]
    assert {tuple(r) for r in got.collect()} == {(n, b, o, len(d), s, v) for n, (b, o, d, s, v) in ledger.items()}
