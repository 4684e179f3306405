"""The whole relational load: what is counted, and what readers may see."""

import glob
import os
from collections import Counter

from civicspark.operators.loads import load_institutions
from civicspark.plans import relational
from civicspark.sources.tables import published_version, read_published


def test_institutions(spark):
    register = spark.createDataFrame([(" 023 ", "Q1\t", None, "UA"), ("1", "Q2", " Uni ", None)],
                                     "cod_universidad string, nifoc string, des_universidad string, nombre_corto string")
    assert sorted(map(tuple, load_institutions(spark, register).collect())) == [("023", "Q1", "", "UA"), ("1", "Q2", "Uni", "")]
    assert [tuple(r) for r in load_institutions(spark, owner_nif="Q9").collect()] == [("023", "Q9", "", "")]


def test_audit_gives_each_row_one_reason(spark, data_dir):
    source = f"{data_dir}/odd"
    got = {(r.entity, r.src_file): tuple(r)[2:] for r in relational.load_audit(spark, source).collect()}
    assert all(read == sum(parts) for read, *parts in got.values())
    grants, calls = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("grant_rows", "call_rows"))
    known = {(r[0] or "").strip() for r in calls.select("cod_convocatoria").collect()}
    want = Counter()
    for (code,) in grants.select("cod_convocatoria_ayuda").collect():
        code = (code or "").strip()
        want["empty" if not code else "kept" if code in known else "missing"] += 1
    assert got["grants", None] == (grants.count(), want["kept"], want["empty"], want["missing"], 0, 0)
    assert got["calls", None][:2] == (calls.count(), len(known))
    for entity in ("calls", "grants", "tenders"):
        files = [counts for (name, file), counts in got.items() if name == entity and file is not None]
        if len(files) == sum(name == entity for name, _ in got) - 1:  # no rows without a file
            assert tuple(map(sum, zip(*files))) == got[entity, None]


def test_a_rejected_load_stays_invisible(spark, data_dir, tmp_path):
    source, root = f"{data_dir}/sf0.001", str(tmp_path / "tables")
    institutions = spark.read.parquet(f"{source}/institutions.parquet")

    def folder(name, register):
        """Institutions and calls alone; the other rows break constraints of their own."""
        for path in glob.glob(f"{source}/*_rows.parquet"):
            table = spark.read.parquet(path)
            kept = table if path.endswith("/call_rows.parquet") else table.limit(0)
            kept.write.parquet(str(tmp_path / name / os.path.basename(path)))
        register.write.parquet(str(tmp_path / name / "institutions.parquet"))
        return str(tmp_path / name)

    good, bad = folder("good", institutions), folder("bad", institutions.union(institutions))  # every key twice
    assert not any(r.publicado for r in relational.load_relational_tables(spark, bad, root).collect())
    assert published_version(spark, root) is None
    assert all(r.publicado for r in relational.load_relational_tables(spark, good, root).collect())
    version = published_version(spark, root)
    rejected = {r.tabla: r for r in relational.load_relational_tables(spark, bad, root).collect()}
    assert rejected["institutions"].violaciones > 0 and not rejected["grants"].publicado
    assert version is not None and published_version(spark, root) == version
    assert read_published(spark, root, "UNIVERSIDAD").count() == institutions.count()
