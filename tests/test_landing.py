"""Landing area: naming rules, batches, archives, encodings and CSV
parsing, on file listings built here."""

import csv
import io
import zipfile

import pytest

from civicspark import config
from civicspark.plans.file_drop import load_file_drop
from civicspark.sources import landing

LISTING = "path string, modificationTime timestamp, length long, content binary, landing_batch int"


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def _listing(spark, files):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(p, t, len(c), c, b) for p, c, b in files], LISTING)


def test_classify_files_rules(spark):
    names = ["presupuesto-de-gastos-2020.csv", "Presupuesto_De_Ingresos_2021.csv", "conv-ayudas-2022.csv",
             "ayudas-anonimizado-2022.csv", "licitaciones-2023.csv", "contratos-mayores.csv", "readme.csv",
             "presupuesto-de-gastos-2020.CSV", "ayudas.zip"]
    df = _listing(spark, [(f"/land/{n}", b"x", 1) for n in names])
    got = {r["file_name"]: r["entity"] for r in landing.classify_files(df).collect()}
    assert got == {"presupuesto-de-gastos-2020.csv": "expenses", "Presupuesto_De_Ingresos_2021.csv": "revenues",
                   "conv-ayudas-2022.csv": "calls", "ayudas-anonimizado-2022.csv": "grants",
                   "licitaciones-2023.csv": "tenders", "contratos-mayores.csv": "tenders"}


def test_new_files_only_skips_names_landed_with_content(spark):
    df = _listing(spark, [("/a/x.csv", b"old", 1), ("/a/empty.csv", b"", 1),
                          ("/b/x.csv", b"new", 2), ("/b/empty.csv", b"now", 2), ("/b/y.csv", b"y", 2),
                          ("/b/z.zip", b"zz", 2)])
    got = sorted(r["file_name"] for r in landing.new_files_only(df, 2).collect())
    assert got == ["empty.csv", "y.csv"]


def test_zip_extract_takes_first_non_empty_copy(spark):
    a = _zip([("dir/one.csv", "h\n1\n"), ("two.csv", ""), ("notes.txt", "n")])
    b = _zip([("one.csv", "h\n2\n"), ("two.csv", "h\n3\n")])
    df = _listing(spark, [("/l/a.zip", a, 1), ("/l/b.ZIP", b, 1), ("/l/broken.zip", b"not a zip", 1)])
    got = {r["file_name"]: (r["archive"], r["content"]) for r in landing.zip_extract_csv(df).collect()}
    assert got == {"one.csv": ("/l/a.zip", b"h\n1\n"), "two.csv": ("/l/b.ZIP", b"h\n3\n")}


def test_detect_encoding(spark):
    df = _listing(spark, [("/e/utf8.csv", "año".encode(), 1), ("/e/bom.csv", b"\xef\xbb\xbf" + "año".encode(), 1),
                          ("/e/latin.csv", "año".encode("latin-1"), 1), ("/e/empty.csv", b"", 1)])
    got = {r["path"]: (r["encoding"], r["has_bom"]) for r in landing.csv_mixed_encoding(df).collect()}
    assert got == {"/e/utf8.csv": ("UTF-8", False), "/e/bom.csv": ("UTF-8", True),
                   "/e/latin.csv": ("ISO-8859-1", False), "/e/empty.csv": ("UTF-8", False)}


@pytest.mark.parametrize("rows", [3, 25_003])
def test_csv_scan_binds_by_header_in_any_order(spark, rows):
    header = "credito_total,anio,cod_universidad,extra\n"
    body = "".join(f'"1.{i % 1000:03d},5",{2000 + i % 20},023,z\n' for i in range(rows))
    quoted = '"multi\nline",2021,023,z\n'
    latin = ("anio,des_capitulo\n2022,Inversión\n").encode("latin-1")
    df = _listing(spark, [("/c/presupuesto-de-gastos-a.csv", (header + body + quoted).encode(), 1),
                          ("/c/presupuesto-de-gastos-b.csv", latin, 1)])
    out = landing.csv_scan(df, "expenses")
    assert out.count() == rows + 2
    a = out.where(out.src_file == "presupuesto-de-gastos-a.csv").orderBy("src_row").collect()
    assert [r["src_row"] for r in a] == list(range(rows + 1))
    assert (a[0]["anio"], a[0]["credito_total"], a[0]["cod_universidad"], a[0]["des_capitulo"]) == (
        "2000", "1.000,5", "023", None)
    assert a[-1]["credito_total"] == "multi\nline"
    b = out.where(out.src_file == "presupuesto-de-gastos-b.csv").collect()
    assert [(r["anio"], r["des_capitulo"]) for r in b] == [("2022", "Inversión")]


def test_csv_files_are_cut_between_records():
    # Made-up records with breaks and doubled quotes inside fields, and blank lines.
    text = 'a,b\r\n1,"x\ny"\r\n\r\n2,"say ""no"""\r\n3,\r\n4,"last"'.encode()
    whole = [r for r in csv.reader(io.StringIO(text.decode(), newline="")) if r]
    for size in (1, 5, 12, 30, 1000):
        records = []
        for first, part in landing.csv_parts(landing.BOM + text, size):
            header, *own = [r for r in csv.reader(io.StringIO(part.decode(), newline="")) if r]
            assert header == ["a", "b"] and first == len(records)
            records += own
        assert records == whole[1:]
    assert len(list(landing.csv_parts(text, 5))) > 1
    for odd in (b'a\n1"\n2"3\n', b'a\r1\r2\r\n', b'a\n"open\n1\n', b'', b'a', b'\n\n'):
        assert list(landing.csv_parts(odd, 1)) == [(0, odd)]


def test_file_drop_counts_records_of_every_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "PART_BYTES", 16)
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as z:
        z.writestr("in/licitaciones.csv", "identificador,nif_oc,importe_adjudicacion_sin_impuestos_licitacion_o_lote\n"
                                          "7,Q1,\"10,50\"\n7,Q1,3\n8,Q2,4\n")
    files = {"/d/presupuesto-de-gastos-1.csv": b"anio,credito_total\n2020,\"1.000,00\"\n2020,\n2021,5\n",
             "/d/presupuesto-de-ingresos-1.csv": b"", "/d/other.csv": b"a\n1\n",
             "/d/conv-ayudas.csv": b"cod_convocatoria\nC1\nC1\n",
             "/d/ayudas.csv": b"cod_convocatoria_ayuda,cuantia_total\nC1,2\nC9,3\n", "/d/t.zip": archive.getvalue()}
    spark.createDataFrame([(p, len(c), c) for p, c in files.items()], "path string, length long, content binary").write.parquet(
        f"{tmp_path}/bulk_files.parquet")
    spark.createDataFrame([(config.OWNER_CODE, "Q1", "Name", "N")], "cod_universidad string, nifoc string, des_universidad string, "
                          "nombre_corto string").write.parquet(f"{tmp_path}/institutions.parquet")
    got = {r[0]: (r[1], r[2], r[3], None if r[4] is None else str(r[4])) for r in
           load_file_drop(spark, str(tmp_path)).collect()}
    assert got == {
        "/d/presupuesto-de-gastos-1.csv": ("expenses", 3, 3, "1005.00"), "/d/presupuesto-de-ingresos-1.csv": ("revenues", 0, 0, None),
        "/d/conv-ayudas.csv": ("calls", 2, 1, None), "/d/ayudas.csv": ("grants", 2, 1, "2.00"),
        "/d/t.zip/in/licitaciones.csv": ("tenders", 3, 1, "10.50")}
