"""Landed files: listing, naming rules, archives, encodings and CSV parsing.

The input is a binary-file listing (`path, modificationTime, length,
content`, plus `landing_batch`), as `spark.read.format("binaryFile")`
produces it. Naming rules and encoding checks are native expressions; only
archive extraction and CSV record parsing run Python, per file, inside
Arrow-batched `mapInArrow` tasks.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicspark.operators.rows import keep_first

# Entity, dataset id stem, entity code in graph IRIs, keywords, title.
CATALOG_ENTITIES = {
    "tenders": ("licitaciones", "licitacion", ["licitaciones", "contratos", "transparencia", "gasto"],
                "Licitaciones de contratos mayores"),
    "expenses": ("presupuestos-gastos", "presupuesto_gastos", ["presupuestos", "economía", "gasto"],
                 "Presupuestos de gastos"),
    "revenues": ("presupuestos-ingresos", "presupuesto_ingresos", ["presupuestos", "economía", "ingresos"],
                 "Presupuestos de ingresos"),
    "calls": ("convocatorias-ayudas", "convocatoria_ayuda", ["ayudas", "becas", "convocatorias"],
              "Convocatorias de ayudas"),
    "grants": ("ayudas-concedidas", "ayuda", ["ayudas", "becas", "concedidas"], "Ayudas concedidas"),
}

# Raw columns each entity's CSV files provide.
RAW_SCHEMAS = {
    "expenses": ["cod_universidad", "anio", "cod_partida", "des_capitulo", "des_articulo", "des_concepto",
                 "credito_inicial", "modificaciones", "credito_total"],
    "revenues": ["cod_universidad", "anio", "cod_partida", "des_capitulo", "des_articulo", "des_concepto",
                 "credito_inicial", "modificaciones", "credito_total"],
    "calls": ["cod_convocatoria", "cod_universidad", "nombre_convocatoria", "fecha_inicio_solicitudes",
              "fecha_fin_solicitudes", "des_categoria"],
    "grants": ["cod_universidad", "cod_convocatoria_ayuda", "cuantia_total", "anio"],
    "tenders": ["identificador", "lote", "nif_oc", "primera_publicacion",
                "presupuesto_base_sin_impuestos_licitacion_o_lote",
                "importe_adjudicacion_sin_impuestos_licitacion_o_lote", "resultado_licitacion_o_lote",
                "identificador_adjudicatario_de_la_licitacion_o_lote", "adjudicatario_licitacion_o_lote",
                "objeto_licitacion_o_lote", "link_licitacion", "descripcion_de_la_financiacion_europea"],
    "documents": ["id", "content", "lote"],
}


def file_name(path: Column) -> Column:
    """Last path segment, taken literally."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_zip(path: Column) -> Column:
    return F.lower(path).endswith(".zip")


def entity_by_name(name: Column) -> Column:
    """The five loader rules on the lower-cased name, first match wins."""
    n = F.lower(name)
    return (F.when(n.contains("presupuesto-de-gastos") | n.contains("presupuesto_de_gastos"), "expenses")
            .when(n.contains("presupuesto-de-ingresos") | n.contains("presupuesto_de_ingresos"), "revenues")
            .when(n.contains("conv-ayudas") | n.contains("conv_ayudas"), "calls")
            .when(n.contains("ayudas") & ~n.contains("conv"), "grants")
            .when(n.contains("licitaciones") | n.contains("contratos-mayores"), "tenders"))


def catalog_entity_by_name(name: Column) -> Column:
    """The stricter catalog rules (hyphen spellings only), first match wins."""
    n = F.lower(name)
    return (F.when(n.contains("licitaciones"), "tenders")
            .when(n.contains("presupuesto-de-gastos"), "expenses")
            .when(n.contains("presupuesto-de-ingresos"), "revenues")
            .when(n.contains("conv-ayudas"), "calls")
            .when(n.contains("ayudas") & n.contains("anonimizado"), "grants"))


def classify_files(landed: DataFrame) -> DataFrame:
    """Plain files named '*.csv' (lower case) assigned to an entity."""
    name = file_name(F.col("path"))
    return (landed.select("path", name.alias("file_name"))
            .where(F.col("file_name").endswith(".csv"))
            .select("path", "file_name", entity_by_name(F.col("file_name")).alias("entity"))
            .where(F.col("entity").isNotNull()))


def dataset_catalog(files: DataFrame, tag: str) -> DataFrame:
    """Catalog entries for CSV files: entity, fiscal year, ids, keywords.

    `files` has `path` and `file_name` columns. The lookup of per-entity
    texts is a five-row table joined by broadcast.
    """
    spark = files.sparkSession
    lookup = spark.createDataFrame(
        [(e, stem, code, kws, title) for e, (stem, code, kws, title) in CATALOG_ENTITIES.items()],
        "entity string, stem string, entity_code string, keywords array<string>, title_stem string")
    year = F.coalesce(F.nullif(F.regexp_extract(F.col("file_name"), r"([0-9]{4})", 1), F.lit("")), F.lit("2023"))
    base = (files.where(F.col("file_name").endswith(".csv"))
            .select("path", "file_name", catalog_entity_by_name(F.col("file_name")).alias("entity"),
                    year.alias("fiscal_year"))
            .where(F.col("entity").isNotNull()))
    out = base.join(F.broadcast(lookup), "entity")
    return out.select(
        "path", "file_name", "entity", "fiscal_year",
        F.concat(F.lit("dataset-"), F.col("stem"), F.lit(f"-{tag}-"), F.col("fiscal_year")).alias("dataset_id"),
        "keywords",
        F.concat_ws(" ", F.col("title_stem"), F.col("fiscal_year")).alias("title"),
        F.concat(F.lit("Datos de "), F.lower(F.col("title_stem")), F.lit(" del año "), F.col("fiscal_year"),
                 F.lit(".")).alias("description"),
        "entity_code",
    )


def new_files_only(landed: DataFrame, batch: int) -> DataFrame:
    """Plain files of `batch` whose name never landed earlier with content."""
    named = landed.where(~is_zip(F.col("path"))).select(
        "path", file_name(F.col("path")).alias("file_name"), "length", "landing_batch")
    current = named.where(F.col("landing_batch") == batch)
    earlier = named.where((F.col("landing_batch") < batch) & (F.col("length") > 0)).select("file_name")
    return current.join(earlier, "file_name", "left_anti").select("path", "file_name", "length")


# Archives ---------------------------------------------------------------------

MEMBER_SCHEMA = ("archive string, member_index long, member string, file_name string, "
                 "length long, content binary")


def _zip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """CSV members of each archive in member order; unreadable archives
    yield nothing. Members are checked first and then handed on one by one, so
    a task holds one of them at a time."""
    schema = pa.schema([("archive", pa.string()), ("member_index", pa.int64()), ("member", pa.string()),
                        ("file_name", pa.string()), ("length", pa.int64()), ("content", pa.binary())])
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            try:
                archive = zipfile.ZipFile(pa.BufferReader(content.as_buffer() or b""))
                members = [(i, info) for i, info in enumerate(archive.infolist())
                           if not info.is_dir() and info.filename.lower().endswith(".csv")]
                for _, info in members:
                    with archive.open(info) as data:
                        while data.read(1 << 20):
                            pass
            except (zipfile.BadZipFile, OSError, ValueError, EOFError, NotImplementedError, RuntimeError,
                    zlib.error):
                continue
            for i, info in members:
                data = archive.read(info)
                name = info.filename.replace("\\", "/").rsplit("/", 1)[-1]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (
                    path, i, info.filename, name, len(data), data)))], schema=schema)


def archive_members(landed: DataFrame) -> DataFrame:
    """Every CSV member of every landed '.zip' (any case) file."""
    archives = landed.where(is_zip(F.col("path"))).select("path", "content")
    return archives.mapInArrow(_zip_members, MEMBER_SCHEMA)


def zip_extract_csv(landed: DataFrame) -> DataFrame:
    """One file per base name: the first non-empty copy by archive path,
    then member order."""
    members = archive_members(landed).where(F.col("length") > 0)
    first = keep_first(members.select("file_name", "archive", "member_index", "member", "length", "content"),
                       ["file_name"], order=("archive", "member_index"))
    return first.select("file_name", "archive", "member", "length", "content")


def csv_copies(landed: DataFrame) -> DataFrame:
    """Every landed copy of a CSV file: plain files, and members of readable
    archives with their place there."""
    plain = landed.where(~is_zip(F.col("path")) & F.lower(F.col("path")).endswith(".csv")).select(
        file_name(F.col("path")).alias("file_name"), F.col("path").alias("origin"),
        F.lit(0).cast("long").alias("place"), F.octet_length("content").cast("bigint").alias("length"), "content")
    return plain.unionByName(archive_members(landed).select(
        "file_name", F.col("archive").alias("origin"), F.col("member_index").alias("place"), "length", "content"))


def land_archives(landed: DataFrame, batch: int) -> DataFrame:
    """Files to process from `batch`: plain CSV files and CSV members of its
    valid archives, skipping names that landed earlier with content."""
    def incoming(df: DataFrame) -> DataFrame:
        plain = df.where(~is_zip(F.col("path")) & F.lower(F.col("path")).endswith(".csv")).select(
            file_name(F.col("path")).alias("file_name"), F.col("path").alias("origin"),
            F.lit(0).cast("long").alias("member_index"), "length", "content")
        members = archive_members(df)
        per_archive = keep_first(members.where(F.col("length") > 0), ["archive", "file_name"],
                                 order=("member_index",))
        extracted = per_archive.select("file_name", F.col("archive").alias("origin"), "member_index",
                                       "length", "content")
        return plain.unionByName(extracted)

    current = incoming(landed.where(F.col("landing_batch") == batch))
    earlier = incoming(landed.where(F.col("landing_batch") < batch)).where(F.col("length") > 0).select("file_name")
    kept = current.join(earlier, "file_name", "left_anti")
    first = keep_first(kept, ["file_name"], order=("origin", "member_index"))
    return first.select("file_name", "origin", "length", "content")


# Encodings and CSV records ------------------------------------------------------

BOM = bytes([0xEF, 0xBB, 0xBF])

# Most parsed records held before an Arrow batch is handed back to Spark.
BATCH_ROWS = 10_000


def detect_encoding(content: Column) -> tuple[Column, Column]:
    """(encoding, has_bom): UTF-8 when the bytes after an optional BOM are
    valid UTF-8 (empty counts as valid), else ISO-8859-1."""
    has_bom = F.substring(content, 1, 3) == F.lit(BOM)
    body = F.when(has_bom, F.substring(content, 4, 2147483647)).otherwise(content)
    valid = F.is_valid_utf8(body.cast("string"))
    return F.when(valid, F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")), has_bom


def csv_mixed_encoding(landed: DataFrame) -> DataFrame:
    files = landed.where(~is_zip(F.col("path")) & F.lower(F.col("path")).endswith(".csv"))
    enc, bom = detect_encoding(F.col("content"))
    return files.select("path", enc.alias("encoding"), bom.alias("has_bom"))


# Size from which a CSV file is cut into parts for several tasks.
PART_BYTES = 4 << 20


def csv_parts(data: bytes, part_bytes: int | None = None) -> Iterator[tuple[int, bytes]]:
    """Cut a CSV file between records: for each part the number of its first
    record, and the header line with the part's records.

    A line break ends a record unless an odd number of quotes comes before it.
    That holds where every quote opens or closes a field or is doubled inside
    one, and lines end in a line feed. Any other file stays whole.
    """
    part_bytes = part_bytes or PART_BYTES
    data = data.removeprefix(BOM)
    raw = np.frombuffer(data, dtype=np.uint8)
    quotes, last = np.flatnonzero(raw == ord('"')), len(raw) - 1
    beside = np.isin(np.arange(256), list(b',"\r\n'))
    opening, closing = quotes[::2], quotes[1::2]

    def outside(places: np.ndarray) -> np.ndarray:
        return places[np.searchsorted(quotes, places) % 2 == 0]

    returns = outside(np.flatnonzero(raw == 13))
    if (len(raw) <= part_bytes or len(quotes) % 2
            or not (beside[raw[opening - 1]] | (opening == 0)).all()
            or not (beside[raw[np.minimum(closing + 1, last)]] | (closing == last)).all()
            or not (raw[np.minimum(returns + 1, last)] == 10).all()):
        yield 0, data
        return
    breaks = outside(np.flatnonzero(raw == 10))
    starts, ends = np.append(0, breaks + 1), np.append(breaks, len(raw))
    blank = (ends == starts) | (ends == starts + 1) & (raw[np.minimum(starts, last)] == 13)
    starts = np.append(starts[~blank], len(raw))
    if len(starts) < 3:  # no record after the header
        yield 0, data
        return
    header, records = data[starts[0]:starts[1]], starts[1:]
    firsts = np.append(np.unique(records[:-1] // part_bytes, return_index=True)[1], len(records) - 1)
    for first, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        yield first, header + data[records[first]:records[end]]


def split_csv_files(files: DataFrame) -> DataFrame:
    """Files (file_name, content, encoding and others) in parts of a few
    megabytes, each with its header and `first_row`, spread over tasks."""
    schema = files.select("*", F.lit(0).cast("long").alias("first_row")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, cell in enumerate(batch.column("content")):
                others = batch.slice(i, 1)
                for first, part in csv_parts(cell.as_py() or b""):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part], pa.binary()) if name == "content" else others.column(name)
                         for name in others.schema.names] + [pa.array([first], pa.int64())],
                        [*others.schema.names, "first_row"])

    return files.mapInArrow(cut, schema).repartition("file_name", "first_row")


def _parse_csv(columns: list[str]):
    names = ["src_file", "src_row", *columns]
    schema = pa.schema([("src_file", pa.string()), ("src_row", pa.int64()), *[(c, pa.string()) for c in columns]])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            out = {n: [] for n in names}
            for name, content, encoding, first in zip(*(batch.column(c) for c in (
                    "file_name", "content", "encoding", "first_row"))):
                text = content.as_py().decode("utf-8" if encoding.as_py() == "UTF-8" else "latin-1")
                reader = filter(None, csv.reader(io.StringIO(text, newline="")))  # without blank lines
                header = next(reader, None)
                if header is None:
                    continue
                index = {h: i for i, h in reversed(list(enumerate(header)))}
                pos, name = [index.get(c) for c in columns], name.as_py()
                for row_no, record in enumerate(reader, first.as_py()):
                    out["src_file"].append(name)
                    out["src_row"].append(row_no)
                    for c, p in zip(columns, pos):
                        v = record[p] if p is not None and p < len(record) else None
                        out[c].append(v if v != "" else None)
                    if len(out["src_row"]) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_pydict(out, schema=schema)
                        out = {n: [] for n in names}
            yield pa.RecordBatch.from_pydict(out, schema=schema)
    return parse


def parse_csv_parts(parts: DataFrame, columns: list[str]) -> DataFrame:
    """CSV records of the parts of files, bound by header name, with each
    record's number in its file."""
    schema = "src_file string, src_row long, " + ", ".join(f"`{c}` string" for c in columns)
    return parts.select("file_name", "content", "encoding", "first_row").mapInArrow(_parse_csv(columns), schema)


def parse_csv_files(files: DataFrame, columns: list[str]) -> DataFrame:
    """CSV records of each file (file_name, content, encoding), bound by
    header name. Large files are cut between records and parsed by many tasks."""
    return parse_csv_parts(split_csv_files(files.select("file_name", "content", "encoding")), columns)


def csv_scan(landed: DataFrame, entity: str, encodings: DataFrame | None = None) -> DataFrame:
    """Raw string rows of the landed files one entity's rule assigns it."""
    files = classify_files(landed).where(F.col("entity") == entity)
    enc = encodings if encodings is not None else csv_mixed_encoding(landed)
    withc = files.join(landed.select("path", "content"), "path").join(enc.select("path", "encoding"), "path")
    return parse_csv_files(withc, RAW_SCHEMAS[entity])
