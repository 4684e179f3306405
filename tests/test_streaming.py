"""Streaming loads survive restarts: files landed after a restart are
loaded once, and files loaded before it are not loaded again."""

import datetime as dt
import tempfile
from civicspark.streaming import loads as S

HEADER = "cod_universidad,anio,des_capitulo,credito_total\n"


def _land(spark, folder, batch, files):
    t = dt.datetime(2024, 1, batch)
    rows = [(path, t, len(c), c, batch) for path, c in files]
    spark.createDataFrame(rows, S.LANDED_SCHEMA).coalesce(1).write.parquet(f"{folder}/listing/b{batch:04d}")


def _run(spark, root):
    q = S.start_expense_file_load(spark, f"{root}/listing/*", f"{root}/table", f"{root}/ckpt")
    q.awaitTermination()
    return S.read_expense_stream_table(spark, f"{root}/table")


def test_expense_stream_loads_each_file_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = (HEADER + "23,2020,Personal,\"1.000,00\"\n23,2020,Bienes,5\n").encode()
    _land(spark, root, 1, [("/l/presupuesto-de-gastos-2020.csv", first), ("/l/readme.txt", b"x")])
    assert _run(spark, root).count() == 2

    second = (HEADER + "23,2021,Personal,\"2,50\"\n").encode("latin-1")
    _land(spark, root, 2, [("/l/presupuesto-de-gastos-2021.csv", second)])
    out = _run(spark, root)
    assert sorted((r["anio"], str(r["credito_total"])) for r in out.collect()) == [
        (2020, "1000.00"), (2020, "5.00"), (2021, "2.50")]
    assert _run(spark, root).count() == 3
