"""Loads from real folders of coupon uploads and statement files."""

import os

from batchrecon.operators import coupons as C
from batchrecon.plans.loads import load_statement_files
from batchrecon.sources.statement_files import read_landing_folder, scan_statement_files

import golden


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(data)


def test_statement_folder_loads(spark, scratch):
    for name, pages in golden.PAGES.items():
        _write(f"{scratch}/entrada/m1/{name}", "\f".join(pages).encode())
    _write(f"{scratch}/entrada/m1/procesados/old.pdf", b"an old copy, made up for this test")
    files = read_landing_folder(spark, f"{scratch}/entrada")
    assert {r.path for r in scan_statement_files(files).collect()} == {f"entrada/m1/{n}" for n in golden.PAGES if n.endswith(".pdf")}
    lines = load_statement_files(spark, files, f"{scratch}/store", f"{scratch}/quarantine", f"{scratch}/staging")
    assert lines.count() > 0 and spark.read.parquet(f"{scratch}/store").count() == lines.count()


def test_fields_with_a_stray_carriage_return_are_rejected(spark):
    rows = [("f", 2, "01/03/2019;a;visa;11\r;12,00"), ("f", 3, "01/03/2019;a;visa;11;12,00\r\r"), ("f", 4, "01/03/2019\r;a;visa;11;12,00"),
            ("f", 5, "01/03/2019;a;visa;11;12,00\r")]  # made up for this test
    parsed = C.parse_coupons(spark.createDataFrame(rows, "file_path string, line_no int, line string"))
    assert {r.line_no: r.reason for r in parsed.collect()} == {2: "batch", 3: "amount", 4: "date", 5: None}
