"""Spark extraction and coupon parsing equal a naive row-by-row implementation."""

from collections import defaultdict

import brute
import pyarrow.parquet as pq
import pytest
from batchrecon import jobs
from compare import bag
from testdata import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def _texts(folder):
    pages = defaultdict(list)
    for r in pq.read_table(f"{folder}/statement_pages.parquet").to_pylist():
        pages[r["path"]].append((r["page_no"], r["text"]))
    return {p: "".join(t for _, t in sorted(v)) for p, v in pages.items()}


def test_settlement_lines_and_rejects(spark, folder):
    lines, rejects = [], []
    for path, text in _texts(folder).items():
        l_, r_ = brute.extract(path, text)
        lines += l_
        rejects += r_
    assert bag(jobs.settlement_lines(spark, folder).collect()) == bag(lines)
    assert bag(jobs.statement_rejects(spark, folder).collect()) == bag(rejects)


def test_coupon_load_and_rejects(spark, folder):
    accepted, rejected = [], []
    for r in pq.read_table(f"{folder}/coupon_lines.parquet").to_pylist():
        out = brute.parse_coupon(r["line_no"], r["line"])
        if out is None:
            continue
        typed, reason, line = out
        if reason:
            rejected.append((r["file_path"], r["line_no"], line, reason))
        else:
            accepted.append((r["file_path"], r["line_no"], *typed))
    assert bag(jobs.accepted_coupons(spark, folder).collect()) == bag(accepted)
    assert bag(jobs.coupon_rejects(spark, folder).collect()) == bag(rejected)


def test_statement_text_joins_pages_in_order(spark, folder):
    got = {r.path: r.text for r in jobs.statement_text(spark, folder).collect()}
    assert got == _texts(folder)


def _landing_texts(folder):
    """Landing-folder files the load reads, decoded naively: (texts, undecodable paths)."""
    import re

    texts, broken = {}, []
    for r in pq.read_table(f"{folder}/statement_files.parquet").to_pylist():
        if not re.fullmatch(r"[^/]*/[^/]*/[^/]*\.pdf", r["path"]):
            continue
        try:
            texts[r["path"]] = "".join(bytes(r["content"]).decode("utf-8").split("\f"))
        except UnicodeDecodeError:
            broken.append(r["path"])
    return texts, broken


def test_landing_file_lines_rejects_and_union(spark, folder):
    texts, broken = _landing_texts(folder)
    lines, rejects = [], [(p, None, "decode") for p in broken]
    for path, text in texts.items():
        l_, r_ = brute.extract(path, text)
        lines += l_
        rejects += r_
    assert bag(jobs.file_settlement_lines(spark, folder).collect()) == bag(lines)
    assert bag(jobs.statement_file_rejects(spark, folder).collect()) == bag(rejects)
    page_lines = []
    for path, text in _texts(folder).items():
        page_lines += brute.extract(path, text)[0]
    assert bag(jobs.settlement_union(spark, folder).collect()) == bag(page_lines + lines)
