"""Report exports: one text document per month and status.

The reconciliation and the lines are each worked out once, into written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import reports as REP
from ..session import written


def export_month(recon: DataFrame, out: str, month: int, year: int, generated_on=None,
                 lines_per_file: int = REP.LINES_PER_FILE) -> DataFrame:
    """Write the paid, unpaid and mismatched reports of one month under ``out``.

    Documents land in ``out/status=<status>/``; rerunning replaces them and an
    empty report still holds its banner and header.  Returns the lines.
    """
    docs = written(REP.month_documents(written(recon, "reconciliation"), month, year, generated_on), "report-lines")
    REP.write_documents(docs, out, ["status"], lines_per_file)
    return docs


def export_all_months(recon: DataFrame, out: str, generated_on=None) -> DataFrame:
    """Write every month's three reports in one job under ``out/year=/month=/status=/``.

    Only the months written now are replaced; other months' folders stay.
    """
    docs = written(REP.report_documents(written(recon, "reconciliation"), generated_on), "report-lines")
    REP.write_documents(docs, out, ["year", "month", "status"])
    return docs
