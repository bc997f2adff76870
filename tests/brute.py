"""Plain-Python statements of the extraction and coupon rules, row by row.

These are deliberately naive (loops, Python ``re``, ``Decimal``) so that the
Spark jobs can be checked against an implementation that shares no code
with them.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

DAILY_MONEY = r"[0-9. ]*,[0-9]{2}"
ITEMISED_MONEY = r"[0-9.]*,[0-9]{2}"


def money(token):
    if token is None:
        return None
    s = token.replace(".", "").strip(" ")
    if not re.fullmatch(r"[0-9]*,[0-9]{2}", s):
        return None
    value = Decimal("0" + s.replace(",", "."))
    if value >= Decimal(10) ** 16:
        return None
    return value


def date_or_none(day, month, year):
    try:
        return dt.date(int(year), int(month), int(day))
    except ValueError:
        return None


def name_fields(path):
    m = re.search(r"[0-9]{4}-[0-9]{2}-(\w+)-([\w ]*)\.pdf", path.lower())
    if not m:
        return None, None, False
    return m.group(1), m.group(2), True


def layout(card):
    return {"visa": "daily", "cabal": "daily", "maestro": "itemised"}.get(card)


def share(fee, n):
    return (Decimal(fee) / Decimal(n)).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)


def extract(path, text):
    """-> (lines, rejects) for one statement, following the written rules."""
    card, branch, ok = name_fields(path)
    if not ok:
        return [], [(path, None, "name")]
    kind = layout(card)
    lines, rejects = [], []
    if kind == "daily":
        y = re.search(r"[0-9]{2}/[0-9]{2}/([0-9]{4})[0-9]{15}", text)
        blocks = re.findall(r"FECHA DE PAGO[\s\S]*?Total del d.a (?:\$" + DAILY_MONEY + "){3}", text)
        if not y:
            return [], [(path, None, "year")]
        if not blocks:
            return [], [(path, None, "no_blocks")]
        for b_no, block in enumerate(blocks, 1):
            dm = re.search(r"FECHA DE PAGO\s*?([0-9]{2})/([0-9]{2})", block)
            pay = date_or_none(dm.group(1), dm.group(2), y.group(1)) if dm else None
            fees = {}
            for label in ["Arancel", "Impositivas", "LaPos", "Financieros", "Adicional"]:
                m = re.search(label + r"\$(" + DAILY_MONEY + ")", block)
                v = money(m.group(1)) if m else None
                fees[label] = v if v is not None else Decimal("0")
            numbers = re.findall(r"Liq\. N. ([0-9]{8})", block)
            batches = re.findall(r"Lote N. ([0-9]{4})", block)
            amounts = re.findall(
                r"[0-9]+ Ventas? (?:en\s*[0-9]+ pagos?.*?|Tj. ?D.bito)\$(" + DAILY_MONEY + ")", block
            )
            n = len(batches)
            if not n:
                continue
            if pay is None:
                rejects.append((path, b_no, "date"))
                continue
            if len(numbers) < n or len(amounts) < n:
                rejects.append((path, b_no, "pairing"))
                continue
            values = [money(a) for a in amounts[:n]]
            if any(v is None for v in values):
                rejects.append((path, b_no, "amount"))
                continue
            extras = fees["LaPos"] + fees["Financieros"] + fees["Adicional"]
            for i in range(n):
                lines.append((path, b_no, i + 1, branch, card, pay, int(numbers[i]), int(batches[i]),
                              values[i], share(fees["Arancel"], n), share(fees["Impositivas"], n),
                              share(extras, n)))
    elif kind == "itemised":
        blocks = re.findall(r"Venta ctdo.*?F. Pres[0-9]{2}/[0-9]{2}/[0-9]{4}", text)
        if not blocks:
            return [], [(path, None, "no_blocks")]
        for b_no, block in enumerate(blocks, 1):
            pm = re.search(r"F. Pres([0-9]{2})/([0-9]{2})/([0-9]{4})", block)
            pay = date_or_none(*pm.groups()) if pm else None
            if not re.search(r"Venta ctdo[0-9]{2}/[0-9]{2}/[0-9]{2}[0-9]{17}" + ITEMISED_MONEY, block):
                continue
            if pay is None:
                rejects.append((path, b_no, "date"))
                continue
            nm = re.search(r"([0-9]{6})[0-9]{2}/[0-9]{2}/[0-9]{4}", block)
            number = int(nm.group(1)) if nm else 0
            m = re.search(r"ARANCEL-\$(" + ITEMISED_MONEY + ")", block)
            commission = money(m.group(1)) if m else Decimal("0")
            m = re.search(r"21,00%-\$(" + ITEMISED_MONEY + ")", block)
            vat = money(m.group(1)) if m else Decimal("0")
            held = sum((money(t) for t in re.findall(r"RETENCION.*?-\$(" + ITEMISED_MONEY + ")", block)), Decimal("0"))
            intl = sum((money(t) for t in re.findall(r"OPER\. INT.*?-\$(" + ITEMISED_MONEY + ")", block)), Decimal("0"))
            adv = sum((money(t) for t in re.findall(r"PER.*?-\$(" + ITEMISED_MONEY + ")", block)), Decimal("0"))
            sales = re.findall(
                r"Venta ctdo[0-9]{2}/[0-9]{2}/[0-9]{2}[0-9]{6}([0-9]{3})[0-9]{8}(" + ITEMISED_MONEY + ")", block
            )
            n = len(sales)
            for i, (batch, amount) in enumerate(sales):
                lines.append((path, b_no, i + 1, branch, card, pay, number, int(batch), money(amount),
                              share(commission, n), share(vat + adv + held, n), share(intl, n)))
    return lines, rejects


def parse_coupon(line_no, raw_line):
    """-> None for header/blank, else (typed tuple or None, reason or None, line)."""
    if line_no == 1:
        return None
    line = raw_line[:-1] if raw_line.endswith("\r") else raw_line
    if line == "":
        return None
    fields = line.split(";")
    if len(fields) != 5:
        return None, "fields", line
    f = [x.replace(",", ".") for x in fields]
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", f[0])
    sale = date_or_none(*m.groups()) if m else None
    if sale is None:
        return None, "date", line
    if not re.fullmatch(r"[0-9]+", f[3]) or int(f[3]) >= 2**63:
        return None, "batch", line
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", f[4]) or abs(Decimal(f[4])) >= Decimal(10) ** 16:
        return None, "amount", line
    return (sale, f[1].lower(), f[2].lower(), int(f[3]), Decimal(f[4]).quantize(Decimal("0.01"))), None, line
