"""Regular expressions of the two statement layouts (Java regex syntax).

``(?d)`` makes ``\\n`` the only line terminator, so ``.`` stops at a newline
but not at a carriage return.  Digits are ASCII ``[0-9]``.
"""

# A daily-layout money token: digits, dots and blanks, a comma, two digits.
DAILY_MONEY = r"[0-9. ]*,[0-9]{2}"
# An itemised-layout money token: digits and dots, a comma, two digits.
ITEMISED_MONEY = r"[0-9.]*,[0-9]{2}"
# Any dollar amount printed in a statement.
DOLLAR_TOKEN = r"\$(" + DAILY_MONEY + ")"

# Daily layout (cards visa and cabal).
DAILY_BLOCK = r"(?d)FECHA DE PAGO(?s:.*?)Total del d.a (?:\$" + DAILY_MONEY + "){3}"
DAILY_DECLARED_TOTALS = (
    r"(?d)Total del d.a \$(" + DAILY_MONEY + r")\$(" + DAILY_MONEY + r")\$("
    + DAILY_MONEY + r")\z"
)
DAILY_YEAR_STAMP = r"[0-9]{2}/[0-9]{2}/([0-9]{4})[0-9]{15}"
DAILY_PAY_DAY = r"(?dU)FECHA DE PAGO\s*?([0-9]{2}/[0-9]{2})"
DAILY_SETTLEMENT_NO = r"(?d)Liq\. N. ([0-9]{8})"
DAILY_BATCH = r"(?d)Lote N. ([0-9]{4})"
DAILY_SALE_AMOUNT = (
    r"(?dU)[0-9]+ Ventas? (?:en\s*[0-9]+ pagos?.*?|Tj. ?D.bito)\$(" + DAILY_MONEY + ")"
)
# Fee labels of a daily block and the fee each feeds.
DAILY_FEE_LABELS = {
    "Arancel": "commission",
    "Impositivas": "tax",
    "LaPos": "extras",
    "Financieros": "extras",
    "Adicional": "extras",
}

# Itemised layout (card maestro).
ITEMISED_BLOCK = r"(?d)Venta ctdo.*?F. Pres[0-9]{2}/[0-9]{2}/[0-9]{4}"
ITEMISED_SALE = (
    r"(?d)Venta ctdo[0-9]{2}/[0-9]{2}/[0-9]{2}[0-9]{6}([0-9]{3})[0-9]{8}("
    + ITEMISED_MONEY + ")"
)
ITEMISED_PAY_DATE = r"(?d)F. Pres([0-9]{2}/[0-9]{2}/[0-9]{4})"
ITEMISED_SETTLEMENT_NO = r"([0-9]{6})[0-9]{2}/[0-9]{2}/[0-9]{4}"
ITEMISED_COMMISSION = r"ARANCEL-\$(" + ITEMISED_MONEY + ")"
ITEMISED_VAT = r"21,00%-\$(" + ITEMISED_MONEY + ")"
ITEMISED_WITHHOLDING = r"(?d)RETENCION.*?-\$(" + ITEMISED_MONEY + ")"
ITEMISED_INTERNATIONAL = r"(?d)OPER\. INT.*?-\$(" + ITEMISED_MONEY + ")"
# 'PER' also matches inside 'PERCEPCION' and 'OPER. INT'; both count.
ITEMISED_ADVANCE = r"(?d)PER.*?-\$(" + ITEMISED_MONEY + ")"
# The strict reading: no letter directly before, so 'OPER. INT' does not count.
ITEMISED_ADVANCE_STRICT = r"(?d)(?<!\p{L})PER.*?-\$(" + ITEMISED_MONEY + ")"

# Statement file name: yyyy-mm-<card>-<branch>.pdf, matched on the lower-cased path.
STATEMENT_NAME = r"(?U)[0-9]{4}-[0-9]{2}-(\w+)-([\w ]*)\.pdf"

# Cards and the layout each uses.
CARD_LAYOUTS = {"visa": "daily", "cabal": "daily", "maestro": "itemised"}
