"""A small hand-checked month (March 2019).  All values are made up for the tests;
the statement texts follow the two statement layouts but are not real statements."""

import datetime as dt
from decimal import Decimal as D

COUPON_FILE = "cupones/m1/2019-03/cupones.csv"
COUPON_CSV = [
    "fecha;sucursal;tarjeta;lote;importe",
    "1/3/2019;Villa María;VISA;11;1000",
    "02/03/2019;VILLA MARÍA;Visa;011;300,00",
    "02/03/2019;Villa María;Visa;12;800,49",
    "07/03/2019;Centro;Maestro;21;300,50",
    "07/03/2019;Centro;Maestro;22;199,50",
    "07/03/2019;Centro;Maestro;23;1000,00",
    "31/03/2019;Centro;Maestro;24;500,00",
    "15/03/2019;Av. Sur;Mastercard;41;75,25",
]

PAGES = {
    "2019-03-Visa-Villa María.pdf": [
        "RESUMEN 31/03/2019000000012345678 FECHA DE PAGO 05/03\nLiq. N° 00001001 - Lote N° 0011 2 Ventas "
        "Tj. Débito$ 1.200,50 Liq. N° 00001002 - Lo",
        "te N° 0012 1 Venta en 3 pagos$ 800,00 Arancel$ 30,00 Deducciones Impositivas$ 10,00 Servicio LaPos$ 4,00 "
        "Costos Financieros$ 5,00 Cargo Adicional$ 1,00 Total del día $ 2.000,50$ 50,00$ 1.950,50\nFECHA DE PAGO "
        "06/03 Liq. N° 00000999 - Lote N° 0011 1 Venta Tj.Débito$ 99,50 Arancel$ 1,50 Total del día $ 99,50$ 1,50$ 98,00",
    ],
    "2019-03-Maestro-Centro.pdf": [
        "Venta ctdo07/03/1900000102100000001300,00 Venta ctdo07/03/1900000102200000002200,00 Venta ctdo07/03/"
        "19000001023000000031.000,00 ARANCEL-$10,00 IVA 21,00%-$2,10 RETENCION IIBB-$3,00 RETENCION GANANCIAS-$1,50 "
        "PERCEPCION IVA-$2,40 00450111/03/2019 F. Pres08/03/2019",
        "Venta ctdo31/03/1900000102400000004500,00 ARANCEL-$5,00 CARGO OPER. INT.-$6,00 00450203/04/2019 F. Pres01/04/2019",
    ],
    "2019-03-Cabal-Centro.pdf": [
        "31/03/2019000000087654321 FECHA DE PAGO 12/03 Liq. N° 00002001 - Lote N° 0031 1 Venta Tj. Débito$ 50,00 "
        "Total del día $ 50,00$ 0,00$ 50,00"
    ],
    "2019-03-Mastercard-Centro.pdf": ["unsupported card, yields no rows"],
}

SETTLEMENTS = [
    ("villa maría", "visa", dt.date(2019, 3, 5), 1001, 11, D("1200.50"), D("15"), D("5"), D("5")),
    ("villa maría", "visa", dt.date(2019, 3, 5), 1002, 12, D("800.00"), D("15"), D("5"), D("5")),
    ("villa maría", "visa", dt.date(2019, 3, 6), 999, 11, D("99.50"), D("1.5"), D("0"), D("0")),
    ("centro", "maestro", dt.date(2019, 3, 8), 4501, 21, D("300.00"), D("3.33333333"), D("3"), D("0")),
    ("centro", "maestro", dt.date(2019, 3, 8), 4501, 22, D("200.00"), D("3.33333333"), D("3"), D("0")),
    ("centro", "maestro", dt.date(2019, 3, 8), 4501, 23, D("1000.00"), D("3.33333333"), D("3"), D("0")),
    ("centro", "maestro", dt.date(2019, 4, 1), 4502, 24, D("500.00"), D("5"), D("6"), D("6")),
    ("centro", "cabal", dt.date(2019, 3, 12), 2001, 31, D("50.00"), D("0"), D("0"), D("0")),
]

RECONCILIATION = [
    (3, 2019, "villa maría", "visa", 11, "999,1001", D("1300.00"), D("1300.00"), D("0.00"), D("26.50"), "paid"),
    (3, 2019, "villa maría", "visa", 12, "1002", D("800.49"), D("800.00"), D("-0.49"), D("25.00"), "paid"),
    (3, 2019, "centro", "maestro", 21, "4501", D("300.50"), D("300.00"), D("-0.50"), D("6.33"), "mismatched"),
    (3, 2019, "centro", "maestro", 22, "4501", D("199.50"), D("200.00"), D("0.50"), D("6.33"), "mismatched"),
    (3, 2019, "centro", "maestro", 23, "4501", D("1000.00"), D("1000.00"), D("0.00"), D("6.33"), "paid"),
    (3, 2019, "centro", "maestro", 24, None, D("500.00"), None, None, None, "unpaid"),
    (3, 2019, "av. sur", "mastercard", 41, None, D("75.25"), None, None, None, "unpaid"),
]

UNPAID_REPORT = [
    "Generado el 2019-04-05",
    "mes;ano;sucursal;tarjeta;lote;liquidaciones;presentado;liquidado;diferencia;gastos;",
    "3;2019;av, sur;mastercard;41;None;75,25;None;None;None;",
    "3;2019;centro;maestro;24;None;500,0;None;None;None;",
]


def coupon_lines_df(spark, lines=COUPON_CSV, path=COUPON_FILE):
    rows = [(path, i, line, dt.datetime(2019, 4, 2, 10, 0)) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string, received_at timestamp_ntz")


def pages_df(spark, pages=PAGES, prefix="liquidaciones/m1/"):
    rows = [(prefix + name, no, text) for name, texts in pages.items() for no, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "path string, page_no int, text string")
