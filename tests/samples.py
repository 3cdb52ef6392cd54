"""Small test inputs. All names and figures, and the deliberately malformed text, are synthetic."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from marginbook.sources.layouts import LAYOUTS, REPORT_ROWS
from tests.support import sample_data

ARRIVAL = datetime(2020, 11, 5, 12)
REPORT_HEADER = ",".join(REPORT_ROWS.headers.values())

# The four input CSV files for a month-end close, small enough to verify by hand.
EXAMPLE_MONTH = {
    "report_rows": f"""{REPORT_HEADER}
Customer Number:,C001,Acme Ltd,,,,,,,,,
HWR/001,Laptop,,,,,,,,,,
2020,11,02/11/2020,IN,IN0000010001,118ENT,S1,1,"6,000.00",0.00,10.00,1
2020,11,02/11/2020,IN,IN0000010001,RET118,S1,1,6000.00,0.00,99.00,2
2020,11,3/11/2020,IN,IN0000010002,SCBYO,S2,2,"10,000.00",0.00,,
2019,11,03/11/2019,IN,IN0000010009,SCBYO,S2,1,500.00,0.00,,
2020,11,03/11/2020,CN,CN0000000123,SCBYO,S2,-1,0.00,"5,000.00",,
LAB/001,Labour,,,,,,,,,,
2020,11,02/11/2020,IN,IN0000010001,118ENT,S2,1,"1,000.00",0.00,,
ACC/001,Cable,,,,,,,,,,
2020,11,02/11/2020,IN,IN0000010001,118ENT,S1,,"1,000.00",0.00,,
Customer Total:,,,,,,,,"24,500.00","5,000.00",,
,,,,,,,,,,,
Customer Number:,C002,,,,,,,,,,
2020,11,02/11/2020,IN,IN0000010003,HQ,,1,800.00,0.00,,
HWR/001,Laptop,,,,,,,,,,
2020,11,04/11/2020,IN,IN0000010004,118ENT,S1,1,900.00,0.00,,
2020,11,03/11/2020,IN,IN0000000042,118ENT,S2,1,700.00,0.00,,
2020,11,31/11/2020,IN,IN0000010005,HQ,S2,1,(12),0.00,,
2020,11,03/11/2020
""",
    "usd_register": """Date,Location,Acc_num,Inv_num,usd
02/11/2020,BYO,C001,10001,114.5
02/11/2020,BYO,C001,10001,229
05/11/2020,BYO,C009,19999,50
""",
    "exchange_rates": "Date,Rate\n02/11/2020,80\n03/11/2020,100\n03/11/2020,100\n",
    "product_costs": "Product_id,real_cost\nHWR/001,40\nHWR/001,48\nZZZ/001,5\n",
}


def write_example_month(folder: Path) -> str:
    for name, text in EXAMPLE_MONTH.items():
        (folder / f"{name}.csv").write_text(text)
    return str(folder)


def customer(account_no: str | None, name: str | None) -> dict:
    return {
        "year_text": "Customer Number:",
        "period_text": account_no,
        "date_text": name,
    }


def product(product_id: str, name: str | None = "Thing") -> dict:
    return {"year_text": product_id, "period_text": name}


def subtotal(amount: str | None, returns: str | None = "0") -> dict:
    return {
        "year_text": "Customer Total:",
        "amount_text": amount,
        "returns_text": returns,
    }


def sale(number: int, amount: str | None = "100", **cells) -> dict:
    """Build an invoice line that is valid for both the report and the flat export."""
    return {
        "year_text": "2020",
        "period_text": "11",
        "txn_text": f"IN00000{number:05d}",
        "date_text": "02/11/2020",
        "location_code": "HQ",
        "salesperson": "S1",
        "quantity_text": "1",
        "amount_text": amount,
        "returns_text": "0",
        "account_no": "C1",
        "product_id": "HWR/1",
        **cells,
    }


def credit(number: int, returns: str | None, **cells) -> dict:
    return sale(
        number, "0", txn_text=f"CN0000000{number}", returns_text=returns, **cells
    )


def export(export_id: int, *rows: dict, first: int = 1, step: int = 1) -> list[dict]:
    return [
        {**row, "export_id": export_id, "line_no": first + index * step}
        for index, row in enumerate(rows)
    ]


def register_entry(invoice: int | str | None, usd: str | None, **cells) -> dict:
    return {
        "invoice_text": None if invoice is None else str(invoice),
        "usd_text": usd,
        **cells,
    }


def rate(date_text: str | None, value: str | None) -> dict:
    return {"date_text": date_text, "rate_text": value}


def cost(
    product_id: str | None, value: str | None, date_text: str | None = None
) -> dict:
    return {"product_id": product_id, "cost_text": value, "date_text": date_text}


def delivered_file(text: str | None) -> dict:
    return {"file_name": "sales.csv", "csv_text": text}


def write_inputs(folder: Path, on_top_of: str | None = None, **rows: list[dict]) -> str:
    """Write all inputs as Parquet, defaulting each row's position and arrival time if unset."""
    folder.mkdir(exist_ok=True)
    start_position = 1_000_001 if on_top_of else 1
    for layout in LAYOUTS:
        schema = to_arrow_schema(layout.schema)
        records = [
            {layout.position: position, layout.arrival: ARRIVAL, **row}
            for position, row in enumerate(rows.get(layout.name, ()), start_position)
        ]
        tables = [pa.Table.from_pylist(records, schema)]
        if on_top_of:
            base_table = pq.read_table(f"{on_top_of}/{layout.name}.parquet")
            tables.append(base_table.select(schema.names).cast(schema))
        pq.write_table(pa.concat_tables(tables), folder / f"{layout.name}.parquet")
    return str(folder)


EDGE_CASE_NAME = ' 13" screen, grey\\\r\nsecond line\n\ufeffé 😀 '
EDGE_CASE_NUMBERS = (
    "(12)",
    "12-",
    "1d",
    "nan",
    "1e3",
    ".5",
    "5.",
    "1.1234567",
    "١٢",
    "\t1",
    "1\n",
)
EDGE_CASE_DATES = (
    "31/02/2020",
    "1-8-2020",
    "01.08.20",
    "1 AUGUST 69",
    "29022020",
    "1/1/1899",
    "NA",
)


def _edge_case_sales() -> list[dict]:
    return [
        sale(70_001, "1,000.00", location_code="118ENT"),
        sale(70_001, " +1000 ", location_code="RET118"),
        sale(70_001, "999,999,999,999.25", quantity_text="0"),
        sale(70_002, "0.1"),
        sale(70_002, "0.2"),
        sale(70_002, "-0.3"),
        sale(70_003, None, salesperson="NA", location_code=""),
        sale(70_003, "50", date_text=None, quantity_text="-2.5"),
        sale(70_003, "70", date_text="01/12/2020", location_code="BYO"),
        sale(70_004, "-0", quantity_text=None),
        sale(70_005, date_text="1/1/1900", location_code="hq "),
        sale(70_006, date_text="31/12/2099", location_code="😀"),
        sale(70_007, date_text="05/05/2021", location_code="\uffee"),
        sale(70_008, date_text="06/05/2021", booked_cost_text="1,0"),
        sale(999_999_999_999_999_999),
        sale(42),
        credit(42, "30"),
        credit(43, None),
        credit(44, "10", date_text="01/11/2020"),
        credit(70_009, "10"),
        *(sale(70_010, text) for text in EDGE_CASE_NUMBERS),
        *(sale(70_011, date_text=text) for text in EDGE_CASE_DATES),
        *(
            sale(0, txn_text=text)
            for text in (None, "IN1", " IN0000070012", "in0000070012", "NA")
        ),
    ]


def write_edge_case_inputs(folder: Path) -> str:
    sales = _edge_case_sales()
    flat_header = "product.id,DATE,Transaction_Number,location,SalesAmount,Sales Returns,Date,Extra"
    quoted_name = '"' + EDGE_CASE_NAME.replace('"', '""') + '"'
    banded_csv = EXAMPLE_MONTH["report_rows"].replace("Laptop", quoted_name)
    return write_inputs(
        folder,
        on_top_of=sample_data("sf0.001"),
        report_rows=[
            *export(
                -1,
                sale(70_020),
                subtotal("100"),
                subtotal(None),
                first=-(2**62),
                step=2**61,
            ),
            *export(
                900,
                customer("C1", "  ACME   Ltd "),
                product("HWR/1", EDGE_CASE_NAME),
                *sales,
                subtotal("oops"),
                customer("C2", "NA"),
                sale(70_021),
                customer(None, "Acme Lté"),
                product("😀😀😀/", None),
                sale(70_022),
                product("LAB/1"),
                sale(70_001, "500"),
                sale(70_023, year_text="2020\n"),
                sale(70_024, year_text="0000", period_text=" 012 "),
                step=5_000,
            ),
            *export(
                901, customer("C1", "acme ltd"), product("HWR/1"), sale(70_002, "0.4")
            ),
            *export(
                902,
                customer("C1", "Acme Ltd."),
                customer("C3", "ACME LTD."),
                sale(70_020),
            ),
            *export(
                903,
                sale(70_020, "5"),
                customer("C4", "   "),
                customer("C5", "Acme Lt😀"),
            ),
            *export(904, {}),
        ],
        flat_sales=[
            *sales,
            *sales[:3],
            {**sales[0], "received_at": datetime(2021, 6, 1)},
            {},
            {},
            sale(70_030, product_id="LAB/1", product_name=EDGE_CASE_NAME),
            sale(70_030, product_id=None, account_no=None),
            sale(
                70_031,
                product_id="NEW/1",
                received_at=datetime(2020, 11, 9, 23, 59, 59),
            ),
            sale(70_032, product_id="NEW/1", received_at=datetime(2020, 11, 10)),
            sale(70_033, product_id="NEW/1", date_text="9 nov 2020"),
            sale(70_034, product_id="NEW/1", date_text="17 nov 2020"),
            sale(70_035, "7", quantity_text=None, account_no="C9"),
            sale(70_036, None, quantity_text="7", account_no="C9"),
        ],
        usd_register=[
            register_entry(
                70_001,
                "114.5",
                account_no="C1",
                date_text="2 Nov 20",
                location_code="BYO",
            ),
            register_entry("0070001", "229"),
            register_entry(70_002, "10"),
            register_entry(70_003, "20", received_at=datetime(2020, 12, 1)),
            register_entry(70_004, "30"),
            register_entry(70_005, None),
            register_entry(70_005, "5"),
            register_entry(42, "1,200.00"),
            register_entry(70_030, "100"),
            register_entry(70_030, "100.0"),
            register_entry(70_033, "0", received_at=datetime(2020, 11, 19, 12)),
            register_entry(
                70_034, "-1", received_at=datetime(2020, 11, 19, 12, 0, 0, 1)
            ),
            register_entry(None, "7"),
            register_entry("none", "8"),
        ],
        exchange_rates=[
            rate(None, "50"),
            rate("02/11/2020", "80"),
            rate("2/11/2020", "80.0"),
            rate("05/05/2021", "0"),
            rate("06/05/2021", "-3"),
            rate("1 Aug 2020", "70"),
            rate("never", "60"),
            rate("03/11/2020", "closed"),
        ],
        product_costs=[
            cost("HWR/1", "40"),
            cost("HWR/1", "40.00"),
            cost("HWR/1", "48"),
            cost("LAB/1", "1"),
            cost("LAB/1", "2"),
            cost("NEW/1", "9"),
            cost("NEW/1", ""),
            cost(None, "3"),
        ],
        cost_updates=[
            cost("HWR/1", "48", "01/01/2020"),
            cost("HWR/1", "55", "02/11/2020"),
            cost("HWR/1", "50", "02/11/2020"),
            cost("HWR/1", "45", "someday"),
            cost("HWR/1", "ask", "03/11/2020"),
            cost("LAB/1", "5", "01/01/2020"),
            cost("NEW/1", "0", "01/01/2020"),
            cost("NA", "1", "01/01/2020"),
        ],
        csv_exports=[
            *map(
                delivered_file,
                (None, "", "NA", "\ufeff", "\r\n\n", " ", "a,b\n1,2", REPORT_HEADER),
            ),
            *(
                delivered_file(f"{REPORT_HEADER}\n{tail}")
                for tail in ('"open', 'a"b', '"a"b', '"a"\r')
            ),
            delivered_file(banded_csv),
            delivered_file(banded_csv),
            delivered_file(
                "\ufeff\n" + EXAMPLE_MONTH["report_rows"].replace("\n", "\r\n\r\n")
            ),
            delivered_file(
                f'{flat_header}\n"",1-8-20,IN0000070040,a\rb,"1,5","NA",x,\n,,,,,,,\n""\n,'
            ),
        ],
    )
