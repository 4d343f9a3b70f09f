"""Sample data and builders for tests. All names, codes and malformed files are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tallystar.sources.extracts import FORECAST_FIELDS, SALES_FIELDS, SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
    "double": pa.float64(),
}

_PRODUCT_COLUMNS = ("product_name", "brand", "category", "subcategory")
_PRODUCTS = {
    1: ("Acme Fridge X1 White", "Acme", "Appliances", "Fridges"),
    2: ("Acme Fridge X1 Blue", "Acme", "Appliances", "Fridges"),
    3: ("Bolt Phone P2 Black", "Bolt", "Phones", "Smartphones"),
}
_CUSTOMER_COLUMNS = (
    "customer_code",
    "customer_name",
    "education",
    "occupation",
    "city",
    "state_province",
)
_CUSTOMERS = {
    10: ("11010", "Lee, Sam", "Bachelors", "Clerical", "Columbus", "Ohio"),
    11: ("11011", "Lee, Sam", None, "Manual", "Columbus", "Georgia"),
    12: ("11012", None, None, None, "Saarbrücken", "Saar"),
    13: ("11013", "Ito, Ren", "Graduate", "Management", "Saarlouis", "Saar"),
    900: ("CS1", None, None, None, "Columbus", "Ohio"),
    901: ("cs2", None, None, None, "Saarbrücken", "Saar"),
}


def line(day="6/1/2009", product=1, customer=10, units=1, price="10", **overrides):
    """Build a sample order line, with optional column overrides."""
    row = {"order_date": day, "product_key": product, "customer_key": customer}
    row |= {"quantity": units, "net_price": Decimal(price)}
    row |= zip(_PRODUCT_COLUMNS, _PRODUCTS[product])
    row |= zip(_CUSTOMER_COLUMNS, _CUSTOMERS[customer])
    in_germany = row["state_province"] == "Saar"
    row["country_region"], row["continent"] = (
        ("Germany", "Europe") if in_germany else ("United States", "North America")
    )
    return row | {"color": row["subcategory"]} | overrides


def with_record_numbers(lines, start=1):
    return [
        row | {"record_no": record_no} for record_no, row in enumerate(lines, start)
    ]


def make_forecast_row(year, country, brand, amount):
    """Build a forecast extract row."""
    return {
        "forecast_year": year,
        "country_region": country,
        "brand": brand,
        "forecast": amount and Decimal(amount),
    }


# Nine valid order lines. Sales total 300 in 2008 and 360 in 2009, against a 2009 forecast of 320.
SHOP_SALES = with_record_numbers(
    [
        line("2/29/2008", 1, 10, 1, "100"),
        *[line("3/1/2008", 3, 900, 2, "50")] * 2,
        line("2/28/2009", 1, 11, 1, "120"),
        line("3/15/2009", 2, 12, 3, "33.3333"),
        line("7/4/2009", 2, 13, 1, "20.0001"),
        *[line("12/31/2009", 3, 901, 1, "40")] * 3,
    ]
)
SHOP_FORECAST = [
    make_forecast_row(2009, "United States", "Acme", "60"),
    make_forecast_row(2009, "United States", "\tAcme ", "40"),
    make_forecast_row(2009, "United States", "Bolt", "50"),
    make_forecast_row(2009, "Germany", "Acme", "170"),
]


def as_json(rows, fields=SALES_FIELDS, **options):
    """Serialize rows as a JSON array using the export's field names."""
    json_names = {field.column: field.json_name for field in fields}
    records = [
        {json_names.get(column, column): value for column, value in row.items()}
        for row in rows
    ]
    return json.dumps(records, default=float, **options)


def make_delivery(file_id, text, name=None, day=1, kind="sales"):
    name = name or f"{file_id}.json"
    delivered_at = datetime(2009, 3, day)
    return {
        "file_id": file_id,
        "file_name": name,
        "kind": kind,
        "delivered_at": delivered_at,
        "json_text": text,
    }


def make_edge_case_inputs():
    """Build all five input tables, covering as many edge cases as possible in a few rows."""
    dates = [
        "13/1/2009",
        "013/1/09",
        "2/30/2009",
        "2/29/2007",
        "0/5/2009",
        "1/1/0000",
        "2009-01-05",
        "1/5/09",
        "1/5/2009 0:00",
        "1/5/ 2009",
        "١/٥/2009",
        "",
        " ",
        "2009",
        "\x1c01/05/2008　",
        "1/5/2008",
        "12/31/2005",
    ]
    codes = ["CS-12", "CS12B", "CS", " cS007\r\n", "CS١", "", "0042", "11010"]
    names = [
        "",
        " ",
        "Lee, Sam\xa0",
        "lee, sam",
        'O"Neil \\ Pat',
        "two\r\nlines\rhere",
        "#1",
        "null",
    ]
    product_names = [
        "Lamp Sky Blue",
        "Lamp InfraRed",
        "Lamp  Red",
        "Red",
        "Lamp Red Red",
        "Lamp Plum (Matt)",
        "",
    ]
    sales = [
        *SHOP_SALES,
        *(line(day) for day in dates),
        *(line(**{field.column: None}) for field in SALES_FIELDS),
        *(
            line(customer_key=key, customer_code=code)
            for key, code in enumerate(codes, 20)
        ),
        *(
            line(customer_key=key, customer_code=f"n{key}", customer_name=name)
            for key, name in enumerate(names, 40)
        ),
        *(
            line(product_key=key, product_name=name)
            for key, name in enumerate(product_names, 50)
        ),
        *(
            line(customer_key=70 - (i + 1) // 2, customer_code=f"chain{i // 2}")
            for i in range(12)
        ),
        *(line(city=city) for city in ["Z", "é", "é", "￮", "\U0001f3ea", ""]),
        line(city="a|b", state_province="c"),
        line(city="a", state_province="b|c"),
        line(units=0),
        line(price="-1"),
        line(units=-2, price="-3"),
        line(
            units=2_000_000_000,
            price="99999999999999.9999",
            customer_key=-5,
            customer_code="CS5",
        ),
        line(continent="Overseas"),
        line(brand="Late Brand", product_name="Renamed", color="Red"),
        line(
            customer=900,
            customer_name="Ito, Ren",
            customer_key=902,
            customer_code="CS3",
        ),
        dict.fromkeys(line()),
    ]
    # Record numbers have large gaps, start below zero, and are in reverse file order.
    sales = [row | {"record_no": (i - 3) ** 5} for i, row in enumerate(sales)][::-1]
    forecast = [
        *SHOP_FORECAST,
        make_forecast_row(2008, "Germany", "Bolt", "5"),
        make_forecast_row(2008, "Germany", "Bolt", "-5"),
        make_forecast_row(2006, "Germany", "Late Brand", "7"),
        make_forecast_row(2010, "Germany", "Acme", "9"),
        make_forecast_row(2009, "germany", "Unsold", "11"),
        *(SHOP_FORECAST[0] | {field.column: None} for field in FORECAST_FIELDS),
    ]
    valid_json = as_json(
        [line(), line(), line(customer=12, city=" Saarbrücken")], indent=2
    )
    payloads = [
        valid_json,
        "[]",
        None,
        "",
        valid_json[:-20],
        valid_json + valid_json,
        '{"error": "timed out"}',
        "[null]",
        "[{}]",
        as_json([line(net_price="1.5")]),
        as_json([line(), line(quantity=1.5)]),
        as_json(
            [line(Promotion={"Percent": 5}, Tags=["a}"], Gift=True, QUANTITY="n/a")],
            ensure_ascii=False,
        ),
        as_json([line(units=0), line("2/30/2009"), line("13/1/2009")]),
        as_json([line(units=0), line(brand=None)]),
        as_json([line(price="0")]),
        as_json([line(), line(continent="Overseas", customer_key=99)]),
        as_json([line(), line(customer_key=99, customer_code="11010 ")]),
    ]
    files = [
        *(make_delivery(file_id, text) for file_id, text in enumerate(payloads, -1)),
        make_delivery(30, as_json([line(price="1")]), "again.json", day=5),
        make_delivery(31, as_json([line(price="2")]), "again.json", day=5),
        make_delivery(32, valid_json, "again.json", day=4),
        make_delivery(90, "[", "again.json", day=9),
        make_delivery(40, as_json(forecast, FORECAST_FIELDS), kind="forecast"),
        make_delivery(41, '[{"Year": 2009, "Forecast": "open"}]', kind="forecast"),
    ]
    views = [
        {},
        {"year_list": [2009, 2009, 2010], "country_list": []},
        {"year_list": [2008, 2009], "brand_list": ["Acme", None, "bolt"]},
        {"year_list": [2006]},
        {"year_list": [None]},
        {"year_list": [2010]},
        {"country_list": [None]},
        {"year_list": [2009], "state_list": ["Ohio"]},
        {"country_list": ["Germany"], "state_list": ["Ohio"]},
        {"year_list": [2009], "brand_list": ["Unsold"]},
    ]
    colours = ["Blue", "Sky Blue", " Red\t", "Red", "", None, "Plum (Matt)", "White"]
    return {
        "sales_extract": sales,
        "forecast_extract": forecast,
        "extract_files": files,
        "colour_words": [{"colour": colour} for colour in colours],
        "slicer_choices": [
            view | {"view_id": view_id} for view_id, view in enumerate(views, 1)
        ],
    }


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples; ``schema`` is a DDL string or an input table name."""
    columns = dict(column.split() for column in SCHEMAS.get(schema, schema).split(", "))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(spark, rows, schema="sales_extract"):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_inputs(folder, **tables):
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)
