"""Edge-case test data. All rows, including the malformed ones, are synthetic."""

from datetime import date, datetime

from tests.support import to_archive_rows

INT_MAX = 2**31 - 1


def line(
    invoice_no="700001",
    stock_code="001",
    description="RED KITE",
    quantity=1,
    invoice_date="2011-06-20 10:00:00",
    unit_price=1.25,
    customer_id=7,
    file_date=None,
) -> tuple:
    """Build an invoice line. ``file_date`` defaults to the invoice date."""
    invoice_ts = invoice_date and datetime.fromisoformat(invoice_date)
    delivery_date = date.fromisoformat(file_date) if file_date else invoice_ts.date()
    return (
        invoice_no,
        stock_code,
        description,
        quantity,
        invoice_ts,
        unit_price,
        customer_id,
        delivery_date,
    )


DESCRIPTIONS = [
    None,
    "",
    "   ",
    "null",
    " red kite ",
    "TAPERED  TWO-TONE (LARGE)",
    "EVERGREEN RED KITE",
    "OFF-WHITE BLACKTHORN",
    "WHITE METAL LANTERN",
    "🎁 WHITE wrap WHITE",
    "Straße crème ",
    "\tTAB\tBLUE",
    'LINE\nBREAK, 9" "WIDE"',
    "RETURN\rAND\r\nBOTH",
    "BACK\\SLASH/\\",
    '""',
    "#1 \x01 CONTROL",
    "LONG " * 3000 + "BLUE",
]

INVOICE_LINES = [
    *(
        line(description=text, quantity=index)
        for index, text in enumerate(DESCRIPTIONS)
    ),
    *(
        line(invoice_no=number)
        for number in ("536365", "C536365", "0536365", "", "#9", None)
    ),
    *(line(stock_code=code) for code in ("1", "null", "", " 001", None)),
    *(
        line(unit_price=price)
        for price in (2.5, 3.5, -2.5, 0.0, 0.002, 250.0, 250.01, 1e-7, None)
    ),
    line(unit_price=0.1 + 0.2),
    *(
        line(quantity=value, customer_id=value)
        for value in (INT_MAX, -INT_MAX - 1, -3, None)
    ),
    *(line(customer_id=customer) for customer in (None, -4, 2**53 + 1)),
    line(stock_code="DOT", description=None, unit_price=600.01),
    line(stock_code="DOT", description="DOTCOM POSTAGE", unit_price=None),
    line(stock_code="DOT", description="postage", unit_price=600.0),
    line(stock_code="dot", description="POSTAGE"),
    line(invoice_no=None, stock_code=None),
    line(None, None, None, None, None, None, None, "2011-06-20"),
    *[line()] * 3,
    line(file_date="2011-06-21"),
    line(customer_id=8, quantity=None),
    line(customer_id=8, quantity=None, file_date="2011-07-02"),
    line(customer_id=9, unit_price=None),
    line(customer_id=9, file_date="2011-07-02"),
    line(customer_id=None, file_date="2011-07-20"),
    line(invoice_date="2011-03-13 02:30:00"),
    line(invoice_date="2011-06-30 23:59:59.999999"),
    line(invoice_date="2011-06-30 12:00:00", file_date="2011-07-03"),
    line(invoice_date="2011-06-30 12:00:00", file_date="2011-07-04"),
    line(invoice_date="2011-07-01 00:00:00"),
    line(invoice_date="2011-07-02 08:00:00", file_date="2011-06-30"),
    line(invoice_date="2011-10-16 00:30:00"),
    line(invoice_date="2011-11-26 23:00:00"),
    line(invoice_date="2011-11-27 00:00:00"),
    line(invoice_date="2011-11-30 00:00:00"),
]

FLIGHT_SUMMARY = [
    (destination, origin, count, f"desk/{year}-summary")
    for year in (2010, 2011)
    for destination, origin, count in [
        *[("Hub", "Isle", 7)] * 3,
        ("Hub", "Hub", 2**60),
        ("hub", "Hub", 7),
        ("Hub ", "Croatia", 1),
        ("Île", "CROATIA", 0),
        ("Zed", "Croatia ", -1),
        ("", "", 1),
        (None, "Isle", 1),
        (None, None, 7),
        ("Isle", None, 1),
        ("Isle", "Hub", None),
    ]
]

INVOICE_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerId"
)
INVOICE_FILES = {
    "shop a/2011-06-30.csv": [
        INVOICE_HEADER,
        "1,001,PLAIN,2,2011-06-30 09:30:00,1.5,20017.0",
        "1,001,PLAIN,2,2011-06-30 09:30:00,1.5,20017.0",
        "",
        "   ",
        '"2","002","9"" BOWL, SMALL","-3","2011-06-29 23:59:59","-.5","20017.9"',
        '3,003,"",+4,2011-06-30 00:00:00,2.,-7.9',
        "4,004, bin A\\7\\ ,1,2011-06-30 10:00:00,1e2,",
        ",,,,,,",
        "5,005,SHORT",
        "6,006,LONG,1,2011-06-30 10:00:00,1.0,1.0,surplus",
        "6,006,EMPTY SURPLUS,1,2011-06-30 10:00:00,1.0,1.0,",
        "7,007,SHIFTED, BOXED,1,2011-06-30 10:00:00,1.0,1.0",
        INVOICE_HEADER,
        "8,008,A,2.5,2011-06-30 10:00:00,1.0,1.0",
        "8,008,A,2147483648,2011-06-30 10:00:00,1.0,1.0",
        "8,008,A, 2,2011-06-30 10:00:00,1.0,1.0",
        "9,009,B,1,2011-02-29 10:00:00,1.0,1.0",
        "9,009,B,1,2011-06-30 24:00:00,1.0,1.0",
        "9,009,B,1,2011-06-30 23:59:60,1.0,1.0",
        "9,009,B,1,2011-6-30 10:00:00,1.0,1.0",
        "9,009,B,1,2011-06-30,1.0,1.0",
        '10,010,C,1,2011-06-30 10:00:00,"1,25",1.0',
        "10,010,C,1,2011-06-30 10:00:00,NaN,1.0",
        "10,010,C,1,2011-06-30 10:00:00,1e999,1.0",
        "10,010,C,1,2011-06-30 10:00:00,2d,1.0",
        "#11,011,D,1,2011-06-30 10:00:00,1.0,#REF",
        '15,"015",A\uffffB\ufdd0\ufdd1C,3,2011-06-30 09:30:00,1.5,7.0',
        "16,016,E,1, 30/06/2011 10:15 ,1.0,1.0",
        "17,017,F,1,2011-06-30 10:00:00,1.0,99999999999999999999.0",
        "\t",
    ],
    "shop+b/2011-07-01.csv": [
        INVOICE_HEADER,
        "12,012,,3000000000,2011-07-01 00:00:00,4,5",
        "13,013,,1,2011-03-13 02:30:00,4.5,",
    ],
    "shop+b/2011-07-02.csv": [
        INVOICE_HEADER,
        "14,é%20,ONE LINE,1,2011-07-02 08:00:00,,",
    ],
    "shop+b/2011-07-03.csv": [INVOICE_HEADER],
}

FLIGHT_HEADER = "DEST_COUNTRY_NAME,ORIGIN_COUNTRY_NAME,count"
FLIGHT_CSV_FILES = {
    "desk/2010-summary.csv": [
        FLIGHT_HEADER,
        "Hub,Isle,9007199254740993",
        '"Isle, Free State of",Hub,"4"',
        "",
        "007,Hub,4,revised",
        ",Hub,4",
        '"",Hub,',
        "Short",
        "hub,Hub,2.5",
        "Huge,Hub,9223372036854775808",
        FLIGHT_HEADER,
    ],
    "desk/undated.csv": [FLIGHT_HEADER, "Hub,Isle,1", "Hub,Isle,1"],
}

FLIGHT_JSON_FILES = {
    "desk/2010-summary.json": [
        '{"DEST_COUNTRY_NAME":"Hub","ORIGIN_COUNTRY_NAME":"Isle","count":1}',
        '{"DEST_COUNTRY_NAME":"Hub","ORIGIN_COUNTRY_NAME":"Isle","count":1}',
        ' { "count" : 1 , "ORIGIN_COUNTRY_NAME" : "\\u00cele" , "DEST_COUNTRY_NAME" : "" } ',
        '{"ORIGIN_COUNTRY_NAME":"United States","count":1,"share":0.5,"seats":3}',
        '{"DEST_COUNTRY_NAME":null,"count":1,"share":1,"gone":null,"legs":[1],"note":"7"}',
        '{"count":"5","DEST_COUNTRY_NAME":"Quoted","note":7,"audit":{"count":3},"sure":true}',
        '{"count":2.0,"DEST_COUNTRY_NAME":"Fraction","whole":2.0,"power":1e2}',
        '{"count":[1,{"DEST_COUNTRY_NAME":"Inner"}],"DEST_COUNTRY_NAME":"List"}',
        '{"count":9223372036854775808,"DEST_COUNTRY_NAME":"Huge","huge":9223372036854775808}',
        '{"Count":3,"dest_country_name":"Case"}',
        '{"count":null}',
        "{}",
        "",
        "  ",
        "null",
        "17",
        '[{"count":1}]',
        '{"DEST_COUNTRY_NAME":"Cut","count":1',
        '{"count":1}{"count":2}',
        '{"count":1},{"count":2}',
        '{"count":1}]',
        "{'count':1}",
        "export interrupted",
    ],
    "desk/undated.json": ['{"DEST_COUNTRY_NAME":"Hub","count":-2}'],
}

MESSAGE_TEXTS = [
    '{"InvoiceNo":"7","Description":"A \\"KITE\\"","myJSONKey":{"myJSONValue":[1,2,3]}}',
    '{ "myJSONKey" : { "unit" : "big box" , "myJSONValue" : [ 4 , null ] } , "InvoiceNo" : 7 }',
    '{"InvoiceNo":"8","myJSONKey":{"myJSONValue":[1,"null"]}}',
    '{"InvoiceNo":"8","myJSONKey":{"myJSONValue":[1,2.5]}}',
    '{"myJSONKey":{"myJSONValue":[1,{"z":1,"a":[2]},3]},"InvoiceNo":"8"}',
    '{"myJSONKey":{"myJSONValue":[[1],[2,3]]},"InvoiceNo":"8"}',
    '{"InvoiceNo":"9","myJSONKey":{"myJSONValue":[9223372036854775807,1,-2]}}',
    '{"InvoiceNo":"10","myJSONKey":{"myJSONValue":[1,9223372036854775808]}}',
    '{"InvoiceNo":"11","myJSONKey":{"myJSONValue":[]}}',
    '{"InvoiceNo":"11","myJSONKey":{"myJSONValue":[null]}}',
    '{"InvoiceNo":"11","myJSONKey":{"myJSONValue":5}}',
    '{"InvoiceNo":"11","myJSONKey":{"myJSONValue":"[1,2]"}}',
    '{"myJSONKey":"{\\"myJSONValue\\":[1,2]}","InvoiceNo":"11"}',
    '{"myJSONKey":[{"myJSONValue":[1,2]}],"InvoiceNo":"11"}',
    '{"InvoiceNo":null,"Description":{"b":1, "a":[true]},"myJSONKey":null}',
    '{"invoiceno":"12","till":{"Description":"counter"},"myJSONKey":{"myJSONValue":[6]}}',
    '{"InvoiceNo":"13","myJSONKey":{"myJSONValue":[1,2]}',
    '{"InvoiceNo":"13","myJSONKey":{"myJSONValue":[1,2]}} trailing',
    '[{"InvoiceNo":"13"}]',
    "{}",
    "",
    None,
]

PERIOD_TEXTS = [
    ("2016-01-01", "2017-05-22"),
    ("2017-12-11", "2017-20-12"),
    (" 2011-01-31", "2011-02-28  "),
    ("2012-02-29", "2011-31-12"),
    ("2011-10-16", "2011-03-13"),
    ("2011-02-29", "2011-31-04"),
    ("2011-1-05", "2011-01-05 10:00:00"),
    ("30.11.2011", "open"),
    ("+12011-01-01", "0000-01-01"),
    ("\t2011-01-01", "2011-01-01\n"),
    ("2011-01-01", None),
    (None, ""),
]

FEED_FILES = {
    "invoice_csv": INVOICE_FILES,
    "flight_csv": FLIGHT_CSV_FILES,
    "flight_json": FLIGHT_JSON_FILES,
}

TABLES = {
    "invoice_lines": INVOICE_LINES,
    "flight_summary": FLIGHT_SUMMARY,
    "invoice_messages": [
        *enumerate(MESSAGE_TEXTS),
        (0, MESSAGE_TEXTS[0]),
        (99, MESSAGE_TEXTS[0]),
    ],
    "billing_periods": [(index, 7, *texts) for index, texts in enumerate(PERIOD_TEXTS)],
    **{f"{feed}_lines": to_archive_rows(files) for feed, files in FEED_FILES.items()},
}
