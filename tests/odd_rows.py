"""Edge-case rows for every rule. All names, numbers and malformed lines are synthetic test data."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import TABLE_NAMES

NAN, INF = float("nan"), float("inf")
LOWEST, HIGHEST = -(2**63), 2**63 - 1
JULY = date(2023, 7, 10)
AUGUST = date(2023, 8, 10)
TODAY = date(2023, 9, 10)


def make_sale(
    txnno=1, txndt="07-01-2023", custno=1, amt=10.0, arrived=JULY, **overrides
):
    defaults = {
        "category": "Games",
        "product": "Dice",
        "city": "Alton",
        "state": "North",
        "spendby": "cash",
    }
    return (txnno, txndt, custno, amt, *(defaults | overrides).values(), arrived)


def product(productid="34P", name="Table", category="Furniture", price=440):
    return (name, category, price, productid)


def event(
    txnno=1,
    dt=date(2023, 7, 1),
    hour="7:8:9",
    long=77.5,
    lat=13.0,
    arrived=JULY,
    **overrides,
):
    defaults = {
        "net": "4G",
        "provider": "Wave",
        "activity": "pay",
        "postal_code": 123,
        "town_name": "Alton",
    }
    return (txnno, dt, hour, long, lat, *(defaults | overrides).values(), arrived)


def archive(lines_by_uri: dict[str, list[str]]) -> list[tuple]:
    return [
        (uri, line_number, line)
        for uri, lines in lines_by_uri.items()
        for line_number, line in enumerate(lines, 1)
    ]


SALES = [
    *(
        make_sale(2, text)
        for text in (
            "6-2-2011",
            "02-30-2011",
            "2-29-2024",
            "01-01-0000",
            "1-1-0001",
            "12-31-9999",
        )
    ),
    *(
        make_sale(3, text)
        for text in (
            None,
            "",
            " 07-01-2023",
            "07-01-2023\n",
            "7-1-23",
            "٧-١-٢٠٢٣",
            "10-10-1582",
        )
    ),
    *(
        make_sale(9, text)
        for text in (
            "7/1/2023",
            "13/1/2023",
            "2023-7-01",
            "2023-02-30",
            "0000-1-1",
            "7/1/2023\n",
        )
    ),
    *(
        make_sale(9, f"07-01-2023 {time}", product=None)
        for time in ("9:5", "23:59:59", "24:00", "9", " 9:05", "9:05 ")
    ),
    *(
        make_sale(4, amt=amount)
        for amount in (NAN, NAN, INF, -INF, None, 0.0, -0.0, -5.0)
    ),
    make_sale(4, amt=NAN, arrived=TODAY),
    make_sale(),
    make_sale(),
    make_sale(arrived=AUGUST),
    make_sale(txndt="7-1-2023", arrived=AUGUST),
    make_sale(5, "01-15-2019"),
    make_sale(5, "08-15-2023", arrived=TODAY),
    make_sale(6, arrived=date(2023, 7, 11)),
    make_sale(6, amt=11.0, arrived=TODAY),
    make_sale(7, amt=None, spendby="voucher", arrived=date(2023, 7, 12)),
    make_sale(8, spendby="Voucher ", product="", state=None, city=None, category=None),
    make_sale(HIGHEST, custno=HIGHEST),
    make_sale(HIGHEST - 1, custno=LOWEST),
    (None,) * 9 + (JULY,),
    (None,) * 9 + (TODAY,),
]

ORDERS = [
    (1, [product(), product("42A", "Chair"), product(), None], JULY),
    (1, [product(), product("42A", "Chair"), product(), None], JULY),
    (1, [], TODAY),
    (None, None, TODAY),
    (
        None,
        [
            product(text)
            for text in (
                "4B2A",
                "007",
                None,
                "ABC",
                " ",
                "",
                "４２",
                str(HIGHEST),
                str(2**63),
            )
        ],
        TODAY,
    ),
    (
        2,
        [
            product("0" * 30 + "1K"),
            product("1k", None, None, None),
            product("1-K", "", "", HIGHEST),
        ]
        * 2,
        TODAY,
    ),
    (
        3,
        [
            product(name=None, category="a"),
            product(name="a", category=None),
            product(category="furniture "),
        ],
        TODAY,
    ),
    *[(4, [product(f"{number}Z") for number in range(9)], AUGUST)] * 5,
]

EVENTS = [
    *(
        event(dt=day)
        for day in (
            date(2020, 12, 31),
            date(2021, 1, 1),
            date(2023, 12, 25),
            date(2025, 1, 1),
            None,
        )
    ),
    *(
        event(dt=day, arrived=TODAY)
        for day in (date(2023, 6, 30), *(date(2023, 7, n) for n in (1, 2, 3)))
    ),
    event(dt=date(1969, 12, 31), hour="23:30:00"),
    *(event(2, day) for day in (date.min, date.max)),
    *(
        event(2, hour=text)
        for text in (
            None,
            "",
            "24:00:00",
            "23:60:00",
            "23:59:59",
            "1:2",
            "1:2:3\n",
            "001:2:3",
        )
    ),
    *(
        event(3, long=value)
        for value in (180.0, -180.0, 190.0, 540.0, -540.0, -360.0, -0.0, NAN, INF, None)
    ),
    *(event(3, lat=value) for value in (90.0, -90.0, 90.5, NAN, None)),
    event(4, long=None, lat=91.0),
    *(
        event(4, town_name=name, provider=None, activity=None)
        for name in (None, "b", "B")
    ),
    *[event(5, long=value, lat=0.0) for value in (179.99, -179.99, -179.98, -179.9)]
    * 5,
    *(
        event(6, long=long, lat=lat, town_name=" ")
        for long, lat in ((-180.0, 0.0), (899.0, 89.9), (-102.5, -60.0))
    ),
    (None,) * 10 + (TODAY,),
]

CONSUMERS = [
    (1, "Bo", "Ng", 45, None),
    (1, "Al", "Ng", 45, ""),
    (1, "Cy", "Ng", None, "Cook"),
    (2, " al", "NG ", 45, "Cook"),
    (2, "Di", "Oz", 30, "cook "),
    (3, "Di", "Oz", 30, "Cook"),
    (4, "Dé", "Oz", 30, "Cook"),
    (5, "D😀i", "Oz", 30, "Cook"),
    (6, " ", "Oz", 30, None),
    (7, None, "Oz", None, None),
    (7, None, "Oz", None, None),
    (8, "Ed", None, LOWEST, "Cook"),
    (HIGHEST, "Ed", "Yu", HIGHEST, "Cook"),
    (LOWEST, "Ed", "Yu", HIGHEST, "Cook"),
    (None, "Al", "Ng", 45, "Cook"),
    (None,) * 5,
]

EXTRACTS = [
    (1, "Al", "Ng", 44, "Cook", date(2023, 1, 1), date(2023, 1, 1)),
    (1, "Al", "Ng", 44, "Cook", date(2023, 1, 1), date(2023, 1, 1)),
    (1, "Al", "Ng", None, "Baker", date(2023, 4, 1), TODAY),
    (1, "Al", "Ng", 44, "Cook", date(2023, 7, 1), date(2023, 7, 1)),
    (2, "Di", None, 30, None, date(2023, 9, 4), date(2023, 9, 4)),
    (2, None, "Oz", 30, "na", date(2023, 9, 5), date(2023, 9, 5)),
    (2, "Di,", "Oz", 30, "", date(2023, 9, 9), date(2023, 9, 9)),
    (2, "Di", ",Oz", 30, "", TODAY, TODAY),
    (2, "Di", "Oz", 29, "", TODAY, TODAY),
    (3, "Ed", "Yu", 50, "Cook", date(2023, 9, 8), date(2023, 9, 8)),
    (4, ' "Fay";', "#\\;\x00", -1, "a,b\\\u2028", date(2023, 9, 8), date(2023, 9, 8)),
    (5, "Two\nlines", "Yu\r", 50, " ", date(2023, 9, 8), date(2023, 9, 8)),
    (None, "No", "Number", 1, None, date(2023, 9, 6), date(2023, 9, 6)),
    (None, None, None, None, None, TODAY, TODAY),
]

CUSTOMER_HEADER = "custno,firstname,lastname,age,profession"

EDGE_CASE_ROWS = {
    "trans_pos": SALES,
    "trans_online": ORDERS,
    "trans_mobile_channel": EVENTS,
    "consumer": CONSUMERS,
    "cust_ext": EXTRACTS,
    "pos_lines": archive(
        {
            "odd/a b+c%20=é.csv": [
                '+01.50,,-1,1e3,"a,""b""","",12" pipe, x ,',
                "",
                "  ",
                ',,"","",,,,,',
            ],
            "odd/_blank": ["", " "],
            "odd/marked": ["\ufeff1,x,1,1,,,,,", "\ufffe=2,x,1,1,,,,,", "3,x,1,1,,,,,"],
            "odd/unfinished._COPYING_": ["4,x,1,1,,,,,"],
            "deep/" * 900 + "name": ["5,x,1,1,,,,,"],
            "odd/bad": [
                "1,x,1,NaN,,,,,",
                '1,"x"y,1,1,,,,,',
                "\t",
                "1,x,9223372036854775808,1,,,,,",
            ],
        }
    ),
    "consumer_lines": archive(
        {
            "odd/header_like_data": ["", "1,A,B,2,C", "1,A,B,2,C"],
            "odd/broken_header": ['"broken', "2,A,B,,"],
            "odd/header_only": [CUSTOMER_HEADER],
        }
    ),
    "mobile_lines": archive(
        {
            "odd/renamed": [
                " ",
                'TXNNO,txnno,"dt",,txnno,hour',
                "x,y,2022-05-01,z,007,03:04:05",
                ',,,,,""',
            ],
            "odd/broken_header": ['txnno,"dt', "1,2022-05-01"],
            "odd/bad_date": ["dt", "2022-5-1", "2022-02-30", "0000-01-01"],
            "odd/header_only": ["txnno,extra"],
        }
    ),
    "online_lines": archive(
        {
            "odd/sparse": [
                "{}",
                ' {"products": [null, {}], "CustomerID": "x", "a.b": {"c": [[1.5]]}} ',
                "",
            ],
            "odd/newer": [
                '{"gift": 1, "coupon": {"code": 7, "rate": 12345678901234567890123}, "products": [{"qty": 2.0}, null]}',
                '{"gift": false, "coupon": {"code": "", "rate": "0.5"}, "products": [{"qty": -3}, {"qty": "4"}]}',
                '{"coupon": [{"rate": 1}], "products": [{"qty": 9223372036854775808, "Qty": 1}]}',
            ],
            "odd/bad": [
                '{"customerid": 1} {}',
                "[]",
                '{"customerid": 1.0}',
                '{"products": [{"productid": 7}]}',
            ],
        }
    ),
    "cust_daily_lines": archive(
        {
            "odd/c_20230801": [
                CUSTOMER_HEADER,
                "1,A,B,2,",
                "1,A,C,2,",
                "2,A,B,2,",
                ",N,N,,",
            ],
            "odd/c_20230802": [
                CUSTOMER_HEADER,
                "1,A,,,Cook",
                "2,X,B,2,",
                "2,Y,B,2,",
                "bad",
                "bad",
            ],
            "odd/c_20230803": [CUSTOMER_HEADER],
            "odd/c_20230804": [CUSTOMER_HEADER, "3,A,B,2,", "bad", "bad", "bad"],
            "odd/c_20230230": [CUSTOMER_HEADER, "4,A,B,2,"],
            "short": [CUSTOMER_HEADER, "5,A,B,2,"],
        }
    ),
}


def write_dataset(
    output_dir: Path,
    sample_dir: Path,
    rows_by_table: dict[str, list[tuple]],
    keep_sample: bool = False,
) -> str:
    """Write the given rows for every table to ``output_dir``, using the table's schema from ``sample_dir``."""
    for name in TABLE_NAMES:
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        records = [
            dict(zip(sample.column_names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(records, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, table]) if keep_sample else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
