"""Definitions of the five file-based source feeds."""

from tillhouse.sources.csv import NamedCsv, PositionalCsv
from tillhouse.sources.json import JsonLines
from tillhouse.sources.layout import Feed

# DDL schema of each feed, with fields in source order.
SALE_FIELDS = (
    "txnno decimal(38,9), txndt string, custno bigint, amt double, "
    "category string, product string, city string, state string, spendby string"
)
ORDER_FIELDS = (
    "customerid bigint, "
    "products array<struct<productname: string, productcategory: string, productprice: bigint, productid: string>>"
)
CUSTOMER_FIELDS = (
    "custno bigint, firstname string, lastname string, age bigint, profession string"
)
EVENT_FIELDS = (
    "txnno bigint, dt date, hour string, long double, lat double, "
    "net string, provider string, activity string, postal_code bigint, town_name string"
)

SALES = Feed("trans_pos", PositionalCsv(SALE_FIELDS))
ORDERS = Feed("trans_online", JsonLines(ORDER_FIELDS))
CONSUMERS = Feed("consumer", PositionalCsv(CUSTOMER_FIELDS, has_header=True))
EVENTS = Feed("trans_mobile_channel", NamedCsv(EVENT_FIELDS))
DAILY_CUSTOMERS = Feed(
    "cust_ext",
    PositionalCsv(CUSTOMER_FIELDS, has_header=True),
    max_bad_lines=2,
    dated=True,
)
