"""Fixed schemas of the landed tables and of the records the jobs write.

Streams are always read with a fixed schema, never inferred.
"""

POS_INVOICES = ", ".join([
    "`invoice_number` string",
    "`created_time` bigint",
    "`store_id` string",
    "`pos_id` string",
    "`cashier_id` string",
    "`customer_type` string",
    "`customer_card_no` string",
    "`total_amount` double",
    "`number_of_items` int",
    "`payment_method` string",
    "`taxable_amount` double",
    "`cgst` double",
    "`sgst` double",
    "`cess` double",
    "`delivery_type` string",
    "`delivery_address` struct<address_line:string,city:string,state:string,pin_code:string,contact_number:string>",
    "`line_items` array<struct<item_code:string,item_description:string,item_price:double,item_qty:int,total_value:double>>",
    "`partition` int",
    "`offset` bigint",
    "`arrival_time` timestamp",
])

AD_EVENTS = ", ".join([
    "`event_key` string",
    "`topic` string",
    "`campaigner` string",
    "`inventory_id` string",
    "`created_time` bigint",
    "`partition` int",
    "`offset` bigint",
    "`arrival_time` timestamp",
])

AD_INVENTORY = ", ".join([
    "`inventory_id` string",
    "`news_type` string",
])

USER_CLICKS = ", ".join([
    "`user_id` string",
    "`created_time` bigint",
    "`current_link` string",
    "`next_link` string",
    "`partition` int",
    "`offset` bigint",
    "`arrival_time` timestamp",
])

EMPLOYEE_CHANGES = ", ".join([
    "`emp_id` string",
    "`value` struct<name:string,department:string,salary:int,age:int>",
    "`partition` int",
    "`offset` bigint",
    "`arrival_time` timestamp",
])

TOPIC_RECORDS = ", ".join([
    "`key` string",
    "`value` string",
    "`topic` string",
    "`partition` int",
    "`offset` bigint",
    "`timestamp` timestamp",
])

TICKS = ", ".join([
    "`symbol` string",
    "`tick_time` bigint",
    "`last_traded_price` double",
    "`partition` int",
    "`offset` bigint",
    "`arrival_time` timestamp",
])

DAILY_BARS = ", ".join([
    "`ticker` string",
    "`date` date",
    "`open` double",
    "`high` double",
    "`low` double",
    "`close` double",
    "`adj_close` double",
    "`volume` double",
    "`snapshot_date` date",
])

DOCUMENTS = ", ".join([
    "`doc_id` bigint",
    "`text` string",
    "`lang` string",
    "`source` string",
    "`n_chars` bigint",
])

# End-of-day quote record: the 13 fields of a quote file line plus its source position.
QUOTE_COLUMNS = [
    ("symbol", "string"),
    ("series", "string"),
    ("open", "float"),
    ("high", "float"),
    ("low", "float"),
    ("close", "float"),
    ("last", "float"),
    ("previous_close", "float"),
    ("total_traded_qty", "bigint"),
    ("total_traded_val", "double"),
    ("trade_date", "date"),
    ("total_trades", "int"),
    ("isin_code", "string"),
]

# Header line of a quote file, in file order (maps one-to-one onto QUOTE_COLUMNS).
QUOTE_HEADER = "SYMBOL,SERIES,OPEN,HIGH,LOW,CLOSE,LAST,PREVCLOSE,TOTTRDQTY,TOTTRDVAL,TIMESTAMP,TOTALTRADES,ISIN"

QUOTES = ", ".join(["`file_name` string", "`line_no` int"] + [f"`{n}` {t}" for n, t in QUOTE_COLUMNS])
