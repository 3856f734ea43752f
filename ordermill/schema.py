"""Column names, schemas and sort keys shared across the library."""

ORDER_COLUMNS = ("order_id", "customer_id", "country", "order_date", "amount", "status")
ORDER_DETAIL_COLUMNS = ORDER_COLUMNS[1:]

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
EXACT_AMOUNT_TYPE = "decimal(33,18)"

RAW_FIELDS = ", ".join(f"{name} string" for name in ORDER_COLUMNS)
CLEAN_FIELDS = (
    f"order_id string, customer_id string, country string, order_date date, amount {MONEY_TYPE}, "
    "status string"
)

EXPORT_SCHEMA = f"row_seq bigint, {RAW_FIELDS}"
FEED_SCHEMA = f"message_id bigint, sent_at timestamp_ntz, {RAW_FIELDS}"
DELIVERY_SCHEMA = "file_name string, csv_text string"
ALIAS_SCHEMA = "spelling string, country string"
DELIVERED_ORDER_SCHEMA = f"{CLEAN_FIELDS}, file_name string, record_no bigint"
QUARANTINE_SCHEMA = f"{EXPORT_SCHEMA}, reason string, kept_seq bigint"

# Sort keys that define each input's source order. Deduplication keeps an order's first valid row.
EXPORT_SORT_KEYS = ("row_seq",)
FEED_SORT_KEYS = ("sent_at", "message_id")
DELIVERY_SORT_KEYS = ("file_name", "record_no")
