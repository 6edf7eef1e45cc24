"""Column definitions for order lines and the layers that store them."""

from datetime import date

LINE_KEY = "row_id"

LINE_VALUES = (
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
)

LINE_FIELDS = (LINE_KEY, *LINE_VALUES)
DATE_FIELDS = ("order_date", "ship_date")
ID_FIELDS = ("order_id", "customer_id", "product_id")

# A delivery cannot be merged or partitioned without these.
REQUIRED_FIELDS = (LINE_KEY, *DATE_FIELDS)

# Not required to load a delivery, but a line that is missing one is of little use.
CRITICAL_FIELDS = (*ID_FIELDS, "sales")

# Deduplication order: among delivered records with the same key, the one that sorts last is the current version.
ARRIVAL_ORDER = ("loaded_at", "record_id")

# A record's position within its delivery. Used instead of record_id when the files have none.
POSITION_COLUMN = "delivery_position"

# A JSON object holding the delivered fields that have no dedicated column.
EXTRA_FIELDS_COLUMN = "further_fields"

PROVENANCE_COLUMNS = ("file_path", "execution_datetime")
DAY_PARTITION_COLUMNS = ("order_year", "order_month", "order_day")
LAYER_COLUMNS = (*LINE_FIELDS, *PROVENANCE_COLUMNS, *DAY_PARTITION_COLUMNS)

# The default as-of date for trailing windows and reports.
REFERENCE_DATE = date(2018, 12, 30)
