"""Field names, types and constants shared by every job.

The raw feed delivers fourteen text fields, named by position. Cleaning types
them once; the core tables below use fixed, narrow decimal types so that sums
and means keep their digits.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# The fourteen fields of one delivered sale record, in delivery order.
FEED_FIELDS = [
    "serial_number",
    "list_year",
    "date_recorded",
    "town",
    "address",
    "assessed_value",
    "sale_amount",
    "sales_ratio",
    "property_type",
    "residential_type",
    "non_use_code",
    "assessor_remarks",
    "opm_remarks",
    "location",
]

# Texts that stand for a missing value in the feed (pandas' default NA list).
# Matching is exact and case-sensitive, after trimming white space.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Characters trimmed before a value is compared with the null tokens.
WHITESPACE = " \t\n\r\f\u000b"

MONEY = T.DecimalType(18, 2)
RATIO = T.DecimalType(20, 10)
MEDIAN = T.DecimalType(19, 3)
MEAN_RATIO = T.DecimalType(24, 14)
PROFIT = T.DecimalType(38, 2)

# End date of a history version that is still current.
OPEN_DATE = _dt.date(9999, 12, 31)

# Years below this are typing mistakes; such dates get REPAIR_MONTHS added.
MIN_VALID_YEAR = 1900
REPAIR_MONTHS = 2000 * 12

SALES_INFO = T.ArrayType(
    T.StructType(
        [
            T.StructField("assessed_value", MONEY),
            T.StructField("sale_amount", MONEY),
            T.StructField("sales_ratio", RATIO),
        ]
    )
)

# Keys used to deduplicate re-deliveries and to pick a day's winner.
DEDUP_KEYS = ["date_recorded", "serial_number", "town", "address"]
WINNER_KEYS = ["town", "address", "date_recorded"]

CLEAN_COLUMNS = [
    "ingest_seq",
    "serial_number",
    "list_year",
    "date_recorded",
    "town",
    "address",
    "assessed_value",
    "sale_amount",
    "sales_ratio",
    "property_type",
    "residential_type",
    "non_use_code",
    "assessor_remarks",
    "opm_remarks",
    "location",
    "property_id",
    "is_last_update",
    "is_last_representative",
]

HISTORY_COLUMNS = [
    "property_id",
    "initial_date",
    "end_date",
    "serial_number",
    "sales_info",
    "is_change_agency",
    "is_positive_ratio",
    "is_negative_ratio",
    "is_not_ready",
]

PROPERTY_COLUMNS = [
    "property_id",
    "town",
    "address",
    "property_type",
    "non_use_code",
    "assessor_remarks",
    "opm_remarks",
    "location",
]

FACT_COLUMNS = ["date_recorded", "serial_number", "property_id", "median_sales", "avg_sales_ratio"]
BRIDGE_COLUMNS = ["serial_number", "property_id", "date_recorded"]
TASK_LOG_COLUMNS = ["task_uuid", "task_name", "task_id", "state", "runtime", "logical_date"]

# Primary keys of the stored tables.
PRIMARY_KEYS = {
    "property_dim": ["property_id"],
    "agent_dim": ["serial_number"],
    "agent_property_dim": ["serial_number", "property_id"],
    "sales_dim": ["property_id", "initial_date", "end_date", "serial_number"],
    "tasks_logger": ["task_uuid"],
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("fact_table", "serial_number", "agent_dim", "serial_number"),
    ("agent_property_dim", "serial_number", "agent_dim", "serial_number"),
    ("agent_property_dim", "property_id", "property_dim", "property_id"),
    ("sales_dim", "property_id", "property_dim", "property_id"),
]

# Value used where a town rank is not held by exactly one town.
UNDEFINED_TOWN = "NOT DEFINED YET"

# Fields of one task record in a monitor snapshot.
TASK_RECORD = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("runtime", T.DoubleType()),
        T.StructField("args", T.StringType()),
    ]
)
