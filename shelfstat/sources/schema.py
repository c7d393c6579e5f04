"""Declared schema of the store database and the rules stated with it.

Every job reads tables through these schemas, never by inference. Ids are
64-bit, unit counts 32-bit, money decimal(9,2), discount percent
decimal(5,1), calendar dates DATE and event times wall-clock timestamps
without zone.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
UNITS = IntegerType()
MONEY = DecimalType(9, 2)
PERCENT = DecimalType(5, 1)
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in cols])


TABLE_SCHEMAS: dict[str, StructType] = {
    "departments": _schema(("d_id", ID), ("d_name", TEXT), ("d_shelving_type", TEXT)),
    "workers": _schema(
        ("w_id", ID),
        ("w_name", TEXT),
        ("w_employment_date", DATE),
        ("w_firing_date", DATE),
        ("w_birth_date", DATE),
        ("w_job", TEXT),
        ("w_education", TEXT),
        ("w_salary", MONEY),
        ("w_d_id", ID),
    ),
    "manufacturers": _schema(
        ("m_id", ID),
        ("m_name", TEXT),
        ("m_country", TEXT),
        ("m_city", TEXT),
        ("m_address", TEXT),
        ("m_phone_number", TEXT),
        ("m_email", TEXT),
    ),
    "goods": _schema(
        ("g_id", ID),
        ("g_name", TEXT),
        ("g_barcode", TEXT),
        ("g_category", TEXT),
        ("g_unit_of_measurement", TEXT),
        ("g_retail_price", MONEY),
        ("g_d_id", ID),
        ("g_m_id", ID),
    ),
    "discount_cards": _schema(("dc_id", ID), ("dc_client_name", TEXT), ("dc_percentage", PERCENT)),
    "invoice": _schema(("i_id", ID), ("i_date_time", TIME), ("i_w_id", ID)),
    "supplies": _schema(
        ("s_id", ID),
        ("s_units_amount", UNITS),
        ("s_purchase_price", MONEY),
        ("s_expiration_date", DATE),
        ("s_i_id", ID),
        ("s_g_id", ID),
    ),
    "receipts": _schema(("t_id", ID), ("t_date_time", TIME), ("t_dc_id", ID), ("t_w_id", ID)),
    "selling": _schema(("sel_id", ID), ("sel_units_amount", UNITS), ("sel_t_id", ID), ("sel_g_id", ID)),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)

# Primary key of each table: its first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in TABLE_SCHEMAS.items()}

# Shelving types of a department, in declaration order.
SHELVING_TYPES = ("open", "closed", "heated", "refrigerated")

# Job titles of a worker, in declaration order.
JOBS = (
    "general_director",
    "finance_director",
    "accountant",
    "lawyer",
    "hr_manager",
    "purchasing_manager",
    "floor_administrator",
    "promoter",
    "merchandiser",
    "copywriter",
    "cashier",
    "guard",
    "loader",
    "cleaner",
)

# Education levels of a worker, in declaration order.
EDUCATION_LEVELS = ("vocational", "incomplete_higher", "higher")

ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("departments", "d_shelving_type"): SHELVING_TYPES,
    ("workers", "w_job"): JOBS,
    ("workers", "w_education"): EDUCATION_LEVELS,
}

# Declared maximum text lengths, in Unicode characters.
MAX_LENGTHS: dict[tuple[str, str], int] = {
    ("departments", "d_name"): 50,
    ("manufacturers", "m_name"): 50,
    ("manufacturers", "m_country"): 30,
    ("manufacturers", "m_city"): 100,
    ("manufacturers", "m_address"): 100,
    ("manufacturers", "m_phone_number"): 15,
    ("manufacturers", "m_email"): 255,
    ("workers", "w_name"): 100,
    ("discount_cards", "dc_client_name"): 100,
    ("goods", "g_name"): 100,
    ("goods", "g_barcode"): 13,
    ("goods", "g_category"): 30,
    ("goods", "g_unit_of_measurement"): 10,
}

# Columns that may hold NULL; every other column is required.
OPTIONAL_COLUMNS = frozenset(
    {"m_email", "w_firing_date", "w_education", "w_d_id", "s_expiration_date", "t_dc_id"}
)

# Parent references (child table, child column, parent table, parent column).
# Every one of them cascades on delete and on key change.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("workers", "w_d_id", "departments", "d_id"),
    ("goods", "g_d_id", "departments", "d_id"),
    ("goods", "g_m_id", "manufacturers", "m_id"),
    ("invoice", "i_w_id", "workers", "w_id"),
    ("receipts", "t_w_id", "workers", "w_id"),
    ("supplies", "s_i_id", "invoice", "i_id"),
    ("supplies", "s_g_id", "goods", "g_id"),
    ("selling", "sel_g_id", "goods", "g_id"),
    ("receipts", "t_dc_id", "discount_cards", "dc_id"),
    ("selling", "sel_t_id", "receipts", "t_id"),
)

# Columns declared unique besides the primary keys. NULL may repeat.
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("manufacturers", "m_name"),
    ("manufacturers", "m_email"),
    ("departments", "d_name"),
)

# Column defaults used when an insert leaves the column out.
DEFAULTS: dict[str, dict[str, object]] = {
    "selling": {"sel_units_amount": 1},
    "supplies": {"s_units_amount": 1},
    "workers": {"w_salary": Decimal("3200.00")},
}

# Earliest valid hire, delivery and sale date.
EARLIEST_DATE = dt.date(2010, 7, 19)

# Calendar age at which a worker is of retirement age and no longer hireable.
RETIREMENT_AGE = 60

# A worker must be older than this many calendar years when hired.
MIN_HIRING_AGE = 16

# The business day the bundled data is reported as of.
DEFAULT_AS_OF = dt.date(2017, 12, 31)
