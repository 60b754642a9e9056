"""Explicit schemas of the raw inputs and the warehouse tables.

Schemas are never inferred: ids are text (leading zeros matter) and
timestamps carry no time zone.
"""

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
AMOUNT = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)


def _schema(*fields, required=()):
    return T.StructType([T.StructField(n, t, n not in required) for n, t in fields])


# Raw inputs: rows of the three daily feeds tagged with the delivering file,
# the three operational source tables and the load ledger.
CARD_TRANSACTIONS = _schema(
    ("file_name", S), ("transaction_id", S), ("transaction_date", TS), ("amount", S),
    ("card_num", S), ("oper_type", S), ("oper_result", S), ("terminal", S))
TERMINAL_SNAPSHOTS = _schema(
    ("file_name", S), ("terminal_id", S), ("terminal_type", S), ("terminal_city", S),
    ("terminal_address", S))
PASSPORT_BLACKLIST = _schema(("file_name", S), ("date", D), ("passport", S))
BANK_CARDS = _schema(("card_num", S), ("account", S), ("create_dt", D), ("update_dt", D))
BANK_ACCOUNTS = _schema(
    ("account", S), ("valid_to", D), ("client", S), ("create_dt", D), ("update_dt", D))
ACCOUNT_HOLDERS = _schema(
    ("client_id", S), ("last_name", S), ("first_name", S), ("patronymic", S),
    ("date_of_birth", D), ("passport_num", S), ("passport_valid_to", D), ("phone", S),
    ("create_dt", D), ("update_dt", D))
LOAD_HISTORY = _schema(
    ("id", T.LongType()), ("file_name", S), ("file_date", D), ("load_dt", TS),
    ("processed_flg", T.BooleanType()), ("backup_path", S))

RAW_TABLES = {
    "card_transactions": CARD_TRANSACTIONS,
    "terminal_snapshots": TERMINAL_SNAPSHOTS,
    "passport_blacklist": PASSPORT_BLACKLIST,
    "bank_cards": BANK_CARDS,
    "bank_accounts": BANK_ACCOUNTS,
    "account_holders": ACCOUNT_HOLDERS,
    "load_history": LOAD_HISTORY,
}

# Columns of a transaction file, in file order.
TRANSACTION_FILE_COLUMNS = (
    "transaction_id", "transaction_date", "amount", "card_num", "oper_type",
    "oper_result", "terminal")
TERMINAL_FILE_COLUMNS = ("terminal_id", "terminal_type", "terminal_city", "terminal_address")
BLACKLIST_FILE_COLUMNS = ("date", "passport")

# Staging and quarantine.
STG_TRANSACTIONS = _schema(
    ("file_name", S), ("file_date", D), ("transaction_id", S), ("transaction_date", TS),
    ("amount", S), ("amount_value", AMOUNT), ("card_num", S), ("oper_type", S),
    ("oper_result", S), ("terminal", S))
QUARANTINE_TRANSACTIONS = _schema(
    ("file_name", S), ("transaction_id", S), ("transaction_date", TS), ("amount", S),
    ("card_num", S), ("oper_type", S), ("oper_result", S), ("terminal", S), ("reason", S))
STG_TERMINALS = _schema(
    ("file_name", S), ("file_date", D), ("terminal_id", S), ("terminal_type", S),
    ("terminal_city", S), ("terminal_address", S))
STG_BLACKLIST = _schema(("file_name", S), ("file_date", D), ("date", D), ("passport", S))

# Warehouse.
FACT_TRANSACTIONS = _schema(
    ("transaction_id", S), ("transaction_date", TS), ("amount", S), ("card_num", S),
    ("oper_type", S), ("oper_result", S), ("terminal", S), ("create_dt", D))
FACT_BLACKLIST = _schema(
    ("date", D), ("passport", S), ("effective_from", D), ("effective_to", D),
    required=("effective_from", "effective_to"))
DIM_CLIENTS = _schema(
    ("client_id", S), ("last_name", S), ("first_name", S), ("patronymic", S),
    ("date_of_birth", D), ("passport_num", S), ("passport_valid_to", D), ("phone", S))
DIM_CARDS = _schema(("card_num", S), ("account_num", S))
DIM_ACCOUNTS = _schema(("account_num", S), ("client", S), ("valid_to", D))
DIM_TERMINALS_HIST = _schema(
    ("terminal_id", S), ("terminal_type", S), ("terminal_city", S), ("terminal_address", S),
    ("effective_from", D), ("effective_to", D), ("deleted_flg", T.BooleanType()),
    required=("effective_from", "effective_to"))
REPORT = _schema(
    ("event_dt", TS), ("passport", S), ("fio", S), ("phone", S), ("event_type", S),
    ("report_dt", D), required=("event_dt", "passport", "event_type", "report_dt"))
REPORT_WITH_ID = T.StructType([T.StructField("id", T.LongType(), False)] + REPORT.fields)
REPORT_CHANGES = _schema(
    ("report_dt", D), ("event_dt", TS), ("passport", S), ("fio", S), ("phone", S),
    ("event_type", S), ("change", S), ("copies", T.LongType()))
LEDGER = LOAD_HISTORY

REPORT_COLUMNS = tuple(REPORT.fieldNames())
