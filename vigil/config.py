"""Constants shared by the warehouse loads and the fraud rules."""

import datetime as _dt

# Open end of a dimension version or blacklist listing.
SENTINEL_DATE = _dt.date(5999, 12, 31)

# Report date used when a job is not given one.
DEFAULT_REPORT_DT = _dt.date(2024, 10, 31)

# As-of date used by the point-in-time terminal view when none is given.
DEFAULT_AS_OF = _dt.date(2024, 10, 1)

# Operation results written by the processing centre.
SUCCESS = "SUCCESS"
FAILURE = "FAILURE"

# event_type label of each fraud rule in the report.
BLACKLISTED_PASSPORT = "blacklisted_passport"
INVALID_CONTRACT = "invalid_contract"
CITY_HOP = "city_hop"
AMOUNT_GUESS = "amount_guess"
EXPIRED_PASSPORT = "expired_passport"
AMOUNT_GUESS_CHAIN = "amount_guess_chain"
CARD_VELOCITY = "card_velocity"

# The four rules that make up the daily report, in report order.
REPORT_RULES = (BLACKLISTED_PASSPORT, INVALID_CONTRACT, CITY_HOP, AMOUNT_GUESS)

# Feed of a delivered file, by the prefix of its name.
FEED_PREFIXES = {
    "transactions": "transactions",
    "terminals": "terminals",
    "passport_blacklist": "passport_blacklist",
}

# Column length limits of the warehouse tables (characters).
TRANSACTION_LIMITS = {
    "transaction_id": 150,
    "amount": 50,
    "card_num": 50,
    "oper_type": 150,
    "oper_result": 150,
    "terminal": 150,
}
