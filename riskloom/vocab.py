"""Fixed vocabularies and ordered feature lists.

Order matters everywhere in this module: category codes are positions in
these lists, and feature arrays follow the feature-list order.
"""

# Transaction types of the hourly ledger, in code order.
LEDGER_TYPES = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]

# Legacy spellings of ledger types and their canonical names; anything else
# passes through unchanged.
LEGACY_TYPE_NAMES = {
    "Transfer": "TRANSFER",
    "transfer": "TRANSFER",
    "Withdrawal": "CASH_OUT",
    "Deposit": "CASH_IN",
    "Payment": "PAYMENT",
    "payment": "PAYMENT",
    "Debit": "DEBIT",
}

# Merchant categories of behavioural payments, in code order.
MERCHANTS = [
    "Grocery", "Restaurant", "Gas Station", "Online Shopping", "Electronics",
    "Pharmacy", "Entertainment", "Travel", "Utilities", "Insurance",
    "Healthcare", "Education", "Clothing", "Home Improvement", "ATM Withdrawal",
]

# Device kinds, in code order.
DEVICES = [
    "Mobile_iOS", "Mobile_Android", "Desktop_Windows", "Desktop_Mac",
    "Tablet_iOS", "Tablet_Android", "Web_Browser",
]

# Cities, in code order.
LOCATIONS = [
    "Mumbai", "Delhi", "Bangalore", "Hyderabad", "Chennai", "Kolkata", "Pune",
    "Ahmedabad", "Jaipur", "Lucknow", "Surat", "Chandigarh", "Bhopal",
    "Nagpur", "Vadodara", "Coimbatore", "Indore", "Patna",
]

# Defaults used when a layout has no merchant, device or location column.
DEFAULT_MERCHANT = "Online Shopping"
DEFAULT_DEVICE = "Mobile_iOS"
DEFAULT_LOCATION = "Mumbai"

# Ledger type -> merchant category when a ledger row is viewed as a payment.
TYPE_TO_MERCHANT = {
    "TRANSFER": "Online Shopping",
    "CASH_OUT": "ATM Withdrawal",
    "CASH_IN": "Insurance",
    "PAYMENT": "Grocery",
    "DEBIT": "Utilities",
}

# The 19 behavioural history features.
BEHAV19 = [
    "amount", "merchant_category_encoded", "time_gap_from_previous_hrs",
    "amount_deviation_from_avg_pct", "transactions_last_1hr",
    "transactions_last_24hr", "account_age_days", "avg_transaction_amount",
    "transaction_frequency", "device_id_encoded", "location_encoded",
    "most_used_device_encoded", "most_used_location_encoded",
    "location_changed", "device_changed", "hour", "day_of_week",
    "day_of_month", "month",
]

# BEHAV19 followed by the seven interaction and cyclical features.
BEHAV26 = BEHAV19 + [
    "log_amount", "amount_x_time_gap", "amount_x_location_changed",
    "tx_frequency_ratio", "amount_zscore", "hour_sin", "hour_cos",
]

# The 24 ledger features.
LEDGER24 = [
    "amount", "logAmount", "amountToMeanRatio", "isHighAmount", "amountBin",
    "type_CASH_IN", "type_CASH_OUT", "type_DEBIT", "type_PAYMENT",
    "type_TRANSFER", "typeEncoded", "isHighRiskType", "isTransfer",
    "isCashOut", "origIsCustomer", "destIsMerchant", "destIsCustomer",
    "isC2C", "isC2M", "hourOfDay", "dayNumber", "isNightTime", "dayOfWeek",
    "isWeekend",
]

# Hand-written ledger risk heuristics.
HEURISTICS = ["highRiskCombo", "suspiciousTransfer", "muleIndicator", "fraudRiskScore"]

# Heuristic set used in the leakage comparison: step plus the four heuristics.
HEURISTIC5 = ["step"] + HEURISTICS

# Balance-derived columns that leak the ledger label.
LEAKY14 = [
    "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
    "errorBalanceOrig", "errorBalanceDest", "hasBalanceError",
    "amountToBalanceRatioOrig", "amountToBalanceRatioDest",
    "balanceChangePercOrig", "origBalanceZero", "destBalanceZero",
    "origNewBalanceZero", "isFlaggedFraud",
]

# The 21 amount-shape and type features.
SHAPE21 = [
    "step", "amount", "amount_log", "amount_sqrt", "amount_cuberoot",
    "type_CASH_IN", "type_CASH_OUT", "type_DEBIT", "type_PAYMENT",
    "type_TRANSFER", "isHighRiskType", "is_high_risk_CASH_OUT",
    "is_high_risk_TRANSFER", "is_round_100", "is_round_1000",
    "is_round_10000", "is_very_small", "is_small", "is_medium", "is_large",
    "is_very_large",
]

# The ten features of the legacy network layout.
NETWORK10 = [
    "Transaction Amount", "Latency (ms)", "Slice Bandwidth (Mbps)",
    "Transaction Type_encoded", "Transaction Status_encoded",
    "Device Used_encoded", "Network Slice_num", "Hour", "DayOfWeek",
    "DayOfMonth",
]

# Length of a sequence window (rows).
SEQUENCE_LENGTH = 15
