"""Column names shared across jobs."""

KEY = "txn_id"
LABEL = "class"

# Anonymized numeric components of a payment.
COMPONENTS = tuple(f"v{i}" for i in range(1, 29))
MEASURES = (*COMPONENTS, "amount")

# Expected columns of an uploaded file, in the order that validation errors are reported.
RAW_COLUMNS = ("time", *MEASURES, LABEL)

# Identifier and lineage columns. These are never used as model features.
IDENTIFIERS = (KEY, "merchant_id", "message_id", "received_at", "merge_action")

# Feature columns of a prepared table with the standard schema, in feature vector order.
FEATURES = (*MEASURES, "amount_log", "time_seconds", "is_weekend_approx")

# Data type of a mixed-type column with integers in some rows and non-integer strings in the rest.
MIXED_TYPE = "struct<long:bigint,string:string>"
