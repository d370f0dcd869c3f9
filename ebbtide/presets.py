"""Churn-specific names, rules and thresholds, kept in one place.

Operators are generic and take these values as arguments; jobs pass the
presets below.
"""

from __future__ import annotations

KEY = "CustomerID"

# The customer record, in table order.
RECORD_COLUMNS = [
    "CustomerID", "Age", "Gender", "Tenure", "MonthlyCharges", "TotalCharges",
    "ContractType", "PaymentMethod",
]
RECORD_TYPES = {
    "CustomerID": "string", "Age": "int", "Gender": "string", "Tenure": "int",
    "MonthlyCharges": "double", "TotalCharges": "double",
    "ContractType": "string", "PaymentMethod": "string",
}
NUMERIC_COLUMNS = ["Age", "Tenure", "MonthlyCharges", "TotalCharges"]
CATEGORY_COLUMNS = ["Gender", "ContractType", "PaymentMethod"]
LABEL = "Churn"
POSITIVE = "Yes"
NEGATIVE = "No"

# Feed column names and the record column each one maps to.
FEED_COLUMN_MAP = {
    "CustomerID": "CustomerID",
    "Age": "Age",
    "Gender": "Gender",
    "TenureInMonths": "Tenure",
    "MonthlyCharge": "MonthlyCharges",
    "TotalCharges": "TotalCharges",
    "Contract": "ContractType",
    "PaymentMethod": "PaymentMethod",
}
FEED_NUMERIC_COLUMNS = ["Age", "TenureInMonths", "MonthlyCharge", "TotalCharges"]
FEED_CATEGORY_COLUMNS = {"Gender": "Gender", "Contract": "ContractType",
                         "PaymentMethod": "PaymentMethod"}

# Source tags of the two feeds, in priority order (earlier wins a merge).
FEED_A = "feed_a"
FEED_B = "feed_b"
SOURCE_PRIORITY = [FEED_A, FEED_B]

# Declared lengths of the staging table's text columns (VARCHAR(n)).
MAX_LENGTHS = {"CustomerID": 10, "Gender": 10, "ContractType": 20, "PaymentMethod": 50}
KEY_MAX_LENGTH = 10

# Text read as missing in the numeric columns of the text feed.
NULL_TOKENS = ["NA", ""]

# Inclusive validation ranges: (low, high); None means unbounded.
RANGES = {
    "Age": (0, 120),
    "Tenure": (0, None),
    "MonthlyCharges": (0, None),
    "TotalCharges": (0, None),
}

# Allowed category values for validation; comparison is exact.
ALLOWED_VALUES = {
    "Gender": ["M", "F"],
    "ContractType": ["Month-to-Month", "One Year", "Two Year"],
    "PaymentMethod": ["Electronic Check", "Mailed Check", "Bank Transfer", "Credit Card"],
}

# Gender spellings unified after lower-casing and trimming.
GENDER_SYNONYMS = {"m": "male", "male": "male", "f": "female", "female": "female"}

# Derived flags: name -> (column, threshold); the flag is 1 when value >= threshold.
FLAG_RULES = {"SeniorCitizenFlag": ("Age", 60), "LongTenureFlag": ("Tenure", 24)}

# Outlier passes, in order; rows with |z| >= OUTLIER_Z are dropped.
OUTLIER_COLUMNS = ["MonthlyCharges", "TotalCharges", "Age", "Tenure"]
OUTLIER_Z = 3.0

# Indicator columns of the feature table: (column, cleaned level).
FEATURE_INDICATORS = [
    ("Gender", "male"),
    ("ContractType", "one year"),
    ("ContractType", "two year"),
    ("PaymentMethod", "credit card"),
    ("PaymentMethod", "mailed check"),
]

# Balanced when the positive share lies in [low, high].
BALANCE_BOUNDS = (0.4, 0.6)

TEST_SHARE = 0.25
SPLIT_SEED = 42

# Candidate models, in order; the earlier wins a tie on the selection metric.
CANDIDATE_MODELS = ["logistic_regression", "random_forest"]
SELECTION_METRIC = "recall"

# Tables the weekly flow writes, by layer.
T_FEED_A_STAGING = "raw.feed_a_staging"
T_FEED_B_STAGING = "raw.feed_b_staging"
T_FEED_A_QUARANTINE = "raw.feed_a_quarantine"
T_FEED_B_QUARANTINE = "raw.feed_b_quarantine"
T_BATCH = "raw.customer_batch"
T_MASTER = "raw.customer_master"
T_FEATURES = "datamart.customer_features"
T_PREDICTIONS = "datamart.churn_predictions"
T_OUTPUT = "datamart.prediction_output"
T_FINDINGS = "datamart.validation_findings"
T_MODEL_METRICS = "datamart.model_metrics"
WEEKLY_TABLES = [T_FEED_A_STAGING, T_FEED_B_STAGING, T_BATCH, T_MASTER, T_FEATURES,
                 T_PREDICTIONS, T_OUTPUT]
