"""The telecom customer domain: column names, category domains, bins and thresholds.

Everything that names a column or a category lives here so that the
operators can stay generic (they take column names as arguments).
"""

from __future__ import annotations

# Raw customer export, in table order (bind by name, never by position).
ACCOUNT_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
]

KEY = "customerID"
LABEL_TEXT = "Churn"

# The three money and time measures.
MEASURES = ["tenure", "MonthlyCharges", "TotalCharges"]

# Four plain Yes / No service columns and the six internet add-ons.
YES_NO_COLUMNS = ["Partner", "Dependents", "PhoneService", "PaperlessBilling"]
ADDON_COLUMNS = [
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
    "StreamingTV", "StreamingMovies",
]
BINARY_COLUMNS = YES_NO_COLUMNS + ADDON_COLUMNS

# Category domains of the customer export.
DOMAINS = {
    "gender": ["Female", "Male"],
    "Partner": ["No", "Yes"],
    "Dependents": ["No", "Yes"],
    "PhoneService": ["No", "Yes"],
    "PaperlessBilling": ["No", "Yes"],
    "MultipleLines": ["No", "No phone service", "Yes"],
    "InternetService": ["DSL", "Fiber optic", "No"],
    "OnlineSecurity": ["No", "No internet service", "Yes"],
    "OnlineBackup": ["No", "No internet service", "Yes"],
    "DeviceProtection": ["No", "No internet service", "Yes"],
    "TechSupport": ["No", "No internet service", "Yes"],
    "StreamingTV": ["No", "No internet service", "Yes"],
    "StreamingMovies": ["No", "No internet service", "Yes"],
    "Contract": ["Month-to-month", "One year", "Two year"],
    "PaymentMethod": [
        "Bank transfer (automatic)", "Credit card (automatic)",
        "Electronic check", "Mailed check",
    ],
    "Churn": ["No", "Yes"],
}

# Ordinal code of the contract length.
CONTRACT_CODES = {"Month-to-month": 0, "One year": 1, "Two year": 2}

# Nominal columns expanded into indicators (first sorted category dropped).
ONE_HOT_COLUMNS = ["MultipleLines", "InternetService", "PaymentMethod"]

NO_INTERNET = "No internet service"
NO_PHONE = "No phone service"

# Right-closed, open-ended bin edges: value <= edge[i] gives bin i.
SPENDING_TIER_EDGES = [1000.0, 4000.0]       # tiers 0, 1, 2
TENURE_GROUP_EDGES = [12, 24, 48]            # groups 0, 1, 2, 3

# Risk tiers from the churn probability: High >= 0.6, Medium >= 0.3, else Low.
RISK_HIGH = 0.6
RISK_MEDIUM = 0.3

# Segment names by cluster number (clusters numbered by descending mean total charge).
SEGMENT_NAMES = ["Loyal High Value", "Mid Value Developing", "New Low Value"]

# Form ranges of the scoring form (inclusive).
FORM_RANGES = {
    "tenure": (0, 72),
    "MonthlyCharges": (10.0, 150.0),
    "TotalCharges": (0.0, 10000.0),
}

# The 16 text fields of the scoring form, gender through PaymentMethod.
FORM_TEXT_FIELDS = [
    "gender", "SeniorCitizen", "Partner", "Dependents", "PhoneService",
    "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
    "Contract", "PaperlessBilling", "PaymentMethod",
]

# Validation rule names in reporting order.
REQUEST_RULES = ["tenure", "monthly", "total", "category", "phone_lines"]
ACCOUNT_RULES = ["tenure", "monthly", "total", "category", "label", "duplicate_key"]

# Seed text of the reproducible row hash used for splits, folds and draws.
SPLIT_SALT = "42"
TEST_FRACTION = 0.2
N_FOLDS = 3

# Manifest list names.
SEGMENT_LIST = "segment_features"
CLASSIFIER_LIST = "classifier_features"
BINARY_LIST = "binary_columns"
