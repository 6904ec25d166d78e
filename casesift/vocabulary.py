"""Domain constants for case reports: codes, term lists and thresholds."""

# Maps each seriousness flag in a raw report to its outcome code in the stored table.
OUTCOME_CODES = {
    "seriousnessdeath": "DE",
    "seriousnesslifethreatening": "LT",
    "seriousnesshospitalization": "HO",
    "seriousnessdisabling": "DS",
    "seriousnesscongenitalanomali": "CA",
    "seriousnessother": "OT",
}

# Outcomes that make a report severe: death, life-threatening event or hospitalization. Disability alone does not.
SEVERE_CODES = ("DE", "LT", "HO")
DEATH_CODE = "DE"

# Drug role codes: primary suspect or concomitant.
SUSPECT_ROLE = "PS"
OTHER_ROLE = "C"

# Placeholder that senders use for a missing report id.
UNKNOWN_ID = "UNKNOWN"

# Sex codes in numeric and letter form.
MALE_CODES = ("1", "M")
FEMALE_CODES = ("2", "F")

# Plausible age range in years, inclusive.
MIN_AGE = 0
MAX_AGE = 120

# High-risk active substances, in alphabetical order. Matched as substrings of the drug name.
WATCHLIST = (
    "ACETAMINOPHEN",
    "ASPIRIN",
    "DICLOFENAC",
    "DIGOXIN",
    "FENTANYL",
    "FUROSEMIDE",
    "HYDROCODONE",
    "IBUPROFEN",
    "LENALIDOMIDE",
    "METOCLOPRAMIDE",
    "MORPHINE",
    "OXYCODONE",
    "TRAMADOL",
    "WARFARIN",
)

# Archive years to download. Used only to select archives, never to filter individual reports.
ARCHIVE_YEARS = tuple(range(2016, 2026))

# Severity model features, in feature vector order.
MODEL_FEATURES = (
    "patient_age",
    "is_male",
    "polypharmacy_count",
    "primary_suspect_count",
    "is_high_risk_drug",
    "report_year",
    "reporter_type",
)

# Feature matrix columns that are numeric rather than categorical.
NUMERIC_FEATURES = ("patient_age", "polypharmacy_count", "primary_suspect_count")

# Sentinel for a missing or unrecognized feature value.
UNKNOWN_VALUE = -1

# A report is predicted severe if its score exceeds this threshold.
ALERT_THRESHOLD = 0.5

# Number of reports in a review queue.
QUEUE_LENGTH = 100

# Row counts that a feature matrix must exceed to be used for charts or training.
MIN_CHART_ROWS = 100
MIN_TRAINING_ROWS = 500

DEFAULT_SEED = 42
