"""Declared schemas of the raw files and warehouse tables (never inferred)."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
TS = T.TimestampNTZType()
DBL = T.DoubleType()


def dec(precision: int, scale: int) -> T.DecimalType:
    return T.DecimalType(precision, scale)


def struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw daily transaction files: every field is text so bad values can be counted.
RAW_COLUMNS = ("transaction_id", "bank_id", "customer_id", "transaction_type", "amount",
               "transaction_date", "description", "created_at")
RAW_FILE_SCHEMA = struct(*[(c, S) for c in RAW_COLUMNS])
RAW_SCHEMA = struct(*[(c, S) for c in RAW_COLUMNS + ("source_file",)])

CLEAN_SCHEMA = struct(
    ("transaction_id", S), ("bank_id", S), ("customer_id", S), ("transaction_type", S),
    ("amount", dec(15, 2)), ("transaction_date", TS), ("description", S), ("source_file", S))

DAILY_SCHEMA = struct(
    ("id", L), ("bank_id", S), ("transaction_date", D), ("total_volume", dec(20, 2)),
    ("transaction_count", L), ("avg_transaction_value", dec(12, 2)),
    ("std_transaction_value", dec(12, 2)), ("median_transaction_value", dec(12, 2)),
    ("min_transaction_value", dec(12, 2)), ("max_transaction_value", dec(12, 2)),
    ("unique_customers", L), ("unique_transaction_ids", L), ("transaction_type_breakdown", S),
    ("avg_transactions_per_customer", dec(10, 2)), ("avg_value_per_customer", dec(14, 2)),
    ("processed_at", TS), ("data_quality_score", dec(5, 2)))

BANK_PROFILES_SCHEMA = struct(
    ("bank_id", S), ("bank_name", S), ("bank_type", S), ("headquarters_city", S),
    ("headquarters_country", S), ("established_year", I), ("total_assets", dec(20, 2)),
    ("employee_count", I), ("branch_count", I), ("is_active", B), ("risk_rating", S),
    ("regulatory_tier", S), ("created_at", TS), ("updated_at", TS))

BANK_PARAMETERS_SCHEMA = struct(("bank_id", S), ("size_multiplier", DBL), ("volatility", DBL))

ANOMALIES_SCHEMA = struct(
    ("id", L), ("transaction_date", D), ("bank_id", S), ("anomaly_type", S),
    ("anomaly_severity", S), ("actual_value", dec(15, 2)), ("expected_range_min", dec(15, 2)),
    ("expected_range_max", dec(15, 2)), ("z_score", dec(8, 4)), ("anomaly_description", S),
    ("is_investigated", B), ("investigation_notes", S), ("resolved_at", TS), ("detected_at", TS))

QUALITY_LOG_SCHEMA = struct(
    ("id", L), ("processing_date", D), ("bank_id", S), ("total_records_processed", I),
    ("valid_records", I), ("invalid_records", I), ("null_records", I), ("duplicate_records", I),
    ("anomaly_records", I), ("quality_score", dec(5, 2)), ("quality_level", S),
    ("processing_duration_seconds", I), ("pipeline_status", S), ("error_message", S),
    ("processed_at", TS))

MONTHLY_SCHEMA = struct(
    ("bank_id", S), ("year", I), ("month", I), ("month_name", S),
    ("total_monthly_volume", dec(20, 2)), ("total_monthly_transactions", L),
    ("avg_daily_volume", dec(18, 2)), ("avg_daily_transactions", dec(12, 2)),
    ("unique_monthly_customers", L), ("avg_transaction_value", dec(12, 2)),
    ("max_daily_volume", dec(18, 2)), ("min_daily_volume", dec(18, 2)),
    ("volume_volatility", dec(22, 4)), ("active_days_in_month", I),
    ("avg_data_quality_score", dec(5, 2)), ("anomaly_count", I))

TABLE_SCHEMAS = {
    "raw_transactions": RAW_SCHEMA,
    "daily_bank_aggregates": DAILY_SCHEMA,
    "bank_profiles": BANK_PROFILES_SCHEMA,
    "bank_parameters": BANK_PARAMETERS_SCHEMA,
    "transaction_anomalies": ANOMALIES_SCHEMA,
    "data_quality_log": QUALITY_LOG_SCHEMA,
    "monthly_bank_summary": MONTHLY_SCHEMA,
}

# Allowed values of the enumerated warehouse columns.
BANK_TYPES = ("Commercial", "Investment", "Community", "Online")
RISK_RATINGS = ("Low", "Medium", "High")
REGULATORY_TIERS = ("Tier1", "Tier2", "Tier3")
ANOMALY_TYPES = ("statistical_outlier", "business_rule_violation", "data_quality_issue")
ANOMALY_SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
QUALITY_LEVELS = ("EXCELLENT", "GOOD", "ACCEPTABLE", "POOR")
PIPELINE_STATUSES = ("SUCCESS", "FAILED", "PARTIAL")
