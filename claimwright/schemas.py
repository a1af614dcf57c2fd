"""Explicit schemas for all stored tables. Schemas are declared and validated, never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


CLAIM_RECORD = build_schema(
    claim_id=StringType(),
    policy_id=StringType(),
    customer_id=StringType(),
    claim_amount=DoubleType(),
    claim_date=DateType(),
    claim_type=StringType(),
    hospital_id=StringType(),
    diagnosis_code=StringType(),
    created_timestamp=TimestampType(),
)

CLAIM_DELIVERED = build_schema(CLAIM_RECORD, source_file=StringType())

FILE_LINEAGE = build_schema(source_file=StringType(), landed_at=TimestampType())

CLAIMS_BRONZE = build_schema(CLAIM_RECORD, FILE_LINEAGE)

CLAIMS_SILVER = build_schema(
    CLAIMS_BRONZE,
    ingestion_time=TimestampType(),
    is_valid=BooleanType(),
    error_reason=StringType(),
)

POLICY_RECORD = build_schema(
    policy_id=StringType(),
    customer_id=StringType(),
    policy_start_date=DateType(),
    policy_end_date=DateType(),
    sum_insured=DoubleType(),
)

POLICY_RAW = build_schema(
    POLICY_RECORD, ingestion_date=TimestampType(), source_file=StringType()
)

POLICY_SILVER = build_schema(POLICY_RAW, policy_status=StringType())

CLAIMS_ENRICHED = build_schema(
    CLAIM_RECORD,
    policy_start_date=DateType(),
    policy_end_date=DateType(),
    sum_insured=DoubleType(),
    policy_status=StringType(),
    claim_within_policy=StringType(),
    claim_to_sum_ratio=DoubleType(),
    is_valid_claim=BooleanType(),
    is_valid_policy=BooleanType(),
    is_joined_successfully=BooleanType(),
    claim_source_file=StringType(),
    policy_source_file=StringType(),
    ingestion_time=TimestampType(),
)

CLAIMS_GOLD = build_schema(
    claim_id=StringType(),
    customer_id=StringType(),
    policy_id=StringType(),
    claim_amount=DoubleType(),
    claim_date=DateType(),
    avg_claim_amount=DoubleType(),
    claim_count_30d=LongType(),
    fraud_flag=StringType(),
    risk_score=IntegerType(),
    claim_to_sum_ratio=DoubleType(),
    policy_status=StringType(),
    claim_within_policy=StringType(),
    ingestion_time=TimestampType(),
)

DAILY_KPI = build_schema(
    claim_date=DateType(),
    total_claims=LongType(),
    total_claim_amount=DoubleType(),
    fraud_cases=LongType(),
)

DELIVERIES = build_schema(
    file_id=LongType(),
    file_path=StringType(),
    landed_at=TimestampType(),
    file_text=StringType(),
)

FILE_HEADERS = build_schema(file_path=StringType(), header=StringType())

FILE_LEDGER = build_schema(file_path=StringType(), outcome=StringType())

LOADED_FILES = build_schema(file_path=StringType(), table_version=LongType())

CLAIM_REVIEWS = build_schema(
    review_id=LongType(),
    claim_id=StringType(),
    reviewed_at=TimestampType(),
    is_fraud=BooleanType(),
)
