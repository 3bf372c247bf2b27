"""Schemas and loaders for tables stored as `<name>.parquet`, and the columns expected in source files."""

from pyspark.sql import DataFrame, SparkSession

from tallyband.sources.decoding import ReaderOptions
from tallyband.sources.deliveries import Field
from tallyband.sources.folders import repartition_files
from tallyband.sources.inputs import Input

_FILES_SCHEMA = "file_name string, arrived_at timestamp_ntz, content binary"

SCHEMAS = {
    "rentals": (
        "customer_site_id bigint, market_place string, product_code string, equipment_rental_payment_month string, "
        "term_months int, auto_renew boolean, uptime double, start_date date, loaded_at timestamp_ntz, remark string"
    ),
    "product_segments": "product_code string, segment string",
    "customer_sites": (
        "customer_site_id bigint, parent_site_id bigint, market_place string, site_name string, opened_on date, "
        "credit_limit decimal(12,2), address struct<street: string, town: string>, service_tags array<string>"
    ),
    "bills": (
        "row_no bigint, bill_id bigint, patient_id bigint, province string, hospital string, age_range_id bigint, "
        "bill_amount string, stay_days int, insured boolean, covered_share double, billed_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "age_ranges": "age_range_id bigint, age_range_label string",
    "hospitals": "hospital string, province string, beds int, teaching boolean",
    "band_rules": "rule_no bigint, scheme string, low_value double, high_value double, band_label string",
    "rental_files": _FILES_SCHEMA,
    "bill_files": _FILES_SCHEMA,
    # The order tables declare only the columns used by the reports.
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double, l_returnflag string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_name string",
    "part": "p_partkey bigint, p_size int",
}

RENTAL_FIELDS = (
    Field("MARKET_PLACE", "market_place"),
    Field("Customer_Site_ID", "customer_site_id", "bigint"),
    Field("Product_Code", "product_code"),
    Field("Equipment_Rental_Payment_Month", "equipment_rental_payment_month"),
    Field("Auto_Renew", "auto_renew", "boolean", needed=False),
    Field("Start_Date", "start_date", needed=False),
    Field("Remark", "remark", needed=False),
)

BILL_FIELDS = (
    Field("PatientID", "patient_id", "bigint"),
    Field("Province", "province"),
    Field("Hospital", "hospital"),
    Field("AgeRangeID", "age_range_id", "bigint"),
    Field("BillAmount", "bill_amount", "double"),
    Field("Stay_Days", "stay_days", "int", needed=False),
    Field("Insured_Y_N", "insured", "boolean", needed=False),
    Field("Ward_Note", "ward_note", needed=False),
)

# Export format of the legacy billing system: two title lines, numbers such as 1.234,50, and a dash for null.
LEGACY_EXPORT = ReaderOptions(
    format="csv",
    separator=";",
    encoding="latin-1",
    title_lines=2,
    header=("PatientID", "Province", "Hospital", "AgeRangeID", "BillAmount"),
    missing=("", "-"),
    thousands=".",
    decimal_mark=",",
    allow_extra_cells=True,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table_inputs(data_dir: str, *names: str) -> list[Input]:
    """Return a job `Input` for each named table, using its declared schema."""
    return [
        Input(table_path(data_dir, name), options={"schema": SCHEMAS[name]})
        for name in names
    ]


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in names]


def load_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of drop folder files and repartition it for parallel decoding."""
    return repartition_files(load_table(spark, data_dir, name))
