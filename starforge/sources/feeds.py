"""Typed readers for the raw feeds.

Each feed has a declared schema.  Columns are bound by position, never by
header name, and a value that cannot be cast to its declared type becomes
NULL instead of failing the load.  Parquet and header CSV feeds are read the
same way, so a feed can move between formats without touching the jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared column lists of the raw feeds, in file order.
FEED_SCHEMAS: dict[str, str] = {
    "crm_cust_info": (
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"),
    "crm_prd_info": (
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost DOUBLE, prd_line STRING, "
        "prd_start_dt DATE, prd_end_dt DATE"),
    "crm_sales_details": (
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales DOUBLE, sls_quantity INT, sls_price DOUBLE"),
    "erp_cust_az12": "CID STRING, BDATE DATE, GEN STRING",
    "erp_loc_a101": "CID STRING, CNTRY STRING",
    "erp_px_cat_g1v2": "ID STRING, CAT STRING, SUBCAT STRING, MAINTENANCE STRING",
    "order_feed": (
        "OrderId BIGINT, OrderDate DATE, ShipMode STRING, Segment STRING, Country STRING, "
        "City STRING, State STRING, PostalCode INT, Region STRING, Category STRING, "
        "SubCategory STRING, ProductId STRING, CostPrice DOUBLE, ListPrice DOUBLE, "
        "Quantity INT, DiscountPercent DOUBLE, source_file STRING, landed_at TIMESTAMP"),
    "emissions_data": (
        "county_state_name STRING, state_abbr STRING, population STRING, latitude DOUBLE, "
        "longitude DOUBLE, ghg_emissions_mtons_co2e STRING"),
}

# The six CRM/ERP extracts of the sales warehouse, in load order.
WAREHOUSE_FEEDS = ("crm_cust_info", "crm_prd_info", "crm_sales_details",
                   "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")

# The order feed's business columns (everything but the landing metadata).
ORDER_COLUMNS = ("OrderId", "OrderDate", "ShipMode", "Segment", "Country", "City", "State",
                 "PostalCode", "Region", "Category", "SubCategory", "ProductId", "CostPrice",
                 "ListPrice", "Quantity", "DiscountPercent")


def feed_schema(name: str) -> T.StructType:
    return T._parse_datatype_string(FEED_SCHEMAS[name])


def cast_positional(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename columns by position and cast each to its declared type; bad values become NULL."""
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    cols: list[Column] = []
    for src, field in zip(df.columns, schema.fields):
        src_type = df.schema[src].dataType
        c = F.col(f"`{src}`")
        if src_type != field.dataType:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_csv_raw(spark: SparkSession, path: str, names: list[str],
                 null_value: str | None = None) -> DataFrame:
    """Read a header CSV with every column as text, bound to ``names`` by position.

    Spaces around values are kept.  By default an empty field is NULL; a feed
    that marks NULLs explicitly (``null_value``) keeps empty strings.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    reader = (spark.read.option("header", True).option("enforceSchema", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if null_value is not None:
        reader = reader.option("nullValue", null_value).option("emptyValue", "")
    return reader.schema(schema).csv(path)


# What a text may be read as, one bit each; the first that all values of a column allow is its type.
_VALUE_FORMS = {
    "bigint": r"-?(0|[1-9][0-9]*)",
    "double": r"-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def found_types(texts: DataFrame) -> dict[str, str]:
    """The type of every text column: BIGINT, DOUBLE or DATE if all its values are, else STRING.

    One aggregate merges what each value allows, so the types don't depend on where a value
    stands.  Numbers with leading zeros are codes, and stay text.  NULLs allow everything; a column
    without values is text.
    """
    def allowed(text: Column) -> Column:
        bits = [F.when(text.rlike(f"^(?:{form})$") & text.try_cast(kind).isNotNull(), 1 << bit).otherwise(0)
                for bit, (kind, form) in enumerate(_VALUE_FORMS.items())]
        code = text.rlike("^-?0[0-9]")
        return F.when(text.isNotNull(), F.when(code, bits[2]).otherwise(bits[0] + bits[1] + bits[2]))

    merged = texts.agg(*[F.bit_and(allowed(F.col(f"`{c}`"))) for c in texts.columns]).first()
    return {name: next((kind for bit, kind in enumerate(_VALUE_FORMS) if (mask or 0) >> bit & 1), "string")
            for name, mask in zip(texts.columns, merged)}


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read all header CSV files below ``path`` without a declared schema.

    Types are found from the data (see ``found_types``).  Quoted fields may hold commas, quotes and line breaks,
    and outer spaces stay; empty fields are NULL.
    """
    texts = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
             .option("recursiveFileLookup", True).option("ignoreLeadingWhiteSpace", False)
             .option("ignoreTrailingWhiteSpace", False).option("inferSchema", False).csv(path))
    texts = texts.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in texts.columns])
    return texts.select(*[F.col(f"`{name}`").cast(kind).alias(name) for name, kind in found_types(texts).items()])


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores (e.g. for tables that reject them)."""
    return df.toDF(*[c.replace(" ", "_") for c in df.columns])


def feed_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_feed(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet",
              csv_null_value: str | None = None) -> DataFrame:
    """Read feed ``name`` from ``source_dir`` with its declared schema."""
    schema = feed_schema(name)
    path = feed_path(source_dir, name, fmt)
    if fmt == "csv":
        raw = read_csv_raw(spark, path, schema.fieldNames(), csv_null_value)
    elif fmt == "parquet":
        raw = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported feed format {fmt!r}")
    return cast_positional(raw, schema)


def read_order_landings(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """The order feed with its landing columns.

    A Parquet feed carries ``source_file`` and ``landed_at``.  Header CSV
    landing files (``<source_dir>/order_feed.csv``, a file or a folder) hold
    only the order columns, bound by position; the landing columns then come
    from each file's path and modification time.
    """
    if fmt != "csv":
        return read_feed(spark, source_dir, "order_feed", fmt)
    schema = feed_schema("order_feed")
    business = T.StructType(schema.fields[:len(ORDER_COLUMNS)])
    raw = read_csv_raw(spark, feed_path(source_dir, "order_feed", "csv"), business.fieldNames())
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in business.fields],
                      F.col("_metadata.file_path").alias("source_file"),
                      F.col("_metadata.file_modification_time").alias("landed_at"))
