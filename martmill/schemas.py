"""Schema definitions for the input files, the raw table and the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of `schema`, in order, and cast them to its types."""
    cast_exprs = [
        f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return df.selectExpr(*cast_exprs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so reading it launches no tasks."""
    return conform_to_schema(
        spark.range(0).selectExpr(*[f"NULL AS `{f.name}`" for f in schema]), schema
    )


DELIVERED_FILES_SCHEMA = build_schema(file_name=TEXT, content=TEXT)

# The 50 fields of an input sales record, in file order. Dates arrive as M/d/yyyy strings.
RAW_SALES_SCHEMA = build_schema(
    id=LONG,
    customer_first_name=TEXT,
    customer_last_name=TEXT,
    customer_age=INT,
    customer_email=TEXT,
    customer_country=TEXT,
    customer_postal_code=TEXT,
    customer_pet_type=TEXT,
    customer_pet_name=TEXT,
    customer_pet_breed=TEXT,
    seller_first_name=TEXT,
    seller_last_name=TEXT,
    seller_email=TEXT,
    seller_country=TEXT,
    seller_postal_code=TEXT,
    product_name=TEXT,
    product_category=TEXT,
    product_price=FLOAT,
    product_quantity=INT,
    sale_date=TEXT,
    sale_customer_id=LONG,
    sale_seller_id=LONG,
    sale_product_id=LONG,
    sale_quantity=INT,
    sale_total_price=FLOAT,
    store_name=TEXT,
    store_location=TEXT,
    store_city=TEXT,
    store_state=TEXT,
    store_country=TEXT,
    store_phone=TEXT,
    store_email=TEXT,
    pet_category=TEXT,
    product_weight=FLOAT,
    product_color=TEXT,
    product_size=TEXT,
    product_brand=TEXT,
    product_material=TEXT,
    product_description=TEXT,
    product_rating=FLOAT,
    product_reviews=INT,
    product_release_date=TEXT,
    product_expiry_date=TEXT,
    supplier_name=TEXT,
    supplier_contact=TEXT,
    supplier_email=TEXT,
    supplier_phone=TEXT,
    supplier_address=TEXT,
    supplier_city=TEXT,
    supplier_country=TEXT,
)

# Snowflake schema. The first column of each table is its primary key.
WAREHOUSE_SCHEMAS = {
    "dim_country": build_schema(country_id=LONG, country=TEXT),
    "dim_city": build_schema(city_id=LONG, city=TEXT, state=TEXT),
    "dim_location": build_schema(
        location_id=LONG, country_id=LONG, city_id=LONG, postal_code=TEXT, address=TEXT
    ),
    "dim_pet_type": build_schema(pet_type_id=LONG, type=TEXT),
    "dim_pet_breed": build_schema(pet_breed_id=LONG, breed=TEXT),
    "dim_pet": build_schema(pet_id=LONG, pet_type_id=LONG, pet_breed_id=LONG),
    "dim_category": build_schema(category_id=LONG, category_name=TEXT),
    "dim_pet_category": build_schema(pet_category_id=LONG, category_name=TEXT),
    "dim_brand": build_schema(brand_id=LONG, brand_name=TEXT),
    "dim_date": build_schema(
        date_id=LONG, full_date=DATE, year=INT, month=INT, day_of_week=INT
    ),
    "dim_customer": build_schema(
        customer_id=LONG,
        first_name=TEXT,
        last_name=TEXT,
        age=INT,
        email=TEXT,
        location_id=LONG,
        pet_id=LONG,
        pet_name=TEXT,
    ),
    "dim_seller": build_schema(
        seller_id=LONG, first_name=TEXT, last_name=TEXT, email=TEXT, location_id=LONG
    ),
    "dim_store": build_schema(
        store_id=LONG, store_name=TEXT, location_id=LONG, phone=TEXT, email=TEXT
    ),
    "dim_supplier": build_schema(
        supplier_id=LONG,
        name=TEXT,
        contact=TEXT,
        email=TEXT,
        phone=TEXT,
        location_id=LONG,
    ),
    "dim_product": build_schema(
        product_id=LONG,
        product_name=TEXT,
        category_id=LONG,
        pet_category_id=LONG,
        brand_id=LONG,
        price=DOUBLE,
        quantity=INT,
        weight=DOUBLE,
        color=TEXT,
        size=TEXT,
        material=TEXT,
        description=TEXT,
        rating=DOUBLE,
        reviews=INT,
        release_date_id=LONG,
        expiry_date_id=LONG,
    ),
    "fact_sales": build_schema(
        sale_id=LONG,
        date_id=LONG,
        customer_id=LONG,
        seller_id=LONG,
        product_id=LONG,
        store_id=LONG,
        supplier_id=LONG,
        quantity=INT,
        total_price=DOUBLE,
    ),
}
