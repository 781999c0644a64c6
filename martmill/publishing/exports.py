"""Export the marts in import formats for document stores and key-value stores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, inline, lit, struct, to_json
from pyspark.sql.types import StructField, StructType

from martmill.functions.text import composite_key
from martmill.operators.sets import union_all
from martmill.publishing.marts import Mart
from martmill.publishing.publish import for_each_mart
from martmill.schemas import TEXT
from martmill.sources.folder import Folder
from martmill.warehouse.model import Warehouse

KEY_VALUES_TABLE = "records"

_DOCUMENT_ID = "_id"
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def export_documents(warehouse: Warehouse, folder: Folder) -> DataFrame:
    """Write one JSON Lines collection per mart, with each row's grain key as `_id`.

    Returns `collection, doc_key, document, revenue` read back from the output. The `_id` is
    returned as `doc_key` and excluded from `document`.
    """

    def export_collection(mart: Mart, rows: DataFrame) -> DataFrame:
        path = folder.path(mart.name)
        documents_df = rows.select(composite_key(*mart.grain).alias(_DOCUMENT_ID), "*")
        documents_df.write.options(**_KEEP_NULLS_OPTIONS).mode("overwrite").json(path)
        schema = StructType([StructField(_DOCUMENT_ID, TEXT), *mart.schema])
        return folder.spark.read.json(path, schema, mode="FAILFAST").select(
            lit(mart.name).alias("collection"),
            col(_DOCUMENT_ID).alias("doc_key"),
            to_json(struct(*mart.schema.names), _KEEP_NULLS_OPTIONS).alias("document"),
            col(mart.amount).alias("revenue"),
        )

    return union_all(for_each_mart(warehouse, export_collection))


def export_key_values(warehouse: Warehouse, folder: Folder) -> DataFrame:
    """Write all marts as one table of `record_key, field, text_value, number_value`."""
    return folder.save(
        KEY_VALUES_TABLE, union_all(for_each_mart(warehouse, key_values))
    )


def key_values(mart: Mart, rows: DataFrame) -> DataFrame:
    """Unpivot a mart to one row per record and field, omitting null values."""
    record_key = concat_ws(":", lit(mart.name), composite_key(*mart.grain))
    field_structs = array(*[_build_field_struct(field) for field in mart.schema])
    # Add the key before exploding so it is computed once per record rather than once per field.
    fields_df = rows.withColumn("record_key", record_key).select(
        "record_key", inline(field_structs)
    )
    return fields_df.filter("text_value IS NOT NULL OR number_value IS NOT NULL")


def _build_field_struct(field: StructField) -> Column:
    value, null_value = col(field.name), lit(None)
    text_value, number_value = (
        (value, null_value) if field.dataType == TEXT else (null_value, value)
    )
    return struct(
        lit(field.name).alias("field"),
        text_value.cast("string").alias("text_value"),
        number_value.cast("double").alias("number_value"),
    )
