"""JSON records on the message bus: decoding with defaults and encoding for the lake.

Records are schemaless UTF-8 JSON.  They are parsed once into a ``VARIANT`` with
``try_parse_json`` (malformed text gives null instead of failing the job) and each
field is extracted only when its JSON kind is the expected one, so a number where
text is expected, or text where a number is expected, yields null rather than a
silent conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAKE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(value: Column) -> Column:
    return F.try_parse_json(value)


def _quote(name: str) -> str:
    return name if name.isidentifier() else "['" + name.replace("'", "\\'") + "']"


def raw_fields(value: Column) -> Column:
    """Top-level fields of a JSON object as raw text (numbers keep their spelling)."""
    return F.from_json(value, T.MapType(T.StringType(), T.StringType()))


def json_kind(variant_type: Column, raw_text: Column) -> Column:
    """JSON kind of a value: string, integer, fraction, boolean, object, array or null."""
    plain_int = raw_text.rlike(r"^-?[0-9]+$")
    return (
        F.when(variant_type.isNull(), F.lit(None))
        .when(variant_type == "VOID", F.lit("null"))
        .when(variant_type == "STRING", F.lit("string"))
        .when(variant_type == "BOOLEAN", F.lit("boolean"))
        .when(variant_type.isin(*_INTEGER_TYPES), F.lit("integer"))
        .when(variant_type.startswith("DECIMAL") & variant_type.endswith(",0)") & plain_int, F.lit("integer"))
        .when(variant_type.startswith("DECIMAL") | variant_type.isin("DOUBLE", "FLOAT"), F.lit("fraction"))
        .when(variant_type.startswith("OBJECT"), F.lit("object"))
        .when(variant_type.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("other"))
    )


def is_object(doc: Column) -> Column:
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def typed_field(doc: Column, name: str, spark_type: str) -> Column:
    """Field ``name`` as ``spark_type`` when its JSON kind fits, else null."""
    path = f"$.{_quote(name)}"
    kind = F.schema_of_variant(F.try_variant_get(doc, path, "variant"))
    if spark_type in ("bigint", "int"):
        ok = kind.isin(*_INTEGER_TYPES)
    elif spark_type == "string":
        ok = kind == "STRING"
    elif spark_type == "boolean":
        ok = kind == "BOOLEAN"
    elif spark_type == "double":
        ok = kind.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    else:
        raise ValueError(spark_type)
    return F.when(ok, F.try_variant_get(doc, path, spark_type))


# The union of the four shapes of a discovery event, with Spark types.
DISCOVERY_EVENT_FIELDS = [
    ("id", "bigint"),
    ("access_hash", "bigint"),
    ("username", "string"),
    ("data_owner", "string"),
    ("distance_from_core", "int"),
    ("nr_forwarding_channels", "int"),
    ("nr_recommending_channels", "int"),
    ("nr_linking_channels", "int"),
    ("query_id", "string"),
    ("search_date", "timestamp"),
    ("search_keyword", "string"),
    ("search_topic", "string"),
    ("language_code", "string"),
    ("producer", "string"),
]

# Fields that take 0 when missing or null, as the registry's defaults do.
DISCOVERY_ZERO_DEFAULTS = {"distance_from_core", "nr_forwarding_channels", "nr_recommending_channels", "nr_linking_channels"}


def decode_discovery_events(records: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed discovery events and the rejected records.

    A record is accepted when its value is a JSON object whose ``id`` is a JSON
    integer.  Missing or null counters and distance become 0, other missing fields
    null; a field of the wrong JSON kind becomes null.  ``search_date`` accepts ISO
    8601 with ``Z``, ``+00:00`` or no zone (read as UTC) and a ``T`` or space.
    Rejects keep ``keep`` columns and the raw value.
    """
    keep = keep or ["partition", "offset"]
    doc = parse(F.col("value"))
    parsed = records.withColumn("_doc", doc)
    valid = is_object(F.col("_doc")) & F.coalesce(
        F.schema_of_variant(F.try_variant_get(F.col("_doc"), "$.id", "variant")).isin(*_INTEGER_TYPES), F.lit(False)
    )
    good = parsed.where(valid)
    rejects = parsed.where(~valid).select(*keep, "value")
    cols = []
    for name, typ in DISCOVERY_EVENT_FIELDS:
        path = f"$.{name}"
        present = F.try_variant_get(F.col("_doc"), path, "variant")
        if typ == "timestamp":
            col = typed_field(F.col("_doc"), name, "string").try_cast("timestamp")
        else:
            col = typed_field(F.col("_doc"), name, typ)
        if name in DISCOVERY_ZERO_DEFAULTS:
            missing = present.isNull() | F.is_variant_null(present)
            col = F.when(missing, F.lit(0)).otherwise(col)
        cols.append(col.cast(typ).alias(name))
    return good.select(*keep, *cols), rejects


def lake_value(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A JSON object of ``columns``: nulls kept, timestamps as whole UTC seconds with ``Z``."""
    fields = []
    for f in df.schema.fields:
        if columns is not None and f.name not in columns:
            continue
        col = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            col = F.date_format(col, LAKE_TIMESTAMP_FORMAT)
        fields.append(col.alias(f.name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def encode_records(df: DataFrame, key: str = "id") -> DataFrame:
    """Each row as ``(key, value)`` with ``value`` its lake JSON record."""
    return df.select(key, lake_value(df).alias("value"))


def control_signal(spark, status: str) -> DataFrame:
    """A one-record status signal such as ``{"status": "init_done"}``."""
    return spark.range(1).select(F.to_json(F.struct(F.lit(status).alias("status"))).alias("value"))
