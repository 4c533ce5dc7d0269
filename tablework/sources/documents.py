"""Document collections exported as JSON or Parquet.

A document source is read with a given schema when one is known (selecting only
those fields), or inferred otherwise. Exported ids may arrive as text or as a
struct holding ``oid``; they are normalised to text.

Exports whose documents differ in their fields are loaded by ``load_exports``: each
document is read as a variant, the fields and their types are gathered from all of
them in one aggregation, and the documents are stored as a table with every field.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)


def read_documents(spark: SparkSession, path: str, fmt: str = "json", schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def id_as_text(df: DataFrame, col: str = "_id") -> Column:
    """An id column as text, whether stored as a string or as a struct with ``oid``."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, StructType) and "oid" in dtype.fieldNames():
        return F.col(f"{col}.oid").cast("string")
    return F.col(col).cast("string")


def conform_documents(
    df: DataFrame, required: Sequence[str], optional: dict[str, str] | None = None, id_col: str = "_id"
) -> DataFrame:
    """Keep fixed fields, the id as text, and optional fields when present.

    An optional field absent from the source becomes a typed NULL column, so
    every export conforms to one schema.
    """
    cols = [id_as_text(df, id_col).alias(id_col)]
    cols += [F.col(f"`{c}`") for c in required if c != id_col]
    for name, ddl_type in (optional or {}).items():
        if name in df.columns:
            cols.append(F.col(f"`{name}`"))
        else:
            cols.append(F.lit(None).cast(ddl_type).alias(name))
    return df.select(cols)


# ------------------------------------------------------- documents that differ

#: How exports wrap values that JSON lacks: an object with this one field.
OBJECT_ID, TIMESTAMP = "$oid", "$date"
#: Decimals with up to this many digits are the same number as a double.
EXACT_DIGITS = 15


def found_type(docs: DataFrame, variant_col: str) -> DataType:
    """The type that holds every document of a variant column, with all fields found in any."""
    found = docs.select(F.schema_of_variant_agg(variant_col)).first()[0]
    return StructType.fromDDL("v " + found.replace("OBJECT<", "STRUCT<")).fields[0].dataType


def _readable(kind: DataType) -> DataType:
    """A found type as a table can store it.

    Fields found with different types become text, an object or array among them its
    JSON. Objects that are always empty become empty maps.
    """
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _readable(f.dataType)) for f in kind]) if len(kind) else MapType(StringType(), StringType())
    if isinstance(kind, ArrayType):
        return ArrayType(_readable(kind.elementType))
    if isinstance(kind, (VariantType, NullType)):
        return StringType()
    return DoubleType() if isinstance(kind, DecimalType) and kind.precision <= EXACT_DIGITS else kind


def _unwrapped(value: Column, kind: DataType) -> Column:
    """A value with its wrapped ids and timestamps, at every level, as text and timestamps."""
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda element: _unwrapped(element, kind.elementType))
    if not isinstance(kind, StructType):
        return value
    if kind.names == [OBJECT_ID]:
        return value.getField(OBJECT_ID)
    if kind.names == [TIMESTAMP]:
        return value.getField(TIMESTAMP).cast("timestamp")
    return F.when(value.isNotNull(), F.struct(*[_unwrapped(value.getField(f.name), f.dataType).alias(f.name) for f in kind]))


def _value_counts(kind: DataType, path: str) -> Iterator[tuple[str, str, Callable[[Column], Column]]]:
    """Path and type of each field with values, and how to count the values in a column of this type."""
    if isinstance(kind, StructType):
        for field in kind:
            for name, label, count in _value_counts(field.dataType, f"{path}.{field.name}"):
                yield name, label, lambda c, count=count, field=field: count(c.getField(field.name))
    elif isinstance(kind, ArrayType):
        for name, label, count in _value_counts(kind.elementType, path):
            yield name, label, lambda c, count=count: F.coalesce(F.aggregate(c, F.lit(0), lambda n, e: n + count(e)), F.lit(0))
    elif not isinstance(kind, MapType):
        labels = [(NumericType, "number"), (TimestampType, "date"), (BooleanType, "boolean")]
        label = next((label for known, label in labels if isinstance(kind, known)), "text")
        yield path, label, lambda c: c.isNotNull().cast("int")


def field_report(table: DataFrame, path: str) -> DataFrame:
    """Store a table and say what each field holds: ``field, type, documents, field_values``.

    Fields in objects have a path with dots; arrays add nothing to it. ``documents`` counts
    the rows with a value there, ``field_values`` all values, those in arrays included.
    Fields without values are left out. Values are counted as the rows are written, so
    the table isn't read again.
    """
    found = [(name, label, count(F.col(f"`{f.name}`"))) for f in table.schema for name, label, count in _value_counts(f.dataType, f.name)]
    counts = F.struct(*[n.alias(f"n{i}") for i, (_, _, n) in enumerate(found)])
    sums = [
        F.struct(F.lit(name).alias("field"), F.lit(label).alias("type"), F.count_if(F.col(f"counts.n{i}") > 0).alias("documents"), F.sum(f"counts.n{i}").alias("field_values"))
        for i, (name, label, _) in enumerate(found)
    ]
    seen = Observation()
    counted = table.select(F.struct("*").alias("document"), counts.alias("counts")).observe(seen, F.array(*sums).alias("fields"))
    counted.select("document.*").write.mode("overwrite").parquet(path)
    rows = F.array(*[F.struct(*map(F.lit, row)) for row in seen.get["fields"] if row["documents"]])
    rows = rows.cast("array<struct<field:string,type:string,documents:bigint,field_values:bigint>>")
    return table.sparkSession.range(1, numPartitions=1).select(F.inline(rows))


def load_exports(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Store exported documents, one JSON object per line, as a table; returns its ``field_report``.

    No field needs to be known. A field found both as text and as number is stored as
    text, with the number's digits. A line that isn't JSON fails the load.
    """
    docs = spark.read.options(singleVariantColumn="document", mode="FAILFAST").json(path)
    kind = found_type(docs, "document")
    if not isinstance(kind, StructType) or not len(kind):
        raise ValueError(f"{path} holds no documents with fields")
    kind = _readable(kind)
    typed = docs.select(F.col("document").cast(kind).alias("document"))
    return field_report(typed.select(*[_unwrapped(F.col("document").getField(f.name), f.dataType).alias(f.name) for f in kind]), table_path)
