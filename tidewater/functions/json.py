"""JSON field extraction that respects document validity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def text_fields_schema(names: list[str]) -> StructType:
    """Struct of string fields; Spark renders numbers and booleans as their JSON text."""
    return StructType([StructField(n, StringType(), True) for n in names])


def strict_object(c: Column | str, schema: str) -> Column:
    """``from_json`` of text that is one JSON object and nothing else; null otherwise.

    ``from_json`` ignores text after the object. Inside an array's brackets such
    text makes the document invalid or the array longer.
    """
    col = F.col(c) if isinstance(c, str) else c
    objects = F.from_json(F.concat(F.lit("["), col, F.lit("]")), f"array<{schema}>", {"allowSingleQuotes": "false"})
    return F.when(F.size(objects) == 1, F.get(objects, 0))


def json_text_fields(c: Column | str, names: list[str]) -> Column:
    """Top-level fields of a JSON object as text; null for an invalid document."""
    return strict_object(c, text_fields_schema(names).simpleString())


def text_only(c: Column | str) -> Column:
    """The text of a variant that holds a JSON string; null for numbers, booleans and the rest."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.schema_of_variant(col) == "STRING", F.try_variant_get(col, "$", "string"))
