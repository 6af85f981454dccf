"""Tokenization helpers and Arrow UDF wrappers for per-document functions.

Tokenization operates on UTF-8 bytes. All delimiters are ASCII, so multi-byte characters are never split.
"""

import string
from collections.abc import Callable
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def split_on_whitespace(text: bytes) -> list[bytes]:
    """Split text on ASCII whitespace without normalizing the tokens."""
    return text.split()


def normalize_and_tokenize(text: bytes) -> list[bytes]:
    """Lowercase A-Z and return tokens made up of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_NORMALIZATION_TABLE).split()


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def apply_row_udf(func: Callable, return_type: str, *columns: Column | str) -> Column:
    """Apply `func` row by row to `columns` as an Arrow UDF that returns `return_type`.

    Only one input row and a few results are held as Python objects at a time, regardless of batch size.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        results = (
            func(*(scalar.as_py() for scalar in row))
            for row in zip(*arrays, strict=True)
        )
        chunks = [pa.array(chunk, arrow_type) for chunk in batched(results, 64)]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(apply, spark_type)(*columns)


def apply_text_udf(
    func: Callable,
    return_type: str,
    text: Column | str = "text",
    *extra_columns: Column | str
) -> Column:
    """Call `apply_row_udf` with the full text, as UTF-8 bytes, as the first argument to `func`."""
    return apply_row_udf(func, return_type, utf8(text), *extra_columns)
