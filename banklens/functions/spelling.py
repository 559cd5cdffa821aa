"""A normal form of typed names, in which case, accents and white space make no difference."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

# sent to the executors with the tasks, which then need no installation of this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The characters that Unicode counts as white space.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def normal_form(text: str) -> str:
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return WHITE_SPACE.sub(" ", plain.upper()).strip(" ")


def with_normal_form(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add the normal form of a text column without nulls; meant for distinct values, as it runs in Python."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = [normal_form(t) for t in batch.column(column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forms, pa.string())], [*batch.schema.names, name])
    return df.mapInArrow(emit, StructType([*df.schema.fields, StructField(name, StringType())]))
