"""Delimited-text sources: the transaction feed as exported by the core system (CSV with a
header row) and the staff sheet saved as CSV.

Every field is read as text with a fixed schema (no inference), the many spellings of "no value"
(empty, NA, N/A, NaN, null, None, ...) become null, numbers are cast with ``try_cast`` so a bad
value becomes null instead of failing the job, and the export's column headings are mapped to
the table's column names.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from banklens.sources.tables import SCHEMAS

# texts that mean "no value" in exported sheets, compared exactly
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
               "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

# column headings of the transaction export -> feed column
FEED_HEADINGS = {
    "TransactionID": "transaction_id",
    "CustomerID": "customer_id",
    "CustLocation": "cust_location",
    "CustAccountBalance": "cust_account_balance",
    "TransactionDate": "transaction_date",
    "TransactionTime": "transaction_time",
    "TransactionAmount (INR)": "transaction_amount",
    "CustAge": "cust_age",
    "LoadedAt": "loaded_at",
}

# column headings of the staff sheet -> roster column
ROSTER_HEADINGS = {
    "EMP_NUMBER": "emp_number",
    "RANK": "rank",
    "Gender": "gender",
    "Location": "location",
    "Designation": "designation",
    "LOC_NAME": "loc_name",
    "Age": "age",
    "Date_Joined": "date_joined",
    "DATE_JOINED_GROUP": "date_joined_group",
    "EmploymentType": "employment_type",
    "Sections": "sections",
}


#: Columns that a file may have at most.
MOST_COLUMNS = 40


def null_if_token(col: str | Column) -> Column:
    """Null when the text is exactly one of the "no value" spellings, else the text unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(NULL_TOKENS), c)


def strip_column_names(df: DataFrame) -> DataFrame:
    """Remove blanks around column names ('ACCOUNT_NUMBER ' -> 'ACCOUNT_NUMBER')."""
    return df.toDF(*[c.strip() for c in df.columns])


def _clean_name(cell: Column) -> Column:
    return F.trim(F.regexp_replace(cell, "^\ufeff", ""))


def _is_header(known: list[str]) -> Column:
    return F.size(F.array_intersect(F.transform(F.array_compact("_cells"), _clean_name), F.array(*map(F.lit, known)))) >= 2


def _read_cells(files: DataFrameReader, path: str, declared: int, read: int) -> DataFrame:
    """File and first ``read`` cells of every row."""
    places = [f"_{i}" for i in range(declared)]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in places])
    return files.schema(schema).csv(path).select(F.col("_metadata.file_path").alias("_file"), F.array(*places[:read]).alias("_cells"))


def _find_headers(files: DataFrameReader, path: str, known: list[str]) -> DataFrame:
    """Places of the known headings (from 1, 0 if missing) in the first header row of each file, and in all of them.

    The parser handles each cell that a row lacks as an error, at more cost than reading the row, unless it is
    asked for only some of the declared columns.  In that mode it can break rows at quoted line breaks beyond the
    columns asked for, so only headers are read this way."""
    rows = _read_cells(files.option("columnPruning", True), path, MOST_COLUMNS + 1, MOST_COLUMNS)
    named = rows.where(_is_header(known)).withColumn("_names", F.transform("_cells", _clean_name))
    places = F.array(*[F.coalesce(F.array_position("_names", F.lit(h)), F.lit(0)).cast("int") for h in known])
    return (named.select("_file", places.alias("_places")).groupBy("_file")
                 .agg(F.first("_places").alias("_places"), F.collect_set("_places").alias("_all")))


def _read_text_columns(spark: SparkSession, path: str, headings: dict[str, str], sep: str) -> DataFrame:
    """The known columns of all files as text, each file read by its own header row.

    Files may lack columns, order them differently or have further ones.  The header is the row that
    holds two known headings or more; a file without one is an error.  Quoted texts may hold separators,
    line breaks and doubled quotes; for their sake a file is read by one task.

    Headers are looked up first, at once.  Lines are then read only as far as the last known heading, and
    compared with headings only where a header has its first one."""
    def files() -> DataFrameReader:
        return spark.read.option("sep", sep).option("multiLine", True).option("escape", '"')
    known = list(headings)
    found = _find_headers(files(), path, known).toArrow()
    layouts = {tuple(places) for file in found["_all"].to_pylist() for places in file}
    width = max(map(max, layouts), default=1)
    starts = {min(filter(None, places)) for places in layouts}
    at_start = [F.coalesce(_clean_name(F.get("_cells", F.lit(i - 1))).isin(known), F.lit(False)) for i in sorted(starts)]
    headers = F.broadcast(spark.createDataFrame(found).select("_file", "_places"))
    missing = F.raise_error(F.concat(F.lit("no header row in "), "_file")).cast("array<int>")
    lines = _read_cells(files(), path, width, width).where(~(reduce(or_, at_start, F.lit(False)) & _is_header(known)))
    data = lines.join(headers, "_file", "left").withColumn("_places", F.coalesce("_places", missing))
    return data.select(*[F.get("_cells", F.col("_places")[i] - 1).alias(h) for i, h in enumerate(known)])


def _typed(raw: DataFrame, headings: dict[str, str], table: str, date_format: str | None) -> DataFrame:
    cols = []
    for field in SCHEMAS[table].fields:
        heading = next((h for h, name in headings.items() if name == field.name), None)
        if heading is None or heading not in raw.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = null_if_token(heading)
        if isinstance(field.dataType, T.StringType):
            value = text
        elif isinstance(field.dataType, T.DateType) and date_format:
            value = F.try_to_timestamp(text, F.lit(date_format)).cast("date")
        else:
            value = text.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


def read_feed_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """The transaction export (CSV with a header row) as the nine feed columns.  Date and time
    stay text, exactly as exported; the jobs parse them strictly.  Files with and without the age or
    arrival column can be read together; a missing column gives nulls."""
    return _typed(_read_text_columns(spark, path, FEED_HEADINGS, sep), FEED_HEADINGS, "bank_txn", None)


def read_roster_csv(spark: SparkSession, path: str, sep: str = ",", date_format: str = "yyyy-MM-dd") -> DataFrame:
    """The staff sheet saved as CSV (header row) as the eleven roster columns."""
    return _typed(_read_text_columns(spark, path, ROSTER_HEADINGS, sep), ROSTER_HEADINGS, "staff_roster",
                  date_format)
