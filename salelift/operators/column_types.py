"""Types of text columns that differ from file to file, and one table that keeps every value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: What a value can be, as bits, so that the kinds of many values add up.
WHOLE, DECIMAL, DATE, TEXT = 1, 2, 4, 8
#: Digits that a whole number and a decimal column can hold.
WHOLE_DIGITS, DECIMAL_DIGITS = 18, 38


def value_kind(value: Column) -> Column:
    """The bit of a value's kind; null for a null or empty value. Outer white space makes a number text."""
    return (F.when(value == "", None)
            .when(value.rlike(r"^-?[0-9]+\z"), WHOLE).when(value.rlike(r"^-?[0-9]+\.[0-9]+\z"), DECIMAL)
            .when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & value.try_cast("date").isNotNull(), DATE)
            .when(value.isNotNull(), TEXT))


def type_name(kinds: Column) -> Column:
    """One type for a mix of kinds: whole and decimal numbers give decimal, any other mix text, no values empty."""
    return (F.when(kinds == 0, "empty").when(kinds == WHOLE, "whole").when(kinds <= WHOLE + DECIMAL, "decimal")
            .when(kinds == DATE, "date").otherwise("text"))


def column_types(rows: DataFrame, files: DataFrame, file: str = "file_name") -> DataFrame:
    """Each text column's type over all files, and the number of files in which it has each type.

    ``files`` lists every file, also those without rows.  Values are reduced to bits and
    counts within each task before they are shuffled.
    """
    columns = [c for c in rows.columns if c != file]
    summaries = [F.struct(F.coalesce(F.bit_or(value_kind(F.col(c))), F.lit(0)).alias("kinds"), F.count(value_kind(F.col(c))).alias("n")).alias(f"_{i}")
                 for i, c in enumerate(columns)]
    per_file = files.select(file).distinct().join(rows.groupBy(file).agg(*summaries), file, "left")
    each = per_file.select(F.explode(F.array(*(F.struct(
        F.lit(c).alias("column_name"), F.coalesce(F.col(f"_{i}.kinds"), F.lit(0)).alias("kinds"),
        F.coalesce(F.col(f"_{i}.n"), F.lit(0)).alias("n")) for i, c in enumerate(columns)))).alias("c")).select("c.*")
    in_files = [F.count_if(type_name(F.col("kinds")) == kind).alias(f"n_{kind}") for kind in ("whole", "decimal", "date", "text", "empty")]
    return each.groupBy("column_name").agg(type_name(F.bit_or("kinds")).alias("merged_type"), *in_files, F.sum("n").alias("n_values"))


def typed_table(rows: DataFrame, types: dict[str, str]) -> DataFrame:
    """Text columns cast to their merged type without losing a digit; empty values become null.

    Numbers with more digits than Spark's decimals hold stay text, as do text columns.
    """
    numbers = [c for c, kind in types.items() if kind in ("whole", "decimal")]
    digits = rows.agg(F.lit(0).alias("_"), *(F.max(F.length(F.regexp_replace(F.substring_index(c, ".", 1), "-", ""))).alias(f"{c}_whole") for c in numbers),
                      *(F.max(F.when(F.contains(F.col(c), F.lit(".")), F.length(F.substring_index(c, ".", -1)))).alias(f"{c}_part") for c in numbers)).first()

    def sql_type(name: str) -> str:
        if types[name] == "date":
            return "date"
        if name not in numbers:
            return "string"
        whole, part = digits[f"{name}_whole"], digits[f"{name}_part"] or 0
        if types[name] == "whole" and whole <= WHOLE_DIGITS:
            return "bigint"
        return f"decimal({whole + part},{part})" if whole + part <= DECIMAL_DIGITS else "string"

    def value(name: str) -> Column:
        text = F.col(name) if types[name] == "text" else F.nullif(F.col(name), F.lit(""))
        return text.cast(sql_type(name)).alias(name)

    return rows.select(*(value(c) if c in types else F.col(c) for c in rows.columns))
