"""Strict line-by-line parsing of downloaded CSV files.

Spark's CSV reader is permissive: it accepts ``+5`` or ``1e3`` as numbers, repairs stray quotes
and skips blank lines. Here every line either matches the declared schema or is rejected with a
reason. Lines are parsed independently, so large files are splittable like any other text file.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from paxlens.schema import ID, RAW_TYPES

# Possessive quantifiers never backtrack, so matching is linear in the field length.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_QUOTED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NUMBER_FORMATS = {"bigint": r"\A-?[0-9]++\z", "double": r"\A-?[0-9]++(?:\.[0-9]++)?\z"}
# The common case: unquoted numbers that are too short to overflow.
_FAST_PATH_FORMATS = {
    "bigint": "-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,18}+(?:\.[0-9]++)?",
}


def read_lines(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read the lines of all CSV files in ``csv_dir`` without a shuffle, skipping header lines.

    Large files are read in blocks. ``line_no`` is 1-based within the block at byte offset
    ``block_start``, so for a single-block file it equals the line number in the file.
    """
    lines = spark.read.text(csv_dir, pathGlobFilter="*.csv").selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS block",
        "_metadata.file_name AS file_name",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )
    numbered_lines = lines.mapInArrow(
        _number_lines, f"{lines.schema.toDDL()}, line_no bigint"
    )
    return numbered_lines.filter("block_start > 0 OR line_no > 1").drop("block")


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add per-block line numbers to a partition, relying on its lines being in file order."""
    offsets: Counter[int] = Counter()
    for batch in batches:
        for block in batch["block"].unique().to_pylist():
            lines = batch.filter(pc.equal(batch["block"], block))
            yield lines.append_column(
                "line_no", pa.array(offsets[block] + 1 + np.arange(len(lines)))
            )
            offsets[block] += len(lines)


def parse_lines(lines: DataFrame, types: Mapping[str, str] = RAW_TYPES) -> DataFrame:
    """Parse ``line_text`` into typed columns, adding a ``reason`` for each rejected line."""
    quoted_fields_sql = f"""transform(
        regexp_extract_all(concat(line_text, ','), r'({_FIELD}),'),
        field -> if(startswith(field, '"'),
                    replace(substring(field, 2, length(field) - 2), '""', '"'), field))"""
    fields_sql = f"""CASE WHEN NOT contains(line_text, '"') THEN split(line_text, ',')
                      WHEN line_text RLIKE r'{_WELL_QUOTED}' THEN {quoted_fields_sql} END"""
    field_exprs = {
        name: f"nullif(get(fields, {index}), '')" for index, name in enumerate(types)
    }
    checks = {
        "blank line": "line_text = ''",
        "stray quote": "fields IS NULL",
        "too few fields": f"size(fields) < {len(types)}",
        "too many fields": f"size(fields) > {len(types)}",
        f"no {ID}": f"{field_exprs[ID]} IS NULL",
        **{
            f"bad number in {name}": _is_invalid_number(field_exprs[name], dtype)
            for name, dtype in types.items()
            if dtype in _NUMBER_FORMATS
        },
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in checks.items()
    )
    return lines.withColumn("fields", expr(fields_sql)).selectExpr(
        *lines.columns,
        f"CASE WHEN line_text RLIKE r'{_fast_path_pattern(types)}' THEN NULL {when_clauses} END AS reason",
        *(
            f"try_cast({field_exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in types.items()
        ),
    )


def _fast_path_pattern(types: Mapping[str, str]) -> str:
    """Build a regex that matches only valid lines, letting them skip per-field validation."""
    field_patterns = (
        (
            f"(?:{_FAST_PATH_FORMATS[dtype]}){'' if name == ID else '?'}"
            if dtype != "string"
            else _FIELD
        )
        for name, dtype in types.items()
    )
    return rf"\A{','.join(field_patterns)}\z"


def _is_invalid_number(field_expr: str, dtype: str) -> str:
    """Build a SQL predicate for a non-null field that is not a plain number or is out of range."""
    is_in_range = f"abs(double(try_cast({field_expr} AS {dtype}))) < double('Infinity')"
    matches_format = f"{field_expr} RLIKE r'{_NUMBER_FORMATS[dtype]}'"
    return (
        f"{field_expr} IS NOT NULL AND ({matches_format} AND {is_in_range}) IS NOT TRUE"
    )
