"""Read and write catalog exports as CSV files.

Exports are UTF-8 and comma-delimited, with one header line. Quoted fields may contain commas, LFs
and doubled quotes. An empty field is an empty string; ``\\N`` and missing fields are null.

Records end in CRLF, while line breaks inside a field are bare LFs. Splitting on CRLF therefore
lets multiple tasks read one large file in parallel, which Spark's multiLine mode cannot do. An
unquoted LF indicates a different record delimiter. Such files are rejected unless they are read
with ``whole_files`` or :func:`read_mixed_exports`, which stays parallel at the cost of one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    array_sort,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    from_csv,
    lit,
    lower,
    lpad,
    octet_length,
    raise_error,
    regexp_count,
    regexp_replace,
    replace,
    struct,
    substring_index,
    transform,
    trim,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from starreel.functions.columns import prevent_inlining
from starreel.operators.groups import union_all
from starreel.operators.joins import Lookup, lookup, apply_lookups
from starreel.operators.numbering import (
    number_rows,
    exclusive_running_sum,
    with_exclusive_running_sum,
)
from starreel.schema import SOURCE_COLUMNS, SOURCE_FIELDS, STAGING, Field, Table
from starreel.sources.scratch import materialize

RECORD_END = "\r\n"
LINES_PER_PART = 50_000

# The staging schema written by imports, with each record's source file and record number.
IMPORTED_STAGING = Table(
    STAGING.name,
    (*STAGING.fields, Field("file_name"), Field("record_no", "bigint")),
    key=STAGING.key,
)

# Spark stores the raw record in this column when its field count does not match the schema.
_CORRUPT_RECORD_COLUMN = "_irregular"
_PARSER_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}


def read_exports(
    spark: SparkSession, folder: str, whole_files: bool = False
) -> DataFrame:
    """Read all exports in a folder as staging rows, mapping fields to columns by position.

    ``record_no`` is the 1-based record number within a file, and ``src_ord`` numbers all records
    in file name order. Set ``whole_files`` for exports that end records in a bare LF or have CRLF
    inside a field; each file is then read by a single task.
    """
    if whole_files:
        lines = _with_source_position(
            _scan_records(spark.read.option("multiLine", True), folder)
        )
    else:
        lines = _parse_lines(
            _with_source_position(_scan_lines(spark.read, folder)), SOURCE_COLUMNS
        ).drop("value")
    lines = materialize(
        _cast_source_columns(_restore_empty_strings(lines, SOURCE_COLUMNS))
    )
    return _number_records(lines, _compute_split_offsets(lines)).select(
        IMPORTED_STAGING.columns
    )


def stream_exports(
    spark: SparkSession, folder: str, whole_files: bool = False
) -> DataFrame:
    """Stream export records from a folder, returning ``file_name`` and the source columns."""
    line_options = {"multiLine": True} if whole_files else {"lineSep": RECORD_END}
    records = _scan_records(
        spark.readStream.options(header=True, **line_options), folder
    )
    records = records.select(
        _export_name("_metadata.file_path").alias("file_name"), "*"
    )
    if not whole_files:
        # The CSV source drops the header, including any records merged into it by bad line endings.
        # This validation scan adds no rows, but fails such a batch before it is committed.
        lines = spark.readStream.text(
            folder, lineSep=RECORD_END, recursiveFileLookup=True
        )
        invalid = lines.filter(
            when(_has_unquoted_newline(), _line_ending_error().cast("boolean"))
        )
        validation_df = invalid.select(col("value").alias("file_name"), "value")
        records = records.unionByName(
            _parse_lines(validation_df, SOURCE_COLUMNS).drop("value")
        )
    return _cast_source_columns(_restore_empty_strings(records, SOURCE_COLUMNS))


def read_exports_by_header(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read exports with schema drift, mapping fields by each file's header, ignoring case.

    Returns the staging rows and a DataFrame of each ``file_name`` with its lowercase ``header``.
    All layouts are read in one scan by joining each record to the field positions of its file.
    """
    lines = materialize(_with_source_position(_scan_lines(spark.read, folder)))
    splits = _compute_split_offsets(lines)
    first_lines = splits.filter("_split._start = 0").select("file_name", "_first_line")
    headers = materialize(lines.join(first_lines, col("_line") == col("_first_line")))
    num_fields = headers.agg(F.max(_field_count("value"))).first()[0] or 1

    names = array_compact(transform("_fields", lambda name: lower(name)))
    headers = _with_fields(headers, num_fields).select(
        "_path", "file_name", names.alias("header")
    )
    positions = array(*(array_position("header", name) - 1 for name in SOURCE_COLUMNS))
    layouts = headers.select("_path", positions.cast("array<int>").alias("_positions"))

    records = _number_records(lines, splits, Lookup(layouts, "_path"))
    column_exprs = {
        name: expr(f"get(_fields, _positions[{index}])")
        for index, name in enumerate(SOURCE_COLUMNS)
    }
    records = _cast_source_columns(
        _with_fields(records, num_fields).withColumns(column_exprs)
    )
    return records.select(IMPORTED_STAGING.columns), headers.drop("_path").distinct()


def read_mixed_exports(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read exports with CRLF or LF line endings, mapping fields to columns by position.

    Returns the staging rows and one summary row per ``file_name``: whether the header matches the
    schema (ignoring case), the record count, and the counts with too few and too many fields.
    """
    num_fields = len(SOURCE_COLUMNS)
    lines = _read_multiline_records(spark, folder).withColumn(
        "_width", _field_count("value")
    )
    lines = _restore_empty_strings(
        _parse_lines(lines, SOURCE_COLUMNS).drop("value"), SOURCE_COLUMNS
    )
    lowercase_fields = array(*map(lower, SOURCE_COLUMNS))
    matches_header = (col("_width") == num_fields) & (
        lowercase_fields == lit(SOURCE_COLUMNS)
    )
    lines = materialize(
        _cast_source_columns(lines.withColumn("_names_columns", matches_header))
    )

    splits = _compute_split_offsets(lines)
    file_stats = (
        _join_split_offsets(lines, splits)
        .groupBy("file_name")
        .agg(
            bool_and(_is_record() | col("_names_columns")).alias("header_ok"),
            count_if(_is_record()).alias("records"),
            count_if(_is_record() & (col("_width") < num_fields)).alias(
                "short_records"
            ),
            count_if(_is_record() & (col("_width") > num_fields)).alias("long_records"),
        )
    )
    return _number_records(lines, splits).select(IMPORTED_STAGING.columns), file_stats


def write_exports(
    lines: DataFrame,
    folder: str,
    lines_per_part: int = LINES_PER_PART,
    record_end: str = RECORD_END,
) -> None:
    """Rebuild exports from their archived lines and append them to ``folder``.

    Each export is written to ``export=<name>/part=<n>/``. Large exports are split into parts so
    they can be written in parallel; each part is a complete CSV file with the header. The readers
    in this module treat the parts as a single logical file.
    """
    (
        _assign_parts(lines, lines_per_part)
        .withColumns({"export": url_encode("file_name"), "part": lpad("part", 9, "0")})
        .repartition("export", "part")
        .sortWithinPartitions("export", "part", "line_id")
        .select("export", "part", "line_text")
        .write.mode("append")
        .partitionBy("export", "part")
        .text(folder, lineSep=record_end)
    )


def _assign_parts(lines: DataFrame, lines_per_part: int) -> DataFrame:
    """Assign a ``part`` number by line count and replicate each file's header into its parts."""
    file_stats = lines.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"), count("*").alias("lines")
    )
    large_files = materialize(
        file_stats.filter(col("lines") > lines_per_part).drop("lines")
    )
    if large_files.isEmpty():
        return lines.withColumn("part", lit(0))
    joined = lookup(lines, large_files, "file_name", row_id="line_id")
    numbered = number_rows(
        joined.filter("header_id IS NOT NULL"), "line_id", "part", after=-1
    )
    chunked = materialize(
        numbered.withColumn("part", expr(f"part div {lines_per_part}"))
    )
    parts = chunked.select("file_name", "part").distinct()
    headers = (
        chunked.filter("line_id = header_id").drop("part").join(parts, "file_name")
    )
    small_file_lines = joined.filter("header_id IS NULL").withColumn("part", lit(0))
    return union_all(
        [small_file_lines, headers, chunked.filter("line_id != header_id")]
    )


def _text_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in (*columns, _CORRUPT_RECORD_COLUMN))


def _scan_records(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    reader = reader.options(recursiveFileLookup=True, **_PARSER_OPTIONS)
    return reader.schema(_text_schema(SOURCE_COLUMNS)).csv(folder)


def _scan_lines(reader: DataFrameReader, folder: str) -> DataFrame:
    """Read non-blank, CRLF-delimited lines into the ``value`` column."""
    lines = reader.text(folder, lineSep=RECORD_END, recursiveFileLookup=True)
    is_non_blank = trim("value", lit(" \t\n")) != ""
    return lines.filter(
        when(_has_unquoted_newline(), _line_ending_error()).otherwise(is_non_blank)
    )


def _read_multiline_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``value`` and source position of each header and record, accepting CRLF or LF.

    Files are split on every LF. A record split inside quotes has an odd quote count only in its
    first and last fragments, so a running count of those fragments identifies record boundaries.
    The count carries over between file splits, so no task has to process more than one split.
    """
    fragments = _with_source_position(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    )
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    split_key = struct("_path", "_start")
    fragments = materialize(
        fragments.withColumns({"_odd": quote_count % 2, "_split": split_key})
    )
    split_offsets = (
        fragments.groupBy("_split")
        .agg(F.sum("_odd").alias("_odd"))
        .select(
            "_split",
            exclusive_running_sum("_odd", ["_split._path"], ["_split._start"]).alias(
                "_carried"
            ),
        )
    )
    prior_odd_count = col("_carried") + exclusive_running_sum(
        "_odd", ["_split"], ["_line"]
    )
    is_start = col("_odd_before") % 2 == 0
    first_line = F.min("_line").over(Window.partitionBy("_split").orderBy("_line"))
    numbered = (
        lookup(fragments, split_offsets, "_split", row_id="_split")
        .withColumn("_odd_before", prior_odd_count)
        .filter(~is_start | (trim("value", lit(" \t\r")) != ""))
        .withColumn(
            "_record",
            first_line
            + exclusive_running_sum(is_start.cast("int"), ["_split"], ["_line"]),
        )
    )

    is_single_line = is_start & (col("_odd") == 0)
    sorted_fragments = array_sort(
        collect_list(struct("_start", "_line", "_record", "value"))
    )
    reassembled = (
        numbered.filter(~is_single_line)
        .groupBy("_path", expr("_odd_before div 2"))
        .agg(sorted_fragments.alias("_pieces"))
        .select("_path", array_join("_pieces.value", "\n").alias("value"), "_pieces")
        .withColumns({name: col("_pieces")[0][name] for name in ("_start", "_record")})
        .withColumn("value", _validate_quotes())
    )
    text = regexp_replace("value", "\r\\z", "").alias("value")
    return union_all(
        records.select(text, "_path", "_start", col("_record").alias("_line"))
        for records in (numbered.filter(is_single_line), reassembled)
    )


def _validate_quotes() -> Column:
    """Return the reassembled ``value``, failing if a stray quote merged multiple records."""
    unquoted_text = regexp_replace("value", '(\\A|,)("[^"]*+")++', ",")
    message = concat(
        "_path", lit(" has a stray quote that hides the ends of some records")
    )
    return when(unquoted_text.contains("\n"), raise_error(message)).otherwise(
        col("value")
    )


def _has_unquoted_newline() -> Column:
    """Check whether a line has content after an unquoted LF."""
    return col("value").contains("\n") & _mask_quoted_fields("value").rlike("\n[^\n]")


def _line_ending_error() -> Column:
    message = lit(" has no CRLF between some records; read it as a whole file")
    return raise_error(concat("_metadata.file_path", message))


def _parse_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    parsed = lines.withColumn(
        "_record", from_csv("value", _text_schema(columns), _PARSER_OPTIONS)
    )
    return parsed.select(*lines.columns, "_record.*")


def _with_fields(lines: DataFrame, num_fields: int) -> DataFrame:
    """Parse each line's ``value`` into a ``_fields`` array of length ``num_fields``."""
    columns = [f"_field_{index}" for index in range(num_fields)]
    parsed = _restore_empty_strings(_parse_lines(lines, columns), columns)
    return parsed.select(
        *lines.columns, prevent_inlining(array(columns)).alias("_fields")
    )


def _mask_quoted_fields(record_col: str) -> Column:
    return regexp_replace(record_col, '"[^"]*"', "_")


def _field_count(record_col: str) -> Column:
    return regexp_count(_mask_quoted_fields(record_col), lit(",")) + 1


def _restore_empty_strings(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore empty strings that Spark read as null. Missing trailing fields stay null."""
    field_count = coalesce(_field_count(_CORRUPT_RECORD_COLUMN), lit(len(columns)))
    column_exprs = {
        name: expr(f"coalesce({name}, if(_present > {index}, '', NULL))")
        for index, name in enumerate(columns)
    }
    with_field_count = records.withColumn("_present", field_count)
    return with_field_count.withColumns(column_exprs).drop(
        "_present", _CORRUPT_RECORD_COLUMN
    )


def _cast_source_columns(records: DataFrame) -> DataFrame:
    conversions = {
        "string": r"if({0} = r'\N', NULL, {0})",
        "int": r"if({0} RLIKE r'\A[+-]?[0-9]+\z', try_cast({0} AS int), NULL)",
    }
    return records.withColumns(
        {
            field.name: expr(conversions[field.type].format(field.name))
            for field in SOURCE_FIELDS
        }
    )


def _export_name(path_col: str) -> Column:
    """Extract the file name from a URI, or the original export name for a part file."""
    file_name = replace(substring_index(path_col, "/", -1), lit("+"), lit("%2B"))
    path_suffix = substring_index(path_col, "/", -3)
    partition_value = substring_index(substring_index(path_suffix, "/", 1), "=", -1)
    return (
        when(~path_suffix.startswith("export="), url_decode(file_name)).when(
            partition_value == "__HIVE_DEFAULT_PARTITION__", ""
        )
        # The name is encoded three times: by write_exports, as a partition folder, and as a URI.
        .otherwise(url_decode(url_decode(url_decode(partition_value))))
    )


def _with_source_position(lines: DataFrame) -> DataFrame:
    """Add each line's source position. Materialize the result: ``_line`` depends on file splits."""
    return lines.selectExpr(
        "*",
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _start",
        "monotonically_increasing_id() AS _line",
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """One row per file split, with the shifts that turn its ``_line`` values into record numbers.

    Only these few rows are sorted; the records themselves are numbered where they lie.
    """
    header_count = (col("_start") == 0).cast("int")
    splits = lines.groupBy("_path", "_start").agg(
        F.min("_line").alias("_first_line"),
        (count("*") - header_count).alias("records"),
    )
    order_by = ["file_name", "_path", "_start"]
    offset = 1 - header_count - col("_first_line")
    named_splits = splits.withColumn("file_name", _export_name("_path"))
    return materialize(
        with_exclusive_running_sum(
            named_splits, "records", order_by, "_earlier"
        ).select(
            struct("_path", "_start").alias("_split"),
            "file_name",
            "_first_line",
            (offset + exclusive_running_sum("records", ["file_name"], order_by)).alias(
                "_in_file"
            ),
            (offset + col("_earlier")).alias("_in_folder"),
        )
    )


def _join_split_offsets(
    lines: DataFrame, splits: DataFrame, *extra_lookups: Lookup
) -> DataFrame:
    keyed_lines = lines.withColumn("_split", struct("_path", "_start"))
    return apply_lookups(
        keyed_lines, [Lookup(splits, "_split"), *extra_lookups], row_id="_line"
    )


def _is_record() -> Column:
    """Check whether a line is a data record rather than a header. Requires joined split offsets."""
    return expr("_start > 0 OR _line > _first_line")


def _number_records(
    lines: DataFrame, splits: DataFrame, *extra_lookups: Lookup
) -> DataFrame:
    """Drop header lines and add ``file_name``, ``record_no`` and ``src_ord``."""
    return (
        _join_split_offsets(lines, splits, *extra_lookups)
        .filter(_is_record())
        .selectExpr(
            "*", "_line + _in_file AS record_no", "_line + _in_folder AS src_ord"
        )
    )
