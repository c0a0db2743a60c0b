"""Parse raw CSV text into typed records, each with a validation status.

Spark's multiline CSV reader cannot split a large file, fails the whole scan on one invalid header and rewrites line
endings inside quotes. This module therefore splits the text into records itself and parses them with `from_csv`.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pollmood.functions.text import parse_value
from pollmood.operators.frames import union_tables
from pollmood.sources.csv_files import RFC_4180, CsvLayout
from pollmood.sources.scratch import materialize

# A field is quoted only if it starts with a quote. Text between the closing quote and the next comma is literal.
_OPEN_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:{_OPEN_FIELD_PATTERN}"?)?+[^,\n]*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\n?"
_UNCLOSED_QUOTE_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_FIELD_PATTERN}\z"

# A much longer record would not fit in a task's memory. In practice, such records are caused by an unclosed quote.
LONGEST_RECORD_BYTES = 256 << 20

# Each array has one element per possible initial state of the block: outside a quoted field (0) or inside one (1).
_FRAGMENT_SCHEMA = """file_path string, block bigint, position bigint, text string, surely_whole boolean,
    begins_open array<boolean>, ends_open array<boolean>, starts_so_far array<bigint>"""


def _is_header(first_line: Column, layout: CsvLayout) -> Column:
    return first_line.isin(layout.header, layout.header + "\r")


def split_files_into_records(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Split whole files (`file_path`, `text`) into numbered records, without a shuffle. The header is record 0."""
    first_line = F.substring_index("text", "\n", 1)
    records = F.when(
        F.col("header_ok"), F.regexp_extract_all("text", F.lit(_RECORD_PATTERN), 1)
    ).otherwise(F.array(first_line))
    return (
        # Spark strips the byte-order mark and trailing newline when reading lines, but not when reading whole files.
        files.withColumn("text", F.regexp_replace("text", r"\A\uFEFF|\n\z", ""))
        .withColumn("header_ok", _is_header(first_line, layout))
        .select(
            "file_path", "header_ok", F.posexplode(records).alias("record_no", "record")
        )
    )


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate lines that belong to the same record regardless of their block's initial quote state."""
    block_key, quote_states, prior_counts = None, None, None
    for batch in batches:
        file_ids = batch["file_path"].dictionary_encode().indices.to_numpy()
        blocks = batch["block"].to_numpy()
        boundaries = [
            0,
            *np.flatnonzero(np.diff(file_ids) | np.diff(blocks)) + 1,
            len(batch),
        ]
        for lines in (
            batch[start:end]
            for start, end in zip(boundaries, boundaries[1:], strict=False)
            if start < end
        ):
            if block_key != (block_key := (lines["file_path"][0], lines["block"][0])):
                quote_states, prior_counts = (False, True), 0
            transitions = list(
                zip(
                    lines["opens"].to_pylist(),
                    lines["stays_open"].to_pylist(),
                    strict=True,
                )
            )
            in_quotes = np.array(
                [
                    [*accumulate(transitions, lambda state, t: t[state], initial=s)]
                    for s in quote_states
                ]
            ).T
            counts = prior_counts + np.cumsum(~in_quotes[:-1], axis=0)
            offsets = np.r_[
                0, np.flatnonzero(~in_quotes[1:-1].all(axis=1)) + 1, len(lines)
            ]
            starts, ends = offsets[:-1], offsets[1:]
            state_columns = {
                "begins_open": in_quotes[starts],
                "ends_open": in_quotes[ends],
                "starts_so_far": counts[starts],
            }
            fragment_text = pc.binary_join(
                pa.ListArray.from_arrays(offsets, lines["text"].cast(pa.string())), "\n"
            )
            yield pa.record_batch(
                {
                    name: lines[name].take(starts)
                    for name in ("file_path", "block", "position")
                }
                | {
                    "text": fragment_text,
                    "surely_whole": ~(in_quotes[starts] | in_quotes[ends]).any(axis=1),
                }
                | {
                    name: pa.array(values.tolist())
                    for name, values in state_columns.items()
                }
            )
            quote_states, prior_counts = in_quotes[-1].tolist(), counts[-1]


def _resolve_block_states(fragments: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return each block's initial quote state (`case`), count of preceding record starts, and file header validity.

    A block either resets the quote state (its final state does not depend on the initial one), preserves it or flips
    it. It is therefore enough to count the flips since the last reset.
    """
    file_window = Window.partitionBy("file_path")
    preceding_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_header = (F.col("block") == 0) & _is_header(F.col("text"), layout)
    blocks = fragments.groupBy("file_path", "block").agg(
        F.min_by(is_header, "position").alias("is_header"),
        F.array(
            *(
                F.max_by(F.col("ends_open")[state].cast("int"), "position")
                for state in (0, 1)
            )
        ).alias("ends"),
        F.array(*(F.max(F.col("starts_so_far")[state]) for state in (0, 1))).alias(
            "starts"
        ),
    )
    end_if_unquoted = F.col("ends")[0]
    end_if_quoted = F.col("ends")[1]
    zero = F.lit(0)
    last_reset = F.last(
        F.when(end_if_unquoted == end_if_quoted, end_if_unquoted + F.col("flips")), True
    ).over(preceding_window)
    return (
        blocks.withColumn(
            "flips", F.count_if(end_if_unquoted > end_if_quoted).over(preceding_window)
        )
        .withColumn(
            "case", ((F.coalesce(last_reset, zero) + F.col("flips")) % 2).cast("int")
        )
        .withColumn(
            "earlier_starts",
            F.coalesce(
                F.sum(F.col("starts")[F.col("case")]).over(preceding_window), zero
            ),
        )
        .select(
            "file_path",
            "block",
            "case",
            "earlier_starts",
            F.max("is_header").over(file_window).alias("header_ok"),
        )
    )


def assemble_records_from_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Assemble numbered records from the lines (`file_path`, `block`, `position`, `text`) of large files.

    Equivalent to `split_files_into_records`, and reads each file once. A block may start inside a quoted field, so
    both initial quote states are tracked; they usually converge at the block's first quoted field. Only multiline
    records before that point and records that cross a block boundary are shuffled for reassembly. Records larger than
    `LONGEST_RECORD_BYTES` are returned with a null `record`.
    """
    opens_quote = F.col("text").rlike(_UNCLOSED_QUOTE_PATTERN)
    stays_quoted = F.concat(F.lit('"'), "text").rlike(_UNCLOSED_QUOTE_PATTERN)
    fragments = materialize(
        lines.withColumns(
            {"opens": opens_quote, "stays_open": stays_quoted}
        ).mapInArrow(_join_lines, _FRAGMENT_SCHEMA)
    )
    initial_state = F.col("case")
    record_key = ["file_path", "header_ok", "record_no"]
    numbered = (
        # Safe to broadcast: one row per block, so at most one per input split.
        fragments.join(
            F.broadcast(materialize(_resolve_block_states(fragments, layout))),
            ["file_path", "block"],
        )
        .withColumn(
            "record_no",
            F.col("earlier_starts") + F.col("starts_so_far")[initial_state] - 1,
        )
        .filter(F.col("header_ok") | (F.col("record_no") == 0))
    )
    is_partial = ~F.col("surely_whole") & (
        F.col("begins_open")[initial_state] | F.col("ends_open")[initial_state]
    )
    partial_records = numbered.filter(is_partial & F.col("header_ok"))
    record_sizes = partial_records.groupBy(record_key).agg(
        F.sum(F.octet_length("text") + 1).alias("bytes")
    )
    oversized_keys = materialize(
        record_sizes.filter(F.col("bytes") > LONGEST_RECORD_BYTES).select(record_key)
    )
    assembled_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "position", "text")))["text"],
        "\n",
    )
    first_line = F.substring_index("text", "\n", 1)
    return union_tables(
        numbered.filter(~is_partial & F.col("header_ok")).select(
            *record_key, F.col("text").alias("record")
        ),
        numbered.filter(
            ~F.col("header_ok") & ~F.col("begins_open")[initial_state]
        ).select(*record_key, first_line.alias("record")),
        partial_records.join(oversized_keys, record_key, "left_anti")
        .groupBy(record_key)
        .agg(assembled_text.alias("record")),
        oversized_keys,
    )


def parse_records(records: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse records into typed columns. Empty lines are skipped, empty fields are null and strings are never trimmed.

    `status` is 'header' or 'bad_header' for record 0, and 'ok', 'wrong_field_count', 'bad_value' or 'too_long' for all
    other records. `record` holds the raw text of every row that is not 'ok'.
    """
    string_schema = ", ".join(
        f"{name} string" for name in ("_lead", *layout.schema.names, "_misfit")
    )
    # The parser fails on very wide records, so any record with extra fields is replaced with a short placeholder.
    has_extra_fields = F.col("record").rlike(
        rf"\A(?:{_FIELD_PATTERN},){{{len(layout.schema)}}}"
    )
    # Prepend an empty field, or the parser would treat a leading U+FEFF in a task's first record as a byte-order mark.
    parser_input = F.concat(
        F.lit(","),
        F.when(has_extra_fields, "," * len(layout.schema)).otherwise(F.col("record")),
    )
    fields = F.from_csv(
        parser_input,
        string_schema,
        {**RFC_4180, "columnNameOfCorruptRecord": "_misfit"},
    )
    typed_columns = {
        field.name: parse_value(F.col(field.name), field.dataType)
        for field in layout.schema
    }
    cast_failures = [
        F.col(field.name).isNotNull() & typed_columns[field.name].isNull()
        for field in layout.schema
        if field.dataType != StringType()
    ]
    status = (
        F.when(~F.col("header_ok"), "bad_header")
        .when(F.col("record_no") == 0, "header")
        .when(F.col("record").isNull(), "too_long")
        .when(F.col("_misfit").isNotNull(), "wrong_field_count")
        .when(
            F.array_contains(F.array(F.lit(False), *cast_failures), True), "bad_value"
        )
        .otherwise("ok")
    )
    record = F.col("record")
    without_trailing_cr = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    return (
        records.withColumn("record", without_trailing_cr)
        .filter(~record.eqNullSafe("") | (F.col("record_no") == 0))
        # The generator ensures each record is parsed once, however many downstream filters reference its fields.
        .select("*", F.inline(F.array(fields)))
        .withColumns({**typed_columns, "status": status})
        .select(
            "file_path",
            F.col("record_no").cast("long"),
            *layout.schema.names,
            "status",
            F.when(F.col("status") != "ok", record).alias("record"),
        )
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records, with `file_path` and `record_no` for provenance."""
    return parsed.filter(F.col("status") == "ok").drop("status", "record")


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return invalid headers and malformed records, with their source location, rejection reason and raw text."""
    return parsed.filter(~F.col("status").isin("ok", "header")).select(
        "file_path", "record_no", "status", "record"
    )
